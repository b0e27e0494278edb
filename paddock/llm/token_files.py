"""Encode documents into flat token files that training jobs can memory-map.

A folder of token files holds, for each part:

* ``part-N.ids``: the token ids of its documents, one after the other, as
  little-endian unsigned integers of 16 or 32 bits;
* ``part-N.offsets``: little-endian 64-bit integers, where each document starts
  in the part, and the end of the last one;
* ``part-N.docs``: the documents' own ids as little-endian 64-bit integers.

``index.json`` lists the parts in ascending order of document ids.  Its bases
are prefix sums over the parts: token and document numbers before each part.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

NO_ID = np.iinfo(np.int64).min  # stands for a null document id
CACHE_WORDS = 1_000_000  # about 200 MB
STEM = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch  # letters, then ASCII punctuation but no apostrophe
BLOCK = 1 << 20  # characters encoded at a time


@lru_cache(maxsize=1)  # a Python worker keeps what it has learnt for its next task
def word_encoder(tokenizer_file: str, id_type: str = "<u4") -> Callable[[list[str]], list[bytes]]:
    """A function from texts to the bytes of their token ids.

    Only for tokenizers that lower the case, drop white space, part letters from
    punctuation and mark the ends of words: each distinct word is then encoded once, and
    words of Latin letters all in one call that skips the splitting done here already.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    whole, of_stems = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    of_stems.normalizer = normalizers.Sequence([])
    of_stems.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    ends = np.zeros(whole.get_vocab_size(), dtype=bool)
    for token, i in whole.get_vocab().items():
        ends[i] = token.endswith("</w>")
    size = np.dtype(id_type).itemsize
    known: dict[str, bytes] = {"": b""}

    def whole_words(words: list[str]) -> dict[str, bytes]:
        encoded = whole.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(e.ids, dtype=id_type).tobytes() for w, e in zip(words, encoded, strict=True)}

    def learn(words: set[str]) -> None:
        parted = [(w, *m.groups()) for w in words if (m := STEM(w))]
        tails = whole_words(list({tail for _, _, tail in parted}))
        stems = " ".join([stem for _, stem, _ in parted]).lower()
        ids = np.array(of_stems.encode_batch_fast([stems], add_special_tokens=False)[0].ids, dtype=np.int64)
        data, start = ids.astype(id_type).tobytes(), 0
        for (word, _, tail), end in zip(parted, ((np.flatnonzero(ends[ids]) + 1) * size).tolist(), strict=True):
            known[word] = data[start:end] + tails[tail] if tail else data[start:end]
            start = end
        known.update(whole_words([w for w in words if w not in known]))

    def encode(texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(known) > CACHE_WORDS:
            known.clear()
            known[""] = b""
        new = set(chain.from_iterable(split)).difference(known)
        if new:
            learn(new)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``BLOCK`` characters; null becomes empty."""
    some, length = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        length += len(some[-1])
        if length > BLOCK:
            yield some
            some, length = [], 0
    if some:
        yield some


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, vocabulary: int = 1 << 16
) -> None:
    """Encode the whole ``text`` of every row of (doc_id, text) and write token files.

    ``end_id`` follows each document.  Null texts count as empty; a null ``doc_id`` comes
    first; rows with equal ids follow each other in the order of their texts.
    """
    id_type = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        part, attempt = task.partitionId(), task.taskAttemptId()
        encode, end = word_encoder(tokenizer_file, id_type), np.array([end_id], dtype=id_type).tobytes()
        size, offset, documents = np.dtype(id_type).itemsize, 0, 0
        names = {kind: (f"{path}/.part-{part}-{attempt}.{kind}", f"{path}/part-{part}.{kind}") for kind in ("ids", "offsets", "docs")}
        out = {kind: store.open_output_stream(draft) for kind, (draft, _) in names.items()}
        for batch in batches:
            starts = []
            for texts in blocks(batch.column("text")):
                for data in encode(texts):
                    out["ids"].write(data + end)
                    starts.append(offset)
                    offset += len(data) // size + 1
            documents += len(starts)
            out["offsets"].write(np.array(starts, dtype="<i8").tobytes())
            out["docs"].write(batch.column("doc_id").fill_null(int(NO_ID)).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
        out["offsets"].write(np.array([offset], dtype="<i8").tobytes())
        for kind, (draft, final) in names.items():
            out[kind].close()
            store.move(draft, final)
        yield pa.RecordBatch.from_pydict({"part": [part], "documents": [documents], "tokens": [offset]})

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(  # quantiles of the ids alone, so that the texts are read only once
        texts.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or [], dtype=np.int64
    )

    @F.arrow_udf(IntegerType())
    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)).astype(np.int32))

    ordered = texts.repartitionById(parts, part_of("doc_id")).sortWithinPartitions("doc_id", "text")
    counts = ordered.mapInArrow(write, "part long, documents long, tokens long").collect()  # one row for each file
    parts, document_base, token_base = [], 0, 0
    for row in sorted(counts):
        parts.append({"part": row.part, "documents": row.documents, "tokens": row.tokens,
                      "document_base": document_base, "token_base": token_base})
        document_base, token_base = document_base + row.documents, token_base + row.tokens
    with store.open_output_stream(f"{path}/index.json") as out:
        out.write(json.dumps({"id_type": id_type, "end_id": end_id, "parts": parts}).encode())


def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped on a mounted path, else read from its store."""
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/{name}").size == 0:
        return np.empty(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
    with store.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), dtype=kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What each document holds in the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is taken over the
    document's ids as little-endian unsigned 32-bit integers.
    """
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/index.json") as file:
        index = json.loads(file.read())
    parts, id_type = index["parts"], index["id_type"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                name = f"part-{parts[i]['part']}"
                ids, offsets = mapped(folder, f"{name}.ids", id_type), mapped(folder, f"{name}.offsets", "<i8")
                names = mapped(folder, f"{name}.docs", "<i8")
                for low in range(0, len(names), 10_000):
                    starts = offsets[low : low + 10_001]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(names[low : low + 10_000], mask=names[low : low + 10_000] == NO_ID),
                        "start": starts[:-1] + parts[i]["token_base"],
                        "n_tokens": np.diff(starts),
                        "ids_crc32": np.array(
                            [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())],
                            dtype=np.int64,
                        ),
                    })

    numbers = spark.range(0, len(parts), 1, max(1, len(parts)))
    return numbers.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
