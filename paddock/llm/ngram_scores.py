"""Score documents by how usual their word sequences are: stupid backoff on word pairs.

A word scores the share of its predecessor's occurrences that it follows; if no
other occurrence of the pair exists, 0.4 times its own share of all words.  The
counts are those of the whole corpus without the one occurrence that is scored.  A pair
that stands once in the corpus is thus unseen, while a text that repeats a pair does
vouch for it.

Pairs are exploded from the documents and joined to the count table of pairs,
both partitioned by the pair's hash.  For that, a block of documents sends each
part the pairs that belong there as sorted arrays, each pair once, with the
documents that hold it; the part adds up the counts of all blocks, and returns
sums for each document.  Counts of single words go to every task for the words of
the vocabulary, the most frequent ones.  Where a score needs the count of a rarer
word, the part returns that word with the document, and the count is joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.frames import saved

BACKOFF = 0.4
VOCABULARY = 1 << 20  # most words whose counts go to every task: 16 MB
BLOCK_WORDS, BLOCK_DOCUMENTS = 500_000, 60_000
START = np.uint64(0x9E3779B97F4A7C15)  # stands before the first word of a document
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Document ids, word hashes of all texts, and the number of words of each text, a block at a time."""
    from xxhash import xxh3_64_intdigest

    ids, hashes, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            words = (text.as_py() or "").encode("utf-8", "replace").lower().split()
            if not words:
                continue
            ids.append(doc_id)
            hashes.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
            size += len(words)
            if size >= BLOCK_WORDS or len(ids) >= BLOCK_DOCUMENTS:
                yield ids, np.concatenate(hashes), np.array([len(h) for h in hashes])
                ids, hashes, size = [], [], 0
    if ids:
        yield ids, np.concatenate(hashes), np.array([len(h) for h in hashes])


def planes(values: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as the steps between them, byte by byte: the upper bytes are mostly zeros, which compress."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


class Vocabulary:
    """Counts of the most frequent words, and of document starts, by hash."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int):
        order = np.argsort(hashes)
        self.hashes, self.counts, self.total = hashes[order], counts[order], total

    def of(self, words: np.ndarray) -> np.ndarray:
        """Other occurrences of each word, half a one if there is none; NaN for rarer words."""
        some, place = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, some), len(self.hashes) - 1)
        counts = np.where(self.hashes[at] == some, self.counts[at], np.nan)
        return np.maximum(counts - 1, 0.5)[place]


def vocabulary(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, and (word, occurrences) of the rarer words that occur more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, _ in blocks(batches):
            words, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": np.append(words, START).view(np.int64), "n": np.append(n, len(ids))})

    words = saved(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    common = Window.orderBy(F.desc("n"))  # one row for each count that occurs
    levels = words.groupBy("n").agg(F.count("*").alias("words")).select("n", "words", F.sum("words").over(common).alias("so_far"))
    fitting = levels.agg(
        F.min(F.when(F.col("so_far") <= VOCABULARY, F.col("n"))).alias("least"),
        F.sum(F.col("n") * F.col("words")).alias("total"),
    ).first()
    frequent = F.col("n") >= F.lit(fitting["least"]) if fitting["least"] else F.lit(False)
    known = words.where(frequent).toArrow()  # at most VOCABULARY rows
    hashes, counts = known.column("word").to_numpy().view(np.uint64), known.column("n").to_numpy()
    if not len(hashes):
        hashes, counts = np.array([0], dtype=np.uint64), np.array([np.nan])
    return Vocabulary(hashes, counts, fitting["total"] or 1), words.where(~frequent & (F.col("n") > 1)).withColumnRenamed("n", "occurrences")


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, score) of every row of (doc_id, text): the mean log score of its words.

    Words are what ASCII white space separates, with A to Z in lower case.  Null and empty
    texts have no words and a null score.  ``doc_id`` is to be unique; rows that share one
    are scored together.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known, rarer = vocabulary(texts)
    unseen = np.log(BACKOFF) - np.log(known.total)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, lengths in blocks(batches):
            document = np.repeat(np.arange(len(ids), dtype=np.uint16), lengths)
            first = np.cumsum(lengths) - lengths
            previous = np.concatenate([[START], words[:-1]])
            previous[first] = START
            pairs = (previous ^ (previous >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F) + words
            pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
            after = -np.log(known.of(previous))
            single = unseen + np.log(known.of(words))
            order = np.argsort(pairs, kind="stable")  # documents stay in order within a pair
            pairs, document, after, single, previous, words = (x[order] for x in (pairs, document, after, single, previous, words))
            new_pair = np.append(True, pairs[1:] != pairs[:-1])
            entry = np.flatnonzero(new_pair | np.append(True, document[1:] != document[:-1]))  # each pair of each document
            times = np.diff(np.append(entry, len(pairs))).astype(np.uint32)
            key = np.flatnonzero(new_pair)
            holders = np.diff(np.append(np.searchsorted(entry, key), len(entry))).astype(np.uint16)
            # Parts are ranges of the hash, so that each takes a slice of the sorted arrays.
            edges = np.searchsorted(pairs[key], np.array([i * 2**64 // parts for i in range(1, parts)], dtype=np.uint64))
            edges = [0, *edges.tolist(), len(key)]
            start_of = np.append(np.searchsorted(entry, key), len(entry))
            names = np.array([NO_ID if i is None else i for i in ids], dtype=np.int64)
            rows = {c: [] for c in ("part", "ids", "pairs", "after", "single", "rare_before", "rare_word", "holders", "document", "times")}
            for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                if a < b:
                    k, e = key[a:b], slice(start_of[a], start_of[b])
                    held, own = np.unique(document[entry[e]], return_inverse=True)
                    for c, v in (("part", part), ("ids", names[held].tobytes()), ("pairs", planes(pairs[k])), ("after", after[k].astype(np.float16).tobytes()),
                                 ("single", single[k].astype(np.float16).tobytes()),
                                 ("rare_before", previous[k][np.isnan(after[k])].tobytes()), ("rare_word", words[k][np.isnan(single[k])].tobytes()), ("holders", holders[a:b].tobytes()),
                                 ("document", own.astype(np.uint16).tobytes()), ("times", times[e].tobytes())):
                        rows[c].append(v)
            yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.int32() if c == "part" else pa.binary()) for c, v in rows.items()})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The count table of one part, joined to the pairs of each block in turn."""
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        pairs = [from_planes(row["pairs"]) for row in rows]
        counts = []
        for row in rows:
            holders, times = np.frombuffer(row["holders"], np.uint16), np.frombuffer(row["times"], np.uint32)
            counts.append(np.add.reduceat(times.astype(np.int64), np.cumsum(holders, dtype=np.int64) - holders))
        table, place = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(table))
        low = 0
        for row, own in zip(rows, pairs, strict=True):
            n = total[place[low : low + len(own)]]
            low += len(own)
            after, single = (np.frombuffer(row[c], np.float16).astype(np.float64) for c in ("after", "single"))
            rare = np.zeros((2, len(own)), dtype=np.uint64)  # words outside the vocabulary: those before, and the words themselves
            rare[0, np.isnan(after)], rare[1, np.isnan(single)] = np.frombuffer(row["rare_before"], np.uint64), np.frombuffer(row["rare_word"], np.uint64)
            lacking = np.isnan(np.where(n > 1, after, single))
            score = np.where(n > 1, np.log(np.maximum(n - 1, 1)) + np.nan_to_num(after), np.where(lacking, unseen, single))
            holders, document = np.frombuffer(row["holders"], np.uint16), np.frombuffer(row["document"], np.uint16)
            times = np.frombuffer(row["times"], np.uint32).astype(np.float64)
            words = np.bincount(document, times)
            sums = np.bincount(document, times * np.repeat(score, holders))
            some = np.flatnonzero(words)
            ids = np.frombuffer(row["ids"], np.int64)[some]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, mask=ids == NO_ID), "word": pa.nulls(len(ids), pa.int64()), "n": words[some].astype(np.int64), "total": sums[some],
            })
            if lacking.any():
                entry = np.repeat(lacking, holders)
                ids = np.frombuffer(row["ids"], np.int64)[document[entry]]
                word, sign = np.where(n > 1, rare[0], rare[1]).view(np.int64), np.where(n > 1, -1, 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, mask=ids == NO_ID), "word": np.repeat(word, holders)[entry],
                    "n": (times * np.repeat(sign, holders))[entry].astype(np.int64), "total": np.zeros(len(ids)),
                })

    exploded = texts.mapInArrow(
        explode,
        "part int, ids binary, pairs binary, after binary, single binary, rare_before binary, rare_word binary, "
        "holders binary, document binary, times binary",
    )
    exact = F.sum(F.round("total", 6).cast("decimal(28,6)")).alias("total")
    # Rows without a word are sums; the others say how often the log count of a rarer word is to be added.
    sums = saved(
        exploded.repartitionById(parts, "part").mapInArrow(joined, "doc_id long, word long, n long, total double")
        .groupBy("doc_id", "word").agg(F.sum("n").alias("n"), exact),
        "word-sums",
    )
    of_rarer = sums.where("word is not null").join(rarer, "word", "left").select(
        "doc_id", F.lit(0).cast("long").alias("n"), (F.col("n") * F.log(F.coalesce(F.col("occurrences") - 1, F.lit(0.5)))).alias("total")
    )
    scored = (
        sums.where("word is null").select("doc_id", "n", F.col("total").cast("double")).union(of_rarer)
        .groupBy("doc_id").agg(F.sum("n").alias("n_words"), exact)
        .withColumnRenamed("doc_id", "known")
    )
    return texts.select("doc_id").join(scored, F.expr("doc_id <=> known"), "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), (F.col("total").cast("double") / F.col("n_words")).alias("score")
    )
