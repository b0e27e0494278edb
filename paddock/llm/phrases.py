"""Phrases whose words stand together more often than their parts suggest.

Counts of all sequences of one to three words are held as weighted acyclic automata.
A state is a sequence of words already read, an arc reads one more word, and its weight
tells how often.  Each shard of texts sorts its sequences and builds an automaton from
them, one word further at a time (``extended``).  Shards deal out their automata by the
first two words of a sequence; the shares of one range are united the same way and their
weights summed, so that a very frequent first word is spread over many ranges.  Parts of
phrases are then looked up by composing phrases with those counts, which is a join.

A-Z counts as a-z.  Null and empty texts hold no words, and a null language counts as
``und``; an empty table gives no rows.  Texts of any length are counted whole, and cut at
the end of a piece so that only some megabytes are held as words at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import saved

#: Marks the end of a piece; no word holds it.
END = b"."
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz ........." )

#: Bytes of text that a shard holds.
SHARD = 12_000_000
#: Characters of text for each range of sequences; one task unites one range of a language at a time.
RANGE = 12_000_000

_AUTOMATON = "lang string, range int, words binary, " + ", ".join(
    f"{c} binary" for c in ("label1", "weight1", "from2", "label2", "weight2", "fan2", "label3", "weight3")
)


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with an ``END`` after each piece, some megabytes at a time."""
    text, start = text.translate(_FOLD), 0
    while start < len(text):
        stop = text.find(END, start + SHARD // 4)
        stop = len(text) if stop < 0 else stop + 1
        yield text[start:stop].replace(END, b" . ").split() + [END]
        start = stop


def extended(state: np.ndarray, label: np.ndarray, weight: np.ndarray | None, labels: int) -> tuple[np.ndarray, ...]:
    """The arcs that read ``label`` in ``state``, sorted: states, labels, summed weights, and the arc of each row."""
    arcs, place = np.unique(state.astype(np.int64) * labels + label, return_inverse=True)
    return arcs // labels, arcs % labels, np.bincount(place, weight, len(arcs)).astype(np.int64), place


def _packed(values: np.ndarray) -> bytes:
    kind = np.min_scalar_type(values.max(initial=0))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _shares(lang: str, text: pa.ChunkedArray, ranges: int) -> Iterator[dict]:
    """The automaton of one shard, whose words stand in ``text`` one after the other, cut into ranges."""
    coded = text.combine_chunks().dictionary_encode()
    words, read = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    many, real = len(words), read != words.index(END)
    label1, weight1 = np.arange(many), np.bincount(read, minlength=many)
    label1 = label1[label1 != words.index(END)]
    pair = np.flatnonzero(real[:-1] & real[1:])
    from2, label2, weight2, place = extended(read[pair], read[pair + 1], None, many)
    triple = np.flatnonzero(real[pair + 1] & np.append(real[2:], [False, False])[pair])
    from3, label3, weight3, _ = extended(place[triple], read[pair[triple] + 2], None, many)
    code = np.fromiter(map(crc32, words), np.uint64, many)
    range1 = (code[label1] % ranges).astype(np.int64)
    range2 = ((code[from2] * 0x9E3779B1 + code[label2] * 0x85EBCA77 >> 7) % ranges).astype(np.int64)
    range3 = range2[from3]
    fan2 = np.bincount(from3, minlength=len(from2))
    order = [np.argsort(r, kind="stable") for r in (range1, range2, range3)]
    bounds = [np.searchsorted(r[o], np.arange(ranges + 1)) for r, o in zip((range1, range2, range3), order)]
    for i in range(ranges):
        one, two, three = (o[b[i] : b[i + 1]] for o, b in zip(order, bounds))
        if not len(one) and not len(two):
            continue
        used, own = np.unique(np.concatenate([label1[one], from2[two], label2[two], label3[three]]), return_inverse=True)
        own1, own2, own3, own4 = np.split(own, np.cumsum([len(one), len(two), len(two)]))
        yield {
            "lang": lang, "range": i, "words": b" ".join([words[w] for w in used]),
            "label1": _packed(own1), "weight1": _packed(weight1[label1[one]]),
            "from2": _packed(own2), "label2": _packed(own3), "weight2": _packed(weight2[two]), "fan2": _packed(fan2[two]),
            "label3": _packed(own4), "weight3": _packed(weight3[three]),
        }


def _united(shares: list[dict], least: int) -> dict[str, list]:
    """The union of automata of one range: sequences read at least ``least`` times, and the words read in all."""
    coded = pa.chunked_array([pa.array(s["words"].split(b" "), pa.binary()) for s in shares]).combine_chunks().dictionary_encode()
    words, many = coded.dictionary.to_pylist(), len(coded.dictionary)
    held = [{k: _unpacked(v) for k, v in s.items() if k[-1] in "123"} for s in shares]
    size = [s["words"].count(b" ") + 1 for s in shares]
    own = np.split(coded.indices.to_numpy().astype(np.int64), np.cumsum(size)[:-1])

    def joined(column: str) -> np.ndarray:
        return np.concatenate([o[h[column]] if column[:-1] in ("label", "from") else h[column] for o, h in zip(own, held)])

    label1 = joined("label1")
    weight1 = np.bincount(label1, joined("weight1"), many).astype(np.int64)
    from2, label2, weight2, place = extended(joined("from2"), joined("label2"), joined("weight2"), many)
    from3, label3, weight3, _ = extended(np.repeat(place, joined("fan2")), joined("label3"), joined("weight3"), many)
    one, two, three = (np.flatnonzero(w >= least) for w in (weight1, weight2, weight3))
    paths = [[one], [from2[two], label2[two]], [from2[from3[three]], label2[from3[three]], label3[three]]]
    phrases = [b" ".join([words[w] for w in path]) for some in paths for path in zip(*[p.tolist() for p in some])]
    return {
        "phrase": [b"", *phrases],
        "size": [0, *np.repeat([1, 2, 3], [len(one), len(two), len(three)]).tolist()],
        "n": [int(weight1.sum()), *np.concatenate([weight1[one], weight2[two], weight3[three]]).tolist()],
    }


def sequence_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, n): sequences of 1 to 3 words that occur ``least`` times or more within pieces.

    Rows of size 0 hold how many words a language has; they add up over the rows of that language.
    """
    ranges = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[pa.Array]] = {}
        held = 0
        for batch in chain(batches, [None]):
            for lang, text in zip(batch["lang"], batch["text"]) if batch else ():
                for words in words_of(text.as_py()):
                    some = pa.array(words, pa.binary())
                    waiting.setdefault(lang.as_py(), []).append(some)
                    held += some.nbytes
                    if held > SHARD:
                        yield from written(waiting)
                        held = 0
        yield from written(waiting)

    def written(waiting: dict[str, list[pa.Array]]) -> Iterator[pa.RecordBatch]:
        for lang in list(waiting):
            rows = list(_shares(lang, pa.chunked_array(waiting.pop(lang)), ranges))
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("lang", pa.string()), ("range", pa.int32()), *[(c.split()[0], pa.binary()) for c in _AUTOMATON.split(", ")[2:]]])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: list[dict] = []
        for row in chain((r for b in batches for r in b.to_pylist()), [None]):
            if shares and (row is None or (row["lang"], row["range"]) != (shares[0]["lang"], shares[0]["range"])):
                found = _united(shares, least)
                yield pa.RecordBatch.from_pydict({"lang": [shares[0]["lang"]] * len(found["n"]), **found}, out)
                shares = []
            if row:
                shares.append(row)

    out = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("size", pa.int32()), ("n", pa.int64())])
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    shares = texts.mapInArrow(build, _AUTOMATON).repartition(ranges, "lang", "range").sortWithinPartitions("lang", "range")
    return shares.mapInArrow(unite, "lang string, phrase binary, size int, n long").withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of 2 or 3 words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has (text, lang).  A phrase occurs a >= ``least`` times within pieces.  Cut in
    two, its parts occur l and r times; score is a * a / (l * r) in millionths, rounded
    down, at the cut where that is lowest (the first such cut).  Pairs are left out when a
    phrase of three words around them has ``share`` percent of their occurrences or more.
    n counts the words of the language.  Equal scores go by a, then by the bytes of the phrase.
    """
    counts = saved(sequence_counts(docs, least), "phrases")
    total = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").select("lang", "phrase", F.split("phrase", " ").alias("w"), F.col("n").alias("a"))
    around = (
        phrases.where("size(w) = 3")
        .select("lang", "a", F.explode(F.array(F.expr("concat_ws(' ', w[0], w[1])"), F.expr("concat_ws(' ', w[1], w[2])"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    kept = phrases.join(around, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {share} * a")
    cuts = kept.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(w, 1, k), ' ') AS left", "array_join(slice(w, k + 1, 3), ' ') AS right"
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals of 15 digits: their products are exact where 64 bits would not hold them.
    a, l, r = (f"CAST({c} AS DECIMAL(15, 0))" for c in "alr")
    scored = cuts.withColumn("score", F.expr(f"({a} * {a} * 1000000BD) DIV ({l} * {r})"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").cast("long")
    )
    return ranked.where(F.col("rank") <= top).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
