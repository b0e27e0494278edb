"""Group near-duplicate documents: circulant MinHash finds candidates, full sets decide.

A document is the set of its distinct five-word shingles.  Its signature comes
from two permutations of the shingle hashes: the first scatters them, the second
is applied again and again to the same values, shifted in a circle, and each
shift gives one coordinate, the least value.  Coordinates are banded; documents
that agree in all coordinates of a band are candidates.

Documents with equal sets are compared as one.  Then every document is compared
with the first one of each of its bands, and after that, only members of a band
that are not yet in one group are compared among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from paddock.llm.cells import in_cells, paired_cells
from paddock.llm.components import components
from paddock.llm.frames import saved

WORDS = 5
BANDS, ROWS = 24, 4  # at similarity 0.75, a pair shares no band once in 9,000 pairs
COORDINATES = BANDS * ROWS
CELL = 400  # documents of a band compared at a time
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are what ASCII white space separates, with A to Z in lower case.  Fewer than
    five words make one shingle, none make an empty set.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < WORDS:
        words = [b" ".join(words)] if words else []
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if len(hashes) < WORDS:
        return hashes
    n = len(hashes) - WORDS + 1
    mixed = hashes[:n] * MIX[0]
    for i in range(1, WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX[i] + hashes[i : n + i]
    return np.unique(mixed)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Circulant MinHash signatures of sets that are not empty, one row each."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashes = np.concatenate(sets)
    scattered = (((hashes ^ (hashes >> np.uint64(29))) * MIX[1]) >> np.uint64(32)).astype(np.uint32)  # first permutation
    out = np.empty((COORDINATES, len(sets)), dtype=np.uint32)
    for k in range(COORDINATES):
        moved = scattered + np.uint32(0x9E3779B1 * (k + 1) & 0xFFFFFFFF)  # around the circle of 32-bit numbers
        moved ^= moved >> np.uint32(15)  # second permutation
        moved *= np.uint32(0x85EBCA6B)
        moved ^= moved >> np.uint32(13)
        moved *= np.uint32(0xC2B2AE35)
        out[k] = np.minimum.reduceat(moved, starts)
    return out.T


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, bands) of each row; the last two null for empty sets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        def block(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
            full = [s for s in sets if len(s)]
            bands = iter(())
            if full:
                signature = signatures(full)
                folded = np.arange(BANDS, dtype=np.uint64) * MIX[4]
                for i in range(ROWS):
                    folded = (folded ^ signature[:, i::ROWS]) * MIX[i]
                    folded ^= folded >> np.uint64(32)
                bands = iter(folded.astype(np.int64))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

        for batch in batches:
            ids, sets, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids.append(doc_id)
                sets.append(shingles(text.as_py()))
                size += len(sets[-1])
                if size > 50_000:
                    yield block(ids, sets)
                    ids, sets, size = [], [], 0
            yield block(ids, sets)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


@F.arrow_udf(BooleanType())
def alike(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether two texts share at least three quarters of all their shingles."""
    known: dict[str, np.ndarray] = {}

    def of(text: str) -> np.ndarray:
        if text not in known:
            if len(known) > 100:
                known.clear()
            known[text] = shingles(text)
        return known[text]

    out = []
    for a, b in zip(one, other, strict=True):
        x, y = of(a.as_py()), of(b.as_py())
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * both >= 75 * (len(x) + len(y) - both))
    return pa.array(out, pa.bool_())


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    wanted = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    both = wanted.join(texts, "doc_id").groupBy("a", "b").agg(F.min("text").alias("one"), F.max("text").alias("other"))
    return both.where(alike("one", "other")).select("a", "b")


def united(cell: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Links between the components of one cell, at most one for each document.

    Every two documents of different components are compared on their full sets, unless
    a link found before has joined them.
    """
    sets = [shingles(text) for text in cell["text"]]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    own, part, group = np.zeros(codes.max() + 1, dtype=np.int32), cell["part"], cell["component"].copy()
    links: dict[str, list] = {"a": [], "b": []}
    for i in range(len(sets) - 1):
        open_ones = group[i + 1 :] != group[i]
        open_ones &= (100 * np.minimum(sizes[i], sizes[i + 1 :]) >= 75 * np.maximum(sizes[i], sizes[i + 1 :]))
        if cell["low"][0] != cell["high"][0]:  # documents of one part have a cell of their own
            open_ones &= part[i + 1 :] != part[i]
        others = np.flatnonzero(open_ones) + i + 1
        if not len(others):
            continue
        own[codes[starts[i] : starts[i] + sizes[i]]] = 1
        lengths = sizes[others]
        first = np.cumsum(lengths) - lengths
        places = np.repeat(starts[others] - first, lengths) + np.arange(lengths.sum())
        both = np.add.reduceat(own[codes[places]], first)
        own[codes[starts[i] : starts[i] + sizes[i]]] = 0
        for j in others[100 * both >= 75 * (sizes[i] + lengths - both)]:
            if group[j] != group[i]:
                links["a"].append(cell["doc_id"][i])
                links["b"].append(cell["doc_id"][j])
                group[group == group[j]] = group[i]
    return {c: np.array(v, dtype=np.int64) for c, v in links.items()}


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of (doc_id, text).

    Documents are linked if 100 * shared shingles >= 75 * all shingles of both; a component
    is named after its smallest ``doc_id``, and that document is kept.  Null and empty texts
    are linked with nothing.  ``doc_id`` is to be unique; a row without one is linked with
    nothing, has no component and is kept.
    """
    sets = saved(described(docs), "shingle-sets")
    named = sets.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    classes = saved(
        named.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
        ),
        "distinct-sets",
    )
    banded = classes.select("doc_id", F.explode("bands").alias("key"))
    heads = banded.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1").select("key", "head")
    members = saved(banded.join(heads, "key"), "bands")
    texts = saved(
        docs.select(F.col("doc_id").cast("long"), "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates"
    )
    first = saved(
        confirmed(members.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct(), texts), "links"
    )
    grouped = components(first)
    placed = members.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    apart = paired_cells(placed.join(mixed, "key"), "key", "doc_id", CELL).join(texts, "doc_id")
    second = in_cells(apart, united, "a long, b long")
    groups = components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).union(second))
    of_class = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sets.join(of_class, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns: one document of each group."""
    gone = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
