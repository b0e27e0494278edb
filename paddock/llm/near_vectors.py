"""Link embeddings that point in nearly the same direction, through spherical-cap filters.

A filter is a direction; a vector passes it if their inner product exceeds a
threshold.  Two vectors that are close pass many filters together, others
hardly any.  The directions form a random product code: after a random rotation
the coordinates are cut into blocks, each block has a few random code vectors,
and every combination of one code vector for each block is a filter.  So the
filters that a vector passes can be listed block by block, without trying all.

Vectors that share a filter are compared in double precision.  A pair that
shares several filters counts in the smallest of them only, so links are counted
where they are found and no list of pairs is ever made.

Some close pairs share none of these filters.  A last filter, which every vector
passes, brings them together, so that no link is missing.  Its inner products are first
taken in single precision, and only vectors that may be close are compared as above.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from paddock.llm.cells import in_cells, paired_cells, paired_parts
from paddock.llm.components import components
from paddock.llm.frames import saved

COSINE = 0.95
MEET = 0.99  # share of the pairs at ``COSINE`` that are to pass a filter together
TOGETHER = 250  # most vectors that pass a filter, if directions are spread evenly
CODES = 8192  # most code vectors of a block
SCORES = 1 << 22  # inner products held at once
CELL = 1_000
LAST = np.iinfo(np.int64).max  # the filter that all vectors pass
LAST_PART = 2_000_000  # components of all vectors in a part of it


def trial_pairs(rng: np.random.Generator, count: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at ``COSINE`` to it."""
    one, across = rng.standard_normal((2, count, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    across -= (one * across).sum(axis=1, keepdims=True) * one
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-9)  # nothing is across in one dimension
    other = COSINE * one + np.sqrt(1 - COSINE**2) * across
    return one, other / np.linalg.norm(other, axis=1, keepdims=True)


class CapFilters:
    """The filters for about ``vectors`` vectors of ``size`` coordinates.

    The threshold is the one at which trial pairs meet as often as wanted, whatever the
    number of filters.  Filters are added until few enough vectors pass each of them, or
    until more filters no longer part the vectors.  One block needs the fewest filters
    for each vector, so blocks are added only when a block has all its code vectors.
    """

    def __init__(self, size: int, vectors: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        one, other = trial_pairs(rng, 1_000, size)
        blocks, codes, before = 1, 16, np.inf
        while True:
            self.codes, self.cuts, self.books = codes, np.array_split(np.arange(size), blocks), []
            for cut in self.cuts:
                book = rng.standard_normal((codes, len(cut)))
                self.books.append(book / np.linalg.norm(book, axis=1, keepdims=True))
            self.threshold = self.meeting_at(one, other)
            share = len(self.passed(one[:250])[0]) / 250 / codes**blocks
            if vectors * share <= TOGETHER or share > 0.8 * before:
                break
            before = share
            if codes < CODES:
                codes = min(round(codes * max(2, vectors * share / TOGETHER) ** (1 / blocks)), CODES)
            else:
                blocks, codes = blocks + 1, round((16 * codes**blocks) ** (1 / (blocks + 1)))

    def meeting_at(self, one: np.ndarray, other: np.ndarray) -> float:
        """The threshold at which a share ``MEET`` of the pairs pass a filter together."""
        pieces = [(one[i : i + 250], other[i : i + 250]) for i in range(0, len(one), 250)]
        common, best = [], []
        for a, b in pieces:
            scores = list(zip(self.scores(a), self.scores(b), strict=True))
            common.append(sum(np.minimum(x, y).max(axis=1) for x, y in scores))  # both pass the filter of these code vectors
            best.append(np.minimum(*(sum(s[i].max(axis=1) for s in scores) for i in (0, 1))))  # one of them passes none above
        low, high = (np.quantile(np.concatenate(x), 1 - MEET) for x in (common, best))
        for _ in range(6 if len(self.cuts) > 1 else 0):  # with one block, the lower bound is exact
            self.threshold = (low + high) / 2
            met = 0
            for pair in pieces:
                (a, x), (b, y) = map(self.passed, pair)
                met += len(np.unique(np.intersect1d(x * 250 + a, y * 250 + b) % 250))
            low, high = (self.threshold, high) if met >= MEET * len(one) else (low, self.threshold)
        return low

    def scores(self, units: np.ndarray) -> list[np.ndarray]:
        """Inner products of unit vectors with the code vectors, block by block."""
        turned = units @ self.rotation
        return [turned[:, cut] @ book.T for cut, book in zip(self.cuts, self.books, strict=True)]

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of unit vectors and the filters they pass, ascending by row."""
        scores = self.scores(units)
        rest = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
        rows, sums, names = np.arange(len(units)), np.zeros(len(units)), np.zeros(len(units), dtype=np.int64)
        step = max(1, SCORES // self.codes)
        for b, score in enumerate(scores):
            hope = rest[b + 1][rows] if b + 1 < len(scores) else np.zeros(len(rows))
            found = []
            for low in range(0, len(rows), step):
                some = slice(low, low + step)
                at, code = np.nonzero(sums[some, None] + score[rows[some]] + hope[some, None] >= self.threshold)
                found.append((at + low, code))
            at, code = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2
            rows, sums, names = rows[at], sums[at] + score[rows[at], code], names[at] * self.codes + code
        return rows, names


def unit_rows(data: list[bytes], kind: str) -> np.ndarray:
    """Vectors stored as ``kind``, scaled to length 1 in double precision."""
    x = np.frombuffer(b"".join(data), kind).reshape(len(data), -1).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame, kind: str) -> DataFrame:
    """(vec_id, size, data) of vectors with a direction: not null or zero, all components finite."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, data = [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                if vec_id is None or not vector.is_valid or not len(vector) or vector.values.null_count:
                    continue
                x = vector.values.to_numpy(zero_copy_only=False).astype(kind)
                if np.isfinite(x).all() and x.any():
                    ids.append(vec_id)
                    data.append((x + x.dtype.type(0)).tobytes())  # -0.0 becomes 0.0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(x) // np.dtype(kind).itemsize for x in data], pa.int32()), pa.array(data, pa.binary())],
                names=["vec_id", "size", "data"],
            )

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(read, "vec_id long, size int, data binary")


def linked(classes: DataFrame, size: int, vectors: int, kind: str) -> DataFrame:
    """(vec_id, links, near) for distinct vectors of one size: linked copies, and a smaller linked vector or itself."""
    filters = CapFilters(size, vectors)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.slice(low, 500)
                rows, names = filters.passed(unit_rows(some.column("data").to_pylist(), kind))
                yield pa.RecordBatch.from_arrays([pa.array(names), *some.take(pa.array(rows)).columns], names=["key", *some.schema.names])

    def compare(cell: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        key, low, high = (int(cell[c][0]) for c in ("key", "low", "high"))
        ids, copies, part = cell["vec_id"], cell["copies"], cell["part"]
        units = unit_rows(cell["data"].tolist(), kind)
        near = units @ units.T >= COSINE
        np.fill_diagonal(near, False)
        if low != high:  # pairs within a part have a cell of their own
            near &= part[:, None] != part
        some = np.flatnonzero(near.any(axis=1))
        near, ids, copies = near[np.ix_(some, some)], ids[some], copies[some]
        if len(some):
            rows, names = filters.passed(units[some])
            smaller = names < key
            rows, (other, column) = rows[smaller], np.unique(names[smaller], return_inverse=True)
            for first in range(0, len(other), 4_096):
                here = (column >= first) & (column < first + 4_096)
                shared = np.zeros((len(some), min(4_096, len(other) - first)), dtype=np.float32)
                shared[rows[here], column[here] - first] = 1
                near &= shared @ shared.T == 0
        least = np.where(near, ids, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        keep = near.any(axis=1)
        return {"vec_id": ids[keep], "links": (near @ copies)[keep], "near": least[keep]}

    def compare_rest(cell: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        order = np.argsort(cell["part"], kind="stable")
        ids, copies, data, part = (cell[c][order] for c in ("vec_id", "copies", "data", "part"))
        units = unit_rows(data.tolist(), kind).astype(np.float32)
        second = int(np.searchsorted(part, cell["high"][0]))  # 0 if the cell holds one part
        one, other = ([range(i, min(i + CELL, end)) for i in range(start, end, CELL)] for start, end in ((0, second), (second, len(ids))))
        found = []
        for a, b in product(one, other) if cell["low"][0] != cell["high"][0] else combinations_with_replacement(other, 2):
            close = units[a.start : a.stop] @ units[b.start : b.stop].T >= COSINE - 0.001
            if a == b:
                np.fill_diagonal(close, False)
            if close.any():
                rows = [a.start + np.flatnonzero(close.any(axis=1))] + ([b.start + np.flatnonzero(close.any(axis=0))] if a != b else [])
                here, side = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
                found.append(compare({
                    "key": np.array([LAST]), "low": np.array([0]), "high": np.array([len(rows) - 1]),
                    "vec_id": ids[here], "copies": copies[here], "data": data[here], "part": side,
                }))
        return {c: np.concatenate([f[c] for f in found]) for c in found[0]} if found else {"vec_id": ids[:0]}

    columns = "vec_id long, links long, near long"
    members = classes.mapInArrow(passed, "key long, vec_id long, copies long, data binary")
    rest = classes.withColumns({"key": F.lit(LAST), "parts": F.lit(-(-vectors * size // LAST_PART)).cast("long")})
    return in_cells(paired_cells(members, "key", "vec_id", CELL), compare, columns).union(in_cells(paired_parts(rest, "vec_id"), compare_rest, columns))


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding).

    Vectors are linked if their cosine is at least ``COSINE``; ``n_links`` counts the other
    vectors linked directly, and a component is named after its smallest ``vec_id``, which is
    kept.  Vectors without a direction, and rows without an id, are linked with nothing;
    vectors of different lengths are never linked.  ``vec_id`` is to be unique.
    """
    kind = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    all_usable = saved(usable(vectors, kind), "vectors")
    classes = saved(all_usable.groupBy("size", "data").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
    found = None
    for row in classes.groupBy("size").count().orderBy("size").collect():  # one row for each length of vectors
        part = linked(classes.where(F.col("size") == row["size"]).select("vec_id", "copies", "data"), row["size"], row["count"], kind)
        found = part if found is None else found.union(part)
    if found is None:
        return vectors.select(
            F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    found = saved(found, "vector-links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    described = (
        classes.join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("size", "data", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component"))
    )
    of_vector = all_usable.join(described, ["size", "data"]).select(F.col("vec_id").alias("known"), "n_links", "component")
    ids = vectors.select(F.col("vec_id").cast("long"))
    component = F.coalesce("component", "vec_id")
    return ids.join(of_vector, F.col("vec_id") == F.col("known"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
