"""Find benchmark items that stand in documents, word for word or slightly edited.

Items are cut into overlapping pieces of text.  A piece with at most ``e`` edits
shares at least ``m - q + 1 - q * e`` of its ``m - q + 1`` character q-grams with
the text around it, all within ``e`` neighbouring diagonals (text place minus
piece place).  So shared q-grams are counted in overlapping bands of diagonals,
and only bands that reach that count are aligned.

The benchmark is worked through in blocks of bounded size, each sent to all
executors once and compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12  # bytes of a q-gram
PIECE = 80  # bytes of a piece; pieces of an item overlap by half, so that 120 bytes from any place hold a whole one
LEAST = Q  # shorter items say too little to be told from ordinary text
BLOCK = 1_000_000  # bytes of benchmark text compared at a time
TABLE_BITS = 20
LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))


def plain(text: str | None) -> bytes:
    """Lower case, with single blanks: the form in which texts are compared."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def grams(data: bytes, shift: int, step: int = 1) -> np.ndarray:
    """Hashes of the q-grams of ``data`` that start at ``shift``, ``shift`` + 8, ..."""
    n = max(0, (len(data) - shift - Q) // 8 + 1) if len(data) >= shift + Q else 0
    head = np.frombuffer(data, "<u8", n, shift) if n else np.empty(0, "<u8")
    tail = np.frombuffer(data, "<u8", n, shift + Q - 8) if n else np.empty(0, "<u8")
    return (head * np.uint64(0x9E3779B97F4A7C15)) ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F))


def edits_within(piece: np.ndarray, region: np.ndarray, most: int) -> int | None:
    """Fewest edits that turn some stretch of ``region`` into ``piece``, if at most ``most``."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    for i, char in enumerate(piece, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (region != char)]))
        row = np.minimum.accumulate(new - places) + places
        if row.min() > most:
            return None
    return int(row.min())


class Pieces:
    """A block of benchmark items, cut into pieces and indexed by their q-grams."""

    def __init__(self, items: list[tuple[int | None, bytes]], share: float):
        self.items, self.pieces, self.budget = [], [], []
        codes, owners, offsets = [], [], []
        for item, data in items:
            starts = range(0, max(1, len(data) - PIECE // 2), PIECE // 2) if len(data) > PIECE else [0]
            for start in starts:
                piece = data[min(start, max(0, len(data) - PIECE)) :][:PIECE]
                for shift in range(8):
                    found = grams(piece, shift)
                    codes.append(found)
                    offsets.append(np.arange(len(found)) * 8 + shift)
                    owners.append(np.full(len(found), len(self.pieces)))
                self.items.append(item)
                self.pieces.append(np.frombuffer(piece, np.uint8))
                self.budget.append(min(int(share * len(piece)), (len(piece) - Q) // Q))
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        self.codes, self.first = np.unique(codes[order], return_index=True)
        self.first = np.append(self.first, len(codes))
        self.owner, self.offset = np.concatenate(owners)[order], np.concatenate(offsets)[order]
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[self.codes >> np.uint64(64 - TABLE_BITS)] = True
        self.length = np.array([len(p) for p in self.pieces])
        self.edits = np.array(self.budget)
        self.need = self.length - Q + 1 - Q * self.edits

    def shared(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``data`` of q-grams that pieces hold, ascending, and the q-grams' numbers."""
        places, which = [], []
        for shift in range(8):
            codes = grams(data, shift)
            near = np.flatnonzero(self.table[codes >> np.uint64(64 - TABLE_BITS)])
            k = np.minimum(np.searchsorted(self.codes, codes[near]), len(self.codes) - 1)
            same = self.codes[k] == codes[near]
            places.append(near[same] * 8 + shift)
            which.append(k[same])
        places, which = np.concatenate(places), np.concatenate(which)
        order = np.argsort(places)
        return places[order], which[order]

    def leaks(self, texts: list[bytes]) -> list[list[dict]]:
        """For each text, the items found in it, with the fewest edits of any piece."""
        gap = b"\n" * Q  # in no q-gram of an item
        starts = np.cumsum([0, *(len(t) + Q for t in texts)])
        data = gap.join([*texts, b""])
        found: list[dict] = [{} for _ in texts]
        places, which = self.shared(data)
        fewest, longest = int(self.need.min()), int((self.length + self.edits).max())
        if len(places) >= fewest:  # only where enough q-grams of any pieces stand together
            dense = np.zeros(len(places) + 1, dtype=np.int64)
            full = np.flatnonzero(places[fewest - 1 :] - places[: len(places) - fewest + 1] <= longest)
            np.add.at(dense, full, 1)
            np.add.at(dense, full + fewest, -1)
            keep = np.cumsum(dense[:-1]) > 0
            places, which = places[keep], which[keep]
        else:
            return [[] for _ in texts]
        times = self.first[which + 1] - self.first[which]
        entry = np.repeat(self.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        piece = self.owner[entry]
        diagonal = np.repeat(places, times) - self.offset[entry] + PIECE  # never negative
        width = self.edits[piece] + 1
        band = diagonal // width
        keys, counts = np.unique(np.stack([piece, band]), axis=1, return_counts=True)
        count = dict(zip(map(tuple, keys.T.tolist()), counts.tolist()))
        for (p, b), n in count.items():
            if n + count.get((p, b + 1), 0) < self.need[p] and n + count.get((p, b - 1), 0) < self.need[p]:
                continue
            edits = int(self.edits[p])
            low = b * (edits + 1) - PIECE
            at = int(np.searchsorted(starts, max(low, 0) + int(self.length[p]) // 2, "right")) - 1
            if at >= len(texts) or found[at].get(self.items[p], edits + 1) == 0:
                continue
            region = np.frombuffer(
                data, np.uint8)[max(int(starts[at]), low - 2 * edits - 1) : min(int(starts[at]) + len(texts[at]), low + int(self.length[p]) + 3 * edits + 2)]
            exact = region.tobytes().find(self.pieces[p].tobytes()) >= 0
            best = 0 if exact else edits_within(self.pieces[p], region, edits)
            if best is not None:
                found[at][self.items[p]] = min(best, found[at].get(self.items[p], best))
        return [[{"item_id": i, "edits": e} for i, e in sorted(f.items(), key=str)] for f in found]


def benchmark_blocks(benchmark: DataFrame, share: float = 0.05) -> Iterator[Pieces]:
    """The items of (item_id, text), in blocks of at most ``BLOCK`` bytes or one item."""
    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        data = plain(row.text)
        if len(data) < LEAST:
            continue
        if items and size + len(data) > BLOCK:
            yield Pieces(items, share)
            items, size = [], 0
        items.append((row.item_id, data))
        size += len(data)
    if items:
        yield Pieces(items, share)


def leak_finder(pieces: Pieces):
    """A column function from texts to arrays of (item_id, edits); empty for null texts."""

    @F.arrow_udf("array<struct<item_id: long, edits: int>>")
    def leaks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out: list[list[dict]] = []
            group, size = [], 0
            for text in column:
                group.append(plain(text.as_py()))
                size += len(group[-1])
                if size > 1 << 21:
                    out += pieces.leaks(group)
                    group, size = [], 0
            yield pa.array(out + (pieces.leaks(group) if group else []), LEAKS)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """(doc_id, leaks) of every row: the benchmark items in its text.

    ``share`` is the edit budget: edits for each byte of a piece.  Items shorter than
    ``LEAST`` bytes in plain form are left out, and those of less than 24 bytes have to stand
    there word for word.  An item that stands in the text only in part is found if one of its
    pieces is, as in each excerpt of one and a half ``PIECE``.
    """
    columns = [leak_finder(pieces)("text") for pieces in benchmark_blocks(benchmark, share)]
    nothing = F.array().cast("array<struct<item_id: long, edits: int>>")
    return docs.select("doc_id", (reduce(F.concat, columns) if columns else nothing).alias("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` whose texts hold no benchmark item, with all their columns."""
    for pieces in benchmark_blocks(benchmark, share):
        docs = docs.where(F.size(leak_finder(pieces)("text")) == 0)
    return docs
