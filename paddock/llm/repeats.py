"""Cut out passages that stand word for word in an earlier document, by suffix arrays.

A passage is repeated if a string of ``LENGTH`` bytes also starts in a document
with a smaller id.  Strings are dealt out by minimizer: the first of the least hashes
among the shorter strings inside them, which equal strings have at the same place.
Neighbouring strings with one minimizer form a run.  Runs are compared by digest, and
all but those of the first document are repeats as a whole.  Only where a minimizer
has different runs in several documents are their bytes fetched, once for each
distinct run, and sorted together as suffixes; neighbours with a long enough common
start are repeats.  Where a minimizer has very many runs, their single strings are
grouped all over the cluster.

The suffix array is built group by group: suffixes with the same first Lyndon
word form a group, groups are refined from the greatest to the least through
pointers to previous smaller suffixes, and one pass then puts each group in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.cells import in_cells
from paddock.llm.frames import saved

LENGTH, GRAM = 50, 24
SPAN = LENGTH - GRAM + 1  # places of the shorter string in a string
BLOCK_BYTES = 16_000_000
PART_BYTES = 4_000_000  # bytes of text whose runs a task compares at once; it works through its parts one after the other
HIGH = np.uint64(0xFFFFFFFF00000000)  # the half of a hash that tells which is least; the first of equal ones counts
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)
WHOLE, FEW, CROWDED = 0, 1, 2  # a repeat as a whole; one of few or of very many runs to look into
SORTED_BYTES = 200_000  # most bytes of runs that are sorted as suffixes together
CUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of a list of numbers, in ascending order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    for i, s in enumerate(order):
        place[s] = i
        group[s] = group[order[i - 1]] if i and text[order[i - 1]] == text[s] else i
        size[group[s]] += 1
    previous, end = [-1] * n, n
    while end:
        start = group[order[end - 1]]
        times: dict[int, int] = {}
        for s in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[s] = p
            if p >= 0 and size[group[p]] > 1:  # one that is alone in its group has its place
                times[p] = times.get(p, 0) + 1
        end = start
        if not times:
            continue
        counts = set(times.values())
        if len(counts) == 1 and len(groups := {group[p] for p in times}) == 1 and size[groups.pop()] == len(times):
            continue  # a whole group would go up together
        # What comes before this group's word goes up within its own group, more repeats higher.
        for count in sorted(counts, reverse=True):
            moved = [p for p, c in times.items() if c == count]
            for p in moved:
                size[group[p]] -= 1
                last = group[p] + size[group[p]]
                other = order[last]
                order[last], order[place[p]] = p, other
                place[other], place[p] = place[p], last
            raised = [group[p] + size[group[p]] for p in moved]
            for p, g in zip(moved, raised, strict=True):
                group[p] = g
                size[g] += 1
    # A suffix is its Lyndon word and a smaller suffix, so smaller suffixes put each group in order.
    free, done, result, i = list(range(n)), [False] * n, [0] * n, 0
    s = n
    while True:
        p = s - 1
        while p >= 0 and not done[p]:
            g = group[p]
            result[free[g]], done[p] = p, True
            free[g] += 1
            p = previous[p]
        if i == n:
            return result
        s, i = result[i], i + 1


def hashes(data: bytes) -> np.ndarray:
    """A hash of each string of ``GRAM`` bytes."""
    n = len(data) - GRAM + 1
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    low = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(8, GRAM, 8):
        low ^= low >> np.uint64(31)
        low *= np.uint64(0xC2B2AE3D27D4EB4F)
        low += eight[i : i + n]
    low ^= low >> np.uint64(29)
    low *= np.uint64(0xD6E8FEB86659FD93)
    return low ^ (low >> np.uint64(32))


def runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, minimizer and digest of each run of strings that have their minimizer at one place."""
    every = hashes(data)
    least, width = every & HIGH | np.arange(len(every), dtype=np.uint64), 1
    while width < SPAN:
        step = min(width, SPAN - width)
        least = np.minimum(least[step:], least[:-step])
        width += step
    start = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    end = np.append(start[1:], len(least)) + LENGTH - 1
    place = (least[start] & ~HIGH).astype(np.int64)
    more = end - start - GRAM
    digest = more.astype(np.uint64)
    for i, odd in enumerate(ODD):  # these five overlap, so that they cover the run
        digest += every[start + (more * i >> 2)] * odd
    return start, end, every[place] * ODD[0], digest  # the least hashes are all small: spread them out again


def packed(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress better."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(d, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for d in data])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    return np.append(len(columns[0]) > 0, np.any([c[1:] != c[:-1] for c in columns], axis=0))[: len(columns[0])]


def ordered(names: np.ndarray, digests: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The order of runs by name, digest and document; only runs that share a name need more than the name."""
    order = np.argsort(names)
    new = changes(names[order])
    alone = new & np.append(new[1:], True)[: len(new)]
    tied = order[~alone]
    order[~alone] = tied[np.lexsort((docs[tied], digests[tied], names[tied]))]
    return order


def spans_in(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The starts and the ends of the spans in each list; none for null."""
    starts, ends = (c.to_numpy() for c in column.values.flatten())
    edges = column.offsets.to_numpy()
    return ((starts[a:b], ends[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True))


def found_runs(texts: DataFrame) -> DataFrame:
    """(doc_id, start, end, kind) of all runs that are repeats as a whole or have to be looked into.

    Each block of documents sends its runs to the parts they belong to, but not those that an earlier
    document of the block has too; these are repeats already and go along as joined spans.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(tasks, -(-size // PART_BYTES))
    edges = np.array([i * 2**64 // parts for i in range(1, parts)], dtype=np.uint64)
    columns = {"names": np.uint64, "digests": np.uint64, "docs": np.int64, "starts": np.int64, "ends": np.int64}

    def block(ids: list[int], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs = np.repeat(np.array(ids, dtype=np.int64), [len(f[0]) for f in found])
        starts, ends, names, digests = (np.concatenate(c) for c in zip(*found, strict=True))
        found.clear()  # the arrays of single texts take as much memory again
        order = ordered(names, digests, docs)
        names, digests, docs, starts, ends = (c[order] for c in (names, digests, docs, starts, ends))
        new = changes(names, digests)
        asked = docs == docs[new][np.cumsum(new) - 1]
        order = np.flatnonzero(~asked)[np.lexsort((starts[~asked], docs[~asked]))]
        known = [docs[order], starts[order], ends[order]]
        apart = changes(known[0]) | np.append(True, known[1][1:] > known[2][:-1])[: len(order)]
        last = np.append(apart[1:], True)[: len(order)]
        rows = [(ids[0] % parts, b"", b"", packed(known[0][apart]), packed(known[1][apart]), packed(known[2][last]))] if len(order) else []
        sent = [c[asked] for c in (names, digests, docs, starts, ends)]
        cuts = [0, *np.searchsorted(sent[0], edges).tolist(), len(sent[0])]
        rows += [(p, *(packed(c[a:b]) for c in sent)) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 5], strict=True)], names=["part", *columns])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                data = (text.as_py() or "").encode("utf-8", "replace")
                if len(data) >= LENGTH and doc_id is not None:
                    ids.append(doc_id)
                    found.append(runs(data))
                    size += len(data)
                if size > BLOCK_BYTES:
                    yield block(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield block(ids, found)

    def compared(rows: list[dict]) -> pa.RecordBatch:
        known = [r for r in rows if not r["names"]]
        asked = [r for r in rows if r["names"]]
        out = [[unpacked([r[c] for r in known], np.int64) for c in ("docs", "starts", "ends")] + [np.full(sum(len(r["docs"]) // 8 for r in known), WHOLE)]] if known else []
        if asked:
            names, digests, docs, starts, ends = (unpacked([r[c] for r in asked], kind) for c, kind in columns.items())
            order = ordered(names, digests, docs)
            names, digests, docs, starts, ends = (c[order] for c in (names, digests, docs, starts, ends))
            new, name = changes(names, digests), changes(names)
            whole = docs > docs[new][np.cumsum(new) - 1]
            group, at = np.cumsum(name) - 1, np.flatnonzero(name)
            firsts = np.where(whole, docs[new][np.cumsum(new) - 1], docs)
            several = (np.minimum.reduceat(firsts, at) < np.maximum.reduceat(firsts, at))[group]
            size = np.bincount(group, np.where(new, ends - starts, 0))[group]
            kind = np.where(whole, WHOLE, np.where(size > SORTED_BYTES, CROWDED, FEW))
            out.append([c[whole | several] for c in (docs, starts, ends, kind)])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["doc_id", "start", "end", "kind"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for low in range(0, len(batch), 100) for row in batch.slice(low, 100).to_pylist())
        for _, rows in groupby(each, key=itemgetter("part")):
            yield compared(list(rows))

    sent = texts.mapInArrow(send, "part int, names binary, digests binary, docs binary, starts binary, ends binary")
    dealt = sent.repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part")
    return dealt.mapInArrow(match, "doc_id long, start long, end long, kind long")


def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of runs to look into: once for each distinct run of a document, with all its starts."""
    for batch in batches:
        rows = []
        for doc_id, text, (firsts, lasts) in zip(batch.column("doc_id"), batch.column("text"), spans_in(batch.column("few")), strict=True):
            if not len(firsts):
                continue
            data = text.as_py().encode("utf-8", "replace")
            every, starts = hashes(data), {}
            high = every & HIGH
            for first, last in zip(firsts.tolist(), lasts.tolist(), strict=True):
                starts.setdefault(data[first:last], []).append(first)
            for run, places in starts.items():
                at = int(high[places[0] : places[0] + SPAN].argmin())
                rows.append((int(every[places[0] + at].view(np.int64)), 0, 0, doc_id.as_py(), run, at, np.array(places, "<i8").tobytes()))
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows, strict=True)) or [[]] * 7, kinds, strict=True)],
            names=["key", "low", "high", "doc_id", "run", "at", "starts"],
        )


def repeated_in(cell: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Where the distinct runs of one minimizer hold strings of runs that stand in earlier documents.

    The minimizer is in every string and counts as one symbol.  Of the other bytes, an equal string
    has two thirds before it, two thirds after it, or a third on either side at least, so runs that
    have none of these in common with another document are left out.
    """
    rows = list(zip(cell["doc_id"].tolist(), cell["run"], cell["at"].tolist(), cell["starts"], strict=True))
    third = SPAN // 3
    likely: set[int] = set()
    for before, after in ((2 * third, 0), (third, third), (0, 2 * third)):
        first: dict[bytes, int] = {}
        around = [run[at - before : at + GRAM + after] if at >= before and len(run) >= at + GRAM + after else None for _, run, at, _ in rows]
        several = {a for a, row in zip(around, rows, strict=True) if a is not None and first.setdefault(a, row[0]) != row[0]}
        likely.update(i for i, a in enumerate(around) if a in several)
    rows = [rows[i] for i in sorted(likely)]
    symbols: list[int] = []
    owner: list[int] = []
    left: list[int] = []  # symbols up to the end of the run
    for i, (_, run, at, _) in enumerate(rows):  # each run ends with a number of its own
        symbols += [*run[:at], 256, *run[at + GRAM :], 257 + i]
        owner += [i] * (len(symbols) - len(owner))
        left += range(len(run) - GRAM + 1, -1, -1)
    found: dict[int, list[int]] = {}
    group: list[int] = []
    for s in [*(s for s in suffix_array(symbols) if left[s] >= SPAN), None]:
        if group and s is not None and symbols[s : s + SPAN] == symbols[group[0] : group[0] + SPAN]:
            group.append(s)
            continue
        least = min((rows[owner[g]][0] for g in group), default=0)
        for g in group:
            if rows[owner[g]][0] > least:
                found.setdefault(owner[g], []).append(len(rows[owner[g]][1]) - GRAM + 1 - left[g])
        group = [] if s is None else [s]
    return {
        "doc_id": np.array([rows[i][0] for i in found], dtype=np.int64), "starts": np.array([rows[i][3] for i in found], dtype=object),
        "places": np.array([np.array(places, "<i8").tobytes() for places in found.values()], dtype=object),
    }


def repeated_strings(texts: DataFrame) -> DataFrame:
    """(doc_id, start) of repeated strings in the runs of ``crowded`` minimizers, by grouping all strings in them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "crowded")), strict=True):
                spans = spans.as_py()
                if spans:
                    data = text.as_py().encode("utf-8", "replace")
                    starts = [s for span in spans for s in range(span["start"], span["end"] - LENGTH + 1)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([doc_id.as_py()] * len(starts), pa.int64()), "start": pa.array(starts, pa.int64()),
                        "string": pa.array([data[s : s + LENGTH] for s in starts], pa.binary()),
                    })

    strings = texts.mapInArrow(cut, "doc_id long, start long, string binary")
    least = strings.groupBy("string").agg(F.min("doc_id").alias("least"))
    return strings.join(least, "string").where("doc_id > least").select("doc_id", "start")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every row of (doc_id, text).

    ``kept`` is what is left of the text as UTF-8 bytes.  Null counts as empty.  ``doc_id`` is to
    be unique; a text without one is neither cut nor compared.  All texts are shuffled once: the
    search for bytes and the final cut read the same shuffle files.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    span = F.struct("start", "end")
    found = saved(found_runs(texts), "found-runs").groupBy(F.col("doc_id").alias("known")).agg(
        *[F.collect_list(F.when(F.col("kind") == kind, span)).alias(name) for name, kind in [("whole", WHOLE), ("few", FEW), ("crowded", CROWDED)]]
    )
    marked = texts.join(found.hint("merge"), F.col("doc_id") == F.col("known"), "left").drop("known")

    def wanted(kind: str) -> DataFrame:
        return marked.select("doc_id", F.when(F.size(kind) > 0, F.col("text")).alias("text"), kind)

    cells = wanted("few").mapInArrow(fetched, "key long, low int, high int, doc_id long, run binary, at long, starts binary")
    sorted_together = in_cells(cells, repeated_in, "doc_id long, starts binary, places binary")
    partly = sorted_together.unionByName(repeated_strings(wanted("crowded")), allowMissingColumns=True)
    partly = partly.groupBy(F.col("doc_id").alias("known")).agg(F.collect_list(F.struct("starts", "places", "start")).alias("partly"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, (firsts, lasts), strings in zip(batch.column("text"), spans_in(batch.column("whole")), batch.column("partly"), strict=True):
                data = (text.as_py() or "").encode("utf-8", "replace")
                gone = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(gone, firsts, 1)
                np.add.at(gone, lasts, -1)
                for hit in strings.as_py() or []:
                    places = np.array([hit["start"]])
                    if hit["places"]:
                        places = np.add.outer(np.frombuffer(hit["starts"], "<i8"), np.frombuffer(hit["places"], "<i8")).ravel()
                    np.add.at(gone, places, 1)
                    np.add.at(gone, places + LENGTH, -1)
                removed = np.cumsum(gone)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
                starts = int(np.count_nonzero(removed[1:] & ~removed[:-1]) + (len(removed) > 0 and removed[0]))
                rows.append((len(data), int(removed.sum()), starts, sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    cut_from = marked.join(partly.hint("merge"), F.col("doc_id") == F.col("known"), "left")
    return cut_from.select("doc_id", "text", "whole", "partly").mapInArrow(cut, f"doc_id long, {CUT}")
