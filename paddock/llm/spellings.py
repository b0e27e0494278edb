"""Group the words of a corpus that differ by one letter, each with its most usual form.

Words meet in blocks: of two words that differ by one letter, the first or the last half is
the same.  Within a block, a bit-sliced position index holds one bitset over the block's
words for each position and letter.  A word reads its letters against them, 64 words at a
time, and keeps the sets of words that agree so far and of those that differ once: by a
replaced letter, or by one letter more or less, where positions are shifted by one.

A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z.  Null and empty
texts hold none, and an empty table gives no rows.  Texts of any length are read whole, some
megabytes at a time, and words may have any length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.cells import paired_cells
from paddock.llm.frames import saved

OUTSIDE = re.compile("[^a-zÀ-ÿ]")

#: Characters of a text that are read at once, and distinct words that a task counts before it passes them on.
SLICE, COUNTED = 4_000_000, 100_000
#: Words of a block that are compared with each other at once; larger blocks are cut into parts of this size.
BLOCK = 2_048


def word_counts(docs: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """(word, n): words of ``letters`` letters or more that occur ``least`` times or more in ``docs.text``."""
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % letters)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for text in chain((t for b in batches for t in b.column(0)), [None]):
            text, start = ((text.as_py() if text else None) or b"").lower().decode(), 0  # bytes: only A-Z change
            while start < len(text):
                cut = OUTSIDE.search(text, start + SLICE) if len(text) - start > SLICE else None
                end = cut.start() if cut else len(text)
                counts.update(pattern.findall(text, start, end))
                start = end
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    texts = docs.select(F.col("text").cast("binary"))  # unfiltered: a filter would compute the text a second time
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_in_blocks(words: list[str], size: int, block: np.ndarray, front: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all words of one block that differ by exactly one letter, both ways round.

    Words have ``size`` or ``size`` + 1 letters, and those of one ``block`` stand together.
    Two of ``size`` + 1 are left out.  Where ``front`` holds, the first half of both words
    has to be the same, elsewhere to differ, so that the two kinds of blocks share no pair.
    """
    many = len(words)
    text = np.frombuffer("".join(w.ljust(size + 1, "\0") for w in words).encode("latin-1"), np.uint8).reshape(many, size + 1)
    known = np.unique(text)
    letter = np.searchsorted(known, text)
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    members = np.diff(np.append(starts, many))
    sets = -(-members // 64)  # each set covers 64 words of a block
    first_set = np.cumsum(sets) - sets
    place = np.arange(many) - np.repeat(starts, members)
    own_set = np.repeat(first_set, members) + place // 64
    bit = np.uint64(1) << (place % 64).astype(np.uint64)
    total = int(sets.sum())

    # One row for each word and each set of its block.
    turns = np.repeat(sets, members)
    reader = np.repeat(np.arange(many), turns)
    at = np.arange(len(reader)) - np.repeat(np.cumsum(turns) - turns, turns) + np.repeat(first_set, members)[reader]

    def index(position: int) -> np.ndarray:
        """The words that have a letter at ``position`` (from 0), for each set and letter."""
        table = np.zeros(total * len(known), np.uint64)
        if 0 <= position <= size:
            np.bitwise_or.at(table, own_set * len(known) + letter[:, position], bit)
        return table

    def words_with(mask: np.ndarray) -> np.ndarray:
        held = np.zeros(total, np.uint64)
        np.bitwise_or.at(held, own_set[mask], bit[mask])
        return held[at]

    longer = text[:, size] != 0
    short, long = words_with(~longer), words_with(longer)
    same = short | long
    replaced = more = less = np.zeros(len(at), np.uint64)
    before, here, after = index(-1), index(0), index(1)
    for i in range(size):
        read = at * len(known) + letter[reader, i]
        agree = here[read]
        less = same | less & before[read]
        more = (more | same) & after[read]
        replaced = replaced & agree | same & ~agree
        same = same & agree
        if i + 1 == size // 2:
            half = same
        before, here, after = here, after, index(i + 2)
    less = same | less & before[at * len(known) + letter[reader, size]]
    found = np.where(longer[reader], less & short, replaced & short | (more | same) & long)
    found &= np.where(front[reader], half, ~half)
    rows = np.flatnonzero(found)
    row, place = np.nonzero(np.unpackbits(found[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i = reader[rows[row]]
    return i, np.repeat(starts, members)[i] + (at[rows[row]] - np.repeat(first_set, members)[i]) * 64 + place


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many of ``words`` (word, n) differ by one letter, and -n and word of the most usual one."""
    size = F.explode(F.expr("array(length(word), length(word) - 1)")).alias("size")
    halves = F.explode(F.expr("array(struct(true AS front, left(word, size DIV 2) AS half), struct(false AS front, right(word, size DIV 2) AS half))"))
    members = words.select("word", "n", size).select("word", "n", "size", halves.alias("h")).select(
        "word", "n", "size", "h.front", F.xxhash64("size", "h.front", "h.half").alias("key")
    )
    cell = ["size", "key", "low", "high"]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([*waiting, *([batch] if batch else [])]) if waiting or batch else None
            if rows is None or not len(rows):
                continue
            values = {c: rows.column(c).to_numpy() for c in [*cell, "part", "n", "front"]}
            cuts = np.flatnonzero(np.any([values[c][1:] != values[c][:-1] for c in cell], axis=0)) + 1
            bounds = np.concatenate([[0], cuts, [len(rows)]])
            if batch is not None:  # the last cell may go on
                waiting = rows.slice(bounds[-2]).combine_chunks().to_batches()
                bounds = bounds[:-1]
            number = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            shared = np.flatnonzero(np.repeat(np.diff(bounds) > 1, np.diff(bounds)))
            for letters in np.unique(values["size"][shared]):
                some = shared[values["size"][shared] == letters]
                names = rows.column("word").take(pa.array(some)).to_pylist()
                here = {c: v[some] for c, v in values.items()}
                i, j = near_in_blocks(names, int(letters), number[some], here["front"])
                met = (here["low"][i] == here["high"][i]) | (here["part"][i] != here["part"][j])
                i, j = i[met], j[met]
                if len(i):
                    rank = np.argsort(np.argsort(np.array(names)))
                    order = np.lexsort((rank[j], -here["n"][j], i))
                    i, j = i[order], j[order]
                    first = np.flatnonzero(np.append(True, i[1:] != i[:-1]))
                    yield pa.RecordBatch.from_pydict({
                        "word": [names[k] for k in i[first]], "n_near": np.diff(np.append(first, len(i))),
                        "less": -here["n"][j[first]], "form": [names[k] for k in j[first]],
                    })

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = paired_cells(members, "key", "word", BLOCK).repartition(tasks, *cell).sortWithinPartitions(*cell)
    found = cells.mapInArrow(best, "word string, n_near long, less long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each chain of forms, whose length halves with each pass."""
    reached = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while reached.where("moved").limit(1).count():
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = saved(reached.join(on, "root", "left").selectExpr("word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"), "roots")
    return reached.select("word", "root")


def spelling_groups(docs: DataFrame, letters: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of ``docs.text`` that ``word_counts`` gives.

    ``n_near`` words differ from a word by one letter.  The most usual of them (of equals the
    first in code-point order) is its form if it occurs ``times`` as often or more, else the
    form is null.  The root is where the forms of forms end, or the word itself.
    """
    words = saved(word_counts(docs, letters, least), "words")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best")
    )
    near = saved(near.selectExpr("word", "best.form AS form", "n", "n_near", "-best.less AS form_n"), "forms")
    return near.join(roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
