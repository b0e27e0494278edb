"""Compare all members of large groups with each other in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_cells(members: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """``members`` with columns ``low``, ``high`` and ``part``, copied so that each two members of a key meet.

    A key with up to ``most`` members stays whole, in cell (0, 0).  A larger one is cut
    into parts of about that size, and cell (i, j) holds parts i and j.  Two members of
    different parts meet once; two of one part i are to be compared in cell (i, i) only.
    """
    counts = members.groupBy(key).agg(F.ceil(F.count("*") / most).alias("parts"))
    return paired_parts(members.join(counts, key), member)


def paired_parts(members: DataFrame, member: str) -> DataFrame:
    """The cells of ``paired_cells`` for keys cut into as many parts as their column ``parts`` says."""
    part = F.pmod(F.xxhash64(member, F.lit(3)), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (
        members.withColumn("part", part)
        .withColumn("other", other)
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("other", "parts")
    )


def in_cells(cells: DataFrame, compare: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """``compare`` applied to each cell (key, low, high), given and returned as arrays by column name.

    A task works through its cells one after the other and holds one batch of rows and one cell.
    """
    cell = ["key", "low", "high"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cell = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([b for b in (open_cell, batch) if b is not None and len(b)] or [pa.RecordBatch.from_pydict({"key": []})])
            if not len(rows):
                continue
            columns = {c: rows.column(c).to_numpy() for c in rows.column_names}
            cuts = np.flatnonzero(np.any([columns[c][1:] != columns[c][:-1] for c in cell], axis=0)) + 1
            starts = [0, *cuts.tolist(), len(rows)]
            if batch is not None:
                open_cell = rows.slice(starts[-2]).combine_chunks().to_batches()[0]
                starts.pop()
            found = [compare({c: v[a:b] for c, v in columns.items()}) for a, b in zip(starts[:-1], starts[1:])]
            found = [f for f in found if len(next(iter(f.values())))]
            if found:
                yield pa.RecordBatch.from_pydict({c: np.concatenate([f[c] for f in found]) for c in found[0]})

    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(tasks, *cell).sortWithinPartitions(*cell).mapInArrow(work, schema)
