"""Mix the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words.  Its documents are laid out in one
line; each takes up the copies expected of it (target / words of the source),
and the line is cut at every whole number after one random offset.  A document
is emitted once for each cut that falls into its stretch, so the copies of a
source differ from the expected number by less than one.  The line runs from
short documents to long ones, which keeps the words near the target as well.

The position in the line is a prefix sum in two steps: first over the counts of
small cells (source, size class, hash bucket), then within a cell, so no task
sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from paddock.llm.frames import saved

BUCKETS = 256  # cells of one size class; a power of two


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words of a text column: what ASCII white space separates; 0 for null."""
    return pa.array([len((text.as_py() or "").encode("utf-8", "replace").split()) for text in texts], pa.int64())


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words of each source, from rows of (source, source_size).

    Sources in order of their code points, null last, take the ``weights`` in
    turn and share out ``share`` times all words.  No target exceeds ``most``
    times its source; what is cut off goes to the others by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    ).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # The sources that reach their cap are the first ones by cap per weight, and the level
    # is what the rest gets for each unit of weight.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    return (
        weighed.withColumn("level", level)
        .withColumn("place", F.row_number().over(by_cap))
        .withColumn(
            "level",
            F.min_by(
                F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")),
                F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("place")),
            ).over(everything),
        )
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def with_copies(
    docs: DataFrame,
    keep: Sequence[str] = ("*",),
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document of (doc_id, text, source).

    The columns ``keep`` come back in the struct ``doc``, beside ``size``, ``source_size``,
    ``target`` and ``copies``.  Null and empty texts have size 0 and can be taken like others;
    a null source is a source.  Equal rows are told apart by their place only.  The same rows
    and seed give the same mix.
    """
    sized = saved(
        docs.select(
            F.struct(*keep).alias("doc"), "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("tie")
        ),
        "sizes",
    ).select(
        "*", F.floor(F.log2(F.col("size") + 1) * 8).alias("class"), F.pmod("tie", F.lit(BUCKETS)).alias("bucket")
    )
    cells = sized.groupBy("source", "class", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    line = Window.partitionBy("source").orderBy("class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = cells.select("source", "class", "bucket", F.coalesce(F.sum("n").over(line), F.lit(0)).alias("before"))
    places = places.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.*", "source_size", "target")
    within = Window.partitionBy("d.source", "d.class", "d.bucket").orderBy("size", "tie")
    offset = F.pmod(F.xxhash64(F.lit(seed), "d.source"), F.lit(1 << 40)) / float(1 << 40)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return (
        sized.alias("d")
        .join(places.alias("p"), F.expr("d.source <=> p.source AND d.class = p.class AND d.bucket = p.bucket"))
        .select(
            "doc", "size", "source_size", "target", rate.alias("rate"), offset.alias("offset"),
            (F.col("before") + F.row_number().over(within)).alias("place"),
        )
        .select(
            "doc", "size", "source_size", "target",
            F.least(
                F.ceil("rate"),
                F.floor(F.col("offset") + F.col("rate") * F.col("place"))
                - F.floor(F.col("offset") + F.col("rate") * (F.col("place") - 1)),
            ).alias("copies"),
        )
    )


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``with_copies`` says."""
    taken = with_copies(docs, **settings).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")
