"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, but no source is repeated
more than ``max_epochs`` times: what a source can't fill is shared out among
the others, again by weight (water-filling).  A document is then taken a whole
number of times; the fractional rest of a source's epochs is met by a seeded
random part of its documents, taken once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  Sorted
    by how soon they fill up, sources are capped until the level that the rest
    can share lies below the next one's cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
            .withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("wanted", F.lit(float(share)) * F.sum("source_size").over(everything))
            .withColumn("capped_before", F.coalesce(F.sum("cap").over(
                by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.col("wanted") - F.col("capped_before")) / F.col("weight_left"))
            .withColumn("final_level", F.min(F.when(F.col("full_at") > F.col("level"),
                                                    F.struct("full_at", "level"))).over(everything)["level"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("final_level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = 2.0, seed: int = 0,
                keep: Sequence[str | Column] = ("*",)) -> DataFrame:
    """How often the mix takes each document.

    Returns ``kept`` (a struct of the ``keep`` columns), ``size`` (words; null
    text: 0), ``source_size``, ``target`` and ``repeats``.  The mix holds
    ``share`` times all words.  A source's documents are put in a random order
    that depends on ``seed`` and their content alone; the extra repetition goes
    to the first of them until the target is met to within half a document.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        F.struct(*keep).alias("kept"), F.col("source"), order.alias("order"),
        # Part of the random order: a source of any size is spread over many groups.
        F.shiftrightunsigned(order, 64 - PARTS.bit_length() + 1).alias("part"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("pool"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    parts = sized.groupBy("pool", "source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, max_epochs)
    earlier = Window.partitionBy("pool").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).alias("p")
               .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
               .select("pool", "part", "offset", "source_size", "target"))
    inside = Window.partitionBy("pool", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    before = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    extra = before + F.col("size") / 2 <= (epochs - F.floor(epochs)) * F.col("source_size")
    return (sized.join(offsets, ["pool", "part"])
            .select("kept", "size", "source_size", "target",
                    (F.floor(epochs) + F.when(extra & (epochs > F.floor(epochs)), 1).otherwise(0)).cast("int").alias("repeats")))


def repeat_documents(mix: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    return (mix.filter("repeats > 0")
            .select("kept", F.explode(F.sequence(F.lit(1), "repeats")).alias("repetition")).select("kept.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents, mixed to one and a half times their size with sources weighted 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mix = mix_sources(docs, (3, 1, 2), share=1.5, max_epochs=2.0, keep=["doc_id"])
    return mix.select("kept.doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
