"""Removal of lines that repeat an earlier line, exactly or nearly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.similarity import Measure, later_matches

#: Lines of one document that an id has room for.
LINE_ROOM = 2**31
#: Bits of a text's hash that fit into an id beside its ``doc_id`` and line.
KEY_BITS = 31


def row_key(bits: int = 62) -> Column:
    """A number for each ``doc_id`` and ``text``, in the order of ``doc_id``; rows without an id come last.

    Rows that share an id are told apart by ``bits`` bits of their text's hash,
    rows without one by 63 bits more.  Equal rows share a key.
    """
    nameless = F.shiftrightunsigned(F.xxhash64("text", F.lit("key")), 1) + F.lit(str(2**63)).cast("decimal(19,0)")
    doc = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), nameless.cast("decimal(20,0)"))
    own = F.shiftrightunsigned(F.xxhash64("text"), 64 - bits)
    return (doc * F.lit(str(2**bits)).cast("decimal(19,0)") + own).cast("decimal(38,0)")


def later_lines(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``key, removed``: the numbers (from 0) of each document's lines that repeat an earlier line.

    Lines match when their sets of ``shingle``-word sequences are ``percent``
    similar (a shorter line is one sequence); case (A-Z) and spacing don't
    matter.  A line goes if one before it matches, by ``doc_id`` and then by place
    in the text.  Lines without words never go.  ``key`` is the
    document's ``row_key`` of ``KEY_BITS`` bits.
    """
    room = F.lit(LINE_ROOM).cast("decimal(10,0)")
    lines = (docs.select(row_key(KEY_BITS).alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .select((F.col("key") * room + F.col("line")).cast("decimal(38,0)").alias("id"), "text"))
    later = later_matches(lines, Measure(shingle, percent, fold_case=True))
    number = F.pmod("id", room)
    return (later.select(((F.col("id") - number) / room).cast("decimal(38,0)").alias("key"), number.cast("int").alias("line"))
            .groupBy("key").agg(F.sort_array(F.collect_list("line")).alias("removed")))


def without_later_lines(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with lines that repeat an earlier line cut out of ``text``, as ``row, text, n_lines, removed``.

    ``row`` holds all columns as they came.  A null text stays null.  Rows that
    share ``doc_id`` and text are one document, so none of them loses its lines to another.
    """
    later = later_lines(docs, shingle, percent).withColumnRenamed("key", "later_key")
    lines = F.split("row.text", "\n")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    text = F.when(F.size(removed) == 0, F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return (docs.select(F.struct("*").alias("row"), row_key(KEY_BITS).alias("own_key"))
            .join(later, F.col("own_key") == F.col("later_key"), "left")
            .select("row", text.alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), removed.alias("removed")))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents without the lines that repeat an earlier one."""
    cut = without_later_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("row.doc_id", F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                      F.size("removed").cast("long").alias("n_removed"), "removed", "text")
