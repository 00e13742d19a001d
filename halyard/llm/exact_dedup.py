"""Exact deduplication with counting quotient filters.

Every text has a 64-bit fingerprint.  Each partition builds a counting quotient
filter of its fingerprints: the leading bits (the quotient) name a run, the
run keeps the remaining bits (the remainders) in order, each with its count.
Filters merge without loss by merging the sorted remainders of equal quotients.
Fingerprints counted more than once send their texts on to a comparison by
bytes, so a collision of fingerprints never joins two different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_SCHEMA = "quotient int, remainders binary, counts binary"


def filter_runs(fingerprints: np.ndarray, counts: np.ndarray, quotient_bits: int) -> tuple[np.ndarray, ...]:
    """A counting quotient filter: quotients, where each one's run begins, and the runs' remainders and counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    new = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][:fingerprints.size])
    remainder_bits = np.uint64(64 - quotient_bits)
    distinct = fingerprints[new]
    counts = np.add.reduceat(counts, new) if new.size else counts
    quotients, begins = np.unique(distinct >> remainder_bits, return_index=True)
    return quotients, begins, distinct & np.uint64(2 ** (64 - quotient_bits) - 1), counts


def repeated_fingerprints(docs: DataFrame, fingerprint: str, quotient_bits: int = 10) -> DataFrame:
    """The values of a long column that occur in more than one row."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            quotients, begins, remainders, counts = filter_runs(values, np.ones(values.size, np.int64), quotient_bits)
            cut = begins[1:]
            yield pa.RecordBatch.from_arrays([
                pa.array(quotients.astype(np.int32)),
                pa.array([x.tobytes() for x in np.split(remainders, cut)][:quotients.size], pa.binary()),
                pa.array([x.tobytes() for x in np.split(counts, cut)][:quotients.size], pa.binary()),
            ], names=["quotient", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        quotient = np.uint64(table.column("quotient")[0].as_py()) << np.uint64(64 - quotient_bits)
        remainders = np.frombuffer(b"".join(table.column("remainders").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)
        _, _, remainders, counts = filter_runs(remainders, counts, 0)
        return pa.table({fingerprint: (remainders[counts > 1] | quotient).view(np.int64)})

    runs = docs.select(fingerprint).mapInArrow(build, RUNS_SCHEMA)
    return runs.groupBy("quotient").applyInArrow(merge, f"{fingerprint} long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  A null text
    equals an empty one.  The row with the largest ``doc_id`` stays; among rows
    that share this id exactly one is kept.  A null id is smaller than any other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("fingerprint", F.xxhash64("text"))
    suspects = marked.join(repeated_fingerprints(marked, "fingerprint"), "fingerprint", "left_semi")
    groups = (suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Rows with one id and one text are told apart by number, so that one of them can stay.
    rows = (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
            .groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("rows"))
            .select("doc_id", "text_sha256", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("number")))
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("group_size").isNull()
                     | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("number") == 1))).alias("kept"),
                    "text_sha256"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts among all stored documents."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
