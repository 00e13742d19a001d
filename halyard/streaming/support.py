"""Plumbing shared by the streams: sources, per-batch folders and runs."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halyard.session import checkpoint_root, prepare


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files, in file order.

    A table stored as a folder is streamed as it is; one stored as a single
    file is streamed through a pattern naming just that file.
    """
    prepare(spark)
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", root.rstrip("/")).parquet(f"{path[:-1]}[{path[-1]}]")


# Bumped whenever a stream's stored layout or rules change, so old state is never resumed.
STATE_VERSION = "v4"


def stream_home(spark: SparkSession, job: str, root: str) -> str:
    """Where a job keeps its checkpoint and outputs for one input location.

    Under the shared checkpoint folder, keyed by job and input, so a rerun
    over the same input resumes instead of starting again.
    """
    tag = hashlib.sha1(str(root).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{STATE_VERSION}/{job}-{tag}"


# Keys are dealt into so many groups, and a task holds the rows of one group at a time.
KEY_GROUPS = 1024


def _first_rows(table: pa.Table, keys: Sequence[str], order: Sequence[str]) -> pa.Table:
    """The first row of each key by ``order``."""
    if not table.num_rows:
        return table
    table = table.take(pc.sort_indices(table, [(c, "ascending") for c in [*keys, *order]]))
    ids = [pc.rank(table.column(k), "ascending", tiebreaker="dense") for k in keys]
    changes = reduce(pc.or_, [pc.not_equal(i.slice(1), i.slice(0, len(i) - 1)) for i in ids])
    return table.filter(pa.concat_arrays([pa.array([True]), changes]))


def once(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The stream's first row of each key, over all micro-batches and restarts.

    Within a micro-batch the first by ``order`` counts; each task thins its rows
    out before they are shuffled, so a key that is sent over and over stays small.
    Both steps hold a small part of a task's rows at a time, however large the
    micro-batch is.  Which keys came before is kept in Spark's state store, keys
    only: a micro-batch looks up its own keys and reads nothing else of the past.
    """
    keys, order = list(keys), list(order)

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _first_rows(pa.Table.from_batches([batch]), keys, order).to_batches()

    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    firsts = (rows.mapInArrow(thin, rows.schema).groupBy(group)
              .applyInArrow(lambda table: _first_rows(table, keys, order), rows.schema))
    return firsts.dropDuplicates(keys)


def sinks(**streams: DataFrame) -> DataFrame:
    """Several streams of one source as one, so that they share a checkpoint; ``sink`` names where each row goes."""
    named = [df.withColumn("sink", F.lit(name)) for name, df in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None, csv: dict | None = None) -> None:
    """Write one micro-batch attempt to a new folder, then record it as committed.

    Files are Parquet, or CSV with the options in ``csv``.

    A retried batch writes a new attempt beside the old one and commits it
    later; readers take each batch's latest committed attempt, so nothing is
    ever deleted and a half-written attempt is never read.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = f"{base}/batch_id={int(batch_id)}/attempt={attempt}"
    writer.parquet(folder) if csv is None else writer.options(**csv).csv(folder)
    path, fs = _fs(df.sparkSession, f"{base}/_commits/{int(batch_id)}/{attempt}")
    fs.create(path, True).close()


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    p, fs = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def last_batch(spark: SparkSession, base: str) -> int:
    """The number of the newest committed batch, -1 before any."""
    return max(map(int, _children(spark, f"{base}/_commits")), default=-1)


def _committed_folder(spark: SparkSession, base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}/attempt={max(_children(spark, f'{base}/_commits/{batch_id}'))}"


def all_batches(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame:
    """Rows of every batch's latest committed attempt; before the first batch there are none, for which ``schema`` is needed."""
    folders = [_committed_folder(spark, base, n) for n in sorted(map(int, _children(spark, f"{base}/_commits")))]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", base)
    return (reader if schema is None else reader.schema(schema)).parquet(*folders).drop("batch_id", "attempt")


def batch_before(spark: SparkSession, base: str, batch_id: int, schema: StructType | None = None) -> DataFrame:
    """The rows of the batch just before ``batch_id``, read from its own folder alone (for versioned state)."""
    if not exists(spark, f"{base}/_commits/{batch_id - 1}"):
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_committed_folder(spark, base, batch_id - 1))


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
