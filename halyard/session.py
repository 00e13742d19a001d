"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Timestamps in every table are UTC instants; the jobs compare, truncate and
# print them in UTC whatever the cluster's default zone is.
SESSION_TIME_ZONE = "UTC"


def build_session(master: str | None = None, app_name: str = "halyard",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    Adaptive execution stays on so that shuffle partitions coalesce, skewed
    join partitions split, and small join sides become broadcasts only after
    their real size has been measured at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
    )
    if master and master.startswith("local"):
        # In local mode the driver JVM is the only executor.
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    # JSON objects with a repeated key keep the last value, as common JSON
    # decoders do, instead of being treated as unreadable.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Streams look single keys up in their state and store only what changed.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The setting ``spark.checkpoint.dir`` comes first, then the folder given to
    ``setCheckpointDir``, which Spark makes anew for each application, so that
    streams would not find their state again.  Only a local session without
    either gets a private folder of its own, created once per application: on a
    cluster no machine would see another's, so one has to be named there.
    """
    context = spark.sparkContext
    configured = (context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
                  or _LOCAL_ROOTS.get(context.applicationId) or context.getCheckpointDir())
    if configured:
        return configured.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="halyard-checkpoints-")
    return _LOCAL_ROOTS[context.applicationId]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
