"""Server telemetry: storing rich samples and the reports built on them.

Rich samples arrive as delivered: redelivered (same ``event_id``), resent
(new id, same server and instant), late, incomplete or out of range.
:func:`stored_samples` is the one place that turns them into the stored
series -- one accepted sample per server and instant, the first received
winning -- and every other report here reads that series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from halyard.functions.common import DEFAULT_AS_OF, DEFAULT_PERIOD, ts
from halyard.operators.latest import newest_per_key
from halyard.operators.location import server_location
from halyard.sources.tables import Estate, estate

# The 24 readings of a rich server sample, in message order.
READINGS = (
    "cpu_utilization_percent", "memory_used_bytes", "memory_utilization_percent",
    "disk_used_bytes", "disk_utilization_percent", "storage_free_bytes", "disk_read_iops",
    "disk_write_iops", "disk_latency_ms", "load_1m", "network_receive_bps",
    "network_transmit_bps", "bandwidth_utilization_percent", "network_latency_ms",
    "packet_loss_percent", "temperature_celsius", "humidity_percent", "airflow_cfm", "pue",
    "power_consumption_watts", "uptime_seconds", "uptime_percent", "error_rate_per_minute",
    "available",
)
# Readings that are percentages and must lie in 0..100.
PERCENT_READINGS = (
    "cpu_utilization_percent", "memory_utilization_percent", "disk_utilization_percent",
    "bandwidth_utilization_percent", "packet_loss_percent", "humidity_percent", "uptime_percent",
)
# Readings that are sizes, rates or counts and must not be negative.
NON_NEGATIVE_READINGS = (
    "memory_used_bytes", "disk_used_bytes", "storage_free_bytes", "disk_read_iops",
    "disk_write_iops", "disk_latency_ms", "load_1m", "network_receive_bps", "network_transmit_bps",
    "network_latency_ms", "airflow_cfm", "power_consumption_watts", "uptime_seconds",
    "error_rate_per_minute",
)
TEMPERATURE_RANGE = (-50.0, 150.0)
MIN_PUE = 1.0

SAMPLE_COLUMNS = ("server_key", "observed_at", "server_id", "event_id", *READINGS,
                  "received_at", "source", "is_simulated")


def flatten_samples(samples: DataFrame) -> DataFrame:
    """Delivered samples with the 24 readings as top-level columns.

    Flattening comes before validation on purpose: rules written against
    plain columns keep the optimizer's constraint inference linear, where
    the same rules over ``metrics.*`` fields re-aliased 24 times make it
    combinatorial.
    """
    return samples.select(
        "server_key", "observed_at", "event_id", "received_at", "source", "is_simulated",
        F.col("metrics").isNotNull().alias("_has_metrics"),
        *[F.col("metrics")[r].alias(r) for r in READINGS])


def sample_reason(flat: DataFrame) -> DataFrame:
    """Add ``reason``: why a flattened sample cannot be stored, NULL when it can.

    Checks run in order and the first failure is reported: no metrics
    object, a missing reading, then a reading out of its range.  Whether
    the server is known is decided by a join, in :func:`classify_samples`.
    """
    readings = F.array(*[F.col(r).cast("double") for r in READINGS if r != "available"])
    missing = F.exists(readings, lambda x: x.isNull()) | F.col("available").isNull()
    percents = F.array(*[F.col(r).cast("double") for r in PERCENT_READINGS])
    non_negative = F.array(*[F.col(r).cast("double") for r in NON_NEGATIVE_READINGS])
    out_of_range = (F.exists(percents, lambda x: (x < 0) | (x > 100))
                    | F.exists(non_negative, lambda x: x < 0)
                    | (F.col("pue") < MIN_PUE)
                    | ~F.col("temperature_celsius").between(*TEMPERATURE_RANGE))
    reason = (F.when(~F.col("_has_metrics"), "MISSING_METRICS")
              .when(missing, "MISSING_READING")
              .when(out_of_range, "OUT_OF_RANGE"))
    return flat.withColumn("reason", reason)


def classify_samples(samples: DataFrame, servers: DataFrame) -> DataFrame:
    """Every delivered sample, flattened, with ``reason`` (NULL = storable) and ``server_id``.

    Unknown servers are found with a left join on ``server_key`` against the
    server snapshot; the snapshot is inventory-sized, so the planner
    broadcasts it once it has measured it.
    """
    known = servers.select("server_key", F.col("server_id").alias("_known_id"))
    checked = sample_reason(flatten_samples(samples)).join(known, "server_key", "left")
    return (checked
            .withColumn("reason", F.coalesce(
                F.col("reason"), F.when(F.col("_known_id").isNull(), "UNKNOWN_SERVER")))
            .withColumn("server_id", F.col("_known_id"))
            .drop("_known_id", "_has_metrics"))


def store_samples(samples: DataFrame, servers: DataFrame) -> DataFrame:
    """Accepted samples, one per ``(server_key, observed_at)``, first received wins.

    The reduction is a ``min_by`` aggregate keyed by server and instant, so
    a server that sends a third of all rows still spreads over many keys
    and is reduced map-side before the shuffle.
    """
    accepted = classify_samples(samples, servers).filter(F.col("reason").isNull())
    return newest_per_key(accepted.select(*SAMPLE_COLUMNS), ["server_key", "observed_at"],
                          ["received_at", "event_id"], oldest=True).select(*SAMPLE_COLUMNS)


def stored_samples(est: Estate) -> DataFrame:
    """The stored server series derived from the delivered samples."""
    return store_samples(est.host_samples, est.dc_servers)


def rejected_samples(samples: DataFrame, servers: DataFrame) -> DataFrame:
    """Dead letters for samples that cannot be stored, with the reason."""
    return (classify_samples(samples, servers).filter(F.col("reason").isNotNull())
            .select("event_id", "server_key", "observed_at", "received_at", "reason"))


def racked_samples(est: Estate, site_key: str | None = None) -> DataFrame:
    """Stored samples of racked servers, with their site."""
    placed = server_location(est.dc_sites, est.dc_racks, est.dc_servers).select(
        "server_id", "site_key", "rack_id")
    joined = stored_samples(est).join(placed, "server_id", "inner")
    if site_key and site_key != "All":
        joined = joined.filter(F.col("site_key") == site_key)
    return joined


def latest_samples(est: Estate) -> DataFrame:
    """The newest stored sample per server, by observed time (ties: event id)."""
    return newest_per_key(stored_samples(est), ["server_key"], ["observed_at", "event_id"])


# ---------------------------------------------------------------- summaries

GRAINS = ("hour", "day")
MEANS = {"cpu_mean": "cpu_utilization_percent", "memory_mean": "memory_utilization_percent", "disk_mean": "disk_utilization_percent",
         "power_mean_watts": "power_consumption_watts"}
PEAKS = {"cpu_max": "cpu_utilization_percent", "memory_max": "memory_utilization_percent", "packet_loss_max": "packet_loss_percent"}


def summed_samples(samples: DataFrame, grain: str) -> DataFrame:
    """Counts, sums and peaks per server and UTC ``grain``; such parts of a bucket can be added up."""
    return samples.groupBy("server_key", F.date_trunc(grain, "observed_at").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(~F.col("available")).alias("unavailable_samples"),
        *[F.sum(c).alias(name) for name, c in MEANS.items()], *[F.max(c).alias(name) for name, c in PEAKS.items()])


def merged_summaries(parts: DataFrame, grain: str) -> DataFrame:
    """One row per bucket from all its parts, with means in place of sums."""
    merged = parts.groupBy("server_key", "bucket_start").agg(
        F.sum("samples").alias("samples"), F.sum("unavailable_samples").alias("unavailable_samples"),
        *[(F.sum(name) / F.sum("samples")).alias(name) for name in MEANS], *[F.max(name).alias(name) for name in PEAKS])
    return merged.select(F.lit(grain).alias("grain"), "server_key", "bucket_start", "samples", "cpu_mean", "cpu_max", "memory_mean",
                         "memory_max", "disk_mean", "packet_loss_max", "power_mean_watts", "unavailable_samples")


# ---------------------------------------------------------------- jobs


def server_samples_ingest(spark: SparkSession, root) -> DataFrame:
    """Store rich server samples once per server and instant.

    A sample is kept when its metrics object and all 24 readings are
    present, its server is in the snapshot, and every reading is in range;
    of several samples for one server and instant the first received (ties:
    smaller event id) wins and later ones, redeliveries included, are
    ignored.
    """
    return stored_samples(estate(spark, root))


def sample_dead_letters(spark: SparkSession, root) -> DataFrame:
    """Every delivered rich sample that cannot be stored, with the reason.

    Reasons, first failing wins: ``MISSING_METRICS``, ``MISSING_READING``,
    ``OUT_OF_RANGE``, then ``UNKNOWN_SERVER``.  Duplicates of stored samples
    are not errors and do not appear.
    """
    est = estate(spark, root)
    return rejected_samples(est.host_samples, est.dc_servers)


def latest_server_metrics(spark: SparkSession, root) -> DataFrame:
    """The newest whole stored sample per server, late arrivals placed by observed time."""
    return latest_samples(estate(spark, root))


def fleet_metric_series(spark: SparkSession, root, period=DEFAULT_PERIOD, bucket: str = "1 hour",
                        site_key: str | None = None) -> DataFrame:
    """Fleet-wide series per time bucket over racked servers.

    Each server's readings are first averaged within the bucket, so a
    server reporting every few seconds weighs as much as one reporting
    every five minutes; then free storage, power and error rate are summed
    across servers and the other readings averaged.
    """
    est = estate(spark, root)
    start, end = period
    samples = racked_samples(est, site_key).filter(
        F.col("observed_at").between(ts(start), ts(end)))
    summed = ("storage_free_bytes", "power_consumption_watts", "error_rate_per_minute")
    averaged = ("cpu_utilization_percent", "memory_utilization_percent", "disk_read_iops",
                "disk_write_iops", "disk_latency_ms", "bandwidth_utilization_percent",
                "network_latency_ms", "packet_loss_percent", "temperature_celsius",
                "humidity_percent", "airflow_cfm", "pue", "uptime_percent")
    bucketed = samples.withColumn("bucket_start", F.window("observed_at", bucket).start)
    per_server = bucketed.groupBy("bucket_start", "server_id").agg(
        *[F.avg(c).alias(c) for c in summed + averaged])
    return (per_server.groupBy("bucket_start")
            .agg(F.count(F.lit(1)).alias("servers"),
                 *[F.sum(c).alias(c) for c in summed],
                 *[F.avg(c).alias(c) for c in averaged])
            .select("bucket_start", "servers", "cpu_utilization_percent",
                    "memory_utilization_percent", "packet_loss_percent", "temperature_celsius",
                    "storage_free_bytes", "power_consumption_watts", "error_rate_per_minute",
                    "disk_read_iops", "disk_write_iops", "disk_latency_ms",
                    "bandwidth_utilization_percent", "network_latency_ms", "humidity_percent",
                    "airflow_cfm", "pue", "uptime_percent"))


def latest_fleet_metrics(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Mean CPU, memory, PUE and uptime at the newest sampled instant in scope."""
    samples = racked_samples(estate(spark, root), site_key)
    newest = samples.agg(F.max("observed_at").alias("observed_at"))
    at_newest = samples.join(F.broadcast(newest), "observed_at", "inner")
    return (newest.join(at_newest.groupBy("observed_at").agg(
                F.avg("cpu_utilization_percent").alias("cpu_utilization_percent"),
                F.avg("memory_utilization_percent").alias("memory_utilization_percent"),
                F.avg("pue").alias("pue"),
                F.avg("uptime_percent").alias("uptime_percent")), "observed_at", "left"))


SERIES_METRICS = ("cpu_utilization_percent", "memory_utilization_percent",
                  "disk_utilization_percent", "network_latency_ms", "packet_loss_percent")


def server_metric_series(spark: SparkSession, root, server_keys=None,
                         period=DEFAULT_PERIOD) -> DataFrame:
    """Long-form ``(observed_at, server_key, metric, value)`` for chosen servers."""
    samples = stored_samples(estate(spark, root))
    if server_keys:
        samples = samples.filter(F.col("server_key").isin(list(server_keys)))
    start, end = period
    samples = samples.filter(F.col("observed_at").between(ts(start), ts(end)))
    return samples.select("observed_at", "server_key", *SERIES_METRICS).unpivot(
        ["observed_at", "server_key"], list(SERIES_METRICS), "metric", "value")


def with_absolute_metrics(samples: DataFrame, capacity: DataFrame) -> DataFrame:
    """Used and free bytes and load from the server's hardware capacity."""
    cap = capacity.select("server_key", "ram_bytes", "local_storage_bytes", "logical_processors")
    joined = samples.join(cap, "server_key", "left").fillna(
        0, ["ram_bytes", "local_storage_bytes", "logical_processors"])
    disk_used = F.round(F.col("local_storage_bytes") * F.col("disk_utilization_percent") / 100.0).cast("long")
    return (joined
            .withColumn("memory_used_bytes",
                        F.round(F.col("ram_bytes") * F.col("memory_utilization_percent") / 100.0).cast("long"))
            .withColumn("disk_used_bytes", disk_used)
            .withColumn("storage_free_bytes", F.greatest(F.lit(0).cast("long"),
                                                         F.col("local_storage_bytes") - disk_used))
            .withColumn("load_1m", F.round(F.col("cpu_utilization_percent") / 100.0
                                           * F.col("logical_processors"), 2)))


def derive_absolute_metrics(spark: SparkSession, root) -> DataFrame:
    """Stored samples enriched with memory and disk used, storage free and load."""
    from halyard.plans.inventory import server_capacity_frame

    est = estate(spark, root)
    samples = stored_samples(est).drop("memory_used_bytes", "disk_used_bytes",
                                       "storage_free_bytes", "load_1m")
    return with_absolute_metrics(samples, server_capacity_frame(est)).select(
        "server_key", "observed_at", "memory_used_bytes", "disk_used_bytes",
        "storage_free_bytes", "load_1m")


def capacity_headroom(spark: SparkSession, root) -> DataFrame:
    """Per racked server: capacity, newest usage, and memory, disk and CPU headroom."""
    from halyard.plans.inventory import server_capacity_frame

    est = estate(spark, root)
    placed = server_location(est.dc_sites, est.dc_racks, est.dc_servers).select("server_id", "site_key")
    cap = server_capacity_frame(est)
    newest = latest_samples(est).select(
        "server_key", F.col("memory_utilization_percent").alias("mem_pct"),
        F.col("disk_utilization_percent").alias("disk_pct"),
        F.col("cpu_utilization_percent").alias("cpu_pct"))
    rows = cap.join(placed, "server_id", "inner").join(newest, "server_key", "left")
    return rows.select(
        "server_key", "site_key", "ram_bytes", "local_storage_bytes",
        (F.col("ram_bytes") - F.round(F.col("ram_bytes") * F.col("mem_pct") / 100.0).cast("long"))
        .alias("free_memory_bytes"),
        # greatest() skips NULL, so a server without a reading needs its own case.
        F.when(F.col("disk_pct").isNotNull() & F.col("local_storage_bytes").isNotNull(),
               F.greatest(F.lit(0).cast("long"), F.col("local_storage_bytes")
                          - F.round(F.col("local_storage_bytes") * F.col("disk_pct") / 100.0).cast("long")))
        .alias("free_storage_bytes"),
        (F.col("logical_processors") * (100.0 - F.col("cpu_pct")) / 100.0).alias("idle_cores"))


def metrics_retention(spark: SparkSession, root, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Stored samples that survive retention: observed no earlier than ``as_of - days``."""
    bound = ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return stored_samples(estate(spark, root)).filter(F.col("observed_at") >= bound)


def late_sample_report(spark: SparkSession, root, late_after_minutes: int = 10) -> DataFrame:
    """Per UTC day and source: late, redelivered and resent samples, and the worst delay.

    Both look-backs are windows over small groups -- one message id, or one
    server and instant -- so no group grows with a server's volume.
    """
    rows = estate(spark, root).host_samples.select(
        "event_id", "server_key", "observed_at", "received_at", "source")
    delay = F.unix_micros("received_at") - F.unix_micros("observed_at")
    by_event = Window.partitionBy("event_id").orderBy("received_at")
    first_of_key = Window.partitionBy("server_key", "observed_at")
    flagged = (rows
               .withColumn("_n", F.row_number().over(by_event))
               .withColumn("_first_event", F.min_by("event_id", F.struct("received_at", "event_id"))
                           .over(first_of_key)))
    return (flagged.groupBy(F.to_date("observed_at").alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > late_after_minutes * 60 * 1_000_000).alias("late"),
                 F.count_if(F.col("_n") > 1).alias("redelivered"),
                 F.count_if((F.col("_n") == 1) & (F.col("event_id") != F.col("_first_event"))).alias("resent"),
                 (F.max(delay) / 1e6).alias("max_delay_seconds")))


def site_cpu_percentiles(spark: SparkSession, root, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile CPU per site and UTC hour.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot site
    is summarised map-side; with the default accuracy the returned values
    rank within 1/10000 of the exact rank.
    """
    samples = racked_samples(estate(spark, root))
    q = F.percentile_approx("cpu_utilization_percent", [0.5, 0.95, 0.99], accuracy)
    return (samples.groupBy("site_key", F.date_trunc("hour", "observed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("site_key", "hour", "samples", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))
