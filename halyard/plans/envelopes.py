"""Metric events that arrive through the gateway as normalized envelopes.

``server.metrics`` and ``vm.metrics`` envelopes carry a few readings in a
JSON payload.  They are stored as samples when their asset is known and
their required readings are JSON numbers; the newest VM sample also
refreshes the VM snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from halyard.functions.common import DEFAULT_AS_OF, DEFAULT_PERIOD, ts
from halyard.operators.latest import newest_per_key
from halyard.operators.location import rack_location
from halyard.plans.gateway import accepted_events
from halyard.operators.tagged import of, rows_of, tagged
from halyard.sources.tables import Estate, estate

_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"

SERVER_REQUIRED = ("cpu_utilization_percent", "memory_utilization_percent",
                   "disk_utilization_percent", "temperature_celsius")
# Readings a server envelope may omit, with the value stored instead.
SERVER_DEFAULTS = {
    "network_latency_ms": 0.0,
    "packet_loss_percent": 0.0,
    "bandwidth_utilization_percent": 0.0,
    "pue": 1.0,
    "uptime_percent": 100.0,
}
VM_REQUIRED = ("cpu_utilization_percent", "memory_utilization_percent", "storage_utilization_percent")
VM_DEFAULT_UPTIME = 99.99


def payload_field(key: str, payload: str = "payload") -> Column:
    return F.try_variant_get(F.try_parse_json(F.col(payload)), f"$.{key}", "variant")


def json_number(key: str, payload: str = "payload") -> Column:
    """A payload field as a double when it is a JSON number, else NULL."""
    text = F.to_json(payload_field(key, payload))
    return F.when(F.regexp_like(text, F.lit(_NUMBER)), text.cast("double"))


def json_available(key: str = "available", payload: str = "payload") -> Column:
    """True for JSON ``true`` or when absent; anything else (``"false"`` included) is false."""
    raw = payload_field(key, payload)
    return raw.isNull() | (F.to_json(raw) == "true")


def classify_server_envelopes(events: DataFrame, servers: DataFrame) -> DataFrame:
    """``server.metrics`` events with readings and ``reason`` (NULL = storable)."""
    metric_events = events.filter(F.col("topic") == "server.metrics")
    readings = [json_number(k).alias(k) for k in SERVER_REQUIRED]
    readings += [F.coalesce(json_number(k), F.lit(v)).alias(k) for k, v in SERVER_DEFAULTS.items()]
    rows = metric_events.select("message_id", "received_at", "observed_at", "topic", "asset_id",
                                "source_system", "is_simulated", *readings,
                                json_available().alias("available"))
    known = servers.select(F.col("server_key").alias("asset_id"), "server_id")
    missing = F.lit(False)
    for k in SERVER_REQUIRED:
        missing = missing | F.col(k).isNull()
    checked = rows.join(known, "asset_id", "left")
    return checked.withColumn("reason", F.when(F.col("server_id").isNull(), "UNKNOWN_ASSET")
                              .when(missing, "MISSING_READING"))


def server_envelope_samples(events: DataFrame, servers: DataFrame) -> DataFrame:
    """Stored server samples: one per server and instant, first by receipt then message id."""
    ok = classify_server_envelopes(events, servers).filter(F.col("reason").isNull())
    ok = ok.withColumnRenamed("asset_id", "server_key")
    return newest_per_key(ok.drop("reason", "topic"), ["server_key", "observed_at"],
                          ["received_at", "message_id"], oldest=True)


def classify_vm_envelopes(events: DataFrame, vms: DataFrame) -> DataFrame:
    """``vm.metrics`` events with readings and ``reason`` (NULL = storable)."""
    metric_events = events.filter(F.col("topic") == "vm.metrics")
    rows = metric_events.select(
        "message_id", "received_at", "observed_at", "topic", "asset_id", "source_system", "is_simulated",
        *[json_number(k).alias(k) for k in VM_REQUIRED],
        F.coalesce(json_number("uptime_percent"), F.lit(VM_DEFAULT_UPTIME)).alias("uptime_percent"),
        json_available().alias("available"))
    known = vms.select(F.col("vm_key").alias("asset_id"), "vm_id")
    missing = F.lit(False)
    for k in VM_REQUIRED:
        missing = missing | F.col(k).isNull()
    checked = rows.join(known, "asset_id", "left")
    return checked.withColumn("reason", F.when(F.col("vm_id").isNull(), "UNKNOWN_ASSET")
                              .when(missing, "MISSING_READING"))


def vm_envelope_samples(events: DataFrame, vms: DataFrame) -> DataFrame:
    """Stored VM samples, one per (observed_at, message id)."""
    ok = classify_vm_envelopes(events, vms).filter(F.col("reason").isNull())
    return ok.withColumnRenamed("asset_id", "vm_key").drop("reason", "topic")


def vm_samples(est: Estate) -> DataFrame:
    return vm_envelope_samples(accepted_events(est), est.dc_vms)


def latest_vm_samples(samples: DataFrame) -> DataFrame:
    """The newest VM sample per VM by (observed_at, message id)."""
    return newest_per_key(samples, ["vm_key"], ["observed_at", "message_id"])


def refresh_vms(vms: DataFrame, samples: DataFrame) -> DataFrame:
    """The VM snapshot with each VM's newest sample copied onto it.

    Available samples mark the VM running and healthy, others stopped and
    critical.  VMs without samples keep their values; a late or replayed
    sample never overrides a newer one because the newest is chosen by
    observed time, not arrival.
    """
    newest = latest_vm_samples(samples).select(
        "vm_key", F.col("cpu_utilization_percent").alias("_cpu"),
        F.col("memory_utilization_percent").alias("_mem"),
        F.col("storage_utilization_percent").alias("_sto"), F.col("uptime_percent").alias("_up"),
        F.col("available").alias("_avail"), F.col("observed_at").alias("_seen"))
    joined = vms.join(newest, "vm_key", "left")
    has = F.col("_seen").isNotNull()

    def pick(new: str, old: str) -> Column:
        return F.when(has, F.col(new)).otherwise(F.col(old))

    return (joined
            .withColumn("status", F.when(has, F.when(F.col("_avail"), "running").otherwise("stopped"))
                        .otherwise(F.col("status")))
            .withColumn("health_status", F.when(has, F.when(F.col("_avail"), "healthy").otherwise("critical"))
                        .otherwise(F.col("health_status")))
            .withColumn("cpu_utilization_pct", pick("_cpu", "cpu_utilization_pct"))
            .withColumn("memory_utilization_pct", pick("_mem", "memory_utilization_pct"))
            .withColumn("storage_utilization_pct", pick("_sto", "storage_utilization_pct"))
            .withColumn("uptime_pct", pick("_up", "uptime_pct"))
            .withColumn("last_seen_at", pick("_seen", "last_seen_at"))
            .drop("_cpu", "_mem", "_sto", "_up", "_avail", "_seen"))


def readings_from(events: DataFrame) -> DataFrame:
    """One row per event and numeric field of its payload; text, booleans and nested values give none."""
    interface = payload_field("interface")
    fields = F.from_json("payload", "map<string, variant>")
    rows = events.select("raw_id", "topic", "asset_id", "site_id", "observed_at",
                         F.when(F.schema_of_variant(interface) == "STRING", F.try_variant_get(interface, "$", "string")).alias("interface"),
                         F.explode(fields).alias("metric_name", "_value"))
    number = F.to_json("_value")
    return (rows.withColumn("value", F.when(F.regexp_like(number, F.lit(_NUMBER)), number.cast("double")))
            .filter("value is not null").drop("_value"))


# ---------------------------------------------------------------- jobs


def envelope_server_metrics(spark: SparkSession, root) -> DataFrame:
    """``server.metrics`` events stored as server samples with the standard defaults."""
    est = estate(spark, root)
    rows = server_envelope_samples(accepted_events(est), est.dc_servers)
    return rows.select("server_key", "observed_at", "message_id", "cpu_utilization_percent",
                       "memory_utilization_percent", "disk_utilization_percent", "temperature_celsius",
                       "packet_loss_percent", "available")


def envelope_vm_metrics(spark: SparkSession, root) -> DataFrame:
    """``vm.metrics`` events of known VMs with all required readings, stored as VM samples."""
    return vm_samples(estate(spark, root)).select(
        "vm_key", "observed_at", "message_id", "cpu_utilization_percent", "memory_utilization_percent",
        "storage_utilization_percent", "uptime_percent", "available")


def vm_state_refresh(spark: SparkSession, root) -> DataFrame:
    """Each VM with its newest sample copied on and status and health set from availability."""
    est = estate(spark, root)
    return refresh_vms(est.dc_vms, vm_samples(est)).select(
        "vm_key", "status", "health_status", "cpu_utilization_pct", "memory_utilization_pct",
        "uptime_pct", "last_seen_at")


def latest_vm_metrics(spark: SparkSession, root, period=DEFAULT_PERIOD) -> DataFrame:
    """The newest sample per VM within the period, with its host and the host's site."""
    est = estate(spark, root)
    start, end = period
    samples = vm_samples(est).filter(F.col("observed_at").between(ts(start), ts(end)))
    hosts = (est.dc_servers.select("server_id", "server_key", "rack_id")
             .join(rack_location(est.dc_sites, est.dc_racks).select("rack_id", "site_key"), "rack_id", "left"))
    vms = est.dc_vms.select("vm_key", "server_id").join(hosts, "server_id", "left")
    return (latest_vm_samples(samples).join(vms, "vm_key", "left")
            .select("vm_key", "observed_at", "cpu_utilization_percent", "memory_utilization_percent",
                    "available", "server_key", "site_key"))


def feed_freshness(spark: SparkSession, root, server_keys=None, period=DEFAULT_PERIOD,
                   as_of=DEFAULT_AS_OF, recent_minutes: int = 20) -> DataFrame:
    """One row: servers chosen, their published events, those heard recently, VMs reporting."""
    from halyard.plans.gateway import audit

    est = estate(spark, root)
    servers = est.dc_servers.select("server_key")
    if server_keys:
        servers = servers.filter(F.col("server_key").isin(list(server_keys)))
    published = audit(est).filter(F.col("status") == "published").select(
        F.col("asset_id").alias("server_key"), "received_at")
    chosen = published.join(servers, "server_key", "left_semi")
    start, end = period
    now = ts(as_of)
    in_period = chosen.filter(F.col("received_at").between(ts(start), ts(end)))
    last = chosen.groupBy("server_key").agg(F.max("received_at").alias("last"))
    heard = last.filter((F.col("last") >= now - F.expr(f"INTERVAL {int(recent_minutes)} MINUTES"))
                        & (F.col("last") <= now))
    vms = vm_samples(est).filter(F.col("observed_at").between(ts(start), ts(end)))
    parts = tagged(servers=servers.select(), events=in_period.select(), heard=heard.select(),
                   vms=vms.select("vm_key"))
    return parts.agg(rows_of("servers").alias("servers"), rows_of("events").alias("events"),
                     rows_of("heard").alias("heard_recently"),
                     F.count_distinct(of("vms", F.col("vm_key"))).cast("long").alias("vms_reporting"))


def telemetry_coverage(spark: SparkSession, root, period=DEFAULT_PERIOD) -> DataFrame:
    """Per server: newest sample, published events and last receipt, VMs and VMs with telemetry."""
    from halyard.plans.gateway import audit
    from halyard.plans.telemetry import stored_samples

    est = estate(spark, root)
    start, end = period
    last_sample = stored_samples(est).groupBy("server_key").agg(F.max("observed_at").alias("last_sample_at"))
    published = audit(est).filter((F.col("status") == "published")
                                  & F.col("received_at").between(ts(start), ts(end)))
    events = published.groupBy(F.col("asset_id").alias("server_key")).agg(
        F.count(F.lit(1)).alias("events"), F.max("received_at").alias("last_received_at"))
    reporting = (vm_samples(est).filter(F.col("observed_at").between(ts(start), ts(end)))
                 .select("vm_key").distinct())
    vms = (est.dc_vms.select("vm_key", "server_id").filter(F.col("server_id").isNotNull())
           .join(reporting.withColumn("_r", F.lit(1)), "vm_key", "left")
           .groupBy("server_id").agg(F.count(F.lit(1)).alias("vms"),
                                     F.count(F.col("_r")).alias("vms_with_telemetry")))
    rows = (est.dc_servers.select("server_id", "server_key").join(last_sample, "server_key", "left")
            .join(events, "server_key", "left").join(vms, "server_id", "left"))
    zero = F.lit(0).cast("long")
    return rows.select("server_key", "last_sample_at", F.coalesce("events", zero).alias("events"),
                       "last_received_at", F.coalesce("vms", zero).alias("vms"),
                       F.coalesce("vms_with_telemetry", zero).alias("vms_with_telemetry"))


def metric_event_outcomes(events: DataFrame, servers: DataFrame, vms: DataFrame) -> DataFrame:
    """What happened to each accepted metric event: stored, duplicate or rejected (with reason)."""
    srv = classify_server_envelopes(events, servers)
    first = F.row_number().over(
        Window.partitionBy("asset_id", "observed_at").orderBy("received_at", "message_id"))
    srv_ok = srv.filter(F.col("reason").isNull()).withColumn("_n", first)
    srv_out = srv.filter(F.col("reason").isNotNull()).select(
        "message_id", "topic", "asset_id", F.lit("rejected").alias("outcome"), "reason").unionByName(
        srv_ok.select("message_id", "topic", "asset_id",
                      F.when(F.col("_n") == 1, "stored").otherwise("duplicate").alias("outcome"),
                      F.lit(None).cast("string").alias("reason")))
    vm = classify_vm_envelopes(events, vms)
    vm_out = vm.select("message_id", "topic", "asset_id",
                       F.when(F.col("reason").isNull(), "stored").otherwise("rejected").alias("outcome"),
                       "reason")
    return srv_out.unionByName(vm_out)


def infrastructure_metrics_ingest(spark: SparkSession, root) -> DataFrame:
    """Outcome of every accepted server and VM metric event (stored, duplicate or rejected)."""
    est = estate(spark, root)
    return metric_event_outcomes(accepted_events(est), est.dc_servers, est.dc_vms)
