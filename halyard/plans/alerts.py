"""Alert noise: which alerts another alert further up already covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.intervals import points_in_intervals
from halyard.operators.ordered import running_max
from halyard.plans.analytics import severity_rank
from halyard.sources.tables import Estate, estate

LOWEST_SEVERITY = 3


def ancestors(est: Estate) -> DataFrame:
    """``entity_type, entity_id, level, above_type, above_id`` of everything above a VM, server or rack; level 1 is nearest."""
    racks = est.dc_racks.join(est.dc_sites.select("site_id"), "site_id", "left_semi").select("rack_id", "site_id")
    racks = est.dc_racks.select("rack_id").join(racks, "rack_id", "left")
    servers = (est.dc_servers.select("server_id", F.col("rack_id").alias("_rack"))
               .join(racks.withColumn("_rack", F.col("rack_id")), "_rack", "left").drop("_rack"))
    hosts = servers.withColumnRenamed("server_id", "host_id")
    vms = (est.dc_vms.select("vm_id", F.col("server_id").alias("_host"))
           .join(hosts.withColumn("_host", F.col("host_id")), "_host", "left").drop("_host"))

    def chain(df: DataFrame, kind: str, own: str, above: list[tuple[str, str]]) -> DataFrame:
        steps = F.array(*[F.struct(F.lit(k).alias("level"), F.lit(t).alias("above_type"), F.col(c).alias("above_id"))
                          for k, (t, c) in enumerate(above, 1)])
        return df.select(F.lit(kind).alias("entity_type"), F.col(own).alias("entity_id"), F.inline(steps)).filter("above_id is not null")

    site, rack, server = ("site", "site_id"), ("rack", "rack_id"), ("server", "host_id")
    return (chain(racks, "rack", "rack_id", [site]).unionByName(chain(servers, "server", "server_id", [rack, site]))
            .unionByName(chain(vms, "vm", "vm_id", [server, rack, site])))


def cover_periods(alerts: DataFrame) -> DataFrame:
    """``above_type, above_id, rank, cover_id, cover_opened, covers_from, covers_to``: the earliest open alert at each time.

    For each severity ``rank`` only alerts at least as severe count.  An alert takes
    over when all earlier ones are resolved, so the periods of an asset never overlap.
    """
    horizon = alerts.agg(F.max("opened_at")).first()[0]
    open_until = F.coalesce("resolved_at", F.timestamp_micros(F.unix_micros(F.lit(horizon)) + 1))
    ranked = alerts.select(
        F.col("entity_type").alias("above_type"), F.col("entity_id").alias("above_id"), F.col("alert_id").alias("cover_id"),
        F.col("opened_at").alias("cover_opened"), F.least(open_until, F.timestamp_micros(F.unix_micros(F.lit(horizon)) + 1)).alias("covers_to"),
        F.explode(F.sequence(severity_rank(F.col("severity")), F.lit(LOWEST_SEVERITY))).alias("rank"))
    ordered = running_max(ranked, ["above_type", "above_id", "rank"], "cover_opened", ["cover_id"], "covers_to", "_taken")
    return (ordered.withColumn("covers_from", F.greatest("cover_opened", "_taken")).drop("_taken")
            .filter(F.col("covers_from") < F.col("covers_to")))


def alert_suppression(spark: SparkSession, root) -> DataFrame:
    """Each alert with the alert that covers it, the alert to work on, and how many others that one stands for.

    An alert is covered by one that was open on its server, rack or site when it
    opened and is at least as severe; the nearest level counts, then the earliest.
    """
    est = estate(spark, root)
    alerts = est.asset_alerts.select("alert_id", "entity_type", "entity_id", "severity", "opened_at", "resolved_at")
    if alerts.isEmpty():
        return alerts.select("alert_id", "entity_type", "severity", F.lit(None).cast("long").alias("suppressed_by"),
                             F.col("alert_id").alias("root_alert_id"), F.lit(0).cast("long").alias("suppressed_alerts"))
    below = (alerts.join(ancestors(est), ["entity_type", "entity_id"])
             .select("alert_id", "opened_at", "level", "above_type", "above_id", severity_rank(F.col("severity")).alias("rank")))
    covered = (points_in_intervals(below, cover_periods(alerts), ["above_type", "above_id", "rank"], "opened_at", "covers_from", "covers_to")
               .filter(F.col("opened_at") < F.col("covers_to"))
               .groupBy("alert_id").agg(F.min_by("cover_id", "level").alias("suppressed_by")))
    links = alerts.select("alert_id", "entity_type", "severity").join(covered, "alert_id", "left")
    # Every step leads at least one level up, so two doublings follow even a chain over all four levels.
    roots = links.select("alert_id", F.coalesce("suppressed_by", "alert_id").alias("root_alert_id"))
    for _ in range(2):
        further = roots.select(F.col("alert_id").alias("root_alert_id"), F.col("root_alert_id").alias("_further"))
        roots = roots.join(further, "root_alert_id").select("alert_id", F.col("_further").alias("root_alert_id"))
    counts = (roots.filter("alert_id != root_alert_id").groupBy(F.col("root_alert_id").alias("alert_id"))
              .agg(F.count(F.lit(1)).alias("_others")))
    return links.join(roots, "alert_id").join(counts, "alert_id", "left").select(
        "alert_id", "entity_type", "severity", "suppressed_by", "root_alert_id", F.coalesce("_others", F.lit(0)).alias("suppressed_alerts"))
