"""Where every asset sits: site, rack and host.

A rack belongs to the site its ``site_id`` names, a server to its rack's
site (an unracked server belongs to no site) and a VM to its host server's
rack and site.  Alerts point at any of the four kinds through
``(entity_type, entity_id)``; :func:`asset_location` turns that into a
single equi-join instead of an OR-join across four tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.functions.common import is_open_alert


def site_keys(sites: DataFrame) -> DataFrame:
    """``site_id -> site_key, site_name``; Spark broadcasts it where it is small."""
    return sites.select("site_id", "site_key", F.col("name").alias("site_name"))


def rack_location(sites: DataFrame, racks: DataFrame) -> DataFrame:
    """One row per rack with the key and name of the site it belongs to."""
    return (racks.select("rack_id", "site_id", "room_key", "row_key", "rack_key",
                         F.col("name").alias("rack_name"))
            .join(site_keys(sites), "site_id", "left"))


def server_location(sites: DataFrame, racks: DataFrame, servers: DataFrame) -> DataFrame:
    """One row per racked server: ``server_id, rack_id, site_id, site_key, rack_key``."""
    return (servers.filter(F.col("rack_id").isNotNull()).select("server_id", "rack_id")
            .join(rack_location(sites, racks).select("rack_id", "site_id", "site_key", "rack_key"),
                  "rack_id", "inner"))


def vm_location(sites: DataFrame, racks: DataFrame, servers: DataFrame, vms: DataFrame) -> DataFrame:
    """One row per VM whose host server is racked."""
    return (vms.select("vm_id", "server_id").filter(F.col("server_id").isNotNull())
            .join(server_location(sites, racks, servers), "server_id", "inner"))


def asset_location(sites: DataFrame, racks: DataFrame, servers: DataFrame, vms: DataFrame) -> DataFrame:
    """``(entity_type, entity_id) -> site_id, rack_id, server_id`` for all four kinds.

    Assets that cannot be placed (a rack of an unknown site, an unracked
    server, an orphan VM) keep NULL placement columns.
    """
    site = sites.select(F.lit("site").alias("entity_type"), F.col("site_id").alias("entity_id"),
                        "site_id", F.lit(None).cast("long").alias("rack_id"),
                        F.lit(None).cast("long").alias("server_id"))
    rack = racks.select(F.lit("rack").alias("entity_type"), F.col("rack_id").alias("entity_id"),
                        "site_id", "rack_id", F.lit(None).cast("long").alias("server_id"))
    srv_place = rack_location(sites, racks).select("rack_id", F.col("site_id").alias("rack_site_id"))
    server = (servers.select("server_id", "rack_id")
              .join(srv_place, "rack_id", "left")
              .select(F.lit("server").alias("entity_type"), F.col("server_id").alias("entity_id"),
                      F.col("rack_site_id").alias("site_id"), "rack_id", "server_id"))
    host = server.select(F.col("server_id").alias("host_id"), F.col("site_id").alias("host_site"),
                         F.col("rack_id").alias("host_rack"))
    vm = (vms.select("vm_id", "server_id")
          .join(host, F.col("server_id") == F.col("host_id"), "left")
          .select(F.lit("vm").alias("entity_type"), F.col("vm_id").alias("entity_id"),
                  F.col("host_site").alias("site_id"), F.col("host_rack").alias("rack_id"),
                  F.col("host_id").alias("server_id")))
    placed = site.unionByName(rack).unionByName(server).unionByName(vm)
    return placed.join(site_keys(sites).select("site_id", "site_key"), "site_id", "left")


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Open and critical-open alert counts per alerted entity.

    Reducing alerts to one row per entity before any join keeps a noisy
    entity (one server raising a third of all alerts) from skewing the
    joins that place alerts in the hierarchy.
    """
    is_open = is_open_alert("status")
    return (alerts.groupBy("entity_type", "entity_id")
            .agg(F.count_if(is_open).alias("open_alerts"),
                 F.count_if(is_open & (F.col("severity") == "critical")).alias("critical_alerts")))


def vm_counts_per_host(vms: DataFrame) -> DataFrame:
    """VMs per host server, reduced before joining (VMs per host are skewed)."""
    return (vms.filter(F.col("server_id").isNotNull())
            .groupBy("server_id")
            .agg(F.count(F.lit(1)).alias("vm_count"),
                 F.count_if(F.col("monitoring_status") != "monitored").alias("unmonitored_vms")))
