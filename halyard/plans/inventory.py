"""Inventory rollups: capacity, health and placement reports over the estate.

Every report aggregates each child table by its parent key first and joins
the small aggregates afterwards.  That avoids the fan-out of joining sites
to racks to servers to VMs before counting, and it keeps skewed children
(many VMs on one host, many alerts on one server) from concentrating in one
join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.common import (
    DEFAULT_AS_OF, criticality_rank, is_open_alert, pct, pretty_bytes, scope_filter,
    severity_rank, ts, unknown_if_blank,
)
from halyard.operators.location import (
    alert_counts, asset_location, rack_location, server_location, vm_counts_per_host,
)
from halyard.operators.tagged import of, rows_of, tagged
from halyard.sources.tables import Estate, estate


# ---------------------------------------------------------------- capacity


def server_capacity_frame(est: Estate) -> DataFrame:
    """Per server: sockets, cores, logical processors, RAM, GPUs, VRAM, local storage."""
    parts = est.server_parts
    kind = F.col("part_kind")
    cap = F.coalesce(F.col("capacity_bytes"), F.lit(0))
    per_server = parts.groupBy("server_id").agg(
        F.count_if(kind == "cpu").alias("sockets"),
        F.sum(F.when(kind == "cpu", F.coalesce(F.col("physical_cores"), F.lit(0)))).alias("physical_cores"),
        F.sum(F.when(kind == "cpu", F.coalesce(F.col("logical_processors"), F.lit(0)))).alias("logical_processors"),
        F.sum(F.when(kind == "memory", cap)).alias("ram_bytes"),
        F.count_if(kind == "gpu").alias("gpu_count"),
        F.sum(F.when(kind == "gpu", cap)).alias("vram_bytes"),
        F.sum(F.when(kind == "storage", cap)).alias("local_storage_bytes"),
    )
    measures = ["sockets", "physical_cores", "logical_processors", "ram_bytes", "gpu_count",
                "vram_bytes", "local_storage_bytes"]
    joined = est.dc_servers.select("server_id", "server_key").join(per_server, "server_id", "left")
    return joined.select("server_id", "server_key",
                         *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures])


def server_capacity(spark: SparkSession, root) -> DataFrame:
    """Per server hardware capacity summed from its components; 0 where it has none."""
    return server_capacity_frame(estate(spark, root))


# ---------------------------------------------------------------- counts


def inventory_summary(spark: SparkSession, root) -> DataFrame:
    """One count per inventory entity, always present, open alerts included."""
    est = estate(spark, root)
    parts = tagged(
        sites=est.dc_sites.select(), racks=est.dc_racks.select(), servers=est.dc_servers.select(),
        server_parts=est.server_parts.select(), vms=est.dc_vms.select(),
        pods=est.k8s_pods.select("cluster_key"), links=est.net_links.select(),
        apps=est.app_catalog.select("service_key"), alerts=est.asset_alerts.select(F.col("status").alias("alert_status")))
    counts = parts.agg(
        rows_of("sites").alias("sites"), rows_of("racks").alias("racks"), rows_of("servers").alias("servers"),
        rows_of("server_parts").alias("server_parts"), rows_of("vms").alias("virtual_machines"),
        F.count_distinct(of("pods", F.col("cluster_key"))).alias("k8s_clusters"), rows_of("pods").alias("k8s_pods"),
        rows_of("links").alias("network_links"), rows_of("apps").alias("applications"),
        F.count_distinct(of("apps", F.col("service_key"))).alias("business_services"),
        rows_of("alerts").alias("alerts"), rows_of("alerts", is_open_alert("alert_status")).alias("open_alerts"))
    names = ["sites", "racks", "servers", "server_parts", "virtual_machines", "k8s_clusters",
             "k8s_pods", "network_links", "applications", "business_services", "alerts", "open_alerts"]
    return counts.select([F.col(n).cast("long").alias(n) for n in names]).unpivot(
        [], names, "entity_type", "row_count")


def technical_hierarchy(spark: SparkSession, root) -> DataFrame:
    """Site, rack, server and VM flattened to one row per leaf; childless parents kept.

    Written as a union of four inner/anti joins instead of a left-join
    chain so that the large, host-skewed VM side is the streamed side of
    its join, where skew handling can split it.
    """
    est = estate(spark, root)
    sites = est.dc_sites.select("site_id", "site_key", F.col("health_status").alias("site_health"))
    racks = est.dc_racks.select("rack_id", "site_id", "rack_key", F.col("health_status").alias("rack_health"))
    servers = est.dc_servers.filter(F.col("rack_id").isNotNull()).select(
        "server_id", "rack_id", "server_key", F.col("health_status").alias("server_health"))
    vms = est.dc_vms.filter(F.col("server_id").isNotNull()).select(
        "server_id", "vm_key", F.col("health_status").alias("vm_health"))
    rack_rows = racks.join(F.broadcast(sites), "site_id", "inner")
    server_rows = servers.join(rack_rows, "rack_id", "inner")
    cols = ["site_key", "site_health", "rack_id", "rack_key", "rack_health", "server_key",
            "server_health", "vm_key", "vm_health"]
    with_vm = vms.join(server_rows, "server_id", "inner")
    no_vm = server_rows.join(vms.select("server_id").distinct(), "server_id", "left_anti")
    no_server = rack_rows.join(servers.select("rack_id").distinct(), "rack_id", "left_anti")
    no_rack = sites.join(racks.select("site_id").distinct(), "site_id", "left_anti")

    def fill(df):
        return df.select([F.col(c) if c in df.columns else F.lit(None).cast(
            "long" if c == "rack_id" else "string").alias(c) for c in cols])

    return fill(with_vm).unionByName(fill(no_vm)).unionByName(fill(no_server)).unionByName(fill(no_rack))


def placed_alert_counts(est: Estate) -> DataFrame:
    """Open and critical alert counts per entity, with the entity's placement."""
    loc = asset_location(est.dc_sites, est.dc_racks, est.dc_servers, est.dc_vms)
    return alert_counts(est.asset_alerts).join(loc, ["entity_type", "entity_id"], "left")


def site_overview_frame(est: Estate) -> DataFrame:
    """Per site: facility readings and counts of everything beneath it."""
    sites = est.dc_sites
    racks = est.dc_racks.groupBy("site_id").agg(F.count(F.lit(1)).alias("rack_count"))
    srv = (est.dc_servers.filter(F.col("rack_id").isNotNull())
           .select("server_id", "rack_id", "monitoring_status", "last_seen_at")
           .join(est.dc_racks.select("rack_id", "site_id"), "rack_id", "inner"))
    vm_host = vm_counts_per_host(est.dc_vms)
    srv_site = (srv.join(vm_host, "server_id", "left")
                .groupBy("site_id")
                .agg(F.count(F.lit(1)).alias("server_count"),
                     F.sum(F.coalesce("vm_count", F.lit(0))).alias("vm_count"),
                     F.count_if(F.col("monitoring_status") != "monitored").alias("unmonitored_servers"),
                     F.sum(F.coalesce("unmonitored_vms", F.lit(0))).alias("unmonitored_vms"),
                     F.max("last_seen_at").alias("last_seen_at")))
    alerts = (placed_alert_counts(est).filter(F.col("site_id").isNotNull())
              .groupBy("site_id").agg(F.sum("open_alerts").alias("open_alerts"),
                                      F.sum("critical_alerts").alias("critical_alerts")))
    joined = (sites.join(racks, "site_id", "left").join(srv_site, "site_id", "left")
              .join(alerts, "site_id", "left"))
    zero = F.lit(0).cast("long")
    return joined.select(
        "site_id", "site_key", "name", F.col("region_name").alias("region"), "environment",
        "health_status", "status",
        F.coalesce("rack_count", zero).cast("long").alias("rack_count"),
        F.coalesce("server_count", zero).cast("long").alias("server_count"),
        F.coalesce("vm_count", zero).cast("long").alias("vm_count"),
        F.coalesce("open_alerts", zero).cast("long").alias("open_alerts"),
        F.coalesce("critical_alerts", zero).cast("long").alias("critical_alerts"),
        (F.coalesce("unmonitored_servers", zero) + F.coalesce("unmonitored_vms", zero))
        .cast("long").alias("unmonitored_assets"),
        "facility_power_used_kw", "facility_power_capacity_kw",
        pct("facility_power_used_kw", "facility_power_capacity_kw").alias("power_used_pct"),
        "temperature_c", "humidity_pct", "pue", "monitoring_coverage_pct",
        F.col("owner_key").alias("owner"), "last_seen_at", "is_simulated",
        "latitude", "longitude", "tier", "city", "country")


def site_overview(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Per site: facility readings, racks, servers, VMs, open and critical alerts beneath it."""
    df = scope_filter(site_overview_frame(estate(spark, root)), site_key=site_key)
    return df.select("site_key", "name", "health_status", "rack_count", "server_count", "vm_count",
                     "open_alerts", "critical_alerts", "unmonitored_assets", "power_used_pct", "pue")


def rack_overview_frame(est: Estate) -> DataFrame:
    """Per rack: location, space, power, servers, VMs and open alerts on the rack subtree."""
    loc = rack_location(est.dc_sites, est.dc_racks)
    srv = est.dc_servers.filter(F.col("rack_id").isNotNull()).select("server_id", "rack_id")
    vm_host = vm_counts_per_host(est.dc_vms)
    per_rack = (srv.join(vm_host, "server_id", "left").groupBy("rack_id")
                .agg(F.count(F.lit(1)).alias("server_count"),
                     F.sum(F.coalesce("vm_count", F.lit(0))).alias("vm_count")))
    alerts = (placed_alert_counts(est).filter(F.col("rack_id").isNotNull())
              .groupBy("rack_id").agg(F.sum("open_alerts").alias("open_alerts")))
    racks = est.dc_racks.select("rack_id", "name", "rack_units", "used_rack_units", "max_power_watts",
                                "current_power_watts", "status", "health_status", "monitoring_status",
                                "temperature_c", "humidity_pct", "updated_at", "is_simulated")
    zero = F.lit(0).cast("long")
    return (racks.join(loc.drop("rack_name"), "rack_id", "left")
            .join(per_rack, "rack_id", "left").join(alerts, "rack_id", "left")
            .select("rack_id", "site_key", "site_name", "room_key", "row_key", "rack_key", "name",
                    F.col("room_key").alias("room_name"), F.col("row_key").alias("row_name"),
                    "health_status", "status", "rack_units", "used_rack_units", "max_power_watts",
                    "current_power_watts", "temperature_c", "humidity_pct", "monitoring_status",
                    F.coalesce("server_count", zero).cast("long").alias("server_count"),
                    F.coalesce("vm_count", zero).cast("long").alias("vm_count"),
                    F.coalesce("open_alerts", zero).cast("long").alias("open_alerts"),
                    "updated_at", "is_simulated"))


def rack_overview(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Per rack: location, space, server and VM counts, open alerts on rack, servers and VMs."""
    df = scope_filter(rack_overview_frame(estate(spark, root)), site_key=site_key)
    return df.select("rack_id", "site_key", "site_name", "room_key", "row_key", "rack_key",
                     "rack_units", "used_rack_units", "server_count", "vm_count", "open_alerts")


def server_overview_frame(est: Estate) -> DataFrame:
    """Per racked server: location, capacity, newest sample, VMs, open alerts, owner."""
    from halyard.plans.telemetry import latest_samples

    loc = rack_location(est.dc_sites, est.dc_racks).select("rack_id", "site_key", "site_name",
                                                           "rack_key", "rack_name")
    servers = est.dc_servers.filter(F.col("rack_id").isNotNull()).drop("site_key")
    cap = server_capacity_frame(est).drop("server_key")
    newest = latest_samples(est).select(
        "server_key", "cpu_utilization_percent", "memory_utilization_percent",
        "disk_utilization_percent", "temperature_celsius", "power_consumption_watts",
        "uptime_percent", "available", F.col("observed_at").alias("sampled_at"))
    vm_host = vm_counts_per_host(est.dc_vms).select("server_id", "vm_count")
    counts = alert_counts(est.asset_alerts)
    own_alerts = counts.filter(F.col("entity_type") == "server").select(
        F.col("entity_id").alias("server_id"), F.col("open_alerts").alias("_own"))
    vm_alerts = (counts.filter(F.col("entity_type") == "vm")
                 .join(est.dc_vms.select(F.col("vm_id").alias("entity_id"), "server_id"), "entity_id")
                 .filter(F.col("server_id").isNotNull())
                 .groupBy("server_id").agg(F.sum("open_alerts").alias("_vm")))
    zero = F.lit(0).cast("long")
    rows = (servers.join(loc, "rack_id", "inner").join(cap, "server_id", "left")
            .join(newest, "server_key", "left").join(vm_host, "server_id", "left")
            .join(own_alerts, "server_id", "left").join(vm_alerts, "server_id", "left"))
    return rows.select(
        "server_id", "server_key", "site_key", "site_name", "rack_id", "rack_key", "rack_name",
        "hostname", "health_status", "status", "environment", "criticality", "monitoring_status",
        "manufacturer", "model", "operating_system", "sockets", "physical_cores", "logical_processors",
        "ram_bytes", "local_storage_bytes", "gpu_count", "cpu_utilization_percent",
        "memory_utilization_percent", "disk_utilization_percent", "temperature_celsius",
        "power_consumption_watts", "uptime_percent", "available", "sampled_at",
        F.coalesce("vm_count", zero).cast("long").alias("vm_count"),
        (F.coalesce("_own", zero) + F.coalesce("_vm", zero)).cast("long").alias("open_alerts"),
        F.col("owner_key").alias("owner"), "owner_key", "business_service", "warranty_expiry",
        "end_of_support", "last_seen_at", "is_simulated")


def server_overview(spark: SparkSession, root, site_key: str | None = None,
                    rack_key: str | None = None, server_key: str | None = None) -> DataFrame:
    """Per racked server: location, capacity, newest sample, VM count and open alerts."""
    df = scope_filter(server_overview_frame(estate(spark, root)), site_key=site_key,
                      rack_key=rack_key, server_key=server_key)
    return df.select("server_key", "site_key", "rack_key", "hostname", "status", "logical_processors",
                     "ram_bytes", "cpu_utilization_percent", "memory_utilization_percent", "vm_count",
                     "open_alerts", "owner_key", "warranty_expiry")


def vm_overview_frame(est: Estate) -> DataFrame:
    """Per VM on a racked host: placement, size, utilization, backup state, own open alerts."""
    hosts = (est.dc_servers.filter(F.col("rack_id").isNotNull())
             .select("server_id", "rack_id", "server_key", F.col("hostname").alias("physical_host"))
             .join(rack_location(est.dc_sites, est.dc_racks).select(
                 "rack_id", "site_key", "site_name", "rack_key", "rack_name"), "rack_id", "inner"))
    own = (alert_counts(est.asset_alerts).filter(F.col("entity_type") == "vm")
           .select(F.col("entity_id").alias("vm_id"), F.col("open_alerts").alias("_open")))
    rows = est.dc_vms.join(hosts, "server_id", "inner").join(own, "vm_id", "left")
    return rows.select(
        "vm_id", "vm_key", "site_key", "site_name", "rack_key", "rack_name", "server_id", "server_key",
        "physical_host", "name", "hostname", "hypervisor_key", "health_status", "status",
        "environment", "criticality", "monitoring_status", "vcpu_count", "memory_bytes",
        "provisioned_storage_bytes", "cpu_utilization_pct", "memory_utilization_pct",
        "storage_utilization_pct", "uptime_pct", "snapshot_count", "backup_status",
        "operating_system", F.coalesce("_open", F.lit(0)).cast("long").alias("open_alerts"),
        F.col("owner_key").alias("owner"), "last_seen_at", "is_simulated")


def vm_overview(spark: SparkSession, root, site_key: str | None = None,
                server_key: str | None = None) -> DataFrame:
    """Per VM on a racked host: placement, size, utilization, backup state and own open alerts."""
    df = scope_filter(vm_overview_frame(estate(spark, root)), site_key=site_key, server_key=server_key)
    return df.select("vm_key", "site_key", "rack_key", "server_key", "name", "status", "vcpu_count",
                     "memory_bytes", "cpu_utilization_pct", "memory_utilization_pct",
                     "storage_utilization_pct", "backup_status", "open_alerts")


# ---------------------------------------------------------------- network devices and sites


def link_ends(links: DataFrame) -> DataFrame:
    """Each link once per distinct device at its ends, with the end's site and interface."""
    ends = F.array(
        F.struct(F.col("source_device_key").alias("device_key"), F.lit("source").alias("role"),
                 F.col("site_key").alias("end_site"), F.col("source_interface").alias("interface")),
        F.struct(F.col("target_device_key").alias("device_key"), F.lit("target").alias("role"),
                 F.col("target_site_key").alias("end_site"), F.col("target_interface").alias("interface")))
    return (links.select("link_key", "status", "scope", F.explode(ends).alias("e"))
            .select("link_key", "status", "scope", "e.*")
            .filter(F.col("device_key").isNotNull()))


def device_sites(links: DataFrame) -> DataFrame:
    """Each device seen in the link table with the site it belongs to.

    The site of the links where the device is the source, else of those
    where it is the target; the smallest when several.
    """
    ends = link_ends(links)
    return ends.groupBy("device_key").agg(
        F.coalesce(F.min(F.when(F.col("role") == "source", F.col("end_site"))),
                   F.min(F.when(F.col("role") == "target", F.col("end_site")))).alias("site_key"))


def network_device_overview(spark: SparkSession, root) -> DataFrame:
    """Per device in the link table: site, interfaces used, links at either end, links not up."""
    ends = link_ends(estate(spark, root).net_links)
    return ends.groupBy("device_key").agg(
        F.coalesce(F.min(F.when(F.col("role") == "source", F.col("end_site"))),
                   F.min(F.when(F.col("role") == "target", F.col("end_site")))).alias("site_key"),
        F.count_distinct("interface").alias("interface_count"),
        F.count_distinct("link_key").alias("link_count"),
        F.count_distinct(F.when(F.col("status") != "up", F.col("link_key"))).alias("links_not_up"))


def backbone_per_site(links: DataFrame) -> DataFrame:
    """Inter-site links counted once per site at either end."""
    bb = links.filter(F.col("scope") == "inter_data_center")
    sides = bb.select("link_key", F.explode(F.array_distinct(F.array_compact(
        F.array("site_key", "target_site_key")))).alias("site_key"))
    return sides.groupBy("site_key").agg(F.count_distinct("link_key").alias("backbone_links"))


def site_stack_frame(est: Estate) -> DataFrame:
    """Per site: ten counts across network, compute, Kubernetes and applications."""
    sites = est.dc_sites.select("site_id", "site_key", "health_status")
    links = est.net_links
    devices = device_sites(links)
    switches = devices.groupBy("site_key").agg(
        F.count_if(F.col("device_key").contains("-core-0")).alias("core_switches"),
        F.count_if(F.col("device_key").contains("-acc-")).alias("access_switches"))
    srv = server_location(est.dc_sites, est.dc_racks, est.dc_servers)
    vm_host = vm_counts_per_host(est.dc_vms).select("server_id", "vm_count")
    compute = (srv.join(vm_host, "server_id", "left").groupBy("site_key")
               .agg(F.count(F.lit(1)).alias("servers"), F.sum(F.coalesce("vm_count", F.lit(0))).alias("vms")))
    k8s = (est.k8s_pods.groupBy(F.col("cluster_site_key").alias("site_key"))
           .agg(F.count_distinct("cluster_key").alias("clusters"),
                F.count_distinct("node_name").alias("nodes"),
                F.count(F.lit(1)).alias("pods")))
    apps = (est.app_catalog.select("application_key", F.explode(F.array_distinct("site_keys")).alias("site_key"))
            .groupBy("site_key").agg(F.count_distinct("application_key").alias("applications")))
    attach = (links.filter((F.col("scope") == "server_access") & (F.col("status") == "up"))
              .groupBy("site_key").agg(F.count(F.lit(1)).alias("attachments_up")))
    joined = sites
    for part in (switches, compute, k8s, apps, backbone_per_site(links), attach):
        joined = joined.join(part, "site_key", "left")
    counts = ["core_switches", "access_switches", "servers", "vms", "clusters", "nodes", "pods",
              "applications", "backbone_links", "attachments_up"]
    return joined.select("site_key", "health_status",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def site_stack_summary(spark: SparkSession, root) -> DataFrame:
    """Per site, ten counts across the network, compute, Kubernetes and application stack."""
    return site_stack_frame(estate(spark, root)).drop("health_status")


def facility_overview(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Per site: location text, tier, rooms, racks, power and cooling in MW, load and backbone links."""
    est = estate(spark, root)
    racks = est.dc_racks.groupBy("site_id").agg(F.count(F.lit(1)).alias("racks"))
    rows = (est.dc_sites.join(racks, "site_id", "left")
            .join(backbone_per_site(est.net_links), "site_key", "left"))
    df = rows.select(
        "site_key", F.concat_ws(", ", "city", "country").alias("location"),
        F.coalesce("tier", F.lit("Not classified")).alias("tier"),
        F.size("room_keys").cast("int").alias("rooms"),
        F.coalesce("racks", F.lit(0)).cast("long").alias("racks"),
        (F.col("facility_power_capacity_kw") / 1000.0).alias("power_mw"),
        (F.col("cooling_capacity_kw") / 1000.0).alias("cooling_mw"),
        pct("facility_power_used_kw", "facility_power_capacity_kw", 1).alias("load_pct"),
        F.coalesce("backbone_links", F.lit(0)).cast("long").alias("backbone_links"))
    return scope_filter(df, site_key=site_key)


def facility_kpis(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """One row: sites, racks, total power capacity and use, mean PUE, backbone links not up."""
    est = estate(spark, root)
    sites = scope_filter(est.dc_sites, site_key=site_key)
    racks = est.dc_racks.join(sites.select("site_id"), "site_id", "left_semi")
    bb = est.net_links.filter(F.col("scope") == "inter_data_center")
    if site_key and site_key != "All":
        bb = bb.filter((F.col("site_key") == site_key) | (F.col("target_site_key") == site_key))
    parts = tagged(sites=sites.select("facility_power_capacity_kw", "facility_power_used_kw", "pue"),
                   racks=racks.select(), links=bb.select(F.col("status").alias("link_status")))
    return parts.agg(
        rows_of("sites").alias("sites"), rows_of("racks").alias("racks"),
        F.sum(of("sites", F.col("facility_power_capacity_kw"))).alias("power_capacity_kw"),
        F.sum(of("sites", F.col("facility_power_used_kw"))).alias("power_used_kw"),
        F.avg(of("sites", F.col("pue"))).alias("mean_pue"),
        rows_of("links", F.col("link_status") != "up").alias("backbone_not_up"))


def site_map(spark: SparkSession, root) -> DataFrame:
    """Sites with coordinates, with their rack and server counts."""
    est = estate(spark, root)
    racks = est.dc_racks.groupBy("site_id").agg(F.count(F.lit(1)).alias("racks"))
    servers = (server_location(est.dc_sites, est.dc_racks, est.dc_servers)
               .groupBy("site_id").agg(F.count(F.lit(1)).alias("servers")))
    sites = est.dc_sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (sites.join(racks, "site_id", "left").join(servers, "site_id", "left")
            .select("site_key", "name", "latitude", "longitude", "status",
                    F.coalesce("racks", F.lit(0)).cast("long").alias("racks"),
                    F.coalesce("servers", F.lit(0)).cast("long").alias("servers")))


def rack_capacity(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Per rack: free units, space used %, power in kW and power used %, true division."""
    racks = estate(spark, root).dc_racks
    df = racks.select(
        "rack_id", "rack_key", "site_key",
        (F.col("rack_units") - F.col("used_rack_units")).cast("int").alias("free_units"),
        pct("used_rack_units", "rack_units", 1).alias("space_used_pct"),
        (F.col("current_power_watts") / 1000.0).alias("power_kw"),
        pct("current_power_watts", "max_power_watts", 1).alias("power_used_pct"))
    return scope_filter(df, site_key=site_key)


def node_hosts(est: Estate) -> DataFrame:
    """Each pod with the physical server its node runs on (bare metal or VM host)."""
    vm_host = est.dc_vms.select(F.col("vm_id").alias("node_vm_id"), F.col("server_id").alias("_vm_host"))
    return (est.k8s_pods.join(vm_host, "node_vm_id", "left")
            .withColumn("host_server_id", F.coalesce("node_server_id", "_vm_host")).drop("_vm_host"))


def rack_health_summary(spark: SparkSession, root) -> DataFrame:
    """Per rack: access switches, servers, VMs, nodes, pods and server health classes."""
    est = estate(spark, root)
    servers = est.dc_servers.filter(F.col("rack_id").isNotNull())
    status, health = F.col("status"), F.col("health_status")
    srv = servers.groupBy("rack_id").agg(
        F.count(F.lit(1)).alias("servers"),
        F.count_if((status == "active") & (health == "healthy")).alias("servers_up"),
        F.count_if((status == "maintenance") | health.isin("warning", "degraded")).alias("servers_warning"),
        F.count_if((status == "failed") | (health == "critical")).alias("servers_down"))
    rack_of = servers.select("server_id", "rack_id")
    vms = (vm_counts_per_host(est.dc_vms).join(rack_of, "server_id", "inner")
           .groupBy("rack_id").agg(F.sum("vm_count").alias("vms")))
    switches = (est.net_links.filter(F.col("scope") == "server_access")
                .select("server_id", "source_device_key").join(rack_of, "server_id", "inner")
                .groupBy("rack_id").agg(F.count_distinct("source_device_key").alias("access_switches")))
    k8s = (node_hosts(est).join(rack_of.withColumnRenamed("server_id", "host_server_id"),
                                "host_server_id", "inner")
           .groupBy("rack_id").agg(F.count_distinct("node_name").alias("nodes"),
                                   F.count(F.lit(1)).alias("pods")))
    rows = est.dc_racks.select("rack_id")
    for part in (switches, srv, vms, k8s):
        rows = rows.join(part, "rack_id", "left")
    counts = ["access_switches", "servers", "vms", "nodes", "pods", "servers_up", "servers_warning",
              "servers_down"]
    out = rows.select("rack_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return out.withColumn("health_pct", pct("servers_up", "servers", 1))


def attached_servers(est: Estate) -> DataFrame:
    """Distinct servers with at least one server-access link, with the link's site."""
    return (est.net_links.filter((F.col("scope") == "server_access") & F.col("server_id").isNotNull())
            .select("server_id", "site_key").distinct())


def rack_server_state(spark: SparkSession, root) -> DataFrame:
    """Per rack: attached servers in exclusive down, warning and up classes, and the worst."""
    from halyard.plans.telemetry import latest_samples

    est = estate(spark, root)
    attached = attached_servers(est).select("server_id").distinct()
    avail = latest_samples(est).select("server_key", F.col("available").alias("_avail"))
    srv = (est.dc_servers.filter(F.col("rack_id").isNotNull())
           .join(attached, "server_id", "left_semi").join(avail, "server_key", "left"))
    status, health = F.col("status"), F.col("health_status")
    cls = (F.when((status == "failed") | (health == "critical") | (F.col("_avail") == F.lit(False)), "down")
           .when((status == "maintenance") | health.isin("warning", "degraded"), "warning")
           .otherwise("up"))
    per = srv.withColumn("cls", cls).groupBy("rack_id").agg(
        F.count_if(F.col("cls") == "down").alias("down"),
        F.count_if(F.col("cls") == "warning").alias("warning"),
        F.count_if(F.col("cls") == "up").alias("up"))
    return per.withColumn("rack_state", F.when(F.col("down") > 0, "down")
                          .when(F.col("warning") > 0, "warning").otherwise("up"))


def site_alarm_summary(spark: SparkSession, root) -> DataFrame:
    """Per site: critical and warning attached servers and their summed open alerts."""
    est = estate(spark, root)
    own = (alert_counts(est.asset_alerts).filter(F.col("entity_type") == "server")
           .select(F.col("entity_id").alias("server_id"), "open_alerts"))
    rows = (attached_servers(est)
            .join(est.dc_servers.select("server_id", "health_status"), "server_id", "inner")
            .join(own, "server_id", "left"))
    return rows.groupBy("site_key").agg(
        F.count_if(F.col("health_status") == "critical").alias("critical_servers"),
        F.count_if(F.col("health_status") == "warning").alias("warning_servers"),
        F.coalesce(F.sum("open_alerts"), F.lit(0)).cast("long").alias("open_alerts"))


def assets_requiring_attention(spark: SparkSession, root, as_of=DEFAULT_AS_OF,
                               site_key: str | None = None) -> DataFrame:
    """Servers that are not active, silent, unmonitored, near or past warranty, or alerting."""
    est = estate(spark, root)
    now = ts(as_of)
    own = (alert_counts(est.asset_alerts).filter(F.col("entity_type") == "server")
           .select(F.col("entity_id").alias("server_id"), "open_alerts"))
    servers = scope_filter(est.dc_servers, site_key=site_key).join(own, "server_id", "left")
    open_n = F.coalesce("open_alerts", F.lit(0)).cast("long")
    reasons = F.array_compact(F.array(
        F.when(F.col("status") != "active", F.lit("not_active")),
        F.when(F.col("last_seen_at").isNull() | (F.col("last_seen_at") < now - F.expr("INTERVAL 30 MINUTES")),
               F.lit("stale")),
        F.when(F.col("monitoring_status") != "monitored", F.lit("unmonitored")),
        F.when(F.col("warranty_expiry") <= F.to_date(now + F.expr("INTERVAL 365 DAYS")), F.lit("warranty")),
        F.when(open_n > 0, F.lit("alerting"))))
    rows = servers.select("server_key", "status", open_n.alias("open_alerts"), reasons.alias("reasons"))
    order = F.when(F.col("status") == "failed", 0).when(F.col("status") == "maintenance", 1).otherwise(2)
    return (rows.filter(F.size("reasons") > 0)
            .orderBy(order, F.col("open_alerts").desc(), F.col("server_key")))


def estate_kpis(spark: SparkSession, root) -> DataFrame:
    """One row: sites, racks, servers, VMs, open alerts, unmonitored assets, pods, applications."""
    est = estate(spark, root)
    unmonitored = F.col("monitoring_status") != "monitored"
    parts = tagged(sites=est.dc_sites.select(), racks=est.dc_racks.select(),
                   servers=est.dc_servers.select("monitoring_status"), vms=est.dc_vms.select("monitoring_status"),
                   alerts=est.asset_alerts.select(F.col("status").alias("alert_status")),
                   pods=est.k8s_pods.select(), apps=est.app_catalog.select("application_key"))
    return parts.agg(
        rows_of("sites").alias("sites"), rows_of("racks").alias("racks"), rows_of("servers").alias("servers"),
        rows_of("vms").alias("vms"), rows_of("alerts", is_open_alert("alert_status")).alias("open_alerts"),
        (rows_of("servers", unmonitored) + rows_of("vms", unmonitored)).alias("unmonitored_assets"),
        rows_of("pods").alias("pods"),
        F.count_distinct(of("apps", F.col("application_key"))).cast("long").alias("applications"))


def rack_kpis(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """One row over racks: counts, and space and power used as ratios of sums."""
    racks = scope_filter(rack_overview_frame(estate(spark, root)), site_key=site_key)
    has_max = F.col("max_power_watts").isNotNull()
    agg = racks.agg(
        F.count(F.lit(1)).alias("racks"), F.sum("server_count").alias("servers"),
        F.sum("vm_count").alias("vms"), F.sum("open_alerts").alias("open_alerts"),
        F.sum("used_rack_units").alias("_used"), F.sum("rack_units").alias("_units"),
        F.sum(F.when(has_max, F.col("current_power_watts"))).alias("_cur"),
        F.sum(F.when(has_max, F.col("max_power_watts"))).alias("_max"))
    return agg.select(
        F.col("racks").cast("long"), F.coalesce("servers", F.lit(0)).cast("long").alias("servers"),
        F.coalesce("vms", F.lit(0)).cast("long").alias("vms"),
        F.coalesce("open_alerts", F.lit(0)).cast("long").alias("open_alerts"),
        pct("_used", "_units").alias("space_used_pct"), pct("_cur", "_max").alias("power_used_pct"))


def server_kpis(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """One row over racked servers: counts, mean newest CPU and memory, alerts, unmonitored."""
    rows = scope_filter(server_overview_frame(estate(spark, root)), site_key=site_key)
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("servers"),
        F.coalesce(F.sum("vm_count"), F.lit(0)).cast("long").alias("vms"),
        F.avg("cpu_utilization_percent").alias("mean_cpu"),
        F.avg("memory_utilization_percent").alias("mean_memory"),
        F.coalesce(F.sum("open_alerts"), F.lit(0)).cast("long").alias("open_alerts"),
        F.count_if(F.col("monitoring_status") != "monitored").cast("long").alias("unmonitored"))


def vm_kpis(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """One row over VMs on racked hosts: counts, running, mean CPU and memory, alerts, unprotected."""
    rows = scope_filter(vm_overview_frame(estate(spark, root)), site_key=site_key)
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("vms"),
        F.count_if(F.col("status") == "running").cast("long").alias("running"),
        F.avg("cpu_utilization_pct").alias("mean_cpu"),
        F.avg("memory_utilization_pct").alias("mean_memory"),
        F.coalesce(F.sum("open_alerts"), F.lit(0)).cast("long").alias("open_alerts"),
        F.count_if(F.coalesce(F.col("backup_status") != "protected", F.lit(True))).cast("long")
        .alias("unprotected"))


def operations_summary(spark: SparkSession, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of 25 operations figures over sites, racks, servers, VMs and alerts.

    Asset counts, rack utilization as ratios of sums, status splits, the
    healthy-server share, and alert splits: open, critical, warning,
    acknowledged, site alerts opened in the last 24 hours ("security
    events"), open warnings ("predicted issues") and open alerts that name
    a metric ("detected anomalies").
    """
    est = estate(spark, root)
    now = ts(as_of)
    parts = tagged(
        sites=est.dc_sites.select("status"),
        racks=est.dc_racks.select("used_rack_units", "rack_units", "current_power_watts", "max_power_watts"),
        servers=est.dc_servers.select("status", "health_status"),
        vms=est.dc_vms.select("status", "health_status"),
        alerts=est.asset_alerts.select("status", "severity", "entity_type", "opened_at", "metric_name"))
    status, health, severity = F.col("status"), F.col("health_status"), F.col("severity")
    is_open = is_open_alert()
    recent = (F.col("entity_type") == "site") & (F.col("opened_at") >= now - F.expr("INTERVAL 24 HOURS")) & (
        F.col("opened_at") <= now)
    wide = parts.agg(
        rows_of("sites").alias("sites"), rows_of("sites", status == "active").alias("active_sites"),
        rows_of("racks").alias("racks"),
        F.sum(of("racks", F.col("used_rack_units"))).alias("_used"), F.sum(of("racks", F.col("rack_units"))).alias("_units"),
        F.sum(of("racks", F.when(F.col("max_power_watts").isNotNull(), F.col("current_power_watts")))).alias("_cur"),
        F.sum(of("racks", F.col("max_power_watts"))).alias("_max"),
        rows_of("servers").alias("servers"), rows_of("servers", status == "active").alias("active_servers"),
        rows_of("servers", status == "maintenance").alias("maintenance_servers"),
        rows_of("servers", status == "failed").alias("failed_servers"),
        rows_of("servers", health == "healthy").alias("healthy_servers"),
        rows_of("servers", health == "warning").alias("warning_servers"),
        rows_of("servers", health == "critical").alias("critical_servers"),
        rows_of("vms").alias("vms"), rows_of("vms", status == "running").alias("running_vms"),
        rows_of("vms", status == "stopped").alias("stopped_vms"),
        rows_of("vms", health == "critical").alias("critical_vms"),
        rows_of("alerts", is_open).alias("open_alerts"),
        rows_of("alerts", is_open & (severity == "critical")).alias("critical_alerts"),
        rows_of("alerts", is_open & (severity == "warning")).alias("warning_alerts"),
        rows_of("alerts", status == "acknowledged").alias("acknowledged_alerts"),
        rows_of("alerts", status == "resolved").alias("resolved_alerts"),
        rows_of("alerts", recent).alias("security_events"),
        rows_of("alerts", (status == "open") & (severity == "warning")).alias("predicted_issues"),
        rows_of("alerts", (status == "open") & F.col("metric_name").isNotNull()).alias("detected_anomalies"))
    longs = ["sites", "active_sites", "racks", "servers", "active_servers", "maintenance_servers",
             "failed_servers", "healthy_servers", "warning_servers", "critical_servers", "vms",
             "running_vms", "stopped_vms", "critical_vms", "open_alerts", "critical_alerts",
             "warning_alerts", "acknowledged_alerts", "resolved_alerts", "security_events",
             "predicted_issues", "detected_anomalies"]
    return wide.select(*[F.col(c).cast("long").alias(c) for c in longs],
                       pct("_used", "_units").alias("rack_space_used_pct"),
                       pct("_cur", "_max").alias("rack_power_used_pct"),
                       pct("healthy_servers", "servers", 1).alias("healthy_server_pct"))


# ---------------------------------------------------------------- Kubernetes


def cluster_overview(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Per cluster and in total: nodes, namespaces, workloads, pods and pods not Running."""
    pods = scope_filter(estate(spark, root).k8s_pods, cluster_site_key=site_key)
    per = pods.groupBy("cluster_key").agg(
        F.count_distinct("node_name").alias("nodes"),
        F.count_distinct("namespace").alias("namespaces"),
        F.count_distinct(F.when(F.col("workload_name").isNotNull(),
                                F.struct("namespace", "workload_name"))).alias("workloads"),
        F.count(F.lit(1)).alias("pods"),
        F.count_if(F.coalesce(F.col("phase") != "Running", F.lit(True))).alias("not_running_pods"))
    counts = ["nodes", "namespaces", "workloads", "pods", "not_running_pods"]
    per = per.select("cluster_key", *[F.col(c).cast("long").alias(c) for c in counts])
    total = per.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]).select(
        F.lit("TOTAL").alias("cluster_key"), *counts)
    return per.unionByName(total)


def pod_inventory(spark: SparkSession, root, site_key: str | None = None,
                  cluster_key: str | None = None, namespace: str | None = None) -> DataFrame:
    """One row per pod and container, with cluster, namespace, workload and node."""
    pods = scope_filter(estate(spark, root).k8s_pods, cluster_site_key=site_key,
                        cluster_key=cluster_key, namespace=namespace)
    rows = pods.select("*", F.explode_outer("containers").alias("c"))
    order = F.when(F.col("phase") == "Failed", 0).when(F.col("phase") == "Pending", 1).otherwise(2)
    return (rows.select("pod_uid", F.col("c.container_key").alias("container_key"), "cluster_site_key",
                        "cluster_key", "namespace", "name", "phase", "workload_name", "desired_replicas",
                        "node_name", F.col("c.image").alias("image"),
                        F.col("c.status").alias("container_status"))
            .orderBy(order, "cluster_key", "namespace", "name", "pod_uid", "container_key"))


def pod_health(spark: SparkSession, root) -> DataFrame:
    """Pods per phase (blank as Unknown) with an unhealthy flag for all but Running and Succeeded."""
    pods = estate(spark, root).k8s_pods
    phase = unknown_if_blank("phase")
    return (pods.groupBy(phase.alias("phase")).agg(F.count(F.lit(1)).alias("pods"))
            .withColumn("unhealthy", ~F.col("phase").isin("Running", "Succeeded")))


def link_pods_to_workloads(spark: SparkSession, root) -> DataFrame:
    """Per workload: desired replicas, available (Running) replicas and pod count."""
    pods = estate(spark, root).k8s_pods.filter(F.col("workload_name").isNotNull())
    return pods.groupBy("cluster_key", "namespace", "workload_name").agg(
        F.max("desired_replicas").alias("desired_replicas"),
        F.count_if(F.col("phase") == "Running").alias("available_replicas"),
        F.count(F.lit(1)).alias("pod_count"))


# ---------------------------------------------------------------- applications


def app_sites(est: Estate) -> DataFrame:
    """Application to hosting site, one row per distinct pair (site keys as listed)."""
    return (est.app_catalog.select("application_key", F.explode("site_keys").alias("site_key"))
            .distinct())


def application_portfolio(spark: SparkSession, root) -> DataFrame:
    """Per hosted application: components, sorted hosting site names and owner; critical first."""
    est = estate(spark, root)
    apps = est.app_catalog
    hosted = apps.filter(F.size("site_keys") > 0)
    names = (app_sites(est).join(F.broadcast(est.dc_sites.select("site_key", F.col("name").alias("site_name"))),
                                 "site_key", "inner")
             .groupBy("application_key")
             .agg(F.array_join(F.array_sort(F.collect_set("site_name")), ", ").alias("sites")))
    comps = (apps.select("application_key", F.explode("components").alias("c"))
             .groupBy("application_key").agg(F.count_distinct("c.component_key").alias("component_count")))
    rows = hosted.join(comps, "application_key", "left").join(names, "application_key", "left")
    return (rows.select("application_key", "name", "criticality",
                        F.coalesce("component_count", F.lit(0)).cast("long").alias("component_count"),
                        "sites", "owner_key")
            .orderBy(F.when(F.col("criticality") == "critical", 0)
                     .when(F.col("criticality") == "high", 1).otherwise(2), "name", "application_key"))


def application_kpis(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """One row: applications, components, critical, not active, hosting sites, business services."""
    apps = estate(spark, root).app_catalog
    scoped = apps if not site_key or site_key == "All" else apps.filter(F.array_contains("site_keys", site_key))
    parts = tagged(
        apps=scoped.select("application_key", "criticality", "status"),
        components=scoped.select(F.explode("components.component_key").alias("component_key")),
        sites=scoped.select(F.explode("site_keys").alias("hosting_site")),
        services=apps.select("service_key"))
    key = F.col("application_key")
    return parts.agg(
        F.count_distinct(of("apps", key)).alias("applications"),
        F.count_distinct(of("components", F.col("component_key"))).alias("components"),
        F.count_distinct(of("apps", F.when(F.col("criticality") == "critical", key))).alias("critical"),
        F.count_distinct(of("apps", F.when(F.col("status") != "active", key))).alias("not_active"),
        F.count_distinct(of("sites", F.col("hosting_site"))).alias("sites"),
        F.count_distinct(of("services", F.col("service_key"))).alias("business_services"),
    ).select(*[F.col(c).cast("long").alias(c) for c in
               ["applications", "components", "critical", "not_active", "sites", "business_services"]])


def application_inventory_frame(est: Estate) -> DataFrame:
    """Application by hosting site by component, with owner, endpoints and business service."""
    apps = est.app_catalog
    per_site = apps.select("application_key", "name", "application_type", "environment", "criticality",
                           "status", "owner_key", "service_key", "service_name", "updated_at",
                           "is_simulated", "components", F.explode("site_keys").alias("site_key"))
    rows = per_site.select("*", F.explode_outer("components").alias("c")).drop("components")
    sites = est.dc_sites.select("site_key", F.col("name").alias("site_name"))
    return rows.join(sites, "site_key", "left").select(
        "application_key", "site_key", "site_name", F.col("c.component_key").alias("component_key"),
        F.col("c.name").alias("component_name"), F.col("c.component_type").alias("component_type"),
        F.array_join("c.listen_endpoints", ", ").alias("endpoints"), "owner_key", "service_key",
        "service_name", F.col("name").alias("application"), "application_type", "environment",
        "criticality", "status", "updated_at", "is_simulated")


def application_inventory(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Application x hosting site x component, with owner, endpoints and business service."""
    df = scope_filter(application_inventory_frame(estate(spark, root)), site_key=site_key)
    return df.select("application_key", "site_key", "component_key", "component_type", "endpoints",
                     "owner_key", "service_key", "service_name")


def business_service_catalog(spark: SparkSession, root) -> DataFrame:
    """Business services with owner and tier, most critical first."""
    apps = estate(spark, root).app_catalog.filter(F.col("service_key").isNotNull())
    rows = apps.groupBy("service_key").agg(
        F.max("service_name").alias("service_name"),
        F.max(F.when(F.col("service_criticality").isNotNull(), F.struct(
            (-criticality_rank("service_criticality")).alias("rank"), F.col("service_criticality").alias("name"))))["name"]
        .alias("service_criticality"),
        F.max("service_tier").alias("service_tier"),
        F.count_distinct("application_key").alias("applications"),
        F.array_join(F.array_sort(F.collect_set("owner_key")), ", ").alias("owners"))
    return rows.orderBy(criticality_rank("service_criticality"), "service_key")


# ---------------------------------------------------------------- listings


def server_counts_by_vendor(spark: SparkSession, root) -> DataFrame:
    """Servers per manufacturer (trimmed, case kept), blank or missing as Unknown."""
    servers = estate(spark, root).dc_servers
    return (servers.groupBy(unknown_if_blank("manufacturer").alias("manufacturer"))
            .agg(F.count(F.lit(1)).alias("servers"))
            .orderBy(F.col("servers").desc(), "manufacturer"))


def server_counts_by_model(spark: SparkSession, root) -> DataFrame:
    """Servers per manufacturer and model, each blank or missing as Unknown."""
    servers = estate(spark, root).dc_servers
    return (servers.groupBy(unknown_if_blank("manufacturer").alias("manufacturer"),
                            unknown_if_blank("model").alias("model"))
            .agg(F.count(F.lit(1)).alias("servers"))
            .orderBy(F.col("servers").desc(), "manufacturer", "model"))


def vm_listing(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """VMs on racked hosts with hypervisor, host name and a readable memory size."""
    est = estate(spark, root)
    hosts = (est.dc_servers.filter(F.col("rack_id").isNotNull())
             .select("server_id", "rack_id", F.col("hostname").alias("host_hostname"))
             .join(rack_location(est.dc_sites, est.dc_racks).select("rack_id", "site_key"), "rack_id", "inner"))
    rows = est.dc_vms.join(hosts, "server_id", "inner")
    df = rows.select("vm_key", "name", "hypervisor_key", "host_hostname", "site_key", "vcpu_count",
                     "memory_bytes", "provisioned_storage_bytes",
                     pretty_bytes("memory_bytes").alias("memory_text"))
    return scope_filter(df, site_key=site_key)


def open_alerts_frame(est: Estate) -> DataFrame:
    return est.asset_alerts.filter(is_open_alert())


def open_alerts(spark: SparkSession, root) -> DataFrame:
    """Unresolved alerts: critical first, then warning, newest first, then key."""
    rows = open_alerts_frame(estate(spark, root))
    return (rows.select("alert_key", "entity_type", "entity_id", "severity", "status", "title",
                        "metric_name", "metric_value", "threshold_value", "opened_at")
            .orderBy(severity_rank(), F.col("opened_at").desc(), "alert_key"))


def alert_backlog_aging(spark: SparkSession, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open alerts per site, severity and age band at ``as_of``."""
    est = estate(spark, root)
    loc = asset_location(est.dc_sites, est.dc_racks, est.dc_servers, est.dc_vms).select(
        "entity_type", "entity_id", "site_key")
    alerts = open_alerts_frame(est).join(loc, ["entity_type", "entity_id"], "left")
    age = F.unix_micros(ts(as_of)) - F.unix_micros("opened_at")
    hour = 3600 * 1_000_000
    band = (F.when(age < hour, "<1h").when(age < 24 * hour, "1h-24h")
            .when(age < 7 * 24 * hour, "1d-7d").otherwise(">7d"))
    return alerts.groupBy("site_key", "severity", band.alias("band")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("status") == "acknowledged").alias("acknowledged"))


def scope_values(spark: SparkSession, root, level: str = "site", site_key: str | None = None,
                 rack_id=None, cluster_key: str | None = None) -> DataFrame:
    """Key and label pairs for one drill-down level, within the levels chosen above it."""
    est = estate(spark, root)
    if level == "site":
        df = est.dc_sites.select(F.col("site_key").alias("value_key"), F.col("name").alias("label"))
    elif level == "rack":
        racks = scope_filter(rack_location(est.dc_sites, est.dc_racks), site_key=site_key)
        df = racks.select(F.col("rack_id").cast("string").alias("value_key"),
                          F.format_string("%s (%s/%s)", "rack_key", "room_key", "row_key").alias("label"))
    elif level == "server":
        servers = est.dc_servers.join(rack_location(est.dc_sites, est.dc_racks)
                                      .select("rack_id", F.col("site_key").alias("_site")), "rack_id", "left")
        servers = scope_filter(servers, _site=site_key, rack_id=rack_id)
        df = servers.select(F.col("server_key").alias("value_key"), F.col("hostname").alias("label"))
    elif level == "cluster":
        pods = scope_filter(est.k8s_pods, cluster_site_key=site_key)
        df = pods.select(F.col("cluster_key").alias("value_key"), F.col("cluster_key").alias("label"))
    elif level == "namespace":
        pods = scope_filter(est.k8s_pods, cluster_site_key=site_key, cluster_key=cluster_key)
        df = pods.select(F.col("namespace").alias("value_key"), F.col("namespace").alias("label"))
    elif level == "application":
        apps = est.app_catalog
        if site_key and site_key != "All":
            apps = apps.filter(F.array_contains("site_keys", site_key))
        df = apps.select(F.col("application_key").alias("value_key"), F.col("name").alias("label"))
    else:
        raise ValueError(f"unknown level {level!r}")
    return df.filter(F.col("value_key").isNotNull()).distinct().orderBy("label", "value_key")


def site_health_report(spark: SparkSession, root) -> DataFrame:
    """Unhealthy sites (or with a critical open alert), with counts and newest fleet readings."""
    from halyard.plans.telemetry import latest_samples

    est = estate(spark, root)
    sites = site_overview_frame(est)
    newest = latest_samples(est).select("server_id", "cpu_utilization_percent", "memory_utilization_percent")
    readings = (server_location(est.dc_sites, est.dc_racks, est.dc_servers).join(newest, "server_id", "inner")
                .groupBy("site_id").agg(F.avg("cpu_utilization_percent").alias("mean_cpu"),
                                        F.avg("memory_utilization_percent").alias("mean_memory")))
    flagged = sites.filter(F.coalesce(F.col("health_status") != "healthy", F.lit(True))
                           | (F.col("critical_alerts") > 0))
    return (flagged.join(readings, "site_id", "left")
            .select("site_key", "health_status", "server_count", "vm_count", "open_alerts",
                    "critical_alerts", "mean_cpu", "mean_memory")
            .orderBy(F.col("critical_alerts").desc(), "site_key"))
