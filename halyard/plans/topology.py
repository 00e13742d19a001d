"""Connectivity: derived edges, server attachments, backbone links and paths.

Upstream devices are found by name: a site's router, firewall and core
pair are ``<site_key>`` plus fixed suffixes.  Every lookup by such a name is
an equi-join on a computed key, never a pattern match across tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.location import rack_location
from halyard.sources.tables import Estate, estate

# Name suffixes of a site's upstream devices.
ROUTER_SUFFIX = "-core-rtr-01"
FIREWALL_SUFFIX = "-edge-fw-01"
CORE_SUFFIXES = ("-core-01", "-core-02")
DEFAULT_PATH_VLAN = 120

EDGE_COLUMNS = ("relationship_type", "source_key", "target_key", "site_key", "status")


def attachments(est: Estate) -> DataFrame:
    """Server-to-switch attachments: the server-access links."""
    return est.net_links.filter(F.col("scope") == "server_access")


def server_edge_status(status: Column) -> Column:
    """Edge status for an edge ending at a server, from the server's status."""
    return (F.when(status == "failed", "down").when(status == "maintenance", "maintenance")
            .when(status == "active", "active").otherwise("unknown"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("relationship_type", "source_key", "target_key").agg(
        F.min("site_key").alias("site_key"), F.min("status").alias("status"))


def network_edges_frame(est: Estate) -> DataFrame:
    att = attachments(est).select("site_key", "server_id", "vlan_id", "source_device_key")
    servers = est.dc_servers.select("server_id", "server_key", F.col("status").alias("_srv_status"))
    sites = att.select("site_key").filter(F.col("site_key").isNotNull()).distinct()
    router = F.concat("site_key", F.lit(ROUTER_SUFFIX))
    firewall = F.concat("site_key", F.lit(FIREWALL_SUFFIX))
    cores = F.array(*[F.concat("site_key", F.lit(s)) for s in CORE_SUFFIXES])
    vlan_key = F.concat("site_key", F.lit("-vlan-"), F.col("vlan_id").cast("string"))
    active = F.lit("active")
    routes = sites.select(F.lit("routes_to").alias("relationship_type"), router.alias("source_key"),
                          firewall.alias("target_key"), "site_key", active.alias("status"))
    protects = sites.select(F.lit("protects").alias("relationship_type"), firewall.alias("source_key"),
                            F.explode(cores).alias("target_key"), "site_key", active.alias("status"))
    vlans = att.filter(F.col("vlan_id").isNotNull()).select("site_key", vlan_key.alias("vlan_key")).distinct()
    carries = vlans.select(F.lit("carries").alias("relationship_type"), F.explode(cores).alias("source_key"),
                           F.col("vlan_key").alias("target_key"), "site_key", active.alias("status"))
    attached = att.join(servers, "server_id", "inner")
    provides = attached.filter(F.col("vlan_id").isNotNull()).select(
        F.lit("provides_network").alias("relationship_type"), vlan_key.alias("source_key"),
        F.col("server_key").alias("target_key"), "site_key", server_edge_status(F.col("_srv_status")).alias("status"))
    connects = attached.filter(F.col("source_device_key").isNotNull()).select(
        F.lit("connects_to").alias("relationship_type"), F.col("source_device_key").alias("source_key"),
        F.col("server_key").alias("target_key"), "site_key", server_edge_status(F.col("_srv_status")).alias("status"))
    edges = routes.unionByName(protects).unionByName(carries).unionByName(provides).unionByName(connects)
    return _distinct_edges(edges).select(*EDGE_COLUMNS)


def workload_edges_frame(est: Estate) -> DataFrame:
    servers = est.dc_servers.select("server_id", "server_key")
    vms = est.dc_vms.select("vm_id", "vm_key", "server_id", F.col("status").alias("_vm_status"))
    pods = est.k8s_pods
    null_site = F.lit(None).cast("string").alias("site_key")
    hosts = vms.join(servers, "server_id", "inner").select(
        F.lit("hosts").alias("relationship_type"), F.col("server_key").alias("source_key"),
        F.col("vm_key").alias("target_key"), null_site,
        F.when(F.col("_vm_status") == "failed", "down").when(F.col("_vm_status") == "stopped", "degraded")
        .otherwise("active").alias("status"))
    node_status = F.when(F.col("node_status") == "ready", "active").otherwise("degraded")
    on_metal = (pods.filter(F.col("node_name").isNotNull() & F.col("node_server_id").isNotNull())
                .join(servers.withColumnRenamed("server_id", "node_server_id"), "node_server_id", "inner")
                .select(F.col("server_key").alias("host_key"), "node_name", node_status.alias("status")))
    on_vm = (pods.filter(F.col("node_name").isNotNull() & F.col("node_server_id").isNull()
                         & F.col("node_vm_id").isNotNull())
             .join(vms.select(F.col("vm_id").alias("node_vm_id"), "vm_key"), "node_vm_id", "inner")
             .select(F.col("vm_key").alias("host_key"), "node_name", node_status.alias("status")))
    hosts_node = on_metal.unionByName(on_vm).select(
        F.lit("hosts_node").alias("relationship_type"), F.col("host_key").alias("source_key"),
        F.col("node_name").alias("target_key"), null_site, "status")
    runs = pods.filter(F.col("node_name").isNotNull()).select(
        F.lit("runs").alias("relationship_type"), F.col("node_name").alias("source_key"),
        F.col("pod_uid").alias("target_key"), null_site,
        F.when(F.col("phase") == "Running", "active").otherwise("degraded").alias("status"))
    app_sites = est.app_catalog.select("application_key", "service_key",
                                       F.explode(F.array_distinct("site_keys")).alias("cluster_site_key"))
    labelled = pods.select("pod_uid", "cluster_site_key",
                           F.get_json_object("labels", "$.app").alias("application_key"))
    serves = labelled.join(app_sites, ["application_key", "cluster_site_key"], "inner").select(
        F.lit("serves").alias("relationship_type"), F.col("pod_uid").alias("source_key"),
        F.col("application_key").alias("target_key"), null_site, F.lit("active").alias("status"))
    supports = est.app_catalog.filter(F.col("service_key").isNotNull()).select(
        F.lit("supports").alias("relationship_type"), F.col("application_key").alias("source_key"),
        F.col("service_key").alias("target_key"), null_site, F.lit("active").alias("status"))
    edges = hosts.unionByName(hosts_node).unionByName(runs).unionByName(serves).unionByName(supports)
    return _distinct_edges(edges).select(*EDGE_COLUMNS)


def all_edges(est: Estate) -> DataFrame:
    """Network and workload edges together, one row per (type, source, target)."""
    return network_edges_frame(est).unionByName(workload_edges_frame(est))


def network_edges(spark: SparkSession, root) -> DataFrame:
    """Typed network edges per site: router, firewall, cores, VLANs, access switches, servers."""
    return network_edges_frame(estate(spark, root))


def workload_edges(spark: SparkSession, root) -> DataFrame:
    """Edges server to VM, host to node, node to pod, pod to application, application to service."""
    return workload_edges_frame(estate(spark, root)).drop("site_key")


def edge_overview(spark: SparkSession, root) -> DataFrame:
    """All derived edges with their optional site and its name."""
    est = estate(spark, root)
    names = est.dc_sites.select("site_key", F.col("name").alias("site_name"))
    return all_edges(est).join(names, "site_key", "left").select(
        "relationship_type", "source_key", "target_key", "status", "site_key", "site_name")


def upsert_edges(current: DataFrame, derived: DataFrame) -> DataFrame:
    """The edge table after merging derived edges in by relationship key; derived rows win."""
    key = ["relationship_type", "source_key", "target_key"]
    kept = current.join(derived.select(*key), key, "left_anti")
    return kept.unionByName(derived.select(*current.columns))


def device_keys(links: DataFrame) -> DataFrame:
    """Every device key named at either end of a link."""
    return (links.select(F.explode(F.array("source_device_key", "target_device_key")).alias("device_key"))
            .filter(F.col("device_key").isNotNull()).distinct())


def upstream_devices(devices: DataFrame) -> DataFrame:
    """One row per site with its two cores, its firewall and its router, as far as they exist."""
    roles = {"upstream_core_01": CORE_SUFFIXES[0], "upstream_core_02": CORE_SUFFIXES[1],
             "upstream_firewall": FIREWALL_SUFFIX, "upstream_router": ROUTER_SUFFIX}
    key = F.col("device_key")
    site = F.coalesce(*[F.when(key.endswith(x), F.left(key, F.length(key) - len(x))) for x in roles.values()])
    return (devices.filter(site.isNotNull()).groupBy(site.alias("site_key"))
            .agg(*[F.max(F.when(key.endswith(x), key)).alias(name) for name, x in roles.items()]))


def server_attachments_frame(est: Estate) -> DataFrame:
    servers = est.dc_servers.select("server_id", "server_key", "hostname", "rack_id",
                                    F.col("health_status").alias("server_health"),
                                    F.col("status").alias("server_status"))
    racks = rack_location(est.dc_sites, est.dc_racks).select("rack_id", "rack_key", "rack_name")
    att = attachments(est).join(servers, "server_id", "inner").join(racks, "rack_id", "left")
    rows = att.select(
        "link_key", "server_key", "hostname", "site_key", "rack_key", "rack_name", "server_interface",
        "mac_address", F.array_join("ip_addresses", ", ").alias("ip_addresses"),
        F.col("source_device_key").alias("switch_key"), F.col("source_interface").alias("switch_interface"),
        "vlan_id", "status", "redundancy_role", "server_health", "server_status", "last_seen_at",
        "is_simulated")
    devices = device_keys(est.net_links)
    return rows.join(upstream_devices(devices), "site_key", "left")


def server_attachments(spark: SparkSession, root, term: str | None = None) -> DataFrame:
    """Per server NIC: MAC, IPs, switch port, VLAN, role, status and named upstream devices."""
    rows = server_attachments_frame(estate(spark, root))
    if term:
        rows = rows.filter((F.col("server_key") == term) | (F.col("hostname") == term))
    order = F.when(F.col("status") == "down", 0).when(F.col("status") == "degraded", 1).otherwise(2)
    return (rows.select("link_key", "server_key", "hostname", "site_key", "rack_key", "server_interface",
                        "mac_address", "ip_addresses", "switch_key", "vlan_id", "status", "redundancy_role",
                        "upstream_core_01", "upstream_router")
            .orderBy(order, "link_key"))


def site_physical_connectivity(spark: SparkSession, root) -> DataFrame:
    """Core pair to access port to server NIC, with VLAN and redundancy role."""
    rows = server_attachments_frame(estate(spark, root))
    return rows.select("link_key", "site_key", "upstream_core_01", "upstream_core_02", "switch_key",
                       "server_key", "vlan_id", "redundancy_role")


def backbone_frame(est: Estate) -> DataFrame:
    names = est.dc_sites.select("site_key", "name")
    src = names.select(F.col("site_key").alias("source_site_key"), F.col("name").alias("source_site"))
    dst = names.select(F.col("site_key").alias("target_site_key"), F.col("name").alias("target_site"))
    links = est.net_links.filter(F.col("scope") == "inter_data_center").withColumnRenamed(
        "site_key", "source_site_key")
    return (links.join(src, "source_site_key", "left").join(dst, "target_site_key", "left")
            .select("link_key", "source_site_key", "source_site", "target_site_key", "target_site",
                    F.col("source_device_key").alias("source_core"), "source_interface",
                    F.col("target_device_key").alias("target_core"), "target_interface", "provider",
                    "circuit_id", "bandwidth_bps", (F.col("bandwidth_bps") / 1e9).alias("bandwidth_gbps"),
                    "utilization_pct", "latency_ms", "packet_loss_pct", "status",
                    F.col("redundancy_role").alias("redundancy_group"), "redundancy_role", "last_seen_at",
                    "is_simulated"))


def backbone_links(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Inter-site links with the site at each end and bandwidth in Gbps."""
    rows = backbone_frame(estate(spark, root))
    if site_key and site_key != "All":
        rows = rows.filter((F.col("source_site_key") == site_key) | (F.col("target_site_key") == site_key))
    return rows.select("link_key", "source_site_key", "source_site", "target_site_key", "target_site",
                       "provider", "circuit_id", "bandwidth_gbps", "status")


def end_to_end_frame(est: Estate, vlan: int = DEFAULT_PATH_VLAN) -> DataFrame:
    pods = est.k8s_pods.filter(F.col("node_vm_id").isNotNull())
    vms = est.dc_vms.select(F.col("vm_id").alias("node_vm_id"), "vm_key", "server_id",
                            F.col("name").alias("vm_name"))
    servers = est.dc_servers.select("server_id", "server_key", F.col("hostname").alias("server_name"),
                                    F.col("status").alias("server_status"))
    on_vlan = attachments(est).filter(F.col("vlan_id") == vlan).select("server_id").distinct()
    up_devices = device_keys(est.net_links.filter(F.col("status") == "up")).withColumn("_core_up", F.lit(True))
    apps = est.app_catalog.select("application_key", F.col("name").alias("application_name"), "service_key",
                                  F.col("service_name").alias("business_service"),
                                  F.lit(True).alias("_app_known"))
    rows = (pods.join(vms, "node_vm_id", "inner").join(servers, "server_id", "inner")
            .join(on_vlan, "server_id", "left_semi")
            .withColumn("site_key", F.col("cluster_site_key"))
            .withColumn("router", F.concat("site_key", F.lit(ROUTER_SUFFIX)))
            .withColumn("firewall", F.concat("site_key", F.lit(FIREWALL_SUFFIX)))
            .withColumn("l3_switch", F.concat("site_key", F.lit(CORE_SUFFIXES[0])))
            .withColumn("application_key", F.get_json_object("labels", "$.app"))
            .join(up_devices.withColumnRenamed("device_key", "l3_switch"), "l3_switch", "left")
            .join(apps, "application_key", "left")
            .withColumn("application_key", F.when(F.col("_app_known"), F.col("application_key"))))
    healthy = ((F.col("phase") == "Running") & (F.col("server_status") == "active")
               & F.coalesce(F.col("_core_up"), F.lit(False)))
    return rows.select(
        "pod_uid", "site_key", "router", "firewall", "l3_switch", F.lit(vlan).cast("int").alias("vlan_id"),
        "server_key", "server_name", "server_id", "vm_key", "vm_name", "cluster_key",
        F.col("node_name").alias("node_name"), F.col("name").alias("pod_name"), F.col("phase").alias("pod_phase"),
        "application_key", "application_name", "service_key", "business_service",
        F.when(healthy, "healthy").otherwise("at_risk").alias("path_status"))


def end_to_end_paths(spark: SparkSession, root, vlan: int = DEFAULT_PATH_VLAN) -> DataFrame:
    """Per pod on a VM node: router, firewall, core, VLAN, server, VM, node, application, service."""
    return end_to_end_frame(estate(spark, root), vlan).select(
        "pod_uid", "site_key", "router", "firewall", "l3_switch", "vlan_id", "server_key", "vm_key",
        "node_name", "application_key", "service_key", "path_status")


def service_paths(spark: SparkSession, root, vlan: int = DEFAULT_PATH_VLAN) -> DataFrame:
    """End-to-end paths plus one attachment per server (primary preferred); at-risk first."""
    est = estate(spark, root)
    paths = end_to_end_frame(est, vlan)
    att = attachments(est).filter(F.col("server_id").isNotNull())
    rank = F.when(F.col("redundancy_role") == "primary", 0).otherwise(1)
    chosen = att.groupBy("server_id").agg(F.min_by(
        F.struct("link_key", F.col("source_device_key").alias("switch_key"), "server_interface",
                 F.col("status").alias("attachment_status")), F.struct(rank, F.col("link_key"))).alias("a"))
    return (paths.join(chosen, "server_id", "left")
            .select("pod_uid", "path_status", "a.link_key", "a.switch_key", "a.server_interface",
                    "a.attachment_status")
            .orderBy(F.when(F.col("path_status") == "at_risk", 0).otherwise(1), "pod_uid"))


def port_connectivity(spark: SparkSession, root) -> DataFrame:
    """Per attachment: port speed, utilization, errors, port status and server health."""
    est = estate(spark, root)
    servers = est.dc_servers.select("server_id", "server_key", F.col("health_status").alias("server_health"),
                                    F.col("status").alias("server_status"))
    return attachments(est).join(servers, "server_id", "left").select(
        "link_key", "site_key", "server_key", (F.col("bandwidth_bps") / 1e9).alias("speed_gbps"),
        "utilization_pct", "rx_errors", F.coalesce("oper_status", "admin_status", "status").alias("port_status"),
        "server_health")


def site_pairs(links: DataFrame) -> DataFrame:
    """Inter-site links with both ends known and different, keyed by their unordered site pair."""
    bb = links.filter((F.col("scope") == "inter_data_center") & F.col("site_key").isNotNull()
                      & F.col("target_site_key").isNotNull() & (F.col("site_key") != F.col("target_site_key")))
    return bb.withColumn("site_a", F.least("site_key", "target_site_key")).withColumn(
        "site_b", F.greatest("site_key", "target_site_key"))


def site_pair_circuits(spark: SparkSession, root) -> DataFrame:
    """Backbone circuits per unordered site pair, with carriers and whether any is not up."""
    pairs = site_pairs(estate(spark, root).net_links)
    return pairs.groupBy("site_a", "site_b").agg(
        F.count(F.lit(1)).alias("links"),
        F.array_join(F.array_sort(F.collect_set("provider")), ", ").alias("carriers"),
        F.bool_or(F.col("status") != "up").alias("any_not_up"))


def site_graph(spark: SparkSession, root, site_keys=None) -> DataFrame:
    """Chosen sites with stack counts and their backbone degree within the chosen set."""
    from halyard.plans.inventory import site_stack_frame

    est = estate(spark, root)
    nodes = site_stack_frame(est).select("site_key", "health_status", "servers", "vms", "pods")
    if site_keys:
        nodes = nodes.filter(F.col("site_key").isin(list(site_keys)))
    chosen = nodes.select("site_key")
    pairs = (site_pairs(est.net_links).select("site_a", "site_b").distinct()
             .join(chosen.withColumnRenamed("site_key", "site_a"), "site_a", "left_semi")
             .join(chosen.withColumnRenamed("site_key", "site_b"), "site_b", "left_semi"))
    ends = pairs.select(F.explode(F.array("site_a", "site_b")).alias("site_key"))
    degree = ends.groupBy("site_key").agg(F.count(F.lit(1)).alias("degree"))
    return nodes.join(degree, "site_key", "left").withColumn(
        "degree", F.coalesce("degree", F.lit(0)).cast("long"))


def mesh_gaps(spark: SparkSession, root, carriers: int = 2) -> DataFrame:
    """Active site pairs served by fewer than ``carriers`` distinct backbone carriers.

    The pairs come from the site table, which is fixed in size (a few
    dozen sites), so enumerating them is bounded by the business, not by
    data volume; the links are reduced to one row per pair before joining.
    """
    est = estate(spark, root)
    active = F.broadcast(est.dc_sites.filter(F.col("status") == "active").select("site_key"))
    pairs = active.select(F.col("site_key").alias("site_a")).join(
        active.select(F.col("site_key").alias("site_b")), F.col("site_a") < F.col("site_b"), "inner")
    served = site_pairs(est.net_links).groupBy("site_a", "site_b").agg(
        F.count_distinct("provider").alias("carriers"))
    return (pairs.join(served, ["site_a", "site_b"], "left")
            .withColumn("carriers", F.coalesce("carriers", F.lit(0)).cast("long"))
            .filter(F.col("carriers") < carriers))


# ---------------------------------------------------------------- single points of failure


def switch_failure_impact(spark: SparkSession, root) -> DataFrame:
    """For each access switch: the servers, VMs, pods and whole applications that only it connects."""
    est = estate(spark, root)
    servers = est.dc_servers.select("server_id").distinct()
    attached = (est.net_links.filter((F.col("scope") == "server_access") & F.col("source_device_key").isNotNull())
                .select(F.col("source_device_key").alias("switch_key"), "server_id", F.col("status").isin("up", "degraded").alias("works"))
                .join(servers, "server_id", "left_semi"))
    only_switch = (attached.filter("works").groupBy("server_id").agg(F.min("switch_key").alias("switch_key"), F.max("switch_key").alias("_other"))
                   .filter("switch_key = _other").drop("_other"))
    vms = est.dc_vms.select("vm_id", "server_id").join(only_switch, "server_id").select("vm_id", "switch_key")
    pods = (est.k8s_pods.filter(F.col("phase") == "Running").select("pod_uid", "node_server_id", "node_vm_id")
            .join(only_switch.toDF("node_server_id", "_by_server"), "node_server_id", "left")
            .join(vms.toDF("node_vm_id", "_by_vm"), "node_vm_id", "left")
            .select("pod_uid", F.coalesce("_by_server", "_by_vm").alias("switch_key")))
    serves = workload_edges_frame(est).filter("relationship_type = 'serves'").select(F.col("source_key").alias("pod_uid"), "target_key")
    lost = (serves.join(pods, "pod_uid").groupBy("target_key")
            .agg(F.min("switch_key").alias("switch_key"), F.max("switch_key").alias("_other"), F.count_if(F.col("switch_key").isNull()).alias("_safe"))
            .filter("switch_key = _other and _safe = 0"))
    result = attached.groupBy("switch_key").agg(F.count_distinct("server_id").alias("attached_servers"))
    for name, rows in (("isolated_servers", only_switch), ("isolated_vms", vms), ("isolated_pods", pods), ("applications_lost", lost)):
        result = result.join(rows.groupBy("switch_key").agg(F.count(F.lit(1)).alias(name)), "switch_key", "left").fillna(0, [name])
    return result
