"""Loading landed inventory files into the inventory snapshots.

The pipeline, all set-based:

1. :func:`halyard.sources.landed.inventory_files` classifies, fingerprints
   and checks each file (rejected, duplicate or accepted);
2. accepted files are split into numbered rows with stable message ids;
3. :func:`typed_rows` types each row against its entity's spec -- blank
   cells become NULL, numbers, dates, booleans and addresses parse strictly,
   allowed values are enforced -- and names the first failing field;
4. each entity's merge resolves parents, keeps the last valid row per key
   (by file receipt, path, row number) and unions it with the snapshot.

Rows are checked against the snapshot as it was plus the parents loaded in
the same run, so the result does not depend on how rows are batched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.common import id_from_key, scope_filter
from halyard.operators.latest import newest_per_key
from halyard.session import ensure_checkpoint_dir
from halyard.sources.landed import TEMPLATES, inventory_files, inventory_rows
from halyard.sources.tables import Estate, estate

# Allowed values of constrained columns.
OWNER_TYPES = ("team", "department", "vendor", "customer")
SITE_TYPES = ("data_center", "colocation", "edge", "cloud_region")
FACILITY_STATUSES = ("planned", "active", "maintenance", "retired")
SERVER_TYPES = ("physical", "blade", "appliance", "bare_metal", "edge")
ASSET_STATUSES = ("planned", "active", "maintenance", "failed", "retired", "unknown")
MEDIA_TYPES = ("hdd", "ssd", "nvme", "virtual", "other")
STORAGE_STATUSES = ("active", "degraded", "failed", "retired", "unknown")
DEVICE_TYPES = ("switch", "router", "firewall", "load_balancer", "wireless", "other")
ADMIN_STATUSES = ("up", "down", "unknown")
HYPERVISOR_STATUSES = ("active", "maintenance", "disconnected", "failed", "retired", "unknown")
VM_STATUSES = ("planned", "running", "stopped", "suspended", "failed", "retired", "unknown")
PARENT_TYPES = ("server", "network_device")

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"
_HEX = "[0-9a-fA-F]{1,4}"
_IPV6_FULL = rf"^({_HEX}:){{7}}{_HEX}$"
_IPV6_SHORT = rf"^({_HEX}(:{_HEX})*)?::({_HEX}(:{_HEX})*)?$"


@dataclass(frozen=True)
class Spec:
    """How one entity's cells are typed and checked."""

    required: tuple[str, ...] = ()
    ints: tuple[str, ...] = ()
    longs: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    bools: tuple[str, ...] = ()
    ip_lists: tuple[str, ...] = ()
    ips: tuple[str, ...] = ()
    enums: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)


SPECS = {
    "owners": Spec(required=("owner_key", "name", "owner_type"), enums={"owner_type": OWNER_TYPES}),
    "sites": Spec(required=("site_key", "name", "site_type", "status", "timezone", "environment", "health_status"),
                  decimals=("latitude", "longitude", "facility_power_capacity_kw", "facility_power_used_kw",
                            "cooling_capacity_kw", "temperature_c", "humidity_pct", "pue",
                            "monitoring_coverage_pct", "inventory_completeness_pct"),
                  enums={"site_type": SITE_TYPES, "status": FACILITY_STATUSES},
                  defaults={"monitoring_coverage_pct": 100.0, "inventory_completeness_pct": 100.0}),
    "rooms": Spec(required=("site_key", "room_key", "name", "status"), enums={"status": FACILITY_STATUSES}),
    "rows": Spec(required=("site_key", "room_key", "row_key", "name")),
    "racks": Spec(required=("site_key", "rack_key", "name", "rack_units", "status", "health_status",
                            "monitoring_status"),
                  ints=("rack_units", "max_power_watts", "used_rack_units", "current_power_watts"),
                  decimals=("temperature_c", "humidity_pct"), enums={"status": FACILITY_STATUSES},
                  defaults={"used_rack_units": 0, "current_power_watts": 0}),
    "servers": Spec(required=("server_key", "hostname", "server_type", "status", "health_status", "environment",
                              "criticality", "monitoring_status"),
                    ints=("rack_unit_start", "rack_unit_height"), dates=("warranty_expiry", "end_of_support"),
                    enums={"server_type": SERVER_TYPES, "status": ASSET_STATUSES}),
    "server_cpus": Spec(required=("server_key", "socket_index", "model", "physical_cores", "logical_processors"),
                        ints=("socket_index", "physical_cores", "logical_processors", "base_frequency_mhz",
                              "max_frequency_mhz", "numa_node"), longs=("l3_cache_bytes",)),
    "server_memory": Spec(required=("server_key", "slot", "capacity_bytes"), ints=("speed_mts",),
                          longs=("capacity_bytes",), bools=("ecc",)),
    "server_gpus": Spec(required=("server_key", "device_index", "model", "vram_bytes"), ints=("device_index",),
                        longs=("vram_bytes",)),
    "server_storage": Spec(required=("server_key", "device_name", "capacity_bytes", "status"),
                           longs=("capacity_bytes",),
                           enums={"media_type": MEDIA_TYPES, "status": STORAGE_STATUSES}),
    "network_devices": Spec(required=("device_key", "hostname", "device_type", "status"),
                            ips=("management_address",),
                            enums={"device_type": DEVICE_TYPES, "status": ASSET_STATUSES}),
    "network_interfaces": Spec(required=("parent_type", "parent_key", "interface_name"), ints=("mtu",),
                               longs=("speed_bps",), ip_lists=("ip_addresses",),
                               enums={"parent_type": PARENT_TYPES, "administrative_status": ADMIN_STATUSES}),
    "hypervisors": Spec(required=("hypervisor_key", "server_key", "hypervisor_type", "status"),
                        enums={"status": HYPERVISOR_STATUSES}),
    "virtual_machines": Spec(required=("vm_key", "name", "vcpu_count", "memory_bytes", "status", "health_status",
                                       "environment", "criticality", "monitoring_status"),
                             ints=("vcpu_count", "snapshot_count"),
                             longs=("memory_bytes", "provisioned_storage_bytes"),
                             decimals=("cpu_utilization_pct", "memory_utilization_pct", "storage_utilization_pct",
                                       "uptime_pct"),
                             ip_lists=("ip_addresses",), enums={"status": VM_STATUSES},
                             defaults={"cpu_utilization_pct": 0.0, "memory_utilization_pct": 0.0,
                                       "storage_utilization_pct": 0.0, "snapshot_count": 0, "uptime_pct": 100.0}),
}

ORDER = ("received_at", "path", "row_number")


def _ip_ok(c: Column) -> Column:
    # An IPv6 address may end in an IPv4 address, which stands for two groups; "::" stands for one group or more.
    v6 = F.regexp_replace(c, r"(?<=:)" + _IPV4[1:], "0:0")
    short = F.regexp_like(v6, F.lit(_IPV6_SHORT)) & (F.regexp_count(v6, F.lit(_HEX)) <= 7)
    return F.regexp_like(c, F.lit(_IPV4)) | F.regexp_like(v6, F.lit(_IPV6_FULL)) | short


def typed_rows(rows: DataFrame, entity: str) -> DataFrame:
    """Rows of one entity with typed columns, ``error_field`` and ``error_code`` (NULL = valid).

    A non-blank cell that does not parse is ``INVALID_VALUE``; a missing
    required value is ``REQUIRED``; a value outside the allowed set is
    ``DATABASE_REJECTED``.  The first failing column in template order is
    reported.
    """
    spec = SPECS[entity]
    columns = TEMPLATES[entity].split(",")
    subset = rows.filter(F.col("entity_type") == entity)
    typed: dict[str, Column] = {}
    checks: list[Column] = []
    for c in columns:
        raw = F.element_at(F.col("cells"), F.lit(c))
        value = F.when(raw != "", raw)
        bad = F.lit(False)
        if c in spec.ints or c in spec.longs:
            kind = "int" if c in spec.ints else "bigint"
            parsed = F.when(F.regexp_like(value, F.lit(_INT)), value.try_cast(kind))
            bad = value.isNotNull() & parsed.isNull()
            out = parsed
        elif c in spec.decimals:
            parsed = F.when(F.regexp_like(value, F.lit(_DECIMAL)), value.try_cast("double"))
            bad = value.isNotNull() & parsed.isNull()
            out = parsed
        elif c in spec.dates:
            parsed = F.when(F.regexp_like(value, F.lit(_DATE)), F.try_to_date(value, "yyyy-MM-dd"))
            bad = value.isNotNull() & parsed.isNull()
            out = parsed
        elif c in spec.bools:
            low = F.lower(value)
            bad = value.isNotNull() & ~low.isin("true", "false")
            out = F.when(low == "true", True).when(low == "false", False)
        elif c in spec.ip_lists:
            parts = F.filter(F.transform(F.split(F.coalesce(value, F.lit("")), ";"), lambda x: F.trim(x)),
                             lambda x: x != "")
            bad = F.exists(parts, lambda x: ~_ip_ok(x))
            out = parts
        elif c in spec.ips:
            bad = value.isNotNull() & ~_ip_ok(value)
            out = value
        else:
            out = value
        if c in spec.defaults:
            out = F.coalesce(out, F.lit(spec.defaults[c]))
        typed[c] = out
        missing = out.isNull() if c in spec.required else F.lit(False)
        not_allowed = (out.isNotNull() & ~out.isin(*spec.enums[c])) if c in spec.enums else F.lit(False)
        checks.append(F.when(bad, F.struct(F.lit(c).alias("field"), F.lit("INVALID_VALUE").alias("code")))
                      .when(missing, F.struct(F.lit(c).alias("field"), F.lit("REQUIRED").alias("code")))
                      .when(not_allowed, F.struct(F.lit(c).alias("field"), F.lit("DATABASE_REJECTED").alias("code"))))
    first = F.try_element_at(F.array_compact(F.array(*checks)), F.lit(1))
    return subset.select("file_id", "path", "received_at", "row_number", "message_id",
                         *[typed[c].alias(c) for c in columns],
                         first["field"].alias("error_field"), first["code"].alias("error_code"))


def _reject(df: DataFrame, condition: Column, field_name: str, code: str) -> DataFrame:
    """Mark still-valid rows meeting ``condition`` as failing on ``field_name``."""
    hit = F.col("error_code").isNull() & condition
    return (df.withColumn("error_field", F.when(hit, F.lit(field_name)).otherwise(F.col("error_field")))
            .withColumn("error_code", F.when(hit, F.lit(code)).otherwise(F.col("error_code"))))


# The natural key of each entity's rows.
KEYS = {
    "owners": ["owner_key"], "sites": ["site_key"], "rooms": ["site_key", "room_key"],
    "rows": ["site_key", "room_key", "row_key"], "racks": ["site_key", "room_key", "row_key", "rack_key"],
    "servers": ["server_key"], "server_cpus": ["server_key", "socket_index"], "server_memory": ["server_key", "slot"],
    "server_gpus": ["server_key", "device_index"], "server_storage": ["server_key", "device_name"],
    "network_devices": ["device_key"], "network_interfaces": ["parent_type", "parent_key", "interface_name"],
    "hypervisors": ["hypervisor_key"], "virtual_machines": ["vm_key"],
}


def last_valid(df: DataFrame, keys: list[str]) -> DataFrame:
    """The last valid row per key, by file receipt, path and row number."""
    return newest_per_key(df.filter(F.col("error_code").isNull()), keys, list(ORDER))


def _memo(method):
    """Compute a merged snapshot once per run and keep it.

    Later merges read what was kept instead of re-deriving their parents,
    which keeps each plan small and lets a lost executor recompute one
    snapshot rather than the whole chain.
    """
    name = method.__name__

    def wrapper(self):
        return self.keep(f"snapshots/{name}", lambda: method(self))

    wrapper.__name__ = name
    wrapper.__doc__ = method.__doc__
    return wrapper


class Load:
    """One run over the landed files: verdicts, typed rows and merged snapshots."""

    def __init__(self, est: Estate):
        self.est = est
        ensure_checkpoint_dir(est.spark)
        self._cache: dict[str, DataFrame] = {}
        # Parsed once and kept: every merge below reads these rows, and
        # keeping them also cuts the lineage back to the raw files.
        self.files = self.keep("files", self.file_verdicts)
        self.rows = inventory_rows(self.files)

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The result of one step, computed at most once."""
        if name not in self._cache:
            self._cache[name] = build().checkpoint()
        return self._cache[name]

    def file_verdicts(self) -> DataFrame:
        return inventory_files(self.est.landed_files)

    def checked(self, entity: str) -> DataFrame:
        """All rows of this load's files for one entity, typed, with their error."""
        return self.keep(f"rows/{entity}", lambda: self._check_rows(entity, typed_rows(self.rows, entity)))

    def typed(self, entity: str) -> DataFrame:
        """The rows that the merges draw from."""
        return self.checked(entity)

    def earlier(self, entity: str) -> DataFrame | None:
        """The current row of each key from earlier loads, where there were any."""
        return None

    # -- parents ---------------------------------------------------------

    @_memo
    def owners(self) -> DataFrame:
        est = self.est
        current = (est.dc_servers.select("owner_key").unionByName(est.dc_vms.select("owner_key"))
                   .unionByName(est.dc_sites.select("owner_key")).unionByName(est.app_catalog.select("owner_key"))
                   .filter(F.col("owner_key").isNotNull()).distinct()
                   .select("owner_key", *[F.lit(None).cast("string").alias(c)
                                          for c in ("name", "owner_type", "contact_email")]))
        new = last_valid(self.typed("owners"), ["owner_key"]).select("owner_key", "name", "owner_type",
                                                                      "contact_email")
        return current.join(new.select("owner_key"), "owner_key", "left_anti").unionByName(new)

    @_memo
    def sites(self) -> DataFrame:
        est = self.est
        owners = self.owners().select(F.col("owner_key").alias("_known_owner"))
        new = last_valid(self.typed("sites"), ["site_key"])
        new = (new.join(owners, F.col("owner_key") == F.col("_known_owner"), "left")
               .withColumn("owner_key", F.col("_known_owner")).drop("_known_owner")
               .join(est.dc_sites.select("site_key", "site_id"), "site_key", "left")
               .withColumn("site_id", F.coalesce("site_id", id_from_key(F.lit("site"), "site_key"))))
        cols = ["site_id", "site_key", "name", "site_type", "status", "monitoring_coverage_pct",
                "facility_power_capacity_kw", "owner_key"]
        current = est.dc_sites.select(*cols)
        return current.join(new.select("site_key"), "site_key", "left_anti").unionByName(new.select(*cols))

    @_memo
    def site_keys(self) -> DataFrame:
        return self.sites().select("site_key").distinct()

    @_memo
    def rooms(self) -> DataFrame:
        est = self.est
        current = (est.dc_sites.select("site_key", F.explode("room_keys").alias("room_key"))
                   .unionByName(est.dc_racks.select("site_key", "room_key")).distinct()
                   .select("site_key", "room_key", *[F.lit(None).cast("string").alias(c)
                                                     for c in ("name", "floor", "status")]))
        new = last_valid(self.typed("rooms"), ["site_key", "room_key"]).select(
            "site_key", "room_key", "name", "floor", "status")
        return current.join(new.select("site_key", "room_key"), ["site_key", "room_key"], "left_anti").unionByName(new)

    @_memo
    def data_center_rows(self) -> DataFrame:
        current = (self.est.dc_racks.select("site_key", "room_key", "row_key").distinct()
                   .withColumn("name", F.lit(None).cast("string")))
        new = last_valid(self.typed("rows"), ["site_key", "room_key", "row_key"]).select(
            "site_key", "room_key", "row_key", "name")
        keys = ["site_key", "room_key", "row_key"]
        return current.join(new.select(*keys), keys, "left_anti").unionByName(new)

    @_memo
    def racks(self) -> DataFrame:
        est = self.est
        keys = ["site_key", "room_key", "row_key", "rack_key"]
        new = last_valid(self.typed("racks"), keys)
        new = (new.join(est.dc_racks.select(*keys, "rack_id"), keys, "left")
               .withColumn("rack_id", F.coalesce("rack_id", id_from_key(F.lit("rack"), *keys))))
        cols = ["rack_id", *keys, "rack_units", "used_rack_units", "max_power_watts", "current_power_watts", "status"]
        return est.dc_racks.select(*cols).join(new.select(*keys), keys, "left_anti").unionByName(new.select(*cols))

    @_memo
    def rack_matches(self) -> DataFrame:
        """``(site_key, rack_key) -> rack_id`` with how many racks share that pair."""
        racks = self.racks()
        return racks.groupBy("site_key", "rack_key").agg(F.count(F.lit(1)).alias("_matches"),
                                                         F.min("rack_id").alias("_rack_id"))

    @_memo
    def servers(self) -> DataFrame:
        est = self.est
        new = last_valid(self.typed("servers"), ["server_key"])
        matches = self.rack_matches()
        owners = self.owners().select(F.col("owner_key").alias("_known_owner"))
        new = (new.join(matches, ["site_key", "rack_key"], "left")
               .withColumn("rack_id", F.when(F.col("_matches") == 1, F.col("_rack_id")))
               .join(owners, F.col("owner_key") == F.col("_known_owner"), "left")
               .withColumn("owner_key", F.col("_known_owner"))
               .join(est.dc_servers.select("server_key", F.col("server_id").alias("_id"),
                                           F.col("server_type").alias("_type")), "server_key", "left")
               .withColumn("server_id", F.coalesce("_id", id_from_key(F.lit("server"), "server_key")))
               .withColumn("server_type", F.coalesce("_type", "server_type"))
               .withColumn("changed", F.lit(True)))
        cols = ["server_id", "server_key", "hostname", "rack_id", "server_type", "manufacturer", "status",
                "health_status", "serial_number", "owner_key", "changed"]
        current = est.dc_servers.withColumn("changed", F.lit(False)).select(*cols)
        return current.join(new.select("server_key"), "server_key", "left_anti").unionByName(new.select(*cols))

    @_memo
    def devices(self) -> DataFrame:
        new = last_valid(self.typed("network_devices"), ["device_key"])
        matches = self.rack_matches()
        sites = self.site_keys().select(F.col("site_key").alias("_known_site"))
        return (new.join(matches, ["site_key", "rack_key"], "left")
                .withColumn("rack_id", F.when(F.col("_matches") == 1, F.col("_rack_id")))
                .join(sites, F.col("site_key") == F.col("_known_site"), "left")
                .withColumn("site_key", F.col("_known_site"))
                .select("device_key", "hostname", "device_type", "role", "site_key", "rack_id",
                        "management_address", "status", "manufacturer", "model"))

    @_memo
    def hypervisors(self) -> DataFrame:
        est = self.est
        current = (est.dc_vms.filter(F.col("hypervisor_key").isNotNull() & F.col("server_id").isNotNull())
                   .select("hypervisor_key", "server_id").distinct()
                   .join(est.dc_servers.select("server_id", "server_key"), "server_id", "left")
                   .select("hypervisor_key", "server_key",
                           *[F.lit(None).cast("string").alias(c) for c in ("hypervisor_type", "cluster_name", "status")]))
        new = last_valid(self.typed("hypervisors"), ["hypervisor_key"]).select(
            "hypervisor_key", "server_key", "hypervisor_type", "cluster_name", "status")
        return current.join(new.select("hypervisor_key"), "hypervisor_key", "left_anti").unionByName(new)

    @_memo
    def vms(self) -> DataFrame:
        est = self.est
        new = last_valid(self.typed("virtual_machines"), ["vm_key"])
        hosts = (self.hypervisors().join(self.servers().select("server_key", "server_id"), "server_key", "left")
                 .select(F.col("hypervisor_key").alias("_hv"), F.col("server_id").alias("_host")))
        new = (new.join(hosts, F.col("hypervisor_key") == F.col("_hv"), "left")
               .withColumn("server_id", F.col("_host"))
               .join(est.dc_vms.select("vm_key", F.col("vm_id").alias("_id")), "vm_key", "left")
               .withColumn("vm_id", F.coalesce("_id", id_from_key(F.lit("vm"), "vm_key"))))
        cols = ["vm_id", "vm_key", "name", "server_id", "vcpu_count", "cpu_utilization_pct", "uptime_pct",
                "ip_addresses", "status"]
        return est.dc_vms.select(*cols).join(new.select("vm_key"), "vm_key", "left_anti").unionByName(new.select(*cols))

    # -- row checks beyond the cell types -- -----------------------------

    def _check_rows(self, entity: str, df: DataFrame) -> DataFrame:
        if entity == "rooms":
            sites = self.site_keys().withColumn("_site_ok", F.lit(True))
            df = _reject(df.join(sites, "site_key", "left"), F.col("_site_ok").isNull(), "site_key", "UNKNOWN_PARENT")
        elif entity == "rows":
            rooms = self.rooms().select("site_key", "room_key").distinct().withColumn("_room_ok", F.lit(True))
            df = _reject(df.join(rooms, ["site_key", "room_key"], "left"), F.col("_room_ok").isNull(),
                         "room_key", "UNKNOWN_PARENT")
        elif entity == "racks":
            sites = self.site_keys().withColumn("_site_ok", F.lit(True))
            df = _reject(df.join(sites, "site_key", "left"), F.col("_site_ok").isNull(), "site_key", "UNKNOWN_PARENT")
        elif entity in ("servers", "network_devices"):
            matches = self.rack_matches().select("site_key", "rack_key", "_matches")
            df = _reject(df.join(matches, ["site_key", "rack_key"], "left"),
                         F.col("rack_key").isNotNull() & (F.col("_matches") > 1), "rack_key", "AMBIGUOUS_RACK")
        elif entity in ("server_cpus", "server_memory", "server_gpus", "server_storage"):
            known = self.servers().select("server_key").withColumn("_srv_ok", F.lit(True))
            df = _reject(df.join(known, "server_key", "left"), F.col("_srv_ok").isNull(), "server_key",
                         "UNKNOWN_PARENT")
            if entity == "server_cpus":
                df = _reject(df, F.col("logical_processors") < F.col("physical_cores"), "logical_processors",
                             "DATABASE_REJECTED")
        elif entity == "network_interfaces":
            parents = (self.servers().select(F.lit("server").alias("parent_type"), F.col("server_key").alias("parent_key"))
                       .unionByName(self.devices().select(F.lit("network_device").alias("parent_type"),
                                                          F.col("device_key").alias("parent_key")))
                       .distinct().withColumn("_parent_ok", F.lit(True)))
            df = _reject(df.join(parents, ["parent_type", "parent_key"], "left"), F.col("_parent_ok").isNull(),
                         "parent_key", "UNKNOWN_PARENT")
        elif entity == "hypervisors":
            df = self._one_hypervisor_per_server(df)
        return df.drop(*[c for c in df.columns if c.startswith("_")])

    def serial_holders(self, df: DataFrame) -> DataFrame:
        current = (self.est.dc_servers.select(F.trim("serial_number").alias("serial_number"), "server_key")
                   .filter(F.col("serial_number").isNotNull() & (F.col("serial_number") != ""))
                   .select("serial_number", F.struct(F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("at"),
                                                     F.lit("").alias("path"), F.lit(0).alias("row"),
                                                     F.col("server_key").alias("key")).alias("h")))
        claims = (df.filter(F.col("error_code").isNull() & F.col("serial_number").isNotNull())
                  .select("serial_number", F.struct(F.lit(1).alias("rank"), F.col("received_at").alias("at"),
                                                    F.col("path").alias("path"), F.col("row_number").alias("row"),
                                                    F.col("server_key").alias("key")).alias("h")))
        return (current.unionByName(claims).groupBy("serial_number")
                .agg(F.min("h").alias("_first")).select("serial_number", F.col("_first.key").alias("_holder")))

    def _one_hypervisor_per_server(self, df: DataFrame) -> DataFrame:
        """A server keeps its first hypervisor (snapshot first, then by file order); others reject."""
        known = self.servers().select("server_key").withColumn("_srv_ok", F.lit(True))
        df = _reject(df.join(known, "server_key", "left"), F.col("_srv_ok").isNull(), "server_key", "UNKNOWN_PARENT")
        est = self.est
        current = (est.dc_vms.filter(F.col("hypervisor_key").isNotNull() & F.col("server_id").isNotNull())
                   .join(est.dc_servers.select("server_id", "server_key"), "server_id", "inner")
                   .select("server_key", F.struct(F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("at"),
                                                  F.lit("").alias("path"), F.lit(0).alias("row"),
                                                  F.col("hypervisor_key").alias("key")).alias("h")))
        valid = df.filter(F.col("error_code").isNull())
        before = self.earlier("hypervisors")
        valid = valid if before is None else valid.select(*before.columns).unionByName(before)
        claims = valid.select(
            "server_key", F.struct(F.lit(1).alias("rank"), F.col("received_at").alias("at"), F.col("path").alias("path"),
                                   F.col("row_number").alias("row"), F.col("hypervisor_key").alias("key")).alias("h"))
        first = (current.unionByName(claims).groupBy("server_key").agg(F.min("h").alias("_f"))
                 .select("server_key", F.col("_f.key").alias("_holder")))
        joined = df.join(first, "server_key", "left")
        return _reject(joined, F.col("_holder").isNotNull() & (F.col("_holder") != F.col("hypervisor_key")),
                       "server_key", "DATABASE_REJECTED").drop("_holder")

    # -- run records -----------------------------------------------------

    def row_outcomes(self) -> DataFrame:
        """Every data row of an accepted file: its entity, file and error (NULL = applied)."""
        out = None
        for entity in SPECS:
            t = self.checked(entity).select("file_id", "row_number", "message_id", F.lit(entity).alias("entity_type"),
                                          "error_field", "error_code")
            out = t if out is None else out.unionByName(t)
        return out

    def file_runs(self) -> DataFrame:
        counts = self.row_outcomes().groupBy("file_id").agg(
            F.count_if(F.col("error_code").isNull()).alias("rows_processed"),
            F.count_if(F.col("error_code").isNotNull()).alias("rows_rejected"))
        files = self.files.join(counts, "file_id", "left").fillna(0, ["rows_processed", "rows_rejected"])
        status = (F.when(F.col("outcome") != "accepted", F.col("outcome"))
                  .when(F.col("rows_rejected") > 0, "rejected")
                  .when(F.col("rows_processed") + F.col("rows_rejected") >= F.col("rows_received"), "completed")
                  .otherwise("published"))
        return files.select("file_id", "path", "received_at", status.alias("status"), "rows_received",
                            F.col("rows_processed").cast("long"), F.col("rows_rejected").cast("long"))


def _load(spark: SparkSession, root) -> Load:
    return Load(estate(spark, root))


# ---------------------------------------------------------------- jobs


def inventory_file_dedupe(spark: SparkSession, root) -> DataFrame:
    """Per recognised inventory file: checksum, whether an earlier copy exists and the first copy."""
    files = _load(spark, root).files.filter(F.col("entity_type").isNotNull())
    return files.select("file_id", "entity_type", "sha256", "is_duplicate", "first_file_id")


def inventory_csv_rows(spark: SparkSession, root) -> DataFrame:
    """Non-blank data rows of accepted files as trimmed cell maps with stable message ids."""
    return _load(spark, root).rows.select("file_id", "entity_type", "row_number", "message_id", "cells")


def file_run_reconcile(spark: SparkSession, root) -> DataFrame:
    """Each inventory file's run status from its processed and rejected rows, newest first."""
    runs = _load(spark, root).file_runs()
    return runs.orderBy(F.col("received_at").desc(), "path").drop("received_at")


def owner_upsert(spark: SparkSession, root) -> DataFrame:
    """Owners after merging valid owner rows into those the snapshots name."""
    return _load(spark, root).owners()


def site_upsert(spark: SparkSession, root) -> DataFrame:
    """Sites after merging valid site rows by site key."""
    return _load(spark, root).sites().drop("site_id")


def room_upsert(spark: SparkSession, root) -> DataFrame:
    """Rooms after merging valid room rows keyed by site and room."""
    return _load(spark, root).rooms()


def row_upsert(spark: SparkSession, root) -> DataFrame:
    """Data-center rows after merging valid row records keyed by site, room and row."""
    return _load(spark, root).data_center_rows()


def rack_upsert(spark: SparkSession, root) -> DataFrame:
    """Racks after merging valid rack rows keyed by site, room, row and rack key."""
    return _load(spark, root).racks()


def server_upsert(spark: SparkSession, root) -> DataFrame:
    """Servers after merging valid server rows; ids, creation and server type survive."""
    return _load(spark, root).servers().select("server_id", "server_key", "hostname", "rack_id", "server_type",
                                               "manufacturer", "status", "health_status", "changed")


def hardware_upsert(spark: SparkSession, root) -> DataFrame:
    """Server components after merging valid CPU, memory, GPU and storage rows."""
    load = _load(spark, root)
    kinds = {"server_cpus": ("cpu", "socket_index", "capacity_bytes"), "server_memory": ("memory", "slot", "capacity_bytes"),
             "server_gpus": ("gpu", "device_index", "vram_bytes"), "server_storage": ("storage", "device_name",
                                                                                     "capacity_bytes")}
    new = None
    for entity, (kind, slot, capacity) in kinds.items():
        t = load.typed(entity)
        cols = t.columns
        shaped = t.select(
            "file_id", "path", "received_at", "row_number", "error_code", "server_key",
            F.lit(kind).alias("part_kind"), F.col(slot).cast("string").alias("slot"),
            (F.col("physical_cores") if "physical_cores" in cols else F.lit(None).cast("int")).alias("physical_cores"),
            (F.col("logical_processors") if "logical_processors" in cols else F.lit(None).cast("int"))
            .alias("logical_processors"),
            (F.col(capacity) if capacity in cols else F.lit(None).cast("bigint")).cast("bigint").alias("capacity_bytes"),
            (F.col("media_type") if "media_type" in cols else F.lit(None).cast("string")).alias("media_type"))
        new = shaped if new is None else new.unionByName(shaped)
    keys = ["server_key", "part_kind", "slot"]
    out_cols = [*keys, "physical_cores", "logical_processors", "capacity_bytes", "media_type"]
    latest = last_valid(new, keys).select(*out_cols)
    current = load.est.server_parts.select(*out_cols)
    return current.join(latest.select(*keys), keys, "left_anti").unionByName(latest)


def network_device_upsert(spark: SparkSession, root) -> DataFrame:
    """Network devices from valid device rows, site and rack resolved."""
    return _load(spark, root).devices().drop("manufacturer", "model")


def network_device_listing(spark: SparkSession, root, site_key: str | None = None) -> DataFrame:
    """Racked network devices with the rack and site they stand in, ordered by site and host name."""
    load = _load(spark, root)
    racks = (load.est.dc_racks.select("rack_id", "site_id", F.col("name").alias("rack_name"))
             .join(load.est.dc_sites.select("site_id", "site_key", F.col("name").alias("site_name")), "site_id", "left"))
    rows = scope_filter(load.devices().drop("site_key").join(racks, "rack_id"), site_key=site_key)
    return rows.select("device_key", "hostname", "site_key", "site_name", "rack_name", "device_type", "role", "manufacturer", "model",
                       "management_address", "status").orderBy("site_name", "hostname", "device_key")


def interface_upsert(spark: SparkSession, root) -> DataFrame:
    """Network interfaces from valid interface rows keyed by parent and name."""
    t = _load(spark, root).typed("network_interfaces")
    return last_valid(t, ["parent_type", "parent_key", "interface_name"]).select(
        "parent_type", "parent_key", "interface_name", "mac_address", "ip_addresses", "mtu", "speed_bps",
        "administrative_status")


def hypervisor_upsert(spark: SparkSession, root) -> DataFrame:
    """Hypervisors after merging valid rows, one hypervisor per server."""
    return _load(spark, root).hypervisors()


def vm_upsert(spark: SparkSession, root) -> DataFrame:
    """Virtual machines after merging valid VM rows by vm key."""
    return _load(spark, root).vms()


def serial_uniqueness_check(spark: SparkSession, root) -> DataFrame:
    """Server rows refused because another server already holds their serial number."""
    load = _load(spark, root)
    base = load.checked("servers")
    holders = load.serial_holders(base)
    rows = base.filter(F.col("error_code").isNull()).join(holders, "serial_number", "inner")
    return rows.filter(F.col("_holder") != F.col("server_key")).select(
        "file_id", "row_number", "server_key", "serial_number", F.col("_holder").alias("holder_key"),
        F.lit("DATABASE_REJECTED").alias("error_code"))


def refused_addresses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """GPU rows that claim a PCI address while another GPU of their server holds it.

    Whether a row is refused depends on all rows of its server before it, so the
    rows come sorted by server and order of receipt.  They are replayed as a
    stream that keeps only the addresses of the current server's GPUs.
    """
    server = None
    holder: dict[str, int] = {}
    held: dict[int, str] = {}
    for rows in batches:
        refused = []
        for row in rows.itertuples(index=False):
            if row.server_key != server:
                server, holder, held = row.server_key, {}, {}
            address = row.pci_address
            if address and holder.get(address, row.device_index) != row.device_index:
                refused.append((row.file_id, row.row_number, server, row.device_index, address, holder[address]))
                continue
            holder.pop(held.pop(row.device_index, None), None)
            if address:
                holder[address], held[row.device_index] = row.device_index, address
        yield pd.DataFrame(refused, columns=["file_id", "row_number", "server_key", "device_index", "pci_address", "holder_index"])


def gpu_address_check(spark: SparkSession, root) -> DataFrame:
    """GPU rows whose PCI address another GPU of the same server already holds."""
    valid = _load(spark, root).typed("server_gpus").filter(F.col("error_code").isNull())
    rows = valid.select("file_id", "path", "received_at", F.col("row_number").cast("int").alias("row_number"), "server_key",
                        F.col("device_index").cast("int").alias("device_index"), F.trim("pci_address").alias("pci_address"))
    return (rows.repartition("server_key").sortWithinPartitions("server_key", "received_at", "path", "row_number")
            .mapInPandas(refused_addresses, "file_id long, row_number int, server_key string, device_index int, "
                                            "pci_address string, holder_index int")
            .withColumn("error_code", F.lit("DATABASE_REJECTED")))


def inventory_row_errors(spark: SparkSession, root) -> DataFrame:
    """Rows of accepted inventory files that failed typing, rules or parents, with field and code."""
    return _load(spark, root).row_outcomes().filter(F.col("error_code").isNotNull())
