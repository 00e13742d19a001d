"""Landed inventory files: classify, fingerprint, parse and check each file.

A file's name picks its entity; its header must match that entity's
template as a set; any malformed row rejects the whole file.  Content is
parsed by the standard CSV reader inside an Arrow-batched pandas UDF -- one
call per batch of files, so parallelism comes from the number of files and
each file is parsed exactly once.  Everything else (ordering, duplicate
detection, typing, merging) is DataFrame work.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column headers of each inventory CSV template, in template order.
TEMPLATES = {
    "owners": "owner_key,name,owner_type,contact_email",
    "sites": "site_key,name,site_type,status,city,country,latitude,longitude,timezone,owner_key,source_native_id,"
             "region,environment,health_status,facility_power_capacity_kw,facility_power_used_kw,"
             "cooling_capacity_kw,temperature_c,humidity_pct,pue,monitoring_coverage_pct,inventory_completeness_pct",
    "rooms": "site_key,room_key,name,floor,status",
    "rows": "site_key,room_key,row_key,name",
    "racks": "site_key,room_key,row_key,rack_key,name,rack_units,max_power_watts,status,health_status,"
             "used_rack_units,current_power_watts,temperature_c,humidity_pct,monitoring_status",
    "servers": "server_key,hostname,site_key,rack_key,rack_unit_start,rack_unit_height,server_type,manufacturer,"
               "model,serial_number,asset_tag,architecture,operating_system,operating_system_version,status,"
               "owner_key,source_native_id,health_status,environment,criticality,monitoring_status,"
               "warranty_expiry,end_of_support,business_service",
    "server_cpus": "server_key,socket_index,manufacturer,model,architecture,physical_cores,logical_processors,"
                   "base_frequency_mhz,max_frequency_mhz,l3_cache_bytes,numa_node",
    "server_memory": "server_key,slot,manufacturer,part_number,serial_number,memory_type,capacity_bytes,speed_mts,ecc",
    "server_gpus": "server_key,device_index,manufacturer,model,serial_number,pci_address,vram_bytes,driver_version,"
                   "firmware_version,compute_capability",
    "server_storage": "server_key,device_name,manufacturer,model,serial_number,media_type,interface_type,"
                      "capacity_bytes,firmware_version,raid_group,status",
    "network_devices": "device_key,hostname,site_key,rack_key,device_type,role,manufacturer,model,serial_number,"
                       "operating_system,operating_system_version,management_address,status,owner_key,"
                       "source_native_id",
    "network_interfaces": "parent_type,parent_key,interface_name,interface_type,mac_address,ip_addresses,mtu,"
                          "speed_bps,administrative_status",
    "hypervisors": "hypervisor_key,server_key,hypervisor_type,version,cluster_name,status,source_native_id",
    "virtual_machines": "vm_key,name,hostname,hypervisor_key,vcpu_count,memory_bytes,provisioned_storage_bytes,"
                        "operating_system,operating_system_version,ip_addresses,status,owner_key,source_native_id,"
                        "health_status,environment,criticality,monitoring_status,cpu_utilization_pct,"
                        "memory_utilization_pct,storage_utilization_pct,uptime_pct,snapshot_count,backup_status",
}
# Entities in load order: parents before children.
ENTITY_ORDER = tuple(TEMPLATES)

PARSED_TYPE = T.StructType([
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("error_code", T.StringType()),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("row_number", T.IntegerType()),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
        T.StructField("blank", T.BooleanType()),
    ]))),
])

_STRIP = " \t"


def _parse_one(content: str | None) -> dict:
    """Parse one file's text the way the inventory loader reads it.

    ``error_code`` is the first row-level problem met: a row whose cell
    count differs from the header (``MALFORMED_ROW``) or text the CSV reader
    cannot read (``INVALID_CSV``).  ``headers`` is NULL when even the header
    could not be read.
    """
    text = content or ""
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(max(len(text), 1))  # a cell may be as long as its file
    reader = csv.DictReader(io.StringIO(text, newline=""))
    try:
        raw_headers = reader.fieldnames or []
    except csv.Error:
        return {"headers": None, "error_code": "INVALID_CSV", "records": []}
    headers = [h.strip(_STRIP) for h in raw_headers]
    records, error = [], None
    try:
        for number, row in enumerate(reader, 2):
            if None in row or any(v is None for v in row.values()):
                error = error or "MALFORMED_ROW"
                continue
            cells = {h: (row[raw] or "").strip(_STRIP) for h, raw in zip(headers, raw_headers)}
            records.append({"row_number": number, "cells": cells, "blank": not any(cells.values())})
    except csv.Error:
        error = error or "INVALID_CSV"
    return {"headers": headers, "error_code": error, "records": records}


@F.pandas_udf(PARSED_TYPE)
def parse_csv(content: pd.Series) -> pd.DataFrame:
    """Headers, per-row trimmed cells and a file-level parse error, for each file's text."""
    return pd.DataFrame([_parse_one(c) for c in content])


def file_stem(path: Column) -> Column:
    """The lower-cased file name without its last extension."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_replace(name, r"(?<=.)\.[^.]*$", ""))


def entity_of(path: Column) -> Column:
    """The entity a file name selects: the stem equals it or starts with ``<entity>_``; longest wins."""
    stem = file_stem(path)
    expr = None
    for name in sorted(TEMPLATES, key=len, reverse=True):
        hit = (stem == name) | stem.startswith(name + "_")
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr


def template_headers() -> Column:
    return F.create_map(*[x for k, v in TEMPLATES.items() for x in (F.lit(k), F.array(*[F.lit(h) for h in v.split(",")]))])


def inventory_files(landed: DataFrame) -> DataFrame:
    """Every landed inventory file with its entity, checksum, verdict and parsed rows.

    ``outcome`` is ``rejected`` (with ``error_code``), ``duplicate`` (the same
    content was seen earlier for the same entity, rejected or not) or
    ``accepted``; checks run in a fixed order (name, readable text, header, row shape, data).
    """
    files = landed.filter(F.col("path").startswith("inventory/")).select(
        "file_id", "path", "received_at", "size_bytes", "content",
        entity_of(F.col("path")).alias("entity_type"),
        F.sha2(F.col("content"), 256).alias("sha256"))
    parsed = files.withColumn("_p", F.when(F.col("entity_type").isNotNull(), parse_csv("content")))
    expected = F.element_at(template_headers(), F.col("entity_type"))
    headers = F.col("_p.headers")
    same_set = (F.size(F.array_except(headers, expected)) == 0) & (F.size(F.array_except(expected, headers)) == 0)
    data_rows = F.filter(F.col("_p.records"), lambda r: ~r["blank"])
    error = (F.when(F.col("entity_type").isNull(), "UNSUPPORTED_FILE")
             .when(headers.isNull(), "INVALID_CSV")
             .when((F.octet_length("content") == 0) | ~same_set, "INVALID_HEADERS")
             .when(F.col("_p.error_code").isNotNull(), F.col("_p.error_code"))
             .when(F.size(data_rows) == 0, "EMPTY_FILE"))
    # The first copy of each content is found by an aggregate over a slim
    # projection, so neither file contents nor a large group of copies
    # ever travels to a single task.
    firsts = (files.select("entity_type", "sha256", "file_id", "received_at", "path")
              .groupBy("entity_type", "sha256")
              .agg(F.min_by("file_id", F.struct("received_at", "path")).alias("first_file_id")))
    checked = (parsed.withColumn("error_code", error)
              .join(firsts, ["entity_type", "sha256"], "left")
              .withColumn("is_duplicate", F.col("first_file_id") != F.col("file_id")))
    outcome = (F.when(F.col("error_code").isNotNull(), "rejected")
               .when(F.col("is_duplicate"), "duplicate").otherwise("accepted"))
    return checked.select(
        "file_id", "path", "received_at", "size_bytes", "entity_type", "sha256", outcome.alias("outcome"),
        "error_code", F.when(outcome == "accepted", F.size(data_rows)).otherwise(0).cast("long").alias("rows_received"),
        "is_duplicate", "first_file_id", F.when(outcome == "accepted", data_rows).alias("records"))


def inventory_rows(files: DataFrame) -> DataFrame:
    """Non-blank data rows of accepted files, numbered and keyed by a stable message id."""
    accepted = files.filter(F.col("outcome") == "accepted")
    rows = accepted.select("file_id", "path", "received_at", "entity_type", "sha256",
                           F.explode("records").alias("r"))
    return rows.select("file_id", "path", "received_at", "entity_type",
                       F.col("r.row_number").alias("row_number"),
                       F.concat_ws(":", F.col("sha256"), F.col("r.row_number").cast("string")).alias("message_id"),
                       F.col("r.cells").alias("cells"))
