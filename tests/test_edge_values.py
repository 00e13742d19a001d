"""Hand-made edge values with their expected results written out."""

import pytest
from pyspark.sql import functions as F

from halyard.plans import  telemetry, topology
from halyard.plans.inventory_files import _ip_ok
from halyard.sources.landed import _parse_one


def _one(spark, expression, values):
    return [r[0] for r in spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
            .orderBy("i").select(expression(F.col("v"))).collect()]


def test_addresses(spark):
    cases = {
        "10.0.0.1": True, "10.0.0.256": False, "::": True, "::1": True, "fe80::1:2": True, "1:2:3:4:5:6:7:8": True,
        "::ffff:10.0.0.1": True, "1:2:3:4:5:6:10.0.0.1": True, "1:2:3:4:5:6:7::": True, "1:2:3:4:5:6:7::1:2:3:4": False,
        "1:2:3:4:5:6:7::8": False, "1::2::3": False, "1:2:3": False, "12345::": False, "": False,
    }
    assert dict(zip(cases, _one(spark, _ip_ok, cases))) == cases


def test_servers_without_samples_have_no_headroom(spark, sf_odd):
    rows = telemetry.capacity_headroom(spark, sf_odd).filter("free_memory_bytes is null and idle_cores is null and ram_bytes > 0")
    assert rows.count() > 0 and rows.filter("free_storage_bytes is not null").count() == 0


def test_a_cell_may_be_longer_than_the_reader_expects():
    parsed = _parse_one("name,notes\na," + "x" * 200_000 + "\n")
    assert parsed["error_code"] is None and len(parsed["records"][0]["cells"]["notes"]) == 200_000


def test_upstream_devices_are_one_row_per_site(spark):
    keys = ["ams-01-core-01", "ams-01-core-02", "ams-01-edge-fw-01", "ams-01-acc-01", "par-core-rtr-01"]
    rows = topology.upstream_devices(spark.createDataFrame([(k,) for k in keys], "device_key string")).orderBy("site_key").collect()
    assert [tuple(r) for r in rows] == [("ams-01", "ams-01-core-01", "ams-01-core-02", "ams-01-edge-fw-01", None),
                                        ("par", None, None, None, "par-core-rtr-01")]


def test_resent_samples_count_once(spark, tmp_path):
    # Made-up deliveries: sample b resends a's reading and is itself delivered twice.
    rows = [("a", "2026-06-01 00:00:10"), ("b", "2026-06-01 00:01:00"), ("b", "2026-06-01 00:02:00")]
    (spark.createDataFrame(rows, "event_id string, at string")
     .select("event_id", F.lit("srv").alias("server_key"), F.lit("2026-06-01").cast("timestamp").alias("observed_at"),
             F.col("at").cast("timestamp").alias("received_at"), F.lit("agent").alias("source"))
     .write.parquet(f"{tmp_path}/host_samples.parquet"))
    report = telemetry.late_sample_report(spark, str(tmp_path)).first()
    assert (report["rows"], report.redelivered, report.resent) == (3, 1, 1)
