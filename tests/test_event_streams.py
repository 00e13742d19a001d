"""Streams of readings, alerts and summaries against their reference SQL, and odd payloads."""

import json
from datetime import datetime, timezone

import pytest

from halyard.plans import envelopes, inventory_files
from halyard.sources.landed import TEMPLATES
from halyard.sources.tables import Estate


def test_only_numbers_are_readings(spark):
    # A made-up payload with every kind of value.
    payload = {"load": 3, "rate": -1.5e3, "text": "12", "up": True, "none": None, "list": [1], "object": {"x": 1}, "a.b": 7, "interface": "eth0"}
    events = spark.createDataFrame([(1, "t", None, None, None, json.dumps(payload)), (2, "t", None, None, None, "{}")],
                                   "raw_id long, topic string, asset_id string, site_id string, observed_at timestamp, payload string")
    got = envelopes.readings_from(events).collect()
    assert {r.metric_name: r.value for r in got} == {"load": 3.0, "rate": -1500.0, "a.b": 7.0} and {r.interface for r in got} == {"eth0"}


def test_only_racked_devices_are_listed(spark, sf_small):
    rack = spark.read.parquet(f"{sf_small}/dc_racks.parquet").filter("rack_key not like 'TMP%'").first()
    # Made-up devices: one in a rack, one without.
    row = lambda key, rack_key: ",".join({"device_key": key, "hostname": f"h-{key}", "site_key": rack.site_key, "rack_key": rack_key, "device_type": "switch",
                                          "manufacturer": " Maker ", "status": "active"}.get(c, "") for c in TEMPLATES["network_devices"].split(","))
    content = "\n".join([TEMPLATES["network_devices"], row("d1", rack.rack_key), row("d2", "")])
    landed = spark.createDataFrame([(1, "inventory/incoming/network_devices_1.csv", datetime(2026, 6, 1, tzinfo=timezone.utc), 0, content)],
                                   "file_id long, path string, received_at timestamp, size_bytes long, content string")
    got = inventory_files.network_device_listing(spark, Estate(spark, sf_small).with_tables(landed_files=landed)).collect()
    assert [(r.device_key, r.site_key, r.rack_name, r.manufacturer, r.model) for r in got] == [("d1", rack.site_key, rack.name, "Maker", None)]
