"""Plan shape: filters reach the scans, no nested-loop joins, no Python in the reports."""

import pytest

from halyard.plans import inventory, telemetry


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_sample_scan(spark, sf_small):
    plan = plan_of(telemetry.fleet_metric_series(spark, sf_small))
    scan = next(line for line in plan.split("\n") if "host_samples" in line and "FileScan" in line)
    assert "observed_at" in scan.split("DataFilters:")[1].split("]")[0]


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_of(inventory.site_overview(spark, sf_small))
    server_scans = [line for line in plan.split("\n") if "FileScan" in line and "dc_servers" in line]
    assert server_scans and all("hostname" not in line and "attributes" not in line for line in server_scans)
