"""Alert suppression, time-weighted reports, forecasts and single points of failure."""

import json
from datetime import datetime, timezone

import pytest
from halyard.plans import alerts, topology
from halyard.sources.tables import Estate


def made_up_estate(spark, **tables):
    return Estate(spark, frames={name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()})


def test_an_alert_is_traced_over_all_levels(spark):
    # Made-up alerts: VM 1 on server 2 in rack 3 at site 4; each is covered by the next level at most.
    at = lambda hour: datetime(2026, 6, 1, hour, tzinfo=timezone.utc)
    rows = [(40, "site", 4, "critical", at(1), None), (30, "rack", 3, "warning", at(2), None), (20, "server", 2, "warning", at(3), at(5)),
            (10, "vm", 1, "info", at(4), None), (11, "vm", 1, "info", at(5), None), (12, "vm", 1, "critical", at(6), None),
            (13, "vm", 9, "info", at(6), None), (41, "site", 4, "critical", at(1), None)]
    est = made_up_estate(
        spark, asset_alerts=(rows, "alert_id long, entity_type string, entity_id long, severity string, opened_at timestamp, resolved_at timestamp"),
        dc_sites=([(4,)], "site_id long"), dc_racks=([(3, 4)], "rack_id long, site_id long"),
        dc_servers=([(2, 3)], "server_id long, rack_id long"), dc_vms=([(1, 2), (9, None)], "vm_id long, server_id long"))
    got = {r.alert_id: (r.suppressed_by, r.root_alert_id, r.suppressed_alerts) for r in alerts.alert_suppression(spark, est).collect()}
    assert got == {40: (None, 40, 5), 41: (None, 41, 0), 30: (40, 40, 0), 20: (30, 40, 0), 10: (20, 40, 0), 11: (30, 40, 0),
                   12: (40, 40, 0), 13: (None, 13, 0)}


def test_only_single_attachments_fail_with_a_switch(spark):
    # Made-up links: server 1 hangs on switch x alone, 2 on x and y, 3 on x by two links, 4 has no working link.
    links = [("server_access", "x", s, "up") for s in (1, 2, 3, 3)] + [("server_access", "y", 2, "degraded"), ("server_access", "y", 4, "down")]
    pods = [("p1", 1, None, "Running", "shop"), ("p2", None, 20, "Running", "shop"), ("p3", 3, None, "Running", "mail"), ("p4", 1, None, "Pending", "mail")]
    est = made_up_estate(
        spark, net_links=(links, "scope string, source_device_key string, server_id long, status string"),
        dc_servers=([(k, f"s{k}") for k in (1, 2, 3, 4)], "server_id long, server_key string"),
        dc_vms=([(10, "v10", 1, "running"), (20, "v20", 2, "running")], "vm_id long, vm_key string, server_id long, status string"),
        k8s_pods=([(u, s, v, p, f'{{"app": "{a}"}}', "site", None, "ready") for u, s, v, p, a in pods],
                  "pod_uid string, node_server_id long, node_vm_id long, phase string, labels string, cluster_site_key string, node_name string, node_status string"),
        app_catalog=([(a, None, ["site"]) for a in ("shop", "mail")], "application_key string, service_key string, site_keys array<string>"))
    got = {r.switch_key: tuple(r[1:]) for r in topology.switch_failure_impact(spark, est).collect()}
    assert got == {"x": (3, 2, 1, 2, 1), "y": (2, 0, 0, 0, 0)}
