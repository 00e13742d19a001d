"""Inventory file loading: verdicts against a direct reading of the files, and odd cases."""

import csv
import datetime as dt
import hashlib
import io
from pathlib import PurePosixPath

import pandas as pd
import pyarrow.parquet as pq
import pytest

from halyard.plans import inventory_files as load
from halyard.plans import inventory_store
from halyard.sources.landed import TEMPLATES
from halyard.sources.tables import Estate


def expected_verdicts(files):
    """Each inventory file checked the slow way, in receipt order."""
    seen, out = {}, {}
    for f in sorted(files, key=lambda r: (r["received_at"], r["path"])):
        if not f["path"].startswith("inventory/"):
            continue
        stem = PurePosixPath(f["path"]).stem.lower()
        matches = [n for n in TEMPLATES if stem == n or stem.startswith(n + "_")]
        entity = max(matches, key=len) if matches else None
        digest = hashlib.sha256(f["content"].encode("utf-8")).hexdigest()
        code, rows = None, 0
        if entity is None:
            code = "UNSUPPORTED_FILE"
        else:
            text = f["content"][1:] if f["content"].startswith("\ufeff") else f["content"]
            reader = csv.DictReader(io.StringIO(text, newline=""))
            try:
                header = [h.strip(" \t") for h in (reader.fieldnames or [])]
                if not f["content"] or set(header) != set(TEMPLATES[entity].split(",")):
                    code = "INVALID_HEADERS"
                else:
                    for row in reader:
                        if None in row or any(v is None for v in row.values()):
                            code = code or "MALFORMED_ROW"
                        elif any((v or "").strip(" \t") for v in row.values()):
                            rows += 1
                    if code is None and rows == 0:
                        code = "EMPTY_FILE"
            except csv.Error:
                code = "INVALID_CSV"
        key = (entity, digest)
        if code:
            outcome = "rejected"
        elif key in seen:
            outcome = "duplicate"
        else:
            outcome = "accepted"
        seen.setdefault(key, f["file_id"])
        out[f["file_id"]] = (entity, digest, outcome, code, rows if outcome == "accepted" else 0)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_match_direct_reading(spark, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    files = pq.read_table(f"{root}/landed_files.parquet").to_pylist()
    expected = expected_verdicts(files)
    got = {r.file_id: (r.entity_type, r.sha256, r.outcome, r.error_code, r.rows_received)
           for r in inventory_store.inventory_file_load(spark, root).collect()}
    assert got == expected


LANDED = "file_id long, path string, received_at timestamp, size_bytes long, content string"


def _estate(spark, sf_small, files):
    landed = spark.createDataFrame(files, LANDED)
    return Estate(spark, sf_small).with_tables(landed_files=landed)


def test_odd_files(spark, sf_small):
    t0 = dt.datetime(2026, 6, 1)
    owners = "owner_key,name,owner_type,contact_email\n"
    # Made-up owner files: a BOM with reordered headers, quoted commas and a newline,
    # a short row, a header-only file, an empty file, a copy under another name, an
    # unknown name, and a bad row after a good one for the same key.
    files = [
        (1, "inventory/incoming/owners_a.csv", t0, 0,
         "\ufeffname,owner_key,owner_type,contact_email\n\"Ops, North\",ops,team,\n\"Multi\nLine\",ml,vendor,x@y\n"),
        (2, "inventory/incoming/owners_b.csv", t0 + dt.timedelta(hours=1), 0, owners + "a,b\n"),
        (3, "inventory/incoming/owners_c.csv", t0 + dt.timedelta(hours=2), 0, owners),
        (4, "inventory/incoming/owners_d.csv", t0 + dt.timedelta(hours=3), 0, ""),
        (5, "inventory/incoming/owners_copy.csv", t0 + dt.timedelta(hours=4), 0,
         "\ufeffname,owner_key,owner_type,contact_email\n\"Ops, North\",ops,team,\n\"Multi\nLine\",ml,vendor,x@y\n"),
        (6, "inventory/incoming/notes_1.csv", t0 + dt.timedelta(hours=5), 0, owners + "a,b,team,\n"),
        (7, "inventory/incoming/owners_e.csv", t0 + dt.timedelta(hours=6), 0,
         owners + ",,,\nops,Ops Renamed,team,ops@corp\nops,Broken,Team,\n"),
    ]
    est = _estate(spark, sf_small, files)
    run = load.Load(est)
    verdicts = {r.file_id: (r.outcome, r.error_code, r.rows_received) for r in run.files.collect()}
    assert verdicts == {1: ("accepted", None, 2), 2: ("rejected", "MALFORMED_ROW", 0),
                        3: ("rejected", "EMPTY_FILE", 0), 4: ("rejected", "INVALID_HEADERS", 0),
                        5: ("duplicate", None, 0), 6: ("rejected", "UNSUPPORTED_FILE", 0),
                        7: ("accepted", None, 2)}
    rows = {(r.file_id, r.row_number): r.cells for r in run.rows.collect()}
    assert rows[(1, 2)]["name"] == "Ops, North" and rows[(1, 3)]["name"] == "Multi\nLine"
    assert (7, 2) not in rows and (7, 3) in rows and (7, 4) in rows
    owners_after = {r.owner_key: r for r in run.owners().collect()}
    assert owners_after["ops"].name == "Ops Renamed" and owners_after["ml"].owner_type == "vendor"
    runs = {r.file_id: (r.status, r.rows_processed, r.rows_rejected) for r in run.file_runs().collect()}
    assert runs[7] == ("rejected", 1, 1) and runs[1] == ("completed", 2, 0) and runs[5][0] == "duplicate"


def test_rerun_changes_nothing(spark, sf_odd):
    first = sorted(tuple(r) for r in load.server_upsert(spark, sf_odd).collect())
    second = sorted(tuple(r) for r in load.server_upsert(spark, sf_odd).collect())
    assert first == second


def test_gpu_address_is_refused_while_another_slot_holds_it(spark, sf_small):
    t0 = dt.datetime(2026, 6, 1)
    server = spark.read.parquet(f"{sf_small}/dc_servers.parquet").first().server_key
    header = TEMPLATES["server_gpus"] + "\n"
    # Made-up GPU rows: two slots of one server claim the same PCI address.
    body = (f"{server},0,V,VK-1,G1,0000:17:00.0,1024,1,1,9\n"
            f"{server},1,V,VK-1,G2,0000:17:00.0,1024,1,1,9\n"
            f"{server},2,V,VK-1,G3,0000:18:00.0,1024,1,1,9\n")
    est = _estate(spark, sf_small, [(1, "inventory/incoming/server_gpus_1.csv", t0, 0, header + body)])
    assert {r.error_code for r in load.Load(est).typed("server_gpus").collect()} == {None}
    refused = load.gpu_address_check(spark, est).collect()
    assert [(r.device_index, r.pci_address, r.holder_index) for r in refused] == [(1, "0000:17:00.0", 0)]


def test_gpu_addresses_are_followed_across_batches():
    # Made-up reports: GPU 1 of server a is refused until GPU 0 moves away; server b starts afresh.
    reports = [("a", 0, "p"), ("a", 1, "p"), ("a", 0, "q"), ("a", 1, "p"), ("a", 0, "p"), ("b", 2, "p"), ("b", 2, None), ("b", 3, "p")]
    taken = []

    def batches():
        for number, (server, device, address) in enumerate(reports):
            taken.append(number)
            yield pd.DataFrame([(7, number, server, device, address)],
                               columns=["file_id", "row_number", "server_key", "device_index", "pci_address"])

    found = []
    for number, refused in enumerate(load.refused_addresses(batches())):
        assert len(taken) == number + 1
        found += refused[["row_number", "holder_index"]].values.tolist()
    assert found == [[1, 0], [4, 1]]


def test_a_stopped_load_goes_on_where_it_stopped(spark, sf_small, tmp_path, monkeypatch):
    t0 = dt.datetime(2026, 6, 1)
    site = spark.read.parquet(f"{sf_small}/dc_sites.parquet").first().site_key
    # Made-up files: two of the first load, then one that renames a room, copies a file and adds an owner without a name.
    owners, rooms = (TEMPLATES[name] + "\n" for name in ("owners", "rooms"))
    first = [(1, "inventory/incoming/owners_1.csv", t0, 0, owners + "o-1,One,team,\no-2,Two,team,\n"),
             (2, "inventory/incoming/rooms_1.csv", t0, 0, rooms + f"{site},room-x,Old,1,active\nnowhere,room-y,Lost,1,active\n")]
    later = [(3, "inventory/incoming/rooms_2.csv", t0 + dt.timedelta(days=1), 0, rooms + f"{site},room-x,New,1,active\n"),
             (4, "inventory/incoming/owners_2.csv", t0 + dt.timedelta(days=1), 0, first[0][4]),
             (5, "inventory/incoming/owners_3.csv", t0 + dt.timedelta(days=1), 0, owners + "o-2,,team,\no-3,Three,team,\n")]
    home, written, write = str(tmp_path / "store"), [], inventory_store.write_batch

    def stopping(df, base, number):
        if len(written) == 9:
            raise KeyboardInterrupt
        written.append((base, number))
        write(df, base, number)

    monkeypatch.setattr(inventory_store, "write_batch", stopping)
    with pytest.raises(KeyboardInterrupt):
        inventory_store.load_inventory(_estate(spark, sf_small, first), home)
    assert any(base.endswith("/rows/rooms") for base, _ in written) and not any(base.endswith("/file_runs") for base, _ in written)
    done = set(written)
    written.append("no longer stopped")
    inventory_store.load_inventory(_estate(spark, sf_small, first), home)
    assert not done & set(written[len(done) + 1:])  # no step is done twice
    inventory_store.load_inventory(_estate(spark, sf_small, first + later), home)
    count = len(written)
    inventory_store.load_inventory(_estate(spark, sf_small, first + later), home)
    assert len(written) == count

    stored = lambda name: inventory_store.all_batches(spark, f"{home}/{name}")
    assert sorted((r.file_id, r.entity_type) for r in stored("processed_messages").collect()) == [
        (1, "owners"), (1, "owners"), (2, "rooms"), (3, "rooms"), (5, "owners")]
    assert sorted((r.file_id, r.row_number, r.error_code) for r in stored("row_errors").collect()) == [
        (2, 3, "UNKNOWN_PARENT"), (5, 2, "REQUIRED")]
    assert [(r.file_id, r.outcome) for r in stored("quarantine").collect()] == [(4, "duplicate")]
    assert {r.file_id: r.status for r in stored("file_runs").collect()} == {
        1: "completed", 2: "rejected", 3: "completed", 4: "duplicate", 5: "rejected"}
    snapshot = lambda name: inventory_store.batch_before(spark, f"{home}/snapshots/{name}", 2)
    assert [r.name for r in snapshot("rooms").filter("room_key = 'room-x'").collect()] == ["New"]
    assert {r.owner_key: r.name for r in snapshot("owners").filter("owner_key like 'o-%'").collect()} == {"o-1": "One", "o-2": "Two", "o-3": "Three"}


def test_rooms_and_rows_merge_parents_first(spark, sf_small):
    t0 = dt.datetime(2026, 6, 1)
    site = spark.read.parquet(f"{sf_small}/dc_sites.parquet").first().site_key
    # Made-up files: a room given three times, last with a bad status, a room of an
    # unknown site, and rows of a room that only these files name and of none at all.
    rooms = (f"{site},room-x,First,1,active\n{site},room-x,Second,,active\n{site},room-x,Third,3,no-such-status\n"
             "nowhere,room-y,Lost,1,active\n")
    rows = f"{site},room-x,row-1,Row one\n{site},room-x,row-1,Row one again\n{site},room-z,row-2,Lost\n"
    run = load.Load(_estate(spark, sf_small, [
        (1, "inventory/incoming/rows_1.csv", t0, 0, TEMPLATES["rows"] + "\n" + rows),
        (2, "inventory/incoming/rooms_1.csv", t0 + dt.timedelta(hours=1), 0, TEMPLATES["rooms"] + "\n" + rooms)]))
    merged = run.rooms().filter("room_key in ('room-x', 'room-y')").select("site_key", "room_key", "name", "floor", "status")
    assert [tuple(r) for r in merged.collect()] == [(site, "room-x", "Second", None, "active")]
    merged = run.data_center_rows().filter("row_key in ('row-1', 'row-2') and room_key in ('room-x', 'room-z')")
    assert [(r.site_key, r.room_key, r.row_key, r.name) for r in merged.collect()] == [(site, "room-x", "row-1", "Row one again")]
    refused = {(r.row_number, r.error_code) for r in run.typed("rows").filter("error_code is not null").collect()}
    assert refused == {(4, "UNKNOWN_PARENT")}
