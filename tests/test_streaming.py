"""Streams split into micro-batches and restarted must end where the batch jobs do."""

import json
import os
import shutil
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from halyard.streaming import support
from tests.oracle import _norm, _sort_key

STREAMED = {"raw_events": "received_at", "host_samples": "received_at", "asset_alerts": "opened_at"}


def stage(source: str, target: str, parts: int, upto: int) -> None:
    """Copy the tables; stream tables become folders holding their first ``upto`` of ``parts`` slices."""
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(source):
        table = name.removesuffix(".parquet")
        if table not in STREAMED:
            if not os.path.exists(f"{target}/{name}"):
                shutil.copy(f"{source}/{name}", f"{target}/{name}")
            continue
        data = pq.read_table(f"{source}/{name}")
        data = data.take(pc.sort_indices(data, [(STREAMED[table], "ascending")]))
        folder = f"{target}/{name}"
        os.makedirs(folder, exist_ok=True)
        step = -(-data.num_rows // parts)
        for i in range(upto):
            path = f"{folder}/part-{i:03d}.parquet"
            if not os.path.exists(path):
                pq.write_table(data.slice(i * step, step), path)


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    from tests.conftest import data_root

    source = f"{data_root()}/odd"
    target = str(tmp_path_factory.mktemp("streams") / "tables")
    stage(source, target, parts=4, upto=2)
    return source, target


def test_streams_hold_a_small_part_of_a_micro_batch(spark, monkeypatch):
    first_rows = support._first_rows

    def watched(table, keys, order):
        assert table.num_rows <= 10_000
        return first_rows(table, keys, order)

    monkeypatch.setattr(support, "_first_rows", watched)
    rows = spark.range(0, 200_000, 1, 1).selectExpr("id div 2 as key", "id as place")
    kept = support.once(rows, ["key"], ["place"])
    assert kept.count() == 100_000 and kept.filter("place != 2 * key").isEmpty()
