"""The inventory store: landed files merged for good, load by load.

A load takes the files that no earlier load has seen.  Every step -- the
verdicts, the checked rows of each entity, the current row of each key, each
merged snapshot -- is written to a folder of its own and then recorded as
committed.  A load that was stopped goes on after its last committed step, so
no row is lost and none is applied twice; a load without new files does nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.plans.inventory_files import KEYS, SPECS, Load, last_valid
from halyard.sources.landed import inventory_files
from halyard.sources.tables import Estate, estate
from halyard.streaming.support import all_batches, batch_before, last_batch, stream_home, write_batch


class StoredLoad(Load):
    """One load into the store under ``home``: the stopped one if there is one, else the next."""

    def __init__(self, est: Estate, home: str):
        self.home = home
        self.number = last_batch(est.spark, f"{home}/file_runs") + 1
        super().__init__(est)

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The result of one step, from the store if this load has already committed it."""
        if name not in self._cache:
            spark, base = self.est.spark, f"{self.home}/{name}"
            if last_batch(spark, base) < self.number:
                write_batch(build(), base, self.number)
            self._cache[name] = batch_before(spark, base, self.number + 1)
        return self._cache[name]

    def file_verdicts(self) -> DataFrame:
        """Verdicts on the files that no load has recorded; a copy of a recorded file is a duplicate."""
        landed = self.est.landed_files
        if self.number == 0:
            return inventory_files(landed)
        seen = all_batches(self.est.spark, f"{self.home}/files").select("file_id", "entity_type", "sha256", "received_at", "path")
        new = inventory_files(landed.join(seen.select("file_id"), "file_id", "left_anti"))
        first = seen.groupBy("entity_type", "sha256").agg(F.min_by("file_id", F.struct("received_at", "path")).alias("_first"))
        copied = F.col("_first").isNotNull()
        changed = {"outcome": F.when(copied & (F.col("outcome") == "accepted"), "duplicate").otherwise(F.col("outcome")),
                   "rows_received": F.when(copied, 0).otherwise(F.col("rows_received")),
                   "is_duplicate": copied | F.col("is_duplicate"), "first_file_id": F.coalesce("_first", "first_file_id"),
                   "records": F.when(~copied, F.col("records"))}
        return new.join(first, ["entity_type", "sha256"], "left").select(*[changed.get(c, F.col(c)).alias(c) for c in new.columns])

    def earlier(self, entity: str) -> DataFrame | None:
        return batch_before(self.est.spark, f"{self.home}/current/{entity}", self.number) if self.number else None

    def typed(self, entity: str) -> DataFrame:
        """The last valid row of each key, over all loads so far."""
        def merge() -> DataFrame:
            rows = self.checked(entity)
            before = self.earlier(entity)
            return last_valid(rows if before is None else rows.unionByName(before), KEYS[entity]).select(*rows.columns)

        return self.keep(f"current/{entity}", merge)

    def finish(self) -> None:
        """Merge every entity, parents first, and record the outcome of each row and file."""
        for entity in SPECS:
            self.typed(entity)
        for snapshot in (self.owners, self.sites, self.rooms, self.data_center_rows, self.racks, self.servers,
                         self.devices, self.hypervisors, self.vms):
            snapshot()
        outcomes = self.row_outcomes()
        self.keep("row_errors", lambda: outcomes.filter(F.col("error_code").isNotNull()))
        self.keep("processed_messages", lambda: outcomes.filter(F.col("error_code").isNull()).select("message_id", "file_id", "entity_type"))
        self.keep("quarantine", lambda: self.files.filter(F.col("outcome") != "accepted").select(
            "file_id", "path", "sha256", "outcome", "error_code"))
        # Recorded last: it marks the load as done.
        self.keep("file_runs", self.file_runs)


def load_inventory(est: Estate, home: str) -> None:
    """Load all new landed files into the store under ``home``, finishing a stopped load first."""
    while True:
        recorded = last_batch(est.spark, f"{home}/files")
        if recorded > last_batch(est.spark, f"{home}/file_runs"):
            StoredLoad(est, home).finish()
            continue
        new = est.landed_files.filter(F.col("path").startswith("inventory/"))
        if recorded >= 0:
            new = new.join(all_batches(est.spark, f"{home}/files").select("file_id"), "file_id", "left_anti")
        if recorded >= 0 and new.isEmpty():
            return
        StoredLoad(est, home).finish()


def inventory_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed inventory files into the store; one verdict per file.

    The store lies under the shared checkpoint folder: merged ``snapshots``,
    ``processed_messages`` (the ledger of applied rows), ``row_errors``,
    ``quarantine`` and ``file_runs``.
    """
    home = stream_home(spark, "inventory", root)
    load_inventory(estate(spark, root), home)
    return all_batches(spark, f"{home}/files").select(
        "file_id", "path", "entity_type", "sha256", "outcome", "error_code", "rows_received")
