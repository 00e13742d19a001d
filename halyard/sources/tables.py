"""Access to the stored operations tables.

An :class:`Estate` hands out one DataFrame per table.  It is built either
from a folder holding ``<table>.parquet`` datasets or from DataFrames that a
caller already has (a test, a streaming micro-batch, a fresh snapshot).
Reads are lazy Parquet scans, so Catalyst prunes the columns and pushes the
filters of each job down to the files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from halyard.session import prepare

INVENTORY_TABLES = (
    "dc_sites", "app_catalog", "dc_racks", "dc_servers", "server_parts",
    "dc_vms", "k8s_pods", "net_links", "asset_alerts",
)
FEED_TABLES = ("host_samples", "raw_events", "landed_files")
TABLES = INVENTORY_TABLES + FEED_TABLES

# Tables whose size is fixed by the business, not by the volume of data:
# a few dozen sites and catalogued applications.  Only these are ever
# broadcast by hint; every other join side is left to the planner, which
# broadcasts after measuring the side at run time.
FIXED_SIZE_TABLES = ("dc_sites", "app_catalog")


class Estate:
    """Lazy accessor for the operations tables."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        prepare(spark)
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Estate":
        """A copy of this estate with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Estate(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def estate(spark: SparkSession, source: "str | Estate") -> Estate:
    """Accept a folder path or an existing :class:`Estate`."""
    if isinstance(source, Estate):
        return source
    return Estate(spark, source)
