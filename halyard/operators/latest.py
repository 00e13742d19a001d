"""Newest row per key.

``max_by`` over a struct is an ordinary aggregate, so Spark reduces each
partition before the shuffle: a key with millions of rows sends one row per
map task across the network, never the whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None, oldest: bool = False) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (or the least if ``oldest``).

    Callers pass an order that is unique within a key (a time plus an id),
    so the result never depends on partitioning or arrival.
    """
    keys = list(keys)
    payload_cols = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    payload = F.struct(*[F.col(c) for c in payload_cols])
    pick = F.min_by if oldest else F.max_by
    picked = df.groupBy(*keys).agg(pick(payload, order_struct).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload_cols])
