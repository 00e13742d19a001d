"""One-row reports over several tables in a single aggregate.

Each table contributes a narrow projection tagged with its name; the union
is aggregated once, with every measure restricted to its own tag.  The plan
is one pass over each input with map-side partial aggregation and no join
at all, instead of several one-row aggregates glued together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = "_part"


def tagged(**parts: DataFrame) -> DataFrame:
    """The union of ``parts``, each row tagged with its part's name."""
    frames = [df.withColumn(TAG, F.lit(name)) for name, df in parts.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def part(name: str) -> Column:
    """True for rows of one part."""
    return F.col(TAG) == F.lit(name)


def rows_of(name: str, condition: Column | None = None) -> Column:
    """Count of a part's rows, optionally meeting ``condition``; 0 when none."""
    cond = part(name) if condition is None else part(name) & F.coalesce(condition, F.lit(False))
    return F.count_if(cond).cast("long")


def of(name: str, value: Column) -> Column:
    """``value`` on rows of one part, NULL elsewhere (for use inside an aggregate)."""
    return F.when(part(name), value)
