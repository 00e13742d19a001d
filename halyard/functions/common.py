"""Small column expressions used across the jobs.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports are computed as of this instant unless the caller names another.
DEFAULT_AS_OF = "2026-07-01 00:00:00"
# Default reporting window: the thirty days before the default as-of instant.
DEFAULT_PERIOD = ("2026-06-01 00:00:00", "2026-07-01 00:00:00")


def ts(value) -> Column:
    """A timestamp literal, read in the session's UTC zone."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp")


def col_or(name_or_col) -> Column:
    return name_or_col if isinstance(name_or_col, Column) else F.col(name_or_col)


def is_open_alert(status="status") -> Column:
    """An alert counts as open until it is resolved; acknowledged ones too."""
    return col_or(status) != F.lit("resolved")


def severity_rank(severity="severity") -> Column:
    """Sort key: critical first, then warning, then everything else."""
    c = col_or(severity)
    return F.when(c == "critical", 0).when(c == "warning", 1).otherwise(2)


def criticality_rank(criticality="criticality") -> Column:
    """Sort key: critical, high, medium, low, then the rest."""
    c = col_or(criticality)
    return (F.when(c == "critical", 0).when(c == "high", 1)
            .when(c == "medium", 2).when(c == "low", 3).otherwise(4))


def blank_to_null(c) -> Column:
    """Trimmed text, with an empty result as NULL."""
    t = F.trim(col_or(c))
    return F.when(t == "", None).otherwise(t)


def strip_ws(c) -> Column:
    """Trim spaces and tabs at both ends (``trim`` alone keeps tabs)."""
    return F.regexp_replace(col_or(c), r"^[ \t]+|[ \t]+$", "")


def unknown_if_blank(c) -> Column:
    t = F.trim(col_or(c))
    return F.when(t.isNull() | (t == ""), F.lit("Unknown")).otherwise(t)


def pct(numerator, denominator, digits: int | None = None) -> Column:
    """``numerator / denominator * 100``; NULL when the denominator is 0 or NULL."""
    n = col_or(numerator).cast("double")
    d = col_or(denominator).cast("double")
    value = F.when(d.isNull() | (d == 0), None).otherwise(n / d * 100.0)
    return F.round(value, digits) if digits is not None else value


def pretty_bytes(c) -> Column:
    """Human-readable binary size such as ``16 GB`` or ``512 MB``."""
    b = col_or(c).cast("double")
    unit_steps = [(1 << 50, "PB"), (1 << 40, "TB"), (1 << 30, "GB"), (1 << 20, "MB"), (1 << 10, "kB")]
    expr = None
    for size, unit in unit_steps:
        text = F.concat(F.regexp_replace(F.format_number(b / size, 0), ",", ""), F.lit(" " + unit))
        expr = F.when(F.abs(b) >= size * 10, text) if expr is None else expr.when(F.abs(b) >= size * 10, text)
    plain = F.concat(b.cast("long").cast("string"), F.lit(" bytes"))
    return F.when(b.isNull(), None).otherwise(expr.otherwise(plain))


def uuid_from_text(c) -> Column:
    """A deterministic UUID-shaped id (8-4-4-4-12 hex) from a text value."""
    h = F.md5(col_or(c).cast("string"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def id_from_key(*parts) -> Column:
    """A positive 63-bit surrogate id derived from a natural key."""
    return F.abs(F.xxhash64(*[col_or(p) for p in parts])) % F.lit(9_000_000_000_000_000_000 // 10)


def scope_filter(df, **equals):
    """Apply optional equality filters; ``None`` and ``'All'`` mean no filter."""
    for column, value in equals.items():
        if value is None or value == "All":
            continue
        if isinstance(value, (list, tuple, set)):
            df = df.filter(F.col(column).isin(list(value)))
        else:
            df = df.filter(F.col(column) == F.lit(value))
    return df
