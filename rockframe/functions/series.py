"""Column functions on one sensor series (an ``array<float>`` column).

Everything here is a native Spark expression: slices and folds run inside the
JVM, row by row, with no Python worker and no shuffle. Folds are written as
Spark SQL higher-order functions and parsed once with ``F.expr``: a deep fold
built call by call through the Column API costs seconds of driver time per
column, the same fold as SQL text costs one parse.

Series are passed by column name. Window bounds are Python ints or Spark SQL
expressions given as text (for example ``"array_size(pdmp) - 150"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Bound = int | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def series_length(x: ColumnOrName) -> Column:
    """Sample count; NULL for a NULL series (never -1)."""
    return F.array_size(col(x))


def resolve_bound(n: str, i: Bound) -> str:
    """SQL text of a Python slice bound ``i`` for a series of length ``n``:
    a negative bound counts from the end and is floored at 0; every bound is
    capped at ``n``."""
    i = str(i)
    return f"(CASE WHEN ({i}) < 0 THEN greatest({n} + ({i}), 0) ELSE least({i}, {n}) END)"


def slice_window_sql(x: str, a: Bound, b: Bound) -> str:
    """SQL text of ``x[a:b]`` with Python slice semantics."""
    n = f"array_size({ident(x)})"
    lo, hi = resolve_bound(n, a), resolve_bound(n, b)
    return f"slice({ident(x)}, {lo} + 1, greatest({hi} - {lo}, 0))"


def slice_window(x: str, a: Bound, b: Bound) -> Column:
    """Samples of ``x[a:b]`` with Python slice semantics; NULL for NULL."""
    return F.expr(slice_window_sql(x, a, b))


def mean_sql(arr: str) -> str:
    """SQL text of the double mean of an array expression: NULL if NULL or
    empty, NaN if a sample is NaN, NULL if a sample is NULL."""
    return (
        f"try_divide(aggregate({arr}, 0D, (__a, __v) -> __a + CAST(__v AS DOUBLE)), "
        f"array_size({arr}))"
    )


def mean(x: str) -> Column:
    """Double mean of a whole series."""
    return F.expr(mean_sql(ident(x)))


def window_mean(x: str, a: Bound, b: Bound) -> Column:
    """Mean of ``x[a:b]`` (Python slice bounds)."""
    return F.expr(mean_sql(slice_window_sql(x, a, b)))


def tail_mean(x: str, anchor: str, width: int = 150) -> Column:
    """Mean of ``x[L - width : L]`` where ``L`` is the anchor series' length."""
    n = f"array_size({ident(anchor)})"
    return window_mean(x, f"{n} - {width}", n)


def single_precision_mean(x: str) -> Column:
    """Sum left to right rounding every partial sum to float, then divide by n
    in double. This is how the stored ``_total_avg`` feature is defined."""
    return F.expr(
        f"try_divide(CAST(aggregate({ident(x)}, CAST(0 AS FLOAT), "
        f"(__a, __v) -> CAST(__a + __v AS FLOAT)) AS DOUBLE), array_size({ident(x)}))"
    )


def has_nan(x: ColumnOrName) -> Column:
    return F.exists(col(x), lambda v: F.isnan(v))


def has_null(x: ColumnOrName) -> Column:
    return F.exists(col(x), lambda v: v.isNull())


def is_constant(x: ColumnOrName) -> Column:
    """True when a non-empty series holds one value only (NaN never equal)."""
    x = col(x)
    return (
        (F.array_size(x) > 0)
        & (F.array_min(x) == F.array_max(x))
        & ~F.isnan(F.array_max(x))
        & ~has_null(x)
    )


def series_long(df, key: str, sensors: list[str]):
    """One row per sample: ``key, sensor, pos (0-based), value``.

    NULL and empty series give no rows; NaN samples are kept.
    """
    parts = F.array(
        *[
            F.struct(F.lit(s).alias("sensor"), F.col(s).alias("x"))
            for s in sensors
        ]
    )
    return (
        df.select(key, F.explode(parts).alias("p"))
        .select(key, F.col("p.sensor").alias("sensor"), F.col("p.x").alias("x"))
        .select(key, "sensor", F.posexplode("x").alias("pos", "value"))
    )
