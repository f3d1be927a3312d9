"""The feature job: ten columns per sensor and four cross-sensor columns.

All features are a map-only projection over the cycle rows: window means by
array functions, moments and the rank test by NumPy on Arrow batches. The
features themselves shuffle no row.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rockframe.functions.labels import label_to_class
from rockframe.functions.stats import (
    HEAD, MID, MOMENT_CAP, TAIL, kruskal_wallis, kurtosis_of, one_sample_t, pooled_t,
    series_summary, skewness_of,
)
from rockframe.operators.cycles import ANCHOR, KEY, SENSORS, dedupe_cycles

PER_SENSOR = (
    "avg_first_150", "avg_last_150", "avg_mid_300", "avg_diff", "size",
    "total_avg", "variance", "skew", "kurtosis", "twtt",
)


def feature_names(sensors=SENSORS) -> list[str]:
    cols = [f"{s}_{f}" for s in sensors for f in PER_SENSOR]
    cols += [f"{a}_{b}_kwut" for a, b in combinations(sensors, 2)]
    cols.append("_".join(sensors) + "_kwht")
    return cols


def feature_table_columns(key: str = KEY, sensors=SENSORS) -> list[str]:
    """Column order of the feature table."""
    return [key, "fault_class", "individual", *sensors, *feature_names(sensors)]


def _summary_col(s: str) -> str:
    return f"__{s}_summary"


def with_sensor_summaries(df: DataFrame, sensors=SENSORS, anchor: str = ANCHOR,
                          cap: int = MOMENT_CAP) -> DataFrame:
    """Bind one summary struct per sensor in a single projection."""
    return df.withColumns(
        {_summary_col(s): series_summary(s, anchor, cap, HEAD, MID, TAIL) for s in sensors}
    )


def sensor_feature_columns(sensor: str, narrow: bool = True) -> dict:
    """The ten feature columns of one sensor, read from its summary struct."""
    m = F.col(_summary_col(sensor))
    w, c = m["whole"], m["capped"]
    f = (lambda v: v.cast("float")) if narrow else (lambda v: v)
    head, tail = f(m["head"]), f(m["tail"])
    twtt = one_sample_t(w["n"], w["mean"], w["ss"], w["constant"], m["total_avg"])
    return {
        f"{sensor}_avg_first_150": head,
        f"{sensor}_avg_last_150": tail,
        f"{sensor}_avg_mid_300": f(m["mid"]),
        f"{sensor}_avg_diff": head - tail,
        f"{sensor}_size": F.array_size(sensor).cast("float"),
        f"{sensor}_total_avg": m["total_avg"],
        f"{sensor}_variance": f(c["m2"]),
        f"{sensor}_skew": f(skewness_of(c)),
        f"{sensor}_kurtosis": f(kurtosis_of(c)),
        f"{sensor}_twtt": f(twtt),
    }


def cross_feature_columns(sensors=SENSORS, narrow: bool = True) -> dict:
    """Pairwise pooled t (first minus second) and the rank test over all."""
    f = (lambda c: c.cast("float")) if narrow else (lambda c: c)
    out = {}
    for a, b in combinations(sensors, 2):
        ma, mb = F.col(_summary_col(a))["whole"], F.col(_summary_col(b))["whole"]
        out[f"{a}_{b}_kwut"] = f(
            pooled_t(ma["n"], ma["mean"], ma["ss"], mb["n"], mb["mean"], mb["ss"])
        )
    out["_".join(sensors) + "_kwht"] = f(kruskal_wallis(*sensors))
    return out


def add_sensor_features(df: DataFrame, sensor: str, anchor: str = ANCHOR,
                        narrow: bool = True) -> DataFrame:
    """Add the ten feature columns of one sensor."""
    cols = sensor_feature_columns(sensor, narrow)
    return (
        with_sensor_summaries(df, (sensor,), anchor)
        .withColumns(cols)
        .drop(_summary_col(sensor))
    )


def add_features(df: DataFrame, sensors=SENSORS, anchor: str = ANCHOR,
                 narrow: bool = True) -> DataFrame:
    """Add all per-sensor and cross-sensor features to cycle rows."""
    cols = {}
    for s in sensors:
        cols.update(sensor_feature_columns(s, narrow))
    cols.update(cross_feature_columns(sensors, narrow))
    return (
        with_sensor_summaries(df, sensors, anchor)
        .withColumns(cols)
        .drop(*[_summary_col(s) for s in sensors])
    )


def feature_table(cycles: DataFrame, key: str = KEY, sensors=SENSORS,
                  anchor: str = ANCHOR, dedupe: bool = True) -> DataFrame:
    """The 40-column feature table: key, integer class, unit, series, features."""
    base = dedupe_cycles(cycles, key) if dedupe else cycles
    base = base.select(
        key, label_to_class("fault_class").alias("fault_class"), "individual", *sensors
    )
    return add_features(base, sensors, anchor).select(*feature_table_columns(key, sensors))


def feature_values(cycles: DataFrame, columns: list[str], extra=(), key: str = KEY,
                   sensors=SENSORS, anchor: str = ANCHOR) -> DataFrame:
    """Selected feature columns per distinct cycle, without the series.

    Features depend only on their own row, so they are computed before the
    copies are dropped; the shuffle then moves a few numbers per cycle
    instead of the series.
    """
    base = cycles.select(
        key, F.col("fault_class").alias("__raw_label"), "individual", *extra, *sensors
    ).withColumn("fault_class", label_to_class("__raw_label"))
    feats = add_features(base, sensors, anchor)
    return feats.select(key, *extra, *columns).dropDuplicates([key])
