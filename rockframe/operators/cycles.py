"""Operators over the cycle stage: one row per cycle with one series per sensor.

The stage may hold copies of a cycle left by a restarted writer; copies share
``cycle_id`` and are identical. Operators that need each cycle once either
drop the copies first (when the series are part of the output) or compute the
small per-cycle values map-side and drop copies of those, so the series
themselves are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockframe.functions.labels import label_to_class
from rockframe.functions.series import has_nan, is_constant, series_length

SENSORS = ("pdmp", "pin", "po")
ANCHOR = "pdmp"
KEY = "cycle_id"


def dedupe_cycles(cycles: DataFrame, key: str = KEY) -> DataFrame:
    """Keep each cycle once. Copies are identical, so any row of a key is it."""
    return cycles.dropDuplicates([key])


def once_per_cycle(values: DataFrame, key: str = KEY) -> DataFrame:
    """Drop copies of small per-cycle rows (values computed before the shuffle)."""
    return values.dropDuplicates([key])


def with_class_id(df: DataFrame, label: str = "fault_class", out: str = "class_id") -> DataFrame:
    return df.withColumn(out, label_to_class(label))


def common_length_column(cycles: DataFrame, sensors=(ANCHOR,)) -> Column:
    """Scalar subquery: the shortest series over ``sensors`` in the whole stage.

    Copies never change a minimum, so no deduplication is needed. Spark runs
    the subquery once as a partial/final aggregate and inlines the value.
    """
    lengths = [F.min(series_length(s)) for s in sensors]
    m = lengths[0] if len(lengths) == 1 else F.least(*lengths)
    return cycles.select(m.cast("int").alias("common_length")).scalar()


def common_length(cycles: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """One row: the shortest anchor series (NULL if there is none)."""
    return cycles.agg(F.min(series_length(anchor)).cast("int").alias("common_length"))


def trim_to_length(df: DataFrame, length: Column, sensors=SENSORS) -> DataFrame:
    """Keep the first ``length`` samples of every sensor series; never pad."""
    return df.withColumns({s: F.slice(s, 1, length) for s in sensors})


def trim_cycles(cycles: DataFrame, sensors=SENSORS, anchor: str = ANCHOR,
                over_all_sensors: bool = False, key: str = KEY,
                dedupe: bool = True) -> DataFrame:
    """The trim job: cut every series to the stage-wide common length.

    The length is the shortest anchor series, or the shortest of all series
    with ``over_all_sensors``. NULL series stay NULL, no row is dropped, and
    trimming twice changes nothing.
    """
    m = common_length_column(cycles, sensors if over_all_sensors else (anchor,))
    out = trim_to_length(dedupe_cycles(cycles, key) if dedupe else cycles, m, sensors)
    return out.select(key, "fault_class", "individual", *sensors, "kind")


def label_cast(cycles: DataFrame) -> DataFrame:
    return once_per_cycle(
        cycles.select(KEY, "fault_class", label_to_class("fault_class").alias("class_id"))
    )


def length_profile(cycles: DataFrame, sensors=SENSORS) -> DataFrame:
    """One row: cycles and the shortest and longest series of each sensor."""
    per_cycle = once_per_cycle(
        cycles.select(KEY, *[series_length(s).alias(s) for s in sensors])
    )
    aggs = [F.count("*").alias("cycles")]
    for s in sensors:
        aggs += [F.min(s).alias(f"{s}_min"), F.max(s).alias(f"{s}_max")]
    return per_cycle.agg(*aggs)


def individual_length_profile(cycles: DataFrame, anchor: str = ANCHOR,
                              others=("pin", "po")) -> DataFrame:
    """Per unit: cycles, anchor length range and mean, and cycles whose other
    series differ in length from the anchor (a NULL series differs)."""
    n = series_length(anchor)
    differs = reduce(
        lambda a, b: a | b,
        [~F.equal_null(series_length(o), n) | series_length(o).isNull() for o in others],
    )
    per_cycle = once_per_cycle(
        cycles.select(KEY, "individual", n.alias("n"), differs.alias("differs"))
    )
    return per_cycle.groupBy("individual").agg(
        F.count("*").alias("cycles"),
        F.min("n").alias("pdmp_min"),
        F.max("n").alias("pdmp_max"),
        F.avg("n").alias("pdmp_mean"),
        F.count_if("differs").alias("mismatched"),
    )


def cycle_length_histogram(cycles: DataFrame, sensors=SENSORS) -> DataFrame:
    """Cycles per (sensor, series length); NULL series under a NULL length."""
    lengths = F.array(
        *[F.struct(F.lit(s).alias("sensor"), series_length(s).alias("length")) for s in sensors]
    )
    per_cycle = once_per_cycle(cycles.select(KEY, lengths.alias("l")))
    return (
        per_cycle.select(F.inline("l"))
        .groupBy("sensor", "length")
        .agg(F.count("*").alias("cycles"))
    )


def cycle_quality_report(cycles: DataFrame, sensors=SENSORS, anchor: str = ANCHOR) -> DataFrame:
    """Per cycle flags for what makes features NULL or NaN."""
    n = {s: series_length(s) for s in sensors}
    others = [s for s in sensors if s != anchor]
    null_sensors = reduce(lambda a, b: a + b, [F.col(s).isNull().cast("int") for s in sensors])
    mismatch = reduce(
        lambda a, b: a | b,
        [F.coalesce(n[o] != n[anchor], F.lit(False)) for o in others],
    )
    nan = reduce(lambda a, b: a | b, [F.coalesce(has_nan(s), F.lit(False)) for s in sensors])
    constant = reduce(
        lambda a, b: a + b,
        [F.coalesce(is_constant(s), F.lit(False)).cast("int") for s in sensors],
    )
    return once_per_cycle(
        cycles.select(
            KEY,
            *[n[s].alias(f"{s}_len") for s in sensors],
            null_sensors.alias("null_sensors"),
            mismatch.alias("length_mismatch"),
            nan.alias("has_nan"),
            constant.alias("constant_sensors"),
        )
    )


def count_cycles(cycles: DataFrame) -> DataFrame:
    """Row reconciliation of the trim job: rows in, distinct cycles, cycles out.

    Trimming is a per-row projection, so the trimmed count is taken over the
    same deduplicated keys the trim job writes.
    """
    trimmed = trim_cycles(cycles).select(KEY)
    stats = cycles.agg(
        F.count("*").alias("n_rows"), F.count_distinct(KEY).alias("cycles")
    )
    out = trimmed.agg(F.count("*").alias("trimmed_cycles"))
    return stats.select(
        "n_rows",
        "cycles",
        out.scalar().alias("trimmed_cycles"),
    ).withColumn("same", F.col("cycles") == F.col("trimmed_cycles"))


def probe_series_length(cycles: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """The anchor length of the cycle with the smallest id.

    A global ``min_by`` is a partial/final aggregate: every task keeps one
    candidate, so nothing is sorted.
    """
    first = cycles.agg(
        F.min_by(F.struct(F.col(KEY), series_length(anchor).alias("n")), F.col(KEY)).alias("f")
    )
    return first.select(
        F.col("f")[KEY].alias(KEY), F.col("f")["n"].cast("int").alias("series_length")
    )


def unknown_labels(cycles: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Raw labels that map to no class of the fault dictionary."""
    per_cycle = once_per_cycle(
        cycles.select(KEY, "fault_class", label_to_class("fault_class").alias("class_id"))
    )
    known = fault_codes.select(F.col("fault_class").alias("known")).distinct()
    unmatched = per_cycle.join(known, per_cycle.class_id == known.known, "left_anti")
    return unmatched.groupBy("fault_class").agg(F.count("*").alias("cycles"))


def units_without_cycles(cycles: DataFrame, units: DataFrame) -> DataFrame:
    """Units only in the register, and units only in the stage."""
    per_unit = (
        cycles.select(KEY, "individual").distinct()
        .groupBy("individual").agg(F.count("*").alias("cycles"))
    )
    reg = units.select("individual").distinct()
    only_register = reg.join(per_unit, "individual", "left_anti").select(
        "individual", F.lit("register").alias("side"), F.lit(0).cast("long").alias("cycles")
    )
    only_stage = per_unit.join(reg, per_unit.individual == reg.individual, "left_anti").select(
        "individual", F.lit("stage").alias("side"), "cycles"
    )
    return only_register.unionByName(only_stage)


def sensor_coverage_by_unit(cycles: DataFrame, units: DataFrame, anchor: str = ANCHOR,
                            others=("pin", "po")) -> DataFrame:
    """Per unit: how often the other series are missing, empty or mismatched."""
    n = series_length(anchor)
    cols = [KEY, "individual"]
    flags = []
    for o in others:
        m = series_length(o)
        flags += [
            F.col(o).isNull().alias(f"{o}_missing"),
            (m == 0).alias(f"{o}_empty"),
            F.coalesce((m > 0) & ~F.equal_null(m, n), F.lit(False)).alias(f"{o}_mismatched"),
        ]
    per_cycle = once_per_cycle(cycles.select(*cols, *flags))
    aggs = [F.count("*").alias("cycles")]
    for o in others:
        aggs += [
            F.count_if(f"{o}_missing").alias(f"{o}_missing"),
            F.count_if(f"{o}_empty").alias(f"{o}_empty"),
            F.count_if(f"{o}_mismatched").alias(f"{o}_mismatched"),
        ]
    per_unit = per_cycle.groupBy("individual").agg(*aggs)
    reg = units.select(F.col("individual").alias("reg_id")).distinct()
    return (
        per_unit.join(reg, per_unit.individual == reg.reg_id, "left")
        .select(
            "individual",
            F.col("reg_id").isNotNull().alias("registered"),
            "cycles",
            *[f"{o}_{k}" for o in others for k in ("missing", "empty", "mismatched")],
        )
    )
