"""Reports over the cycle stage: lengths, labels, coverage and class summaries.

Each function takes ``(spark, root)``, reads the stage tables under ``root``
and returns a DataFrame. Per-cycle values are computed map-side and copies of
a cycle are dropped on those small rows; grouped results use Spark's partial
(map-side) aggregation, so a unit or class holding a third of all cycles is
combined inside every task before the shuffle and never lands whole in one
task. Dictionary tables (units, fault codes) are joined by Spark's own size
check: broadcast while small, shuffled beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rockframe.functions.labels import label_to_class
from rockframe.functions.series import single_precision_mean, tail_mean, window_mean
from rockframe.functions.stats import HEAD, MOMENT_CAP, TAIL, kurtosis_of, moments, skewness_of
from rockframe.operators import cycles as ops
from rockframe.operators.cycles import ANCHOR, KEY, SENSORS, once_per_cycle
from rockframe.sources.sensor_files import WHITE_SPACE
from rockframe.sources.tables import read_cycles, read_fault_codes, read_units


def length_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: cycles and the shortest and longest series of each sensor."""
    return ops.length_profile(read_cycles(spark, root))


def individual_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: cycles, pdmp length range and mean, mismatched other series."""
    return ops.individual_length_profile(read_cycles(spark, root))


def common_length(spark: SparkSession, root: str) -> DataFrame:
    """One row: the shortest pdmp series of the stage."""
    return ops.common_length(read_cycles(spark, root))


def probe_series_length(spark: SparkSession, root: str) -> DataFrame:
    """The pdmp length of the cycle with the smallest id."""
    return ops.probe_series_length(read_cycles(spark, root))


def cycle_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cycles per sensor and series length."""
    return ops.cycle_length_histogram(read_cycles(spark, root)).withColumn(
        "length", F.col("length").cast("int")
    )


def label_cast(spark: SparkSession, root: str) -> DataFrame:
    """Raw label and its integer class per cycle."""
    return ops.label_cast(read_cycles(spark, root))


def unknown_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw labels with no class in the fault dictionary, with their cycles."""
    return ops.unknown_labels(read_cycles(spark, root), read_fault_codes(spark, root))


def cycle_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle flags for what makes features NULL or NaN."""
    return ops.cycle_quality_report(read_cycles(spark, root))


def count_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, distinct cycles, and cycles out of the trim job."""
    return ops.count_cycles(read_cycles(spark, root))


def units_without_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Units only in the register and units only in the stage."""
    return ops.units_without_cycles(read_cycles(spark, root), read_units(spark, root))


def sensor_coverage_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: missing, empty and mismatched pin and po series."""
    return ops.sensor_coverage_by_unit(read_cycles(spark, root), read_units(spark, root))


def class_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per class averages of pdmp head, tail, drift and variance after trimming."""
    cycles = read_cycles(spark, root)
    trimmed = ops.trim_to_length(cycles, ops.common_length_column(cycles), (ANCHOR,))
    per_cycle = once_per_cycle(trimmed.select(
        KEY,
        label_to_class("fault_class").alias("class_id"),
        window_mean(ANCHOR, *HEAD).alias("head"),
        tail_mean(ANCHOR, ANCHOR, TAIL).alias("tail"),
        moments(ANCHOR, MOMENT_CAP)["m2"].alias("variance"),
    )).withColumn("drift", F.col("head") - F.col("tail"))
    return per_cycle.groupBy("class_id").agg(
        F.count("*").alias("cycles"),
        F.avg("head").alias("avg_head"),
        F.avg("tail").alias("avg_tail"),
        F.avg("drift").alias("avg_drift"),
        F.avg("variance").alias("avg_variance"),
    )


def individual_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per unit means of pdmp total mean, variance, skewness and kurtosis."""
    cycles = read_cycles(spark, root)
    bound = cycles.select(
        KEY, "individual",
        single_precision_mean(ANCHOR).alias("total"),
        moments(ANCHOR, MOMENT_CAP).alias("m"),
    )
    per_cycle = once_per_cycle(bound.select(
        KEY, "individual", "total",
        F.col("m")["m2"].alias("variance"),
        skewness_of(F.col("m")).alias("skew"),
        kurtosis_of(F.col("m")).alias("kurtosis"),
    ))
    return per_cycle.groupBy("individual").agg(
        F.count("*").alias("cycles"),
        F.avg("total").alias("avg_total"),
        F.avg("variance").alias("avg_variance"),
        F.avg("skew").alias("avg_skew"),
        F.avg("kurtosis").alias("avg_kurtosis"),
    )


def _classes(cycles: DataFrame, *extra: str) -> DataFrame:
    return once_per_cycle(
        cycles.select(KEY, *extra, label_to_class("fault_class").alias("class_id"))
    )


def fault_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cycles per class and kind, with the class code and the kind's share."""
    per_cycle = _classes(read_cycles(spark, root), "kind")
    counts = per_cycle.groupBy("class_id", "kind").agg(F.count("*").alias("cycles"))
    codes = read_fault_codes(spark, root).select(
        F.col("fault_class").alias("code_class"), "code"
    )
    share = F.col("cycles") / F.sum("cycles").over(Window.partitionBy("kind"))
    return (
        counts.join(codes, counts.class_id == codes.code_class, "left")
        .select("class_id", "kind", "code", "cycles", share.alias("share"))
    )


def site_fault_rates(spark: SparkSession, root: str) -> DataFrame:
    """Class mix per site (lower-cased, trimmed) as counts and shares."""
    per_cycle = _classes(read_cycles(spark, root), "individual")
    by_unit = per_cycle.groupBy("individual", "class_id").agg(F.count("*").alias("n"))
    units = read_units(spark, root).select(
        F.col("individual").alias("unit"), F.lower(F.trim("site", F.lit(WHITE_SPACE))).alias("site")
    )
    joined = by_unit.join(units, by_unit.individual == units.unit, "left")
    counts = joined.groupBy("site", "class_id").agg(F.sum("n").cast("long").alias("cycles"))
    share = F.col("cycles") / F.sum("cycles").over(Window.partitionBy("site"))
    return counts.select("site", "class_id", "cycles", share.alias("share"))


def kind_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per unit with both kinds: pdmp level and spread of data against ref."""
    cycles = read_cycles(spark, root)
    per_cycle = once_per_cycle(cycles.select(
        KEY, "individual", "kind",
        single_precision_mean(ANCHOR).alias("total"),
        moments(ANCHOR, MOMENT_CAP)["m2"].alias("variance"),
    ))

    def of(kind, c):
        return F.when(F.col("kind") == kind, F.col(c))

    out = per_cycle.groupBy("individual").agg(
        F.count_if(F.col("kind") == "data").alias("data_cycles"),
        F.count_if(F.col("kind") == "ref").alias("ref_cycles"),
        F.avg(of("data", "total")).alias("data_avg_total"),
        F.avg(of("ref", "total")).alias("ref_avg_total"),
        F.avg(of("data", "variance")).alias("data_avg_variance"),
        F.avg(of("ref", "variance")).alias("ref_avg_variance"),
    )
    return out.where((F.col("data_cycles") > 0) & (F.col("ref_cycles") > 0)).withColumn(
        "variance_gap", F.col("data_avg_variance") - F.col("ref_avg_variance")
    )


def class_mean_waveform(spark: SparkSession, root: str) -> DataFrame:
    """Mean trimmed pdmp sample at every position, per class.

    Samples are exploded with their position and averaged by ``(class,
    position)``; the partial aggregate keeps at most one running sum per
    group and task, so the shuffle is bounded by classes times length.
    """
    cycles = read_cycles(spark, root)
    anchors = once_per_cycle(cycles.select(KEY, "fault_class", ANCHOR))
    trimmed = ops.trim_to_length(anchors, ops.common_length_column(cycles), (ANCHOR,))
    samples = trimmed.select(
        label_to_class("fault_class").alias("class_id"), F.posexplode(ANCHOR).alias("pos", "v")
    )
    return samples.groupBy("class_id", F.col("pos").cast("int").alias("pos")).agg(
        F.count("*").alias("cycles"), F.avg(F.col("v").cast("double")).alias("mean_value")
    )


def class_feature_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per class, cycles per whole-number bin of the pdmp total mean."""
    cycles = read_cycles(spark, root)
    per_cycle = once_per_cycle(cycles.select(
        KEY, label_to_class("fault_class").alias("class_id"),
        single_precision_mean(ANCHOR).alias("v"),
    )).where(F.col("v").isNotNull() & ~F.isnan("v"))
    binned = per_cycle.select(
        "class_id",
        F.when(F.abs("v") == float("inf"), F.col("v"))
        .otherwise(F.floor("v").cast("double")).alias("bin_lo"),
    )
    counts = binned.groupBy("class_id", "bin_lo").agg(F.count("*").alias("cycles"))
    share = F.col("cycles") / F.sum("cycles").over(Window.partitionBy("class_id"))
    return counts.select("class_id", "bin_lo", "cycles", share.alias("share"))


def approx_distinct_cycles(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct cycles per unit and kind, in one pass.

    HyperLogLog++ keeps a fixed-size sketch per group and task, so the pass
    is map-side combined whatever the group sizes; the estimate is capped by
    the exact row count.
    """
    cycles = read_cycles(spark, root)
    out = cycles.groupBy("individual", "kind").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(KEY, rsd).alias("approx"),
    )
    return out.select(
        "individual", "kind", "rows", F.least("approx", "rows").cast("long").alias("approx_cycles")
    )


def _finite_or_null(c):
    return F.when(~F.isnan(c), c)


def approx_feature_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of pdmp variance and drift per class."""
    cycles = read_cycles(spark, root)
    drift = window_mean(ANCHOR, *HEAD).cast("float") - tail_mean(ANCHOR, ANCHOR, TAIL).cast("float")
    per_cycle = once_per_cycle(cycles.select(
        KEY, label_to_class("fault_class").alias("class_id"),
        moments(ANCHOR, MOMENT_CAP)["m2"].alias("variance"),
        drift.cast("double").alias("drift"),
    ))
    qs = F.array(F.lit(0.5), F.lit(0.9))
    out = per_cycle.groupBy("class_id").agg(
        F.count("*").alias("cycles"),
        F.percentile_approx(_finite_or_null(F.col("variance")), qs, accuracy).alias("v"),
        F.percentile_approx(_finite_or_null(F.col("drift")), qs, accuracy).alias("d"),
    )
    return out.select(
        "class_id", "cycles",
        F.col("v")[0].alias("variance_p50"), F.col("v")[1].alias("variance_p90"),
        F.col("d")[0].alias("drift_p50"), F.col("d")[1].alias("drift_p90"),
    )


def approx_sample_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Count, exact range and approximate 1st, 50th, 99th percentile of the
    samples of each sensor per unit (NaN left out)."""
    cycles = ops.dedupe_cycles(read_cycles(spark, root))
    parts = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("x")) for s in SENSORS])
    samples = (
        cycles.select("individual", F.explode(parts).alias("p"))
        .select("individual", F.col("p.sensor").alias("sensor"), F.explode("p.x").alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    )
    qs = F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))
    out = samples.groupBy("individual", "sensor").agg(
        F.count("*").alias("samples"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.percentile_approx("v", qs, accuracy).alias("q"),
    )
    return out.select(
        "individual", "sensor", "samples", "min_value", "max_value",
        F.col("q")[0].cast("float").alias("p01"),
        F.col("q")[1].cast("float").alias("p50"),
        F.col("q")[2].cast("float").alias("p99"),
    )


# DuckDB statements of the same results over views named after the tables,
# used by the tests as independent oracles.


def _class_sql(label: str) -> str:
    """The integer class of a raw label, as :func:`label_to_class` reads it."""
    t = f"regexp_replace({label}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


_DISTINCT = "c AS (SELECT DISTINCT * FROM drill_cycles)"

DEDUPE_CYCLES_SQL = "SELECT DISTINCT * FROM drill_cycles"

LENGTH_PROFILE_SQL = f"""
WITH {_DISTINCT}
SELECT count(*) AS cycles,
  min(len(pdmp))::INT AS pdmp_min, max(len(pdmp))::INT AS pdmp_max,
  min(len(pin))::INT AS pin_min, max(len(pin))::INT AS pin_max,
  min(len(po))::INT AS po_min, max(len(po))::INT AS po_max
FROM c
"""

INDIVIDUAL_LENGTH_PROFILE_SQL = f"""
WITH {_DISTINCT}
SELECT individual, count(*) AS cycles,
  min(len(pdmp))::INT AS pdmp_min, max(len(pdmp))::INT AS pdmp_max,
  avg(len(pdmp)) AS pdmp_mean,
  count(*) FILTER (WHERE pin IS NULL OR po IS NULL OR len(pin) <> len(pdmp)
                   OR len(po) <> len(pdmp)) AS mismatched
FROM c GROUP BY individual
"""

COMMON_LENGTH_SQL = "SELECT min(len(pdmp))::INT AS common_length FROM drill_cycles"

PROBE_SERIES_LENGTH_SQL = """
SELECT cycle_id, len(pdmp)::INT AS series_length
FROM drill_cycles ORDER BY cycle_id LIMIT 1
"""

CYCLE_LENGTH_HISTOGRAM_SQL = f"""
WITH {_DISTINCT},
l AS (
  SELECT 'pdmp' AS sensor, len(pdmp)::INT AS length FROM c
  UNION ALL SELECT 'pin', len(pin)::INT FROM c
  UNION ALL SELECT 'po', len(po)::INT FROM c)
SELECT sensor, length, count(*) AS cycles FROM l GROUP BY sensor, length
"""

LABEL_CAST_SQL = f"""
SELECT DISTINCT cycle_id, fault_class, {_class_sql('fault_class')} AS class_id
FROM drill_cycles
"""

UNKNOWN_LABELS_SQL = f"""
WITH c AS (SELECT DISTINCT cycle_id, fault_class, {_class_sql('fault_class')} AS class_id
           FROM drill_cycles)
SELECT fault_class, count(*) AS cycles FROM c
WHERE class_id IS NULL OR class_id NOT IN (SELECT fault_class FROM fault_codes)
GROUP BY fault_class
"""

CYCLE_QUALITY_REPORT_SQL = f"""
WITH {_DISTINCT},
f AS (
  SELECT *,
    list_bool_or(list_transform(coalesce(pdmp, []) || coalesce(pin, []) || coalesce(po, []),
                                lambda x: isnan(x))) AS nan_any
  FROM c)
SELECT cycle_id, len(pdmp)::INT AS pdmp_len, len(pin)::INT AS pin_len, len(po)::INT AS po_len,
  ((pdmp IS NULL)::INT + (pin IS NULL)::INT + (po IS NULL)::INT)::INT AS null_sensors,
  coalesce(len(pin) <> len(pdmp), false) OR coalesce(len(po) <> len(pdmp), false)
    AS length_mismatch,
  coalesce(nan_any, false) AS has_nan,
  (""" + " + ".join(
    f"coalesce(len({s}) > 0 AND list_min({s}) = list_max({s}) AND NOT isnan(list_max({s})), "
    f"false)::INT" for s in SENSORS) + """)::INT AS constant_sensors
FROM f
"""

COUNT_CYCLES_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT cycle_id) AS cycles,
  count(DISTINCT cycle_id) AS trimmed_cycles, true AS same
FROM drill_cycles
"""

UNITS_WITHOUT_CYCLES_SQL = """
WITH s AS (SELECT individual, count(DISTINCT cycle_id) AS cycles FROM drill_cycles
           GROUP BY individual)
SELECT individual, 'register' AS side, 0::BIGINT AS cycles FROM drill_units
WHERE individual NOT IN (SELECT individual FROM s WHERE individual IS NOT NULL)
UNION ALL
SELECT individual, 'stage', cycles FROM s
WHERE individual IS NULL OR individual NOT IN (SELECT individual FROM drill_units)
"""

SENSOR_COVERAGE_BY_UNIT_SQL = f"""
WITH {_DISTINCT}
SELECT individual, individual IN (SELECT individual FROM drill_units) AS registered,
  count(*) AS cycles,
""" + ",\n".join(
    f"""  count(*) FILTER (WHERE {o} IS NULL) AS {o}_missing,
  count(*) FILTER (WHERE len({o}) = 0) AS {o}_empty,
  count(*) FILTER (WHERE len({o}) > 0 AND len({o}) <> len(pdmp)) AS {o}_mismatched"""
    for o in ("pin", "po")
) + "\nFROM c GROUP BY individual"

_TRIMMED = f"""
{_DISTINCT},
m AS (SELECT min(len(pdmp)) AS m FROM drill_cycles),
t AS (SELECT c.*, pdmp[1:m.m] AS tp FROM c, m),
w AS (
  SELECT *, len(tp) AS n,
    CASE WHEN len(tp) - 150 < 0 THEN 0 ELSE len(tp) - 150 END AS tlo
  FROM t),
v AS (
  SELECT *, list_avg(tp[1:150]) AS head, list_avg(tp[tlo + 1:n]) AS tail,
    list_avg(tp[1:571]) AS mu,
    len(tp[1:571]) > 0 AND list_min(tp[1:571]) = list_max(tp[1:571])
      AND NOT isnan(list_max(tp[1:571])) AS constant
  FROM w)
"""

CLASS_FEATURE_SUMMARY_SQL = "WITH " + _TRIMMED + f"""
SELECT {_class_sql('fault_class')} AS class_id, count(*) AS cycles,
  avg(head) AS avg_head, avg(tail) AS avg_tail, avg(head - tail) AS avg_drift,
  avg(CASE WHEN constant THEN 0.0
           ELSE list_avg(list_transform(tp[1:571], lambda x: (x - mu) ^ 2)) END) AS avg_variance
FROM v GROUP BY 1
"""

_UNTRIMMED_MOMENTS = f"""
{_DISTINCT},
v AS (
  SELECT *, pdmp[1:571] AS w, list_avg(pdmp[1:571]) AS mu,
    len(pdmp[1:571]) > 0 AND list_min(pdmp[1:571]) = list_max(pdmp[1:571])
      AND NOT isnan(list_max(pdmp[1:571])) AS constant,
    CASE WHEN len(pdmp) > 0
         THEN list_reduce(pdmp, lambda a, x: a + x, 0::FLOAT)::DOUBLE / len(pdmp) END AS total
  FROM c),
mo AS (
  SELECT *,
    CASE WHEN constant THEN 0.0 ELSE list_avg(list_transform(w, lambda x: (x - mu) ^ 2)) END AS m2,
    CASE WHEN constant THEN 0.0 ELSE list_avg(list_transform(w, lambda x: (x - mu) ^ 3)) END AS m3,
    CASE WHEN constant THEN 0.0 ELSE list_avg(list_transform(w, lambda x: (x - mu) ^ 4)) END AS m4
  FROM v)
"""

INDIVIDUAL_FEATURE_SUMMARY_SQL = "WITH " + _UNTRIMMED_MOMENTS + """
SELECT individual, count(*) AS cycles, avg(total) AS avg_total, avg(m2) AS avg_variance,
  avg(CASE WHEN NOT constant THEN m3 / m2 ^ 1.5 END) AS avg_skew,
  avg(CASE WHEN NOT constant THEN m4 / (m2 * m2) - 3 END) AS avg_kurtosis
FROM mo GROUP BY individual
"""

KIND_COMPARISON_SQL = "WITH " + _UNTRIMMED_MOMENTS + """,
k AS (
  SELECT individual,
    count(*) FILTER (WHERE kind = 'data') AS data_cycles,
    count(*) FILTER (WHERE kind = 'ref') AS ref_cycles,
    avg(total) FILTER (WHERE kind = 'data') AS data_avg_total,
    avg(total) FILTER (WHERE kind = 'ref') AS ref_avg_total,
    avg(m2) FILTER (WHERE kind = 'data') AS data_avg_variance,
    avg(m2) FILTER (WHERE kind = 'ref') AS ref_avg_variance
  FROM mo GROUP BY individual)
SELECT *, data_avg_variance - ref_avg_variance AS variance_gap FROM k
WHERE data_cycles > 0 AND ref_cycles > 0
"""

FAULT_CLASS_COUNTS_SQL = f"""
WITH c AS (SELECT DISTINCT cycle_id, kind, {_class_sql('fault_class')} AS class_id
           FROM drill_cycles),
g AS (SELECT class_id, kind, count(*) AS cycles FROM c GROUP BY class_id, kind)
SELECT g.class_id, g.kind, f.code, g.cycles,
  g.cycles / sum(g.cycles) OVER (PARTITION BY g.kind) AS share
FROM g LEFT JOIN fault_codes f ON f.fault_class = g.class_id
"""

SITE_FAULT_RATES_SQL = f"""
WITH c AS (SELECT DISTINCT cycle_id, individual, {_class_sql('fault_class')} AS class_id
           FROM drill_cycles),
g AS (
  SELECT lower(trim(u.site)) AS site, c.class_id, count(*) AS cycles
  FROM c LEFT JOIN drill_units u ON u.individual = c.individual
  GROUP BY 1, 2)
SELECT site, class_id, cycles, cycles / sum(cycles) OVER (PARTITION BY site) AS share FROM g
"""

CLASS_MEAN_WAVEFORM_SQL = f"""
WITH c AS (SELECT DISTINCT cycle_id, fault_class, pdmp FROM drill_cycles),
m AS (SELECT min(len(pdmp)) AS m FROM drill_cycles),
s AS (
  SELECT {_class_sql('fault_class')} AS class_id,
    (generate_subscripts(pdmp[1:m.m], 1) - 1)::INT AS pos, unnest(pdmp[1:m.m]) AS v
  FROM c, m)
SELECT class_id, pos, count(*) AS cycles, avg(v::DOUBLE) AS mean_value FROM s
GROUP BY class_id, pos
"""

CLASS_FEATURE_HISTOGRAM_SQL = f"""
WITH c AS (
  SELECT DISTINCT cycle_id, {_class_sql('fault_class')} AS class_id,
    CASE WHEN len(pdmp) > 0
         THEN list_reduce(pdmp, lambda a, x: a + x, 0::FLOAT)::DOUBLE / len(pdmp) END AS v
  FROM drill_cycles),
g AS (
  SELECT class_id, floor(v) AS bin_lo, count(*) AS cycles FROM c
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY 1, 2)
SELECT class_id, bin_lo, cycles, cycles / sum(cycles) OVER (PARTITION BY class_id) AS share
FROM g
"""


def _trim_sql(length: str) -> str:
    return f"""
WITH {_DISTINCT}, m AS ({length})
SELECT cycle_id, fault_class, individual,
  pdmp[1:m.m] AS pdmp, pin[1:m.m] AS pin, po[1:m.m] AS po, kind
FROM c, m
"""


TRIM_CYCLES_SQL = _trim_sql("SELECT min(len(pdmp)) AS m FROM drill_cycles")
TRIM_CYCLES_ALL_SENSORS_SQL = _trim_sql(
    "SELECT least(min(len(pdmp)), min(len(pin)), min(len(po))) AS m FROM drill_cycles")
