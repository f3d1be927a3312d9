"""Per-cycle statistics of the sensor series, one output row per cycle.

Every function reads the cycle stage under ``root`` and returns one row per
distinct ``cycle_id``. The statistics are row-local array folds, so they are
computed on every stored row first and the copies a restarted writer left
behind are dropped afterwards: the de-duplicating shuffle then moves a few
numbers per cycle instead of the series themselves.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockframe.functions.series import single_precision_mean, slice_window, tail_mean, window_mean
from rockframe.functions.stats import (
    HEAD, MID, MOMENT_CAP, TAIL, kruskal_wallis as kruskal_wallis_h, kurtosis_of, moments,
    one_sample_t, pooled_t, skewness_of,
)
from rockframe.operators.cycles import ANCHOR, KEY, SENSORS, dedupe_cycles, once_per_cycle
from rockframe.operators.features import cross_feature_columns
from rockframe.sources.tables import read_cycles


def _per_cycle(cycles: DataFrame, cols: dict) -> DataFrame:
    return once_per_cycle(cycles.select(KEY, *[c.alias(n) for n, c in cols.items()]))


def slice_windows(spark: SparkSession, root: str, a: int = -150, b: int = 700) -> DataFrame:
    """Samples ``x[a:b]`` of every series, with Python slice bounds."""
    cycles = dedupe_cycles(read_cycles(spark, root))
    return cycles.select(KEY, *[slice_window(s, a, b).alias(f"{s}_window") for s in SENSORS])


def head_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the first 150 samples of each series (double)."""
    cycles = read_cycles(spark, root)
    return _per_cycle(cycles, {f"{s}_avg_first_150": window_mean(s, *HEAD) for s in SENSORS})


def _tail_mean(s: str, tail: int = TAIL):
    return tail_mean(s, ANCHOR, tail)


def tail_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of ``[L - 150, L)`` of each series, ``L`` the row's pdmp length."""
    cycles = read_cycles(spark, root)
    return _per_cycle(cycles, {f"{s}_avg_last_150": _tail_mean(s) for s in SENSORS})


def mid_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the fixed sample range ``[200, 500)`` of each series."""
    cycles = read_cycles(spark, root)
    return _per_cycle(cycles, {f"{s}_avg_mid_300": window_mean(s, *MID) for s in SENSORS})


def mean_drifts(spark: SparkSession, root: str) -> DataFrame:
    """Head mean minus tail mean, both rounded to float first."""
    cycles = read_cycles(spark, root)
    return _per_cycle(
        cycles,
        {
            f"{s}_avg_diff": window_mean(s, *HEAD).cast("float") - _tail_mean(s).cast("float")
            for s in SENSORS
        },
    )


def total_means(spark: SparkSession, root: str) -> DataFrame:
    """Whole-series mean with the sum accumulated in single precision."""
    cycles = read_cycles(spark, root)
    return _per_cycle(cycles, {f"{s}_total_avg": single_precision_mean(s) for s in SENSORS})


def _moment_stat(spark, root, suffix, stat, cap=MOMENT_CAP) -> DataFrame:
    cycles = read_cycles(spark, root)
    bound = cycles.select(KEY, *[moments(s, cap).alias(s) for s in SENSORS])
    return once_per_cycle(
        bound.select(KEY, *[stat(F.col(s)).alias(f"{s}_{suffix}") for s in SENSORS])
    )


def variances(spark: SparkSession, root: str) -> DataFrame:
    """Population variance of the first 571 samples of each series."""
    return _moment_stat(spark, root, "variance", lambda m: m["m2"])


def skewnesses(spark: SparkSession, root: str) -> DataFrame:
    """Biased skewness ``m3 / m2^1.5`` of the first 571 samples."""
    return _moment_stat(spark, root, "skew", skewness_of)


def kurtoses(spark: SparkSession, root: str) -> DataFrame:
    """Biased excess kurtosis ``m4 / m2^2 - 3`` of the first 571 samples."""
    return _moment_stat(spark, root, "kurtosis", kurtosis_of)


def one_sample_t_tests(spark: SparkSession, root: str, mu0: float = 100.0) -> DataFrame:
    """Student t of each whole series against ``mu0``."""
    cycles = read_cycles(spark, root)
    bound = cycles.select(KEY, *[moments(s).alias(s) for s in SENSORS])
    label = f"{mu0:g}".replace("-", "neg").replace(".", "_")

    def t(s):
        m = F.col(s)
        return one_sample_t(m["n"], m["mean"], m["m2"] * m["n"], m["constant"], mu0)

    return once_per_cycle(bound.select(KEY, *[t(s).alias(f"{s}_t_mu0_{label}") for s in SENSORS]))


def two_sample_t_tests(spark: SparkSession, root: str) -> DataFrame:
    """Equal-variance two-sample t for each sensor pair, first minus second."""
    cycles = read_cycles(spark, root)
    bound = cycles.select(KEY, *[moments(s).alias(s) for s in SENSORS])

    def t(a, b):
        ma, mb = F.col(a), F.col(b)
        return pooled_t(
            ma["n"], ma["mean"], ma["m2"] * ma["n"], mb["n"], mb["mean"], mb["m2"] * mb["n"]
        )

    return once_per_cycle(
        bound.select(KEY, *[t(a, b).alias(f"{a}_{b}_t") for a, b in combinations(SENSORS, 2)])
    )


def kruskal_wallis(spark: SparkSession, root: str) -> DataFrame:
    """Kruskal-Wallis H of the three series of each cycle."""
    cycles = read_cycles(spark, root)
    return _per_cycle(cycles, {"h": kruskal_wallis_h(*SENSORS)})


def sensor_features(spark: SparkSession, root: str, sensor: str = ANCHOR) -> DataFrame:
    """The ten feature columns of one sensor."""
    from rockframe.operators.features import PER_SENSOR, add_sensor_features

    cycles = read_cycles(spark, root).select(KEY, *SENSORS)
    feats = add_sensor_features(cycles, sensor, ANCHOR)
    return once_per_cycle(feats.select(KEY, *[f"{sensor}_{f}" for f in PER_SENSOR]))


def cross_sensor_features(spark: SparkSession, root: str) -> DataFrame:
    """Three pairwise pooled t statistics and the Kruskal-Wallis H, as float."""
    from rockframe.operators.features import with_sensor_summaries

    cycles = read_cycles(spark, root).select(KEY, *SENSORS)
    cols = cross_feature_columns(SENSORS)
    return once_per_cycle(with_sensor_summaries(cycles, SENSORS).select(
        KEY, *[c.alias(n) for n, c in cols.items()]))


def series_long_format(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample: ``cycle_id, sensor, pos (0-based), value``."""
    from rockframe.functions.series import series_long

    cycles = dedupe_cycles(read_cycles(spark, root))
    return series_long(cycles, KEY, list(SENSORS)).select(
        KEY, "sensor", F.col("pos").cast("int").alias("pos"), "value"
    )


# DuckDB statements of the same results over a ``drill_cycles`` view, used by
# the tests as independent oracles. Windows follow Python slice bounds; the
# one-based inclusive DuckDB slice ``x[lo + 1 : hi]`` is the 0-based ``[lo, hi)``.

_WINDOWS = """
c AS (SELECT DISTINCT cycle_id, pdmp, pin, po FROM drill_cycles),
u AS (
  SELECT cycle_id, s.name AS sensor, s.x AS x, len(pdmp) AS l
  FROM c, unnest([{'name': 'pdmp', 'x': pdmp}, {'name': 'pin', 'x': pin},
                  {'name': 'po', 'x': po}]) AS t(s)),
b AS (
  SELECT *, len(x) AS n,
    CASE WHEN l - 150 < 0 THEN greatest(len(x) + l - 150, 0) ELSE least(l - 150, len(x)) END
      AS tlo,
    least(l, len(x)) AS thi
  FROM u),
m AS (
  SELECT cycle_id, sensor,
    list_avg(x[1:150]) AS head,
    list_avg(x[tlo + 1:thi]) AS tail,
    list_avg(x[201:500]) AS mid,
    CASE WHEN n > 0 THEN list_reduce(x, lambda a, v: a + v, 0::FLOAT)::DOUBLE / n END AS total
  FROM b)
"""


def _pivot(expr: str, suffix: str, cast: str = "") -> str:
    cols = ",\n  ".join(
        f"max(CASE WHEN sensor = '{s}' THEN {expr} END){cast} AS {s}_{suffix}" for s in SENSORS
    )
    return f"SELECT cycle_id,\n  {cols}\nFROM m GROUP BY cycle_id"


HEAD_MEANS_SQL = "WITH " + _WINDOWS + _pivot("head", "avg_first_150")
TAIL_MEANS_SQL = "WITH " + _WINDOWS + _pivot("tail", "avg_last_150")
MID_MEANS_SQL = "WITH " + _WINDOWS + _pivot("mid", "avg_mid_300")
MEAN_DRIFTS_SQL = "WITH " + _WINDOWS + _pivot(
    "(head::FLOAT - tail::FLOAT)", "avg_diff", "::FLOAT")
TOTAL_MEANS_SQL = "WITH " + _WINDOWS + _pivot("total", "total_avg")

_MOMENTS = """
c AS (SELECT DISTINCT cycle_id, pdmp, pin, po FROM drill_cycles),
u AS (
  SELECT cycle_id, s.name AS sensor, s.x[1:{cap}] AS w
  FROM c, unnest([{{'name': 'pdmp', 'x': pdmp}}, {{'name': 'pin', 'x': pin}},
                  {{'name': 'po', 'x': po}}]) AS t(s)),
v AS (
  SELECT *, len(w) AS n, list_avg(w) AS mu,
    len(w) > 0 AND list_min(w) = list_max(w) AND NOT isnan(list_max(w)) AS constant
  FROM u),
m AS (
  SELECT cycle_id, sensor, n, mu, constant,
    CASE WHEN constant THEN 0.0 ELSE list_avg(list_transform(w, lambda x: (x - mu) ^ 2)) END AS m2,
    CASE WHEN constant THEN 0.0 ELSE list_avg(list_transform(w, lambda x: (x - mu) ^ 3)) END AS m3,
    CASE WHEN constant THEN 0.0 ELSE list_avg(list_transform(w, lambda x: (x - mu) ^ 4)) END AS m4
  FROM v)
"""

VARIANCES_SQL = "WITH " + _MOMENTS.format(cap=571) + _pivot("m2", "variance")
SKEWNESSES_SQL = "WITH " + _MOMENTS.format(cap=571) + _pivot(
    "CASE WHEN NOT constant THEN m3 / m2 ^ 1.5 END", "skew")
KURTOSES_SQL = "WITH " + _MOMENTS.format(cap=571) + _pivot(
    "CASE WHEN NOT constant THEN m4 / (m2 * m2) - 3 END", "kurtosis")
ONE_SAMPLE_T_SQL = "WITH " + _MOMENTS.format(cap=2147483647) + _pivot(
    "CASE WHEN n >= 2 AND NOT constant THEN (mu - 100) / sqrt(m2 * n / (n - 1) / n) END",
    "t_mu0_100")

TWO_SAMPLE_T_SQL = "WITH " + _MOMENTS.format(cap=2147483647) + """,
p AS (
  SELECT cycle_id,
    max(CASE WHEN sensor = 'pdmp' THEN {'n': n, 'mu': mu, 'ss': m2 * n} END) AS pdmp,
    max(CASE WHEN sensor = 'pin' THEN {'n': n, 'mu': mu, 'ss': m2 * n} END) AS pin,
    max(CASE WHEN sensor = 'po' THEN {'n': n, 'mu': mu, 'ss': m2 * n} END) AS po
  FROM m GROUP BY cycle_id)
SELECT cycle_id,
""" + ",\n".join(
    f"""  CASE WHEN {a}.n > 0 AND {b}.n > 0 AND {a}.n + {b}.n >= 3
           AND ({a}.ss + {b}.ss) / ({a}.n + {b}.n - 2) <> 0
       THEN ({a}.mu - {b}.mu) / sqrt(({a}.ss + {b}.ss) / ({a}.n + {b}.n - 2)
            * (1.0 / {a}.n + 1.0 / {b}.n)) END AS {a}_{b}_t"""
    for a, b in combinations(SENSORS, 2)
) + "\nFROM p"

# Ranks by a window over the exploded samples: mid-rank = rank + (t - 1) / 2
# for a tie run of size t.
KRUSKAL_WALLIS_SQL = """
WITH c AS (SELECT DISTINCT cycle_id, pdmp, pin, po FROM drill_cycles),
ok AS (
  SELECT cycle_id, len(pdmp) AS n0, len(pin) AS n1, len(po) AS n2,
    list_bool_or(list_transform(pdmp || pin || po, lambda x: isnan(x))) AS has_nan
  FROM c WHERE len(pdmp) > 0 AND len(pin) > 0 AND len(po) > 0),
s AS (
  SELECT cycle_id, 0 AS g, unnest(pdmp) AS v FROM c
  UNION ALL SELECT cycle_id, 1, unnest(pin) FROM c
  UNION ALL SELECT cycle_id, 2, unnest(po) FROM c),
r AS (
  SELECT s.cycle_id, g, v,
    rank() OVER (PARTITION BY s.cycle_id ORDER BY v) AS rk,
    count(*) OVER (PARTITION BY s.cycle_id, v) AS t
  FROM s JOIN ok USING (cycle_id) WHERE NOT ok.has_nan),
gs AS (
  SELECT cycle_id, g, sum(rk + (t - 1) / 2.0) AS rs, count(*) AS ng FROM r GROUP BY cycle_id, g),
ties AS (
  SELECT cycle_id, sum(t * t * t - t) AS tie, count(*) AS big_n
  FROM (SELECT cycle_id, v, count(*)::DOUBLE AS t FROM r GROUP BY cycle_id, v)
  GROUP BY cycle_id),
h AS (
  SELECT gs.cycle_id, ties.big_n AS n, ties.tie, sum(rs * rs / ng) AS spread
  FROM gs JOIN (
    SELECT cycle_id, sum(t) AS big_n, sum(t * t * t - t) AS tie
    FROM (SELECT cycle_id, v, count(*)::DOUBLE AS t FROM r GROUP BY cycle_id, v)
    GROUP BY cycle_id) ties USING (cycle_id)
  GROUP BY gs.cycle_id, ties.big_n, ties.tie)
SELECT c.cycle_id,
  CASE WHEN ok.cycle_id IS NULL THEN NULL
       WHEN ok.has_nan THEN 'nan'::DOUBLE
       WHEN 1 - h.tie / (h.n * h.n * h.n - h.n) = 0 THEN NULL
       ELSE (12.0 / (h.n * (h.n + 1)) * h.spread - 3 * (h.n + 1))
            / (1 - h.tie / (h.n * h.n * h.n - h.n)) END AS h
FROM c LEFT JOIN ok USING (cycle_id) LEFT JOIN h USING (cycle_id)
"""

SLICE_WINDOWS_SQL = """
WITH c AS (SELECT DISTINCT cycle_id, pdmp, pin, po FROM drill_cycles)
SELECT cycle_id,
  pdmp[greatest(len(pdmp) - 150, 0) + 1:least(700, len(pdmp))] AS pdmp_window,
  pin[greatest(len(pin) - 150, 0) + 1:least(700, len(pin))] AS pin_window,
  po[greatest(len(po) - 150, 0) + 1:least(700, len(po))] AS po_window
FROM c
"""

SERIES_LONG_FORMAT_SQL = """
WITH c AS (SELECT DISTINCT cycle_id, pdmp, pin, po FROM drill_cycles),
u AS (
  SELECT cycle_id, s.name AS sensor, s.x AS x
  FROM c, unnest([{'name': 'pdmp', 'x': pdmp}, {'name': 'pin', 'x': pin},
                  {'name': 'po', 'x': po}]) AS t(s))
SELECT cycle_id, sensor, (generate_subscripts(x, 1) - 1)::INTEGER AS pos, unnest(x) AS value
FROM u
"""
