"""Feature columns on hand-made cycles, checked against NumPy formulas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
)

from rockframe.functions import stats
from rockframe.functions.labels import label_to_class
from rockframe.functions.series import single_precision_mean, slice_window, window_mean
from rockframe.operators import cycles as ops
from rockframe.operators import features as feats

SCHEMA = StructType([
    StructField("cycle_id", LongType()), StructField("fault_class", StringType()),
    StructField("pdmp", ArrayType(FloatType())), StructField("pin", ArrayType(FloatType())),
    StructField("po", ArrayType(FloatType())), StructField("individual", IntegerType()),
    StructField("kind", StringType()),
])

rng = np.random.default_rng(3)


def _series(n, offset=100.0):
    return [float(np.float32(v)) for v in offset + rng.normal(0, 5, n).cumsum()]


def _cycles():
    ramp = [float(i) for i in range(700)]
    return [
        (1, "3", _series(600), _series(590, 70), _series(610, 30), 1, "data"),
        (1, "3", None, None, None, 1, "data"),  # replaced below by a copy of row 0
        (2, " 4", _series(100), _series(100, 70), _series(80, 30), 2, "ref"),
        (3, "3.0", _series(60), None, [], 1, "data"),
        (4, "x", [5.0] * 300, _series(300, 70), [5.0] * 300, 5, "data"),
        (5, "7", ramp, ramp[::-1], _series(650, 30), 6, "ref"),
        (6, "2", _series(2600), _series(2590, 70), _series(2610, 30), 1, "data"),
        (7, "1", _series(400)[:399] + [float("nan")], _series(400, 70), _series(400, 30), 2,
         "data"),
    ]


ROWS = _cycles()
ROWS[1] = ROWS[0]


@pytest.fixture(scope="module")
def cycles(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _np_mean(x):
    return None if x is None or len(x) == 0 else float(np.mean(np.asarray(x, dtype=np.float64)))


def _py_slice(x, a, b):
    return None if x is None else x[a:b]


def _moments(x):
    a = np.asarray(x, dtype=np.float64)
    mu = a.mean()
    return [float(np.mean((a - mu) ** k)) for k in (2, 3, 4)]


def _kruskal(groups):
    pooled = np.concatenate([np.asarray(g, dtype=np.float32) for g in groups])
    order = np.argsort(pooled, kind="mergesort")
    ranks = np.empty(len(pooled))
    sorted_v = pooled[order]
    i = 0
    tie = 0.0
    while i < len(sorted_v):
        j = i
        while j + 1 < len(sorted_v) and sorted_v[j + 1] == sorted_v[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        t = j - i + 1
        tie += t ** 3 - t
        i = j + 1
    n = len(pooled)
    start = 0
    spread = 0.0
    for g in groups:
        r = ranks[start:start + len(g)].sum()
        spread += r * r / len(g)
        start += len(g)
    h = 12 / (n * (n + 1)) * spread - 3 * (n + 1)
    return h / (1 - tie / (n ** 3 - n))


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))


def test_windows_and_means_match_python_slices(spark, cycles):
    got = {r.cycle_id: r for r in ops.dedupe_cycles(cycles).select(
        "cycle_id", "pdmp", "pin",
        slice_window("pdmp", -150, 700).alias("w1"), slice_window("pin", 200, 50).alias("w2"),
        window_mean("pin", 0, 150).alias("head"),
        stats.moments("pdmp", 571).alias("m"),
        single_precision_mean("pdmp").alias("total"),
    ).collect()}
    for cid, _, pdmp, pin, *_ in ROWS:
        if pdmp is None:
            continue
        r = got[cid]
        assert np.array_equal(r.w1, _py_slice(pdmp, -150, 700), equal_nan=True)
        assert r.w2 == _py_slice(pin, 200, 50)
        assert _close(r.head, _np_mean(_py_slice(pin, 0, 150)))
        w = pdmp[:571]
        if len(set(w)) == 1:
            assert r.m.m2 == 0.0
        elif not any(math.isnan(v) for v in w):
            m2, m3, m4 = _moments(w)
            assert _close(r.m.m2, m2) and _close(r.m.m3, m3, abs_=1e-6)
        else:
            assert math.isnan(r.m.m2)
        acc = np.float32(0)
        for v in pdmp:
            acc = np.float32(acc + np.float32(v))
        assert _close(r.total, float(acc) / len(pdmp), rel=0, abs_=0) or math.isnan(r.total)


def test_kruskal_and_t_statistics(spark, cycles):
    rows = ops.dedupe_cycles(cycles).select(
        "cycle_id", "pdmp", "pin", "po",
        stats.kruskal_wallis("pdmp", "pin", "po").alias("h"),
        stats.pooled_t_of("pdmp", "pin").alias("t"),
        stats.pooled_t_of("pin", "pdmp").alias("t_swapped"),
    ).collect()
    for r in rows:
        groups = [r.pdmp, r.pin, r.po]
        if any(g is None or len(g) == 0 for g in groups):
            assert r.h is None
        elif any(math.isnan(v) for g in groups for v in g):
            assert math.isnan(r.h)
        else:
            assert _close(r.h, _kruskal(groups), rel=1e-9)
        if r.t is not None and not math.isnan(r.t):
            assert _close(r.t, -r.t_swapped)
            a, b = np.asarray(r.pdmp, np.float64), np.asarray(r.pin, np.float64)
            sp2 = (((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()) / (len(a) + len(b) - 2)
            want = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
            assert _close(r.t, want, rel=1e-9)


def test_kruskal_ignores_increasing_transform(spark):
    df = spark.createDataFrame([([1.0, 2.0, 2.0, 5.0], [2.0, 3.0], [0.5, 9.0, 2.0])],
                               "a array<float>, b array<float>, c array<float>")
    logged = df.select(*[F.transform(c, lambda v: F.log(v + 1).cast("float")).alias(c)
                         for c in "abc"])
    h1 = df.select(stats.kruskal_wallis("a", "b", "c")).first()[0]
    h2 = logged.select(stats.kruskal_wallis("a", "b", "c")).first()[0]
    assert _close(h1, h2, rel=1e-12) and _close(h1, _kruskal([[1, 2, 2, 5], [2, 3], [0.5, 9, 2]]))


def test_feature_table_shape_and_plan(spark, cycles):
    table = feats.feature_table(cycles)
    names = feats.feature_table_columns()
    assert table.columns == names and len(names) == 40
    types = dict(table.dtypes)
    assert types["fault_class"] == "int" and types["pdmp"] == "array<float>"
    for n in feats.feature_names():
        assert types[n] == ("double" if n.endswith("total_avg") else "float"), n
    assert table.count() == 7
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("Exchange") == 1


def test_feature_edge_cases(spark, cycles):
    rows = {r.cycle_id: r for r in feats.feature_table(cycles).collect()}
    short = rows[2]
    assert short.pdmp_size == 100.0
    tail = np.asarray(ROWS[2][2][-50:], np.float64).mean()
    assert _close(short.pdmp_avg_last_150, float(np.float32(tail)), rel=1e-6)
    assert short.pdmp_avg_mid_300 is None
    null_pin = rows[3]
    assert null_pin.pin_size is None and null_pin.pin_twtt is None and null_pin.po_size == 0.0
    assert null_pin.pdmp_pin_po_kwht is None and null_pin.fault_class == 3
    const = rows[4]
    assert const.pdmp_variance == 0.0 and const.pdmp_skew is None and const.fault_class is None
    assert math.isnan(rows[7].pdmp_variance) and math.isnan(rows[7].pdmp_pin_po_kwht)
    assert abs(rows[1].pdmp_twtt) < 1e-3


def test_trim_is_idempotent_and_keeps_rows(spark, cycles):
    once = ops.trim_cycles(cycles)
    twice = ops.trim_cycles(once)
    assert once.count() == twice.count() == 7
    assert sorted(once.collect()) == sorted(twice.collect())
    lengths = once.select(F.array_size("pdmp").alias("n")).where("n is not null").collect()
    assert {r.n for r in lengths} == {60}


def test_label_to_class(spark):
    labels = ["3", " 3", "3.0", "+4", "-2.7", "x", "", "3.", "99999999999", None, "\t5 "]
    df = spark.createDataFrame([(v,) for v in labels], "l string")
    got = [r.c for r in df.select(label_to_class("l").alias("c")).collect()]
    assert got == [3, 3, 3, 4, -2, None, None, None, None, None, 5]


@pytest.mark.parametrize("n", [570, 571, 572, 1000])
def test_moment_features_cover_first_571_samples(spark, n):
    x = _series(n)
    rows = [(1, "1", x, _series(n, 70), _series(n, 30), 1, "data")]
    r = feats.feature_table(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    m2, m3, m4 = _moments(x[:stats.MOMENT_CAP])
    assert _close(r.pdmp_variance, float(np.float32(m2)), rel=1e-6)
    assert _close(r.pdmp_skew, float(np.float32(m3 / m2 ** 1.5)), rel=1e-5)
    assert _close(r.pdmp_kurtosis, float(np.float32(m4 / m2 ** 2 - 3)), rel=1e-5, abs_=1e-6)
