"""Statistics of one series and between series.

Moments and ranks need several passes over the samples, which array functions
would interpret one by one; they are computed with NumPy on Arrow batches of
cycles. What follows from them is plain Spark columns. Undefined statistics (empty
window, zero spread) are NULL; NaN samples give NaN; NULL samples (invalid
tokens) make every statistic that covers them NULL.

Series are passed by column name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rockframe.functions.series import ident, single_precision_mean, tail_mean, window_mean

# Window defaults of the feature job: head [0, 150), fixed mid range
# [200, 500), a tail of 150 samples ending at the anchor length, and a cap of
# 571 samples for variance, skewness and kurtosis.
HEAD = (0, 150)
MID = (200, 500)
TAIL = 150
MOMENT_CAP = 571


#: Cycles whose samples are held as doubles at a time.
SLICE = 1024
MOMENTS = ("struct<n: bigint, mean: double, ss: double, m2: double, m3: double, m4: double, "
           "constant: boolean>")


def moments(x: str, cap: int | None = None) -> Column:
    """Central moments of ``x[0:cap]`` (whole series when ``cap`` is None).

    Gives ``struct(n, mean, ss, m2, m3, m4, constant)``: ``m_k`` is the mean of
    ``(x - mean)^k`` and ``ss`` the sum of squared deviations; ``constant``
    marks a non-empty window of one repeated value, whose moments are exactly 0.
    """

    # Nested, so that it travels with the task: executors need no copy of this package.
    def of_slice(series: pa.ListArray, cap: int | None) -> pa.StructArray:
        """Moments of many series at once, their samples lying one after another."""
        n = pc.fill_null(pc.list_value_length(series), 0).to_numpy().astype(np.int64)
        samples = series.flatten()
        x, missing = samples.to_numpy(zero_copy_only=False).astype(np.float64), samples.is_null().to_numpy(zero_copy_only=False)
        if cap is not None:
            kept = np.arange(len(x)) - np.repeat(np.cumsum(n) - n, n) < cap
            x, missing, n = x[kept], missing[kept], np.minimum(n, cap)
        filled = n > 0
        starts = (np.cumsum(n) - n)[filled]

        def by_series(reduce: np.ufunc, values: np.ndarray) -> np.ndarray:
            out = np.zeros(len(n))
            if len(starts):
                out[filled] = reduce.reduceat(values, starts)
            return out

        with np.errstate(all="ignore"):
            mean = by_series(np.add, x) / n
            unknown = by_series(np.add, missing.astype(np.int64)) > 0
            constant = filled & ~unknown & (by_series(np.minimum, x) == by_series(np.maximum, x))
            off = x - np.repeat(mean, n)
            sums = [np.where(constant, 0.0, by_series(np.add, off**k)) for k in (2, 3, 4)]
            undefined = unknown | ~filled
            columns = [pa.array(n), pa.array(mean, mask=undefined), pa.array(sums[0], mask=unknown),
                       *[pa.array(s / n, mask=undefined) for s in sums], pa.array(constant)]
        return pa.StructArray.from_arrays(columns, ["n", "mean", "ss", "m2", "m3", "m4", "constant"], mask=series.is_null())

    @F.arrow_udf(MOMENTS)
    def of_batch(series: pa.Array) -> pa.Array:
        return pa.concat_arrays([of_slice(series.slice(k, SLICE), cap) for k in range(0, max(len(series), 1), SLICE)])

    return of_batch(F.col(ident(x)))


def variance_of(m: Column) -> Column:
    """Population variance from a :func:`moments` struct."""
    return m["m2"]


def skewness_of(m: Column) -> Column:
    """Biased skewness ``m3 / m2^1.5``; NULL for an empty or constant window."""
    return F.when(~m["constant"], F.try_divide(m["m3"], F.pow(m["m2"], 1.5)))


def kurtosis_of(m: Column) -> Column:
    """Biased excess kurtosis ``m4 / m2^2 - 3``; NULL when undefined."""
    return F.when(~m["constant"], F.try_divide(m["m4"], m["m2"] * m["m2"]) - 3.0)


def one_sample_t(n: Column, mu: Column, ss: Column, constant: Column, mu0) -> Column:
    """Student t of a sample against ``mu0``: ``(mu - mu0) / sqrt(s2 / n)``
    with ``s2 = ss / (n - 1)``. NULL when ``n < 2`` or all values are equal."""
    mu0 = mu0 if isinstance(mu0, Column) else F.lit(float(mu0))
    s2 = F.try_divide(ss, n - 1)
    return F.when(
        (n >= 2) & ~constant, F.try_divide(mu - mu0, F.sqrt(F.try_divide(s2, n)))
    )


def pooled_t(na, ma, ssa, nb, mb, ssb) -> Column:
    """Equal-variance two-sample Student t, first sample minus second."""
    sp2 = F.try_divide(ssa + ssb, na + nb - 2)
    return F.when(
        (na > 0) & (nb > 0) & (na + nb >= 3) & (sp2 != 0),
        F.try_divide(
            ma - mb, F.sqrt(sp2 * (F.try_divide(F.lit(1.0), na) + F.try_divide(F.lit(1.0), nb)))
        ),
    )


def pooled_t_of(a: str, b: str) -> Column:
    """Pooled two-sample t of two whole series (standalone form)."""
    ma, mb = moments(a), moments(b)
    return pooled_t(
        ma["n"], ma["mean"], ma["m2"] * ma["n"], mb["n"], mb["mean"], mb["m2"] * mb["n"]
    )


def kruskal_wallis(*series: str) -> Column:
    """Kruskal-Wallis H of several series, with mid-ranks and tie correction.

    NULL if a series is NULL, empty or holds a NULL, or all pooled values are
    equal; NaN if any is NaN.
    """

    # Nested, so that it travels with the task: executors need no copy of this package.
    def rank_test(series: list[pa.ListScalar]) -> float | None:
        if any(not s.is_valid or not len(s) or s.values.null_count for s in series):
            return None
        groups = [s.values.to_numpy() for s in series]
        sizes, pooled = np.array([len(g) for g in groups]), np.concatenate(groups)
        if np.isnan(pooled).any():
            return float("nan")
        _, value, ties = np.unique(pooled, return_inverse=True, return_counts=True)
        ranks = (np.cumsum(ties) - (ties - 1) / 2)[value]
        sums, n, ties = np.add.reduceat(ranks, np.cumsum(sizes) - sizes), float(len(pooled)), ties.astype(np.float64)
        spread = 1 - (ties**3 - ties).sum() / (n**3 - n)
        return float((12 / (n * (n + 1)) * (sums**2 / sizes).sum() - 3 * (n + 1)) / spread) if spread else None

    @F.arrow_udf("double")
    def of_batch(*columns: pa.Array) -> pa.Array:
        return pa.array([rank_test([c[k] for c in columns]) for k in range(len(columns[0]))], pa.float64())

    return of_batch(*[F.col(ident(s)) for s in series])


def series_summary(x: str, anchor: str, cap: int = MOMENT_CAP, head=HEAD, mid=MID,
                   tail: int = TAIL) -> Column:
    """Everything the feature job needs from one series.

    ``whole`` and ``capped`` are :func:`moments` of the whole series and of
    its first ``cap`` samples; ``total_avg`` is the single-precision mean;
    ``head``, ``mid`` and ``tail`` are window means, the tail ending at the
    anchor series' length.
    """
    return F.struct(
        moments(x).alias("whole"), moments(x, cap).alias("capped"),
        single_precision_mean(x).alias("total_avg"), window_mean(x, *head).alias("head"),
        window_mean(x, *mid).alias("mid"), tail_mean(x, anchor, tail).alias("tail"),
    )
