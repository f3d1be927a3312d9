"""Condition monitoring from the raw files: pressure levels of units over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rockframe.functions.series import single_precision_mean
from rockframe.operators.comparisons import finite
from rockframe.operators.ingest import ANCHOR, GROUP, NO_UNIT, align, utc_day
from rockframe.sources.sensor_files import SENSORS, parsed_content, sensor_file_lines


def monthly_pressure(raw: DataFrame, sensors=SENSORS, anchor: str = ANCHOR) -> DataFrame:
    """Mean pressure of each unit, kind and month with cycles, and its change since the row before.

    ``individual, kind, month, cycles`` and, for each sensor, ``{s}_level`` and
    ``{s}_change``. A cycle belongs to the month (UTC) in which its anchor file first
    arrived, in whatever delivery, so a repeated delivery moves no cycle. Series
    without a finite mean are left out of the level.

    Each line is reduced to its mean where it is read; no series is shuffled.
    """
    named = F.coalesce("individual", F.lit(NO_UNIT)).alias("individual")
    keys = ["folder", "kind", named]
    lines = parsed_content(raw).select(*keys, "sensor", "line_no", F.when(F.col("n_invalid") == 0, finite(single_precision_mean("samples"))).alias("level"))
    groups = align(lines, ["level"], sensors, anchor).groupBy(*GROUP).agg(
        F.count("*").alias("cycles"), *[f(f"{s}_level").alias(f"{s}_{part}") for s in sensors for part, f in (("sum", F.sum), ("n", F.count))])
    arrivals = sensor_file_lines(raw.select("file_path", "ingested_at")).where(F.col("sensor") == anchor).groupBy("folder", "kind", named).agg(F.min("ingested_at").alias("arrived"))
    months = groups.join(arrivals, GROUP).groupBy("individual", "kind", F.trunc(utc_day("arrived"), "month").alias("month")).agg(
        F.sum("cycles").alias("cycles"), *[F.try_divide(F.sum(f"{s}_sum"), F.sum(f"{s}_n")).alias(f"{s}_level") for s in sensors])
    before = Window.partitionBy("individual", "kind").orderBy("month")
    return months.select(
        F.nullif("individual", F.lit(NO_UNIT)).alias("individual"), "kind", "month", "cycles",
        *[c for s in sensors for c in (F.col(f"{s}_level"), (F.col(f"{s}_level") - F.lag(f"{s}_level").over(before)).alias(f"{s}_change"))])
