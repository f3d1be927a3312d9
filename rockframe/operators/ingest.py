"""Ingest operators: from raw sensor-file lines to aligned cycles.

Position is the only link between the three sensor files of a recording
group ``(folder, kind, individual)``: line ``k`` of each file is the same
cycle, and the anchor (``pdmp``) decides which cycles exist. Alignment is one
aggregation keyed by ``(group, line_no)``, never a join per file, and lines
are parsed before that shuffle so floats, not text, cross the network.

To survive a hot group (one group may hold a large share of all lines), rows
are partitioned by ``(group, line bucket)`` where a bucket is a block of
``sensor_files.LINE_BUCKET`` consecutive line numbers; alignment and numbering then reuse
that one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rockframe.sources.sensor_files import (
    SENSORS, WHITE_SPACE, line_bucket, newest_content, parsed_content, parsed_lines, sensor_content,
    sensor_file_lines, with_file_keys,
)

ANCHOR = "pdmp"
GROUP = ["folder", "kind", "individual"]
LINE_KEY = GROUP + ["line_no"]
#: Stands for a unit number too large for an int while cycles are numbered, so
#: that plain joins match it. It sorts first, as NULL does.
NO_UNIT = -1


def align(content: DataFrame, values: list[str], sensors=SENSORS, anchor: str = ANCHOR) -> DataFrame:
    """One row per anchor line: ``has_{s}`` and ``{s}_{value}`` for each sensor.

    ``content`` holds the newest content rows of sensor files with
    ``folder, kind, individual, sensor, line_no`` and the ``values`` columns.
    """
    keyed = content.withColumn("__b", line_bucket()).repartition(*GROUP, "__b")
    aggs = []
    for s in sensors:
        is_s = F.col("sensor") == s
        aggs.append(F.max(is_s).alias(f"has_{s}"))
        for v in values:
            aggs.append(F.first(F.when(is_s, F.col(v)), ignorenulls=True).alias(f"{s}_{v}"))
    return (
        keyed.groupBy(*GROUP, "__b", "line_no")
        .agg(*aggs)
        .where(F.col(f"has_{anchor}"))
    )


def align_sensors(raw: DataFrame, sensors=SENSORS, anchor: str = ANCHOR) -> DataFrame:
    """Line-number alignment of each group's files, labels only."""
    content = sensor_content(raw).withColumn("label", F.element_at(F.split("value", ",", -1), 1))
    aligned = align(content.select(*GROUP, "sensor", "line_no", "label"), ["label"], sensors, anchor)
    others = [s for s in sensors if s != anchor]
    return aligned.select(
        *LINE_KEY,
        *[F.coalesce(F.col(f"has_{o}"), F.lit(False)).alias(f"has_{o}") for o in others],
        *[F.col(f"{s}_label") for s in sensors],
    )


def label_conflicts(raw: DataFrame) -> DataFrame:
    """Cycles whose pin or po label differs from the pdmp label (exact text)."""
    a = align_sensors(raw)
    differs = (F.col("pin_label").isNotNull() & (F.col("pin_label") != F.col("pdmp_label"))) | (
        F.col("po_label").isNotNull() & (F.col("po_label") != F.col("pdmp_label"))
    )
    return a.where(differs).select(*LINE_KEY, "pdmp_label", "pin_label", "po_label")


def _unit_named(rows: DataFrame) -> DataFrame:
    return rows.withColumn("individual", F.coalesce("individual", F.lit(NO_UNIT)))


def _unit_restored(rows: DataFrame) -> DataFrame:
    return rows.withColumn("individual", F.nullif("individual", F.lit(NO_UNIT)))


def with_global_index(cycles: DataFrame, out: str = "index") -> DataFrame:
    """Dense 1..N numbering in the order kind, unit, folder (bytes), line_no.

    Two-level prefix sum: cycles are counted per ``(kind, unit, folder, line
    bucket)`` (a table ~``sensor_files.LINE_BUCKET`` times smaller than the data); running
    sums over that table give each bucket its offset, and a row number inside
    each bucket (at most ``sensor_files.LINE_BUCKET`` rows) completes the index. The result
    depends only on the keys, never on splits or storage order.

    Cycles that still carry the line block ``__b`` of their alignment keep
    it, so the numbering reuses the alignment's partitioning instead of
    shuffling the series again. ``individual`` must not be NULL.
    """
    keyed = cycles if "__b" in cycles.columns else cycles.withColumn("__b", line_bucket())
    bkey = ["kind", "individual", "folder", "__b"]
    counts = keyed.groupBy(*bkey).agg(F.count("*").alias("__n"))
    before = Window.unboundedPreceding
    units = counts.groupBy("kind", "individual").agg(F.sum("__n").alias("__u"))
    unit_offsets = units.withColumn(
        "__uo",
        F.coalesce(
            F.sum("__u").over(Window.orderBy("kind", "individual").rowsBetween(before, -1)),
            F.lit(0),
        ),
    ).drop("__u")
    bucket_offsets = counts.withColumn(
        "__bo",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy("kind", "individual")
                .orderBy("folder", "__b")
                .rowsBetween(before, -1)
            ),
            F.lit(0),
        ),
    )
    offsets = bucket_offsets.join(unit_offsets, ["kind", "individual"]).select(
        *bkey, (F.col("__uo") + F.col("__bo")).alias("__off")
    )
    rank = F.row_number().over(Window.partitionBy(*bkey).orderBy("line_no"))
    return (
        keyed.withColumn("__r", rank)
        .join(offsets, bkey)
        .withColumn(out, (F.col("__off") + F.col("__r")).cast("long"))
        .drop("__off", "__r", "__b")
    )


def global_index(raw: DataFrame) -> DataFrame:
    """``index`` for every cycle (anchor line) of the newest content."""
    anchors = sensor_content(raw).where(F.col("sensor") == ANCHOR).select(*LINE_KEY)
    return _unit_restored(with_global_index(_unit_named(anchors))).select("index", "folder", "kind", "individual", "line_no")


def consolidate_cycles(raw: DataFrame, sensors=SENSORS, anchor: str = ANCHOR,
                       with_index: bool = True) -> DataFrame:
    """Raw lines -> one row per cycle with three aligned float series.

    Rejected paths and superseded deliveries are ignored; invalid tokens
    become NULL samples in place.
    """
    return consolidate_content(sensor_content(raw), sensors, anchor, with_index)


def consolidate_content(content: DataFrame, sensors=SENSORS, anchor: str = ANCHOR,
                        with_index: bool = True) -> DataFrame:
    """:func:`consolidate_cycles` for lines that are the newest content of sensor files."""
    content = _unit_named(parsed_lines(content)).select(*GROUP, "sensor", "line_no", "label", "samples")
    aligned = align(content, ["label", "samples"], sensors, anchor)
    cycles = aligned.select(
        *GROUP,
        "line_no",
        "__b",
        F.col(f"{anchor}_label").alias("fault_class"),
        *[F.col(f"{s}_samples").alias(s) for s in sensors],
    )
    cols = ["fault_class", *sensors, "individual", "kind", "folder", "line_no"]
    if not with_index:
        return _unit_restored(cycles).select(*cols)
    return _unit_restored(with_global_index(cycles)).select("index", *cols)


def sensor_line_gaps(raw: DataFrame) -> DataFrame:
    """Per group: line counts per sensor, missing and unmatched lines."""
    content = sensor_content(raw).select(*GROUP, "sensor", "line_no")
    per_line = content.groupBy(*LINE_KEY).agg(
        *[F.count_if(F.col("sensor") == s).alias(f"n_{s}") for s in SENSORS]
    )
    has = {s: F.col(f"n_{s}") > 0 for s in SENSORS}
    return per_line.groupBy(*GROUP).agg(
        *[F.sum(f"n_{s}").cast("long").alias(f"{s}_lines") for s in SENSORS],
        F.count_if(has["pdmp"] & ~has["pin"]).alias("missing_pin"),
        F.count_if(has["pdmp"] & ~has["po"]).alias("missing_po"),
        F.sum(F.when(~has["pdmp"], F.col("n_pin") + F.col("n_po")).otherwise(0))
        .cast("long").alias("unmatched"),
    )


def parse_sensor_lines(raw: DataFrame) -> DataFrame:
    """Every line of the newest content of every sensor file, parsed."""
    return parsed_content(raw).select(
        "file_path", "line_no", "label", "samples", "n_tokens", "n_invalid"
    )


def delivery_sizes(raw: DataFrame) -> DataFrame:
    """One row per upload: ``file_path, delivery_id, lines, first_at, last_at``."""
    return raw.groupBy("file_path", "delivery_id").agg(
        F.count("*").alias("lines"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )


def list_sensor_files(raw: DataFrame) -> DataFrame:
    """Inventory of sensor files: keys, chosen delivery, lines and uploads."""
    uploads = delivery_sizes(sensor_file_lines(raw).select(
        "file_path", "delivery_id", "ingested_at"))
    per_file = uploads.groupBy("file_path").agg(
        F.max_by(F.struct("delivery_id", "last_at", "lines"), "delivery_id").alias("k"),
        F.count("*").alias("deliveries"),
    )
    return with_file_keys(per_file).select(
        "file_path", "folder", "kind", "sensor", "individual",
        F.col("k.delivery_id").alias("delivery_id"),
        F.col("k.last_at").alias("ingested_at"),
        F.col("k.lines").alias("lines"),
        "deliveries",
    )


def rejected_files(raw: DataFrame) -> DataFrame:
    """Paths that are not sensor files, with their rows and uploads."""
    return (
        with_file_keys(raw.select("file_path", "delivery_id"))
        .where(~F.col("is_sensor_file"))
        .groupBy("file_path")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("delivery_id").alias("deliveries"))
    )


def _ranked_uploads(raw: DataFrame) -> DataFrame:
    """Uploads numbered per path from the newest (1) backwards."""
    uploads = delivery_sizes(raw.select("file_path", "delivery_id", "ingested_at"))
    return uploads.withColumn(
        "rank", F.row_number().over(Window.partitionBy("file_path").orderBy(F.desc("delivery_id")))
    )


def delivery_diff(raw: DataFrame) -> DataFrame:
    """Lines that differ between each path's newest upload and the one before.

    The two uploads' rows are tagged through the small per-upload table and
    grouped by ``(file_path, line_no)``; no line-level join.
    """
    pairs = _ranked_uploads(raw).where(F.col("rank") <= 2)
    pairs = pairs.withColumn(
        "n_up", F.count("*").over(Window.partitionBy("file_path"))
    ).where(F.col("n_up") == 2).select("file_path", "delivery_id", "rank")
    tagged = raw.select("file_path", "delivery_id", "line_no", "value").join(
        pairs, ["file_path", "delivery_id"]
    )
    per_line = tagged.groupBy("file_path", "line_no").agg(
        F.max(F.when(F.col("rank") == 2, F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("rank") == 1, F.col("value"))).alias("new_value"),
        F.max(F.col("rank") == 2).alias("has_old"),
        F.max(F.col("rank") == 1).alias("has_new"),
    )
    return per_line.where(
        ~(F.col("has_old") & F.col("has_new")) | ~F.equal_null("old_value", "new_value")
    ).select("file_path", "line_no", "old_value", "new_value")


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """For every path: the kept upload, what it supersedes, and if it changed."""
    ranked = _ranked_uploads(raw)
    per_file = ranked.groupBy("file_path").agg(
        F.max("delivery_id").alias("delivery_id"),
        F.max(F.when(F.col("rank") == 1, F.col("lines"))).alias("lines"),
        F.count_if(F.col("rank") > 1).alias("superseded"),
        F.max(F.when(F.col("rank") > 1, F.col("lines"))).alias("superseded_max_lines"),
    )
    changed = delivery_diff(raw).select("file_path").distinct().withColumn("changed", F.lit(True))
    return per_file.join(changed, "file_path", "left").select(
        "file_path", "delivery_id", "lines", "superseded", "superseded_max_lines",
        F.coalesce("changed", F.lit(False)).alias("changed"),
    )


def late_deliveries(raw: DataFrame, late_after_s: int = 24 * 3600) -> DataFrame:
    """Sensor files whose newest upload arrived well after their group's first."""
    files = sensor_file_lines(raw).select("file_path", "delivery_id", "ingested_at")
    uploads = delivery_sizes(files)
    arrival = uploads.groupBy("file_path").agg(
        F.max_by("first_at", "delivery_id").alias("arrived")
    )
    keyed = with_file_keys(arrival)
    first = F.min("arrived").over(Window.partitionBy(*GROUP))
    delay_us = F.unix_micros(F.col("arrived")) - F.unix_micros(F.col("__first"))
    return (
        keyed.withColumn("__first", first)
        .withColumn("__delay_us", delay_us)
        .where(F.col("__delay_us") > F.lit(late_after_s).cast("long") * 1_000_000)
        .withColumn("delay_s", F.floor(F.col("__delay_us") / 1_000_000).cast("long"))
        .select("file_path", *GROUP, "sensor", "delay_s")
    )


def utc_day(ts: str):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def delivery_timeline(raw: DataFrame) -> DataFrame:
    """Daily intake: lines, uploads, paths and characters per UTC day."""
    return (
        raw.withColumn("ingest_day", utc_day("ingested_at"))
        .groupBy("ingest_day")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("delivery_id").alias("deliveries"),
            F.count_distinct("file_path").alias("files"),
            F.sum(F.char_length("value")).cast("long").alias("chars"),
        )
    )


def unit_cycle_counts(raw: DataFrame, units: DataFrame) -> DataFrame:
    """Cycles per unit and kind from the raw files, with the unit's site."""
    anchors = sensor_content(raw).where(F.col("sensor") == ANCHOR).select(*GROUP)
    per_unit = anchors.groupBy("individual").agg(
        F.count_if(F.col("kind") == "data").alias("data_cycles"),
        F.count_if(F.col("kind") == "ref").alias("ref_cycles"),
        F.count_distinct("folder").alias("folders"),
    )
    reg = units.select(
        F.col("individual").alias("reg_id"), F.lower(F.trim("site", F.lit(WHITE_SPACE))).alias("site")
    )
    return per_unit.join(reg, per_unit.individual == reg.reg_id, "left").select(
        "individual", "data_cycles", "ref_cycles", "folders", "site",
        F.col("reg_id").isNotNull().alias("registered"),
    )


__all__ = [
    "align", "align_sensors", "label_conflicts", "with_global_index", "global_index",
    "consolidate_cycles", "consolidate_content", "sensor_line_gaps", "parse_sensor_lines", "list_sensor_files",
    "rejected_files", "delivery_diff", "latest_deliveries", "late_deliveries",
    "delivery_timeline", "unit_cycle_counts", "newest_content",
]
