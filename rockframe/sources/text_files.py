"""Sensor files read as plain text from folders, with their line numbers.

Position is the only link between the sensor files of a recording group, so
line numbers must be exact at any split size. A text scan hands each task
whole lines of one file block (split) in file order, and
``monotonically_increasing_id`` numbers the rows of one task consecutively.
So, per ``(file, split start)``, the first id and the line count are taken in
one small aggregate (one row per split); a running sum of the counts over
each file's splits gives every split's first line number; a row's number is
that offset plus its distance from the split's first id. The lines
themselves are never shuffled or sorted; the text is scanned twice (once for
the per-split counts) with identical splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rockframe.sources.sensor_files import SENSOR_FILE_NAME, file_name, parse_line


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` as file metadata reports it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def read_numbered_lines(spark: SparkSession, root: str,
                        files: list[str] | None = None) -> DataFrame:
    """``file_path`` (relative to ``root``), ``line_no`` (1-based), ``value``.

    With ``files`` (paths relative to ``root``) exactly those are read and a
    missing one fails the read; otherwise every file under ``root``. Lines
    are split on ``\\n`` only, so a carriage return stays in the value.
    """
    reader = spark.read.option("lineSep", "\n")
    if files is None:
        scan = reader.option("recursiveFileLookup", "true").text(root)
    else:
        scan = reader.text([f"{root.rstrip('/')}/{f}" for f in files])
    prefix = qualified(spark, root) + "/"
    rows = scan.select(
        F.col("_metadata.file_path").alias("__uri"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
        "value",
    )
    per_split = rows.groupBy("__uri", "__block").agg(
        F.min("__id").alias("__first"), F.count("*").alias("__n")
    )
    earlier = Window.partitionBy("__uri").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_split.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))
    ).drop("__n")
    return rows.join(offsets, ["__uri", "__block"]).select(
        F.when(F.col("__uri").startswith(prefix),
               F.expr(f"substring(__uri, {len(prefix) + 1})"))
        .otherwise(F.col("__uri")).alias("file_path"),
        (F.col("__offset") + F.col("__id") - F.col("__first") + 1).alias("line_no"),
        "value",
    )


def read_sensor_text_files(spark: SparkSession, root: str,
                           files: list[str] | None = None) -> DataFrame:
    """Parsed lines of the sensor files under ``root``; other names ignored.

    Columns: ``file_path, line_no, label, samples, n_tokens, n_invalid``.
    """
    lines = read_numbered_lines(spark, root, files)
    sensor = lines.where(file_name("file_path").rlike(SENSOR_FILE_NAME))
    parsed = sensor.withColumns(parse_line("value"))
    return parsed.select("file_path", "line_no", "label", "samples", "n_tokens", "n_invalid")
