"""Incremental jobs: merge late deliveries into the consolidated stage and
bring a stored feature table up to date with the stage.

A merge never changes a stored file. It adds a version: one Parquet folder
with all current rows of the touched keys, then one with the keys themselves.
The newest version that lists a key holds that key's rows, or none if the key
is gone. A merge that stops midway leaves a version without a finished key
folder, which readers skip, so the table stays as it was.

After every :data:`MOST_VERSIONS` versions the current rows are written once more as
a version of their own, marked as a base. Readers open nothing older than the newest
base, so a read costs the same however many merges there have been. The older
folders stay for readers that began before; they may be deleted when none is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from rockframe.functions.labels import label_to_class
from rockframe.operators import features as feats
from rockframe.operators import ingest
from rockframe.operators.cycles import KEY, SENSORS
from rockframe.sources import storage
from rockframe.sources.sensor_files import newest_deliveries, sensor_file_lines

GROUP = ingest.GROUP
VERSION = "version"
STAGE_COLUMNS = [*GROUP, "line_no", "fault_class", *SENSORS]
STAGE_SCHEMA = ("folder string, kind string, individual int, line_no bigint, fault_class string, "
                "pdmp array<float>, pin array<float>, po array<float>")
FINGERPRINT = "fingerprint"
#: Versions that readers have to put together at most, about.
MOST_VERSIONS = 16


def _folders(spark: SparkSession, pattern: str) -> list[int]:
    """Version numbers of the folders that match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(status.getPath()) for status in fs.globStatus(path) or []]
    return sorted(int(f.rpartition(f"{VERSION}=")[2].partition("/")[0]) for f in found)


def _on(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys``, NULLs matching each other; adds the other columns of ``right``."""
    right = right.select(F.struct(*keys).alias("__key"), *[c for c in right.columns if c not in keys])
    return left.withColumn("__key", F.struct(*keys)).join(right, "__key", how).drop("__key")


def _versions(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Finished versions from the newest base on, of those ``before`` a version if given."""
    found, bases = (
        [v for v in _folders(spark, f"{path}/{part}/{VERSION}=*/_SUCCESS") if before is None or v < before]
        for part in ("keys", "bases")
    )
    return [v for v in found if v >= max(bases, default=0)]


def read_stored(spark: SparkSession, path: str, schema: str | StructType, keys: list[str],
                before: int | None = None) -> DataFrame:
    """The current rows of a stored table, or those ``before`` a version; none if it does not exist yet."""
    empty = spark.createDataFrame([], schema)
    versions = _versions(spark, path, before)
    if not versions:
        return empty

    def read(part: str, columns: StructType) -> DataFrame:
        return (spark.read.schema(StructType(list(columns)).add(VERSION, IntegerType()))
                .option("basePath", f"{path}/{part}")
                .parquet(*[f"{path}/{part}/{VERSION}={v}" for v in versions]))

    newest = read("keys", empty.select(*keys).schema).groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
    return _on(read("rows", empty.schema), newest, [*keys, VERSION], "left_semi").drop(VERSION)


def merge_rebuilt(spark: SparkSession, path: str, touched: DataFrame, keys: list[str],
                  rebuilt: DataFrame, version: int | None = None) -> None:
    """Replace every row of the ``touched`` keys in the table at ``path`` by
    ``rebuilt`` (which holds all current rows of those keys).

    With a ``version`` of its own, a merge can be repeated after a stop: it
    overwrites what it wrote before. Versions must grow by 2 at least.
    """
    version = version or max(_folders(spark, f"{path}/rows/{VERSION}=*"), default=0) + 1
    _write_version(path, touched.select(*keys).distinct(), rebuilt, version)
    if len(_versions(spark, path)) > MOST_VERSIONS:
        compact(spark, path, rebuilt.schema, keys, version + 1)


def _write_version(path: str, touched: DataFrame, rows: DataFrame, version: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/rows/{VERSION}={version}")
    touched.write.mode("overwrite").parquet(f"{path}/keys/{VERSION}={version}")


def compact(spark: SparkSession, path: str, schema: str | StructType, keys: list[str], version: int) -> None:
    """Write the current rows as one version and mark it as the base of later reads.

    The mark comes last: a stop before it leaves a version that changes nothing.
    """
    rows = read_stored(spark, path, schema, keys, before=version)
    _write_version(path, rows.select(*keys).distinct(), rows.hint("rebalance"), version)
    spark.range(0).write.mode("overwrite").parquet(f"{path}/bases/{VERSION}={version}")


# ------------------------------------------------------- consolidated stage


def refresh_group_stage(spark: SparkSession, raw: DataFrame, path: str, since=None) -> None:
    """Fold rows ingested at or after ``since`` (all without it) into the stored stage.

    A group (folder, kind, unit) any of whose sensor files got such a row is
    rebuilt from the newest content over all of ``raw``; new groups are
    added and cycles no longer present disappear with their group's rebuild.
    """
    late = raw if since is None else raw.where(F.col("ingested_at") >= F.lit(since))
    touched = sensor_file_lines(late).select(*GROUP).distinct()
    if not touched.isEmpty():
        merge_rebuilt(spark, path, touched, GROUP, rebuild_groups(raw, touched))


def in_groups(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of the ``touched`` groups."""
    return _on(rows, touched, GROUP, "left_semi")


def newest_lines_of(raw: DataFrame, touched: DataFrame, keys: list[str] = GROUP) -> DataFrame:
    """Newest content of the sensor files of the ``touched`` groups, or of other ``keys`` of files.

    The uploads that count are found by their paths and stored first. Spark then knows
    how few they are and sends them to the lines, which stay where they are read.
    """
    uploads = _on(sensor_file_lines(newest_deliveries(raw)), touched, keys, "left_semi").select("file_path", "delivery_id")
    uploads = storage.written(uploads, storage.scratch_path(raw.sparkSession, "newest-uploads"), by=None)
    return sensor_file_lines(raw.join(uploads, ["file_path", "delivery_id"], "left_semi"))


def rebuild_groups(raw: DataFrame, touched: DataFrame) -> DataFrame:
    """Consolidated cycles (without index) of the ``touched`` groups only."""
    return consolidated(newest_lines_of(raw, touched))


def consolidated(content: DataFrame) -> DataFrame:
    """Rows of the stage from the newest content of whole groups."""
    return ingest.consolidate_content(content, with_index=False).select(*STAGE_COLUMNS)


def read_group_stage(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, STAGE_SCHEMA, GROUP)


# ------------------------------------------------------------ feature table


def _fingerprint(label_class: F.Column) -> F.Column:
    """Digest of everything a feature row depends on.

    Values are hashed as text, in which NULL series, empty series and NULL or
    NaN samples all differ; hashing the arrays would skip NULLs.
    """
    parts = [label_class, F.col("individual"), *map(F.col, SENSORS)]
    return F.xxhash64(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def _with_fingerprint(table: DataFrame) -> DataFrame:
    return table.withColumn(FINGERPRINT, _fingerprint(F.col("fault_class")))


def upsert_features(spark: SparkSession, stage: DataFrame, path: str) -> None:
    """Bring the stored feature table at ``path`` up to date with ``stage``.

    Only new or changed cycles are featurized: a cycle is unchanged when the
    fingerprint of its class, unit and series equals the stored one. The
    comparison moves ids and fingerprints only, never series.
    """
    current = stage.select(KEY, _fingerprint(label_to_class("fault_class")).alias(FINGERPRINT)).dropDuplicates([KEY])
    schema = _with_fingerprint(feats.feature_table(stage)).schema
    stored = read_stored(spark, path, schema, [KEY]).select(KEY, FINGERPRINT)
    fresh = current.join(stored, [KEY, FINGERPRINT], "left_anti").select(KEY)
    touched = fresh.unionByName(stored.join(current, KEY, "left_anti").select(KEY))
    if touched.isEmpty():
        return
    changed = stage.join(fresh, KEY, "left_semi")
    merge_rebuilt(spark, path, touched, [KEY], _with_fingerprint(feats.feature_table(changed)))


def read_features(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored feature table; ``like`` is a stage with its columns."""
    schema = _with_fingerprint(feats.feature_table(like)).schema
    return read_stored(spark, path, schema, [KEY]).drop(FINGERPRINT)
