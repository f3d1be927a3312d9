"""Structured Streaming versions of the ingest and feature jobs.

Raw lines arrive in micro-batches. Every batch is first appended to a landing
table (partitioned by batch id and overwritten on replay, so a restarted
batch never lands twice); then only the keys the batch touched are rebuilt
from the landing table and merged into the sink (see
:mod:`rockframe.plans.upserts`). A late ``po`` file or a re-delivery simply
touches its group again, and the rebuilt group replaces the earlier output.
Progress lives in the checkpoint folder; a restarted query resumes from it.

Cycle streams need no landing table: features depend on the row alone, so a
stateful ``dropDuplicates`` on the cycle id drops the copies a restarted
writer left and the rest is a stateless projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rockframe.functions.labels import label_to_class
from rockframe.operators import features as feats
from rockframe.operators.cycles import KEY, SENSORS
from rockframe.operators.ingest import LINE_KEY
from rockframe.plans.upserts import (
    GROUP, STAGE_COLUMNS, STAGE_SCHEMA, consolidated, in_groups, merge_rebuilt, newest_lines_of, read_stored, rebuild_groups,
)
from rockframe.sources import storage
from rockframe.sources.sensor_files import malformed, newest_deliveries, parsed_lines, sensor_file_lines, with_file_keys

BATCH, BUCKET = "batch_id", "bucket"
MALFORMED_SCHEMA = ("file_path string, line_no bigint, first_bad_pos int, first_bad_token string, "
                    "n_invalid int")
COMPLETION_SCHEMA = ("folder string, kind string, individual int, pdmp_at timestamp, pin_at timestamp, "
                     "po_at timestamp, complete boolean, completed_at timestamp, wait_s bigint")


#: Columns of the log after the batch number.
LOG_TYPES = (
    ("folder", "string"), ("kind", "string"), ("individual", "int"), ("line_no", "bigint"), ("change", "string"),
    ("fault_class", "string"), *((s, "array<float>") for s in SENSORS),
)


def bucket_of(keys: list[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _start(stream: DataFrame, checkpoint: str, trigger: dict | None, process=None,
           mode: str = "update", sink: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if process is not None:
        return writer.foreachBatch(process).start()
    return writer.format("parquet").option("path", sink).start()


def land(batch: DataFrame, landing: str, batch_id: int) -> None:
    """Append a batch to the landing table; a replayed batch overwrites itself.

    A batch holding a ``bucket`` column is also partitioned by that key
    bucket, so a later rebuild of a few keys reads only their buckets, not
    every line that ever arrived. Its rows are brought together by bucket, so
    that the table does not fall into a file for every task and bucket.
    """
    rows = batch.withColumn(BATCH, F.lit(batch_id))
    parts = [BUCKET, BATCH] if BUCKET in batch.columns else [BATCH]
    if BUCKET in batch.columns:
        rows = rows.hint("rebalance", BUCKET)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(landing))


def read_landed(spark: SparkSession, landing: str, buckets: DataFrame | None = None) -> DataFrame:
    """Landed rows; with ``buckets`` only those bucket folders are read."""
    rows = spark.read.parquet(landing)
    if buckets is not None:
        wanted = [r[BUCKET] for r in buckets.collect()]
        rows = rows.where(F.col(BUCKET).isin(wanted)).drop(BUCKET)
    return rows.drop(BATCH)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once: a batch is read from its source again for every use."""
    return storage.written(rows, storage.scratch_path(rows.sparkSession, name), by=None)


def _group_bucket(lines: DataFrame, buckets: int) -> DataFrame:
    """Lines with the bucket of their recording group (NULL keys for
    non-sensor paths fall into one bucket)."""
    keyed = with_file_keys(lines)
    return keyed.withColumn(BUCKET, bucket_of(GROUP, buckets)).drop(
        "is_sensor_file", *GROUP, "sensor")


def consolidate_stream(lines: DataFrame, sink: str, landing: str, checkpoint: str,
                       quarantine: str | None = None, trigger: dict | None = None,
                       buckets: int = 64) -> StreamingQuery:
    """Keep a consolidated stage (without index) up to date as lines arrive.

    :func:`rockframe.plans.upserts.read_group_stage` reads ``sink``.
    ``quarantine`` (optional) receives the rejected paths of every batch and
    the malformed lines of the files it touches (:func:`read_malformed`).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        land(_group_bucket(batch, buckets), landing, batch_id)
        files = _stored(batch.groupBy("file_path").agg(F.count("*").alias("n_rows")), "batch-files")
        if quarantine:
            rejected = with_file_keys(files).where(~F.col("is_sensor_file")).select("file_path", "n_rows")
            land(rejected, f"{quarantine}/rejected_files", batch_id)
        files = sensor_file_lines(files)
        touched = files.select(*GROUP).distinct()
        if touched.isEmpty():
            return
        wanted = touched.select(bucket_of(GROUP, buckets).alias(BUCKET)).distinct()
        content = newest_lines_of(read_landed(spark, landing, wanted), touched)
        merge_rebuilt(spark, sink, touched, GROUP, consolidated(content))
        if quarantine:
            _judge_files(spark, content, files, f"{quarantine}/malformed_lines")

    return _start(lines, checkpoint, trigger, process)


def changed_cycles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cycles that differ between two states of the stage, with ``change`` and their new values.

    ``change`` is added, changed or removed. Series are equal if their lengths and
    samples are; NaN equals NaN.
    """
    values = [c for c in STAGE_COLUMNS if c not in LINE_KEY]
    old, new = (state.select(F.struct(*LINE_KEY).alias("cycle"), F.struct(*values).alias(name))
                for state, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return old.join(new, "cycle", "full_outer").where(~F.equal_null("old", "new")).select("cycle.*", change.alias("change"), *[f"new.{v}" for v in values])


def progress_stream(lines: DataFrame, sink: str, landing: str, log: str, checkpoint: str,
                    number: str = "batch_no", trigger: dict | None = None, buckets: int = 64) -> StreamingQuery:
    """Keep a consolidated stage up to date and log what each batch changes for its readers.

    ``sink`` can be read after every batch (:func:`rockframe.plans.upserts.read_group_stage`).
    ``log`` gets the rows of :func:`changed_cycles` between the states before and
    after a batch, with the batch's greatest ``number``; replayed in that order
    they give the stage. A batch has versions and log files of its own, which
    it overwrites if it is repeated after a stop.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, 2 * batch_id + 2
        land(_group_bucket(batch, buckets), landing, batch_id)
        files = _stored(batch.groupBy("file_path").agg(F.max(number).alias(number)), "batch-files")
        touched = sensor_file_lines(files).select(*GROUP).distinct()
        if touched.isEmpty():
            return
        raw = read_landed(spark, landing, touched.select(bucket_of(GROUP, buckets).alias(BUCKET)).distinct())
        merge_rebuilt(spark, sink, touched, GROUP, rebuild_groups(raw, touched), version)
        before, after = (in_groups(read_stored(spark, sink, STAGE_SCHEMA, GROUP, before=v), touched) for v in (version, version + 1))
        named = F.lit(files.agg(F.max(number)).first()[0]).cast("long").alias(number)
        land(changed_cycles(before, after).select(named, "*"), log, batch_id)

    return _start(lines, checkpoint, trigger, process)


def read_progress(spark: SparkSession, log: str, number: str = "batch_no") -> DataFrame:
    """The log of :func:`progress_stream`; replay it by rising ``number``."""
    schema = f"{number} bigint, {', '.join(f'{c} {t}' for c, t in LOG_TYPES)}, {BATCH} int"
    return spark.read.schema(schema).parquet(log).drop(BATCH)


def _judge_files(spark: SparkSession, content: DataFrame, files: DataFrame, sink: str) -> None:
    """Replace the reports on ``files`` (one row each, with ``n_rows``) by those on their newest ``content``.

    The text is taken through ``n_rows``, so lines are parsed after the join. Else Spark
    would look for malformed lines in everything that ever arrived.
    """
    content = content.join(files.select("file_path", "n_rows"), "file_path").withColumn("value", F.when(F.col("n_rows") > 0, F.col("value")))
    columns = spark.createDataFrame([], MALFORMED_SCHEMA).columns
    merge_rebuilt(spark, sink, files, ["file_path"], malformed(parsed_lines(content)).select(*columns))


def read_malformed(spark: SparkSession, sink: str) -> DataFrame:
    return read_stored(spark, sink, MALFORMED_SCHEMA, ["file_path"])


def malformed_lines_stream(lines: DataFrame, sink: str, landing: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the malformed-line quarantine of the newest deliveries up to date.

    A line is judged by itself, so each is parsed once, when it arrives.
    ``landing`` keeps the reports on every delivery, and which deliveries there
    are, but no text. Every sensor file a batch touches then gets the reports on
    its newest delivery so far, which withdraws those on a superseded one.
    """
    uploads, reports = f"{landing}/uploads", f"{landing}/reports"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, sensor_file_lines(batch)
        columns = spark.createDataFrame([], MALFORMED_SCHEMA).columns
        land(newest_deliveries(batch), uploads, batch_id)
        land(malformed(parsed_lines(batch)).select("delivery_id", *columns), reports, batch_id)
        arrived = spark.read.schema(f"file_path string, delivery_id bigint, {BATCH} int").parquet(uploads)
        touched = arrived.where(F.col(BATCH) == batch_id).select("file_path")
        newest = newest_deliveries(arrived.join(touched, "file_path", "left_semi"))
        found = spark.read.schema(f"delivery_id bigint, {MALFORMED_SCHEMA}").parquet(reports)
        merge_rebuilt(spark, sink, touched, ["file_path"], found.join(newest, ["file_path", "delivery_id"], "left_semi").select(*columns))

    return _start(lines, checkpoint, trigger, process)


def group_completion_stream(lines: DataFrame, sink: str, events: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Track when the three sensor files of every recording group arrived.

    A streaming aggregation keeps one small state row per group (the first
    arrival of each sensor), with no watermark, so files weeks late still
    count. Each batch's changed groups are merged into ``sink``; a group that
    became complete in the batch is appended once to ``events``.
    """
    keyed = sensor_file_lines(lines.select("file_path", "ingested_at"))
    arrivals = keyed.groupBy(*GROUP).agg(*[
        F.min(F.when(F.col("sensor") == s, F.col("ingested_at"))).alias(f"{s}_at")
        for s in SENSORS
    ])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        status = _stored(completion_status(batch), "batch-groups")
        before = read_completion(spark, sink).where("complete").select(*GROUP)
        land(status.where("complete").join(before, GROUP, "left_anti"), events, batch_id)
        merge_rebuilt(spark, sink, status, GROUP, status)

    return _start(arrivals, checkpoint, trigger, process)


def read_completion(spark: SparkSession, sink: str) -> DataFrame:
    return read_stored(spark, sink, COMPLETION_SCHEMA, GROUP)


def completion_status(arrivals: DataFrame) -> DataFrame:
    """Completion columns from per-group first arrivals of each sensor."""
    ats = [F.col(f"{s}_at") for s in SENSORS]
    complete = ats[0].isNotNull() & ats[1].isNotNull() & ats[2].isNotNull()
    done = F.when(complete, F.greatest(*ats))
    wait = F.floor((F.unix_micros(done) - F.unix_micros(F.least(*ats))) / 1_000_000).cast("long")
    return arrivals.select(
        *GROUP, *[f"{s}_at" for s in SENSORS], complete.alias("complete"),
        done.alias("completed_at"), F.when(complete, wait).alias("wait_s"),
    )


def features_stream(cycles: DataFrame, sink: str, checkpoint: str, columns: list[str],
                    trigger: dict | None = None) -> StreamingQuery:
    """Append feature rows of cycles as they land, each cycle id once."""
    once = cycles.dropDuplicates([KEY])
    table = feats.feature_table(once, dedupe=False).select(*columns)
    return _start(table, checkpoint, trigger, mode="append", sink=sink)


def class_counts_stream(cycles: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running distinct-cycle count per class, rewritten after every batch."""
    counts = (cycles.dropDuplicates([KEY])
              .select(label_to_class("fault_class").alias("class_id"))
              .groupBy("class_id").agg(F.count("*").alias("cycles")))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return _start(counts, checkpoint, trigger, process, mode="complete")


__all__ = [
    "consolidate_stream", "progress_stream", "read_progress", "changed_cycles", "malformed_lines_stream", "group_completion_stream",
    "read_malformed", "read_completion", "features_stream", "class_counts_stream", "completion_status", "land", "read_landed",
]
