"""The batch jobs: consolidate, trim, featurize, and their combinations.

A job reads its input, builds one lazy plan and writes its stage table. When
jobs are chained, each stage is written and the next one reads the written
table: lineage is cut at every stage, a lost executor only repeats work of
the current stage, a later stage never reads an earlier run's output, and an
expensive stage (consolidation) is not recomputed for the global trim length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rockframe.operators import cycles as ops
from rockframe.operators import features as feats
from rockframe.operators import ingest
from rockframe.operators.cycles import KEY, SENSORS
from rockframe.sources import storage
from rockframe.sources.sensor_files import malformed, parsed_content
from rockframe.sources.tables import read_cycles, read_fault_codes, read_raw_lines, read_units

CONSOLIDATED_COLUMNS = [
    "index", "fault_class", "pdmp", "pin", "po", "individual", "kind", "folder", "line_no",
]
MALFORMED_COLUMNS = ["file_path", "line_no", "first_bad_pos", "first_bad_token", "n_invalid"]
TRIMMED_COLUMNS = ["cycle_id", "fault_class", "individual", "pdmp", "pin", "po", "kind"]


# ---------------------------------------------------------------- queries


# A query that makes a stage writes it to ``out``, replacing an earlier table, and
# returns what it reads back. Without ``out`` it takes a new scratch folder.


def feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 40-column feature table, one row per distinct cycle."""
    table = feats.feature_table(read_cycles(spark, root))
    return storage.written(table, out or storage.scratch_path(spark, "features"))


def dedupe_cycles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each cycle once, all columns unchanged."""
    once = ops.dedupe_cycles(read_cycles(spark, root))
    return storage.written(once, out or storage.scratch_path(spark, "deduplicated"))


def consolidate_cycles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per cycle with three aligned float series and its index.

    Writes ``{out}/consolidated`` and ``{out}/quarantine``.
    """
    out = out or storage.scratch_path(spark, "consolidate")
    run_consolidate(spark, read_raw_lines(spark, root), f"{out}/consolidated", f"{out}/quarantine")
    return storage.read_stage(spark, f"{out}/consolidated", CONSOLIDATED_COLUMNS)


def malformed_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Content lines holding a token that is not a number."""
    bad = malformed(parsed_content(read_raw_lines(spark, root))).select(*MALFORMED_COLUMNS)
    return storage.written(bad, out or storage.scratch_path(spark, "malformed-lines"), by=None)


def rejected_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Paths that are not sensor files, with their rows and uploads."""
    rejected = ingest.rejected_files(read_raw_lines(spark, root))
    return storage.written(rejected, out or storage.scratch_path(spark, "rejected-files"), by=None)


def trim_cycles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every series cut to the shortest pdmp length of the stage."""
    trimmed = ops.trim_cycles(read_cycles(spark, root))
    return storage.written(trimmed, out or storage.scratch_path(spark, "trimmed"))


def trim_cycles_all_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Every series cut to the shortest series of any sensor."""
    return ops.trim_cycles(read_cycles(spark, root), over_all_sensors=True)


def trim_and_featurize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trim to the common pdmp length, then the feature table of the result.

    Writes ``{out}/trimmed`` and ``{out}/features``.
    """
    out = out or storage.scratch_path(spark, "trim-and-featurize")
    trimmed = trim_cycles(spark, root, f"{out}/trimmed")
    return storage.written(feats.feature_table(trimmed, dedupe=False), f"{out}/features")


def feature_table_by_kind(spark: SparkSession, root: str, kind: str = "data") -> DataFrame:
    """Feature rows of one recording kind, with the kind."""
    cycles = read_cycles(spark, root).where(F.col("kind") == kind)
    table = feats.feature_table(cycles).withColumn("kind", F.lit(kind))
    return table.select(
        KEY, "kind", "fault_class", "individual", "pdmp_avg_first_150", "pdmp_total_avg",
        "pdmp_variance", "pdmp_twtt", "pdmp_pin_po_kwht",
    )


def feature_table_with_units(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the unit's site, model and serial and the fault code."""
    cols = ["pdmp_variance", "pdmp_avg_diff", "pdmp_pin_po_kwht"]
    rows = feats.feature_values(read_cycles(spark, root), ["fault_class", "individual", *cols])
    units = read_units(spark, root).select(
        F.col("individual").alias("unit"), "site", "rig_model", "serial_no"
    )
    codes = read_fault_codes(spark, root).select(
        F.col("fault_class").alias("code_class"), "code", "description"
    )
    return (
        rows.join(units, rows.individual == units.unit, "left")
        .join(codes, rows.fault_class == codes.code_class, "left")
        .select(KEY, "fault_class", "individual", "site", "rig_model", "serial_no",
                "code", "description", *cols)
    )


def feature_null_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL and NaN counts of every feature column, one row per column.

    One aggregation computes all counts; the 34-column result row is then
    unpivoted into one row per feature.
    """
    names = feats.feature_names(SENSORS)
    table = feats.feature_values(read_cycles(spark, root), names)
    aggs = []
    for n in names:
        aggs += [
            F.count_if(F.col(n).isNull()).alias(f"{n}__nulls"),
            F.count_if(F.isnan(n)).alias(f"{n}__nans"),
        ]
    counts = table.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"{n}__nulls").alias("nulls"),
                 F.col(f"{n}__nans").alias("nans"))
        for n in names
    ])
    return counts.select(F.inline(pairs))


def repartition_by_individual(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table one folder per unit and report the layout."""
    path = out or storage.scratch_path(spark, "features-by-unit")
    storage.write_stage(feats.feature_table(read_cycles(spark, root)), path)
    return storage.written_partitions(spark, path)


def raw_to_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End to end over the raw lines under ``root``; see :func:`run_raw_to_features`."""
    paths = run_raw_to_features(spark, read_raw_lines(spark, root),
                                out or storage.scratch_path(spark, "raw-to-features"))
    return spark.read.parquet(paths["features"]).select(
        "index", *feats.feature_table_columns()[1:]
    )


# ------------------------------------------------------------------- jobs


def run_consolidate(spark: SparkSession, raw: DataFrame, out: str,
                    quarantine: str | None = None) -> str:
    """The ingest job: write the consolidated stage (and quarantine tables).

    Rejected paths and malformed lines go to ``{quarantine}/rejected_files``
    and ``{quarantine}/malformed_lines``; malformed lines keep their cycles in
    the stage, with NULL samples in place of the bad tokens.
    """
    if quarantine:
        storage.write_quarantine(ingest.rejected_files(raw), f"{quarantine}/rejected_files")
        bad = malformed(parsed_content(raw)).select(*MALFORMED_COLUMNS)
        storage.write_quarantine(bad, f"{quarantine}/malformed_lines")
    storage.write_stage(ingest.consolidate_cycles(raw), out)
    return out


def run_trim(spark: SparkSession, cycles: DataFrame, out: str, key: str = KEY,
             over_all_sensors: bool = False, dedupe: bool = True) -> str:
    """The trim job: write the trimmed stage."""
    trimmed = ops.trim_cycles(cycles, key=key, over_all_sensors=over_all_sensors,
                              dedupe=dedupe)
    storage.write_stage(trimmed, out)
    return out


def run_featurize(spark: SparkSession, cycles: DataFrame, out: str, key: str = KEY,
                  dedupe: bool = True, jdbc: dict | None = None) -> str:
    """The feature job: write the feature table, optionally copy it to JDBC.

    The JDBC copy reads the written Parquet table, so features are computed
    once for both sinks. ``jdbc`` holds :func:`storage.export_jdbc` arguments.
    """
    storage.write_stage(feats.feature_table(cycles, key=key, dedupe=dedupe), out)
    if jdbc:
        storage.export_jdbc(spark.read.parquet(out), **jdbc)
    return out


def run_raw_to_features(spark: SparkSession, raw: DataFrame, out: str,
                        jdbc: dict | None = None) -> dict[str, str]:
    """Consolidate, trim and featurize, writing every stage under ``out``.

    Each stage reads the table the previous stage wrote in this run; an
    exception stops the chain at the failed stage.
    """
    paths = {
        "consolidated": f"{out}/consolidated",
        "trimmed": f"{out}/trimmed",
        "features": f"{out}/features",
        "quarantine": f"{out}/quarantine",
    }
    run_consolidate(spark, raw, paths["consolidated"], paths["quarantine"])
    stage = storage.read_stage(spark, paths["consolidated"], CONSOLIDATED_COLUMNS)
    run_trim(spark, stage, paths["trimmed"], key="index", dedupe=False)
    trimmed = spark.read.parquet(paths["trimmed"])
    run_featurize(spark, trimmed, paths["features"], key="index", dedupe=False, jdbc=jdbc)
    return paths


__all__ = [
    "feature_table", "dedupe_cycles", "consolidate_cycles", "malformed_lines", "rejected_files", "trim_cycles", "trim_cycles_all_sensors", "trim_and_featurize",
    "feature_table_by_kind", "feature_table_with_units", "feature_null_report",
    "repartition_by_individual", "raw_to_features", "run_consolidate", "run_trim",
    "run_featurize", "run_raw_to_features",
]
