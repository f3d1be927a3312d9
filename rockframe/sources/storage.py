"""Reading and writing stage tables, quarantine tables and the JDBC copy.

Stage tables are Parquet folders partitioned by unit (``individual=N/``), so
every unit's rows sit in one folder and a reader filtering on a unit prunes
the others. Before a write the rows are rebalanced on the unit: adaptive
execution coalesces small units and splits a hot one into several files of
the same folder, so no single task writes a third of the data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

UNIT = "individual"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Taken from the session: ``spark.checkpoint.dir`` (the folder the cluster
    names for checkpoints), else the checkpoint folder set on the context. A
    local session without either gets a temporary folder; on a cluster the
    executors would not share it, so there it is an error.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="rockframe-")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under :func:`scratch_root`, unique to this call."""
    return f"{scratch_root(spark)}/rockframe-{name}-{uuid.uuid4().hex[:12]}"


def write_stage(df: DataFrame, path: str, by: str | None = UNIT, mode: str = "overwrite") -> None:
    """Write a stage table, replacing any earlier one, one folder per ``by``."""
    writer_df = df.hint("rebalance", by) if by else df
    writer = writer_df.write.mode(mode)
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stage table; ``columns`` restores the writer's column order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def written(df: DataFrame, path: str, by: str | None = UNIT) -> DataFrame:
    """Write a stage table, replacing any earlier one, and read it back."""
    write_stage(df, path, by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write a quarantine table (rejected files, malformed lines), replacing it."""
    df.write.mode("overwrite").parquet(path)


def written_partitions(spark: SparkSession, path: str, by: str = UNIT) -> DataFrame:
    """Per value of ``by``: rows and the number of folders holding them."""
    df = spark.read.parquet(path)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]*$", 1)
    return df.groupBy(by).agg(
        F.count("*").alias("cycles"), F.count_distinct(folder).cast("int").alias("partitions")
    )


def jdbc_ready(df: DataFrame, arrays_as_json: bool = True, nan_as_null: bool = False) -> DataFrame:
    """Columns a plain SQL table can hold: arrays as JSON text, optionally NaN
    as NULL (some databases reject NaN)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if arrays_as_json and isinstance(field.dataType, ArrayType):
            c = F.to_json(c)
        elif nan_as_null and isinstance(field.dataType, (FloatType, DoubleType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                mode: str = "errorifexists", arrays_as_json: bool = True,
                nan_as_null: bool = False) -> None:
    """Copy a table into a relational database.

    The default mode fails when the table exists, so a second run cannot
    silently append; pass ``mode="overwrite"`` to replace it. Connection
    details and credentials are arguments, never stored here.
    """
    jdbc_ready(df, arrays_as_json, nan_as_null).write.jdbc(
        url, table, mode=mode, properties=properties or {}
    )
