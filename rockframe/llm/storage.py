"""Intermediate results on storage that all executors share."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir``, or the one set on the context.

    A local session without either gets a temporary folder. On a cluster that
    would lose data, so there it is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and go on from there. Spark removes the files once unused."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def write_new(df: DataFrame, group_rows: int | None = None) -> str:
    """Write ``df`` as Parquet to a new folder below the checkpoint folder and return its path.

    Tasks hold a row group at a time. With rows of megabytes, ``group_rows`` keeps them small.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid4().hex}"
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    df.write.options(compression="zstd", **options).parquet(path)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``write_new`` has made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
