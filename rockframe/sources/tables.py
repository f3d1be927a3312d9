"""Reading the stage tables.

Tables are Parquet directories or files named after the table under a root
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_LINES = "drill_lines"
CYCLES = "drill_cycles"
UNITS = "drill_units"
FAULT_CODES = "fault_codes"


def table_path(root: str, name: str) -> str:
    for candidate in (os.path.join(root, f"{name}.parquet"), os.path.join(root, name)):
        if os.path.exists(candidate) or "://" in root:
            return candidate
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``{root}/{name}.parquet`` or ``{root}/{name}``)."""
    return spark.read.parquet(table_path(root, name))


def read_cycles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CYCLES)


def read_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_LINES)


def read_units(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UNITS)


def read_fault_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FAULT_CODES)
