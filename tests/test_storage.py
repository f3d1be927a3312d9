"""Text-file scan, stage layout and the classifier."""

import os

from conftest import data_dir
from pyspark.sql import functions as F

from rockframe.plans import jobs
from rockframe.sources.text_files import read_numbered_lines, read_sensor_text_files


def _write(root, rel, lines, end="\n"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        for line in lines:
            f.write(line + end)


def test_line_numbers_survive_tiny_splits(spark, scratch):
    root = os.path.join(scratch, "text-splits")
    # Made-up recordings written for the test; one file uses CRLF line ends.
    lines = [f"{i % 5},{i}.5,{i * 2}" for i in range(1, 400)]
    _write(root, "b1/data_pdmp1.csv", lines)
    _write(root, "b1/data_pin1.csv", lines[:-1] + [""], end="\r\n")
    _write(root, "b1/notes.txt", ["not a sensor file"])
    _write(root, "b1/DATA_PDMP1.CSV", ["3,1,2"])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = read_sensor_text_files(spark, root).collect()
        numbered = read_numbered_lines(spark, root).where(
            F.col("file_path") == "b1/data_pdmp1.csv").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r.value for r in numbered] == lines
    assert [r.line_no for r in numbered] == list(range(1, 400))
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path, {})[r.line_no] = r
    assert set(by_file) == {"b1/data_pdmp1.csv", "b1/data_pin1.csv"}
    pin = by_file["b1/data_pin1.csv"]
    assert len(pin) == 399
    assert pin[17].label == "2" and pin[17].samples == [17.5, 34.0] and pin[17].n_invalid == 0
    assert pin[399].label == "\r" and pin[399].samples == []


def test_listed_file_missing_fails(spark, scratch):
    root = os.path.join(scratch, "text-missing")
    _write(root, "b1/data_pdmp1.csv", ["1,2,3"])
    try:
        read_sensor_text_files(spark, root, ["b1/data_pdmp1.csv", "b1/data_pin1.csv"]).count()
    except Exception as e:
        assert "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e)
    else:
        raise AssertionError("a missing listed file must fail the read")


def test_each_unit_written_to_one_folder(spark, scratch):
    out = os.path.join(scratch, "by-unit")
    report = jobs.repartition_by_individual(spark, data_dir("sf0.01"), out).collect()
    assert report and all(r.partitions == 1 for r in report)
    cycles = spark.read.parquet(os.path.join(data_dir("sf0.01"), "drill_cycles.parquet"))
    assert sum(r.cycles for r in report) == cycles.select("cycle_id").distinct().count()
