"""Ingest plans: one plan for every input size, one shuffle of series."""

import pytest
from conftest import data_dir

from rockframe.operators import ingest
from rockframe.sources.tables import read_raw_lines


def test_planning_runs_no_job_and_ignores_the_number_of_splits(spark):
    raw = read_raw_lines(spark, data_dir("sf0.001"))
    context, plans = spark.sparkContext, []
    context.setJobGroup("planning", "plans only")
    try:
        for splits in (1, 4 * context.defaultParallelism):
            cycles = ingest.consolidate_cycles(raw.repartition(splits))
            plans.append(cycles._jdf.queryExecution().optimizedPlan().toString().count("Repartition"))
        assert list(context.statusTracker().getJobIdsForGroup("planning")) == []
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert plans[0] == plans[1]


def test_cycles_of_a_unit_too_large_for_an_int_are_numbered(spark):
    # Made-up recordings; the second unit does not fit an int.
    rows = [(f"b1/data_{s}{unit}.csv", 1, k, f"{k},{k}.5,2", None)
            for unit in ("7", "99999999999") for s in ("pdmp", "pin") for k in (1, 2)]
    raw = spark.createDataFrame(rows, "file_path string, delivery_id long, line_no long, value string, ingested_at timestamp")
    got = ingest.consolidate_cycles(raw).orderBy("index").collect()
    assert [(r["index"], r.individual, r.line_no, r.fault_class, r.pdmp, r.pin, r.po) for r in got] == [
        (1, None, 1, "1", [1.5, 2.0], [1.5, 2.0], None), (2, None, 2, "2", [2.5, 2.0], [2.5, 2.0], None),
        (3, 7, 1, "1", [1.5, 2.0], [1.5, 2.0], None), (4, 7, 2, "2", [2.5, 2.0], [2.5, 2.0], None)]
    assert ingest.global_index(raw).count() == 4


def test_numbering_reuses_the_alignment_shuffle(spark):
    raw = read_raw_lines(spark, data_dir("sf0.001"))
    raw = raw.repartition(2 * spark.sparkContext.defaultParallelism)
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        plan = ingest.consolidate_cycles(raw)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    lines = plan.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [row_number()" in line)
    below = next(line for line in lines[window + 1:] if "Exchange" in line)
    assert "REPARTITION_BY_COL" in below


@pytest.mark.parametrize("query", [ingest.global_index, ingest.rejected_files,
                                   ingest.sensor_line_gaps])
def test_key_only_queries_skip_the_line_text(spark, query):
    raw = read_raw_lines(spark, data_dir("sf0.001"))
    plan = query(raw)._jdf.queryExecution().executedPlan().toString()
    reads = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert reads
    assert not any("value" in line for line in reads)
