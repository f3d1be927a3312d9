"""Streaming ingest, stopped and resumed."""

import os

from compare import _key, rows_of_spark
from conftest import data_dir
from pyspark.sql import functions as F

from rockframe.operators import ingest
from rockframe.plans import jobs, upserts
from rockframe.sources.tables import read_raw_lines
from rockframe.streaming import streams


def _same(a, b):
    return sorted(rows_of_spark(a), key=_key) == sorted(rows_of_spark(b), key=_key)


def test_consolidation_resumes_with_the_files_that_came_later(spark, scratch):
    root, out = data_dir("sf0.001"), os.path.join(scratch, "resumed-stream")
    raw = read_raw_lines(spark, root)
    late = F.pmod(F.xxhash64("line_id"), F.lit(2)) == 1
    for part in (~late, late):
        seen = None
        raw.where(part).repartition(3).write.mode("append").parquet(f"{out}/inbox")
        lines = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 2).parquet(f"{out}/inbox")
        streams.consolidate_stream(lines, f"{out}/stage", f"{out}/landing", f"{out}/checkpoint",
                                   quarantine=f"{out}/quarantine").awaitTermination()
        seen = spark.read.parquet(f"{out}/inbox")
        want = ingest.consolidate_cycles(seen, with_index=False).select(*upserts.STAGE_COLUMNS)
        assert _same(upserts.read_group_stage(spark, f"{out}/stage"), want)
    assert _same(streams.read_malformed(spark, f"{out}/quarantine/malformed_lines"), jobs.malformed_lines(spark, root))


FEED = "batch_no long, file_path string, delivery_id long, line_no long, value string, ingested_at long"


def _cycles(rows):
    return {tuple(r[k] for k in ingest.LINE_KEY): (r.fault_class, *map(str, (r.pdmp, r.pin, r.po))) for r in rows}


def test_progress_log_tells_readers_every_change_also_after_a_stop(spark, scratch, monkeypatch):
    monkeypatch.setattr(upserts, "MOST_VERSIONS", 2)  # so that the stage is compacted on the way
    out = os.path.join(scratch, "progress")
    # Made-up recordings: a late po file, a shorter newer delivery, an older one that comes late, a repeated one, a stray file.
    line = lambda batch, name, delivery, no, value: (batch, f"b1/data_{name}.csv", delivery, no, value, batch)
    feed = [line(1, "pdmp5", 1, 1, "1,2,3"), line(1, "pdmp5", 1, 2, "2,nan"), line(1, "pdmp6", 9, 1, "4,4"), line(2, "po5", 2, 1, "1,7"),
            line(3, "pdmp5", 5, 1, "1,2,4"), line(4, "pdmp6", 3, 1, "5,5"), line(4, "notes", 6, 1, "x"), line(5, "pdmp5", 7, 1, "1,2,4"), line(6, "pdmp5", 7, 2, "2,nan")]
    want = {1: {("added", 5, 1), ("added", 5, 2), ("added", 6, 1)}, 2: {("changed", 5, 1)}, 3: {("changed", 5, 1), ("removed", 5, 2)}, 6: {("added", 5, 2)}}
    state = {}
    for some in ((1, 2), (3, 4, 5, 6)):  # the stream stops in between
        for number in some:
            spark.createDataFrame([r for r in feed if r[0] == number], FEED).coalesce(1).write.mode("append").parquet(f"{out}/inbox")
        lines = spark.readStream.schema(spark.read.parquet(f"{out}/inbox").schema).option("maxFilesPerTrigger", 1).parquet(f"{out}/inbox")
        streams.progress_stream(lines, f"{out}/stage", f"{out}/landing", f"{out}/log", f"{out}/checkpoint").awaitTermination()
        log = streams.read_progress(spark, f"{out}/log").collect()
        assert {n: {(r.change, r.individual, r.line_no) for r in log if r.batch_no == n} for n in {r.batch_no for r in log}} == {n: w for n, w in want.items() if n <= some[-1]}
        for number in some:
            new = [r for r in log if r.batch_no == number]
            state |= _cycles(new)
            for r in new:
                if r.change == "removed":
                    assert (r.fault_class, r.pdmp, r.pin, r.po) == (None,) * 4
                    del state[tuple(r[k] for k in ingest.LINE_KEY)]
        seen = spark.createDataFrame([r for r in feed if r[0] <= some[-1]], FEED)
        assert state == _cycles(ingest.consolidate_cycles(seen, with_index=False).collect()) == _cycles(upserts.read_group_stage(spark, f"{out}/stage").collect())
    assert os.listdir(f"{out}/stage/bases")


def test_only_lines_of_touched_files_are_parsed(spark, scratch, monkeypatch):
    # Made-up lines of two files; the second is malformed and was judged before.
    raw = spark.createDataFrame([(1, "b1/data_pdmp5.csv", 1, 1, "1,2,x", 1), (1, "b1/data_pdmp6.csv", 1, 1, "1,y", 1)], FEED)
    files = spark.createDataFrame([("b1/data_pdmp5.csv", 1)], "file_path string, n_rows long")
    judged, merge = [], streams.merge_rebuilt
    monkeypatch.setattr(streams, "merge_rebuilt", lambda *args: judged.append(args[-1]) or merge(*args))
    streams._judge_files(spark, upserts.newest_lines_of(raw, files, ["file_path"]), files, os.path.join(scratch, "judged"))
    assert [r.first_bad_token for r in streams.read_malformed(spark, os.path.join(scratch, "judged")).collect()] == ["x"]
    plan = judged[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "split" in plan.partition("Join")[0] and "split" not in plan.partition("Join")[2].partition("\n")[2]


def test_each_line_is_judged_once_whatever_comes_later(spark, scratch, monkeypatch):
    # Made-up uploads: a part of a delivery that comes later, a clean newer one, an older one that comes late, a stray file.
    line = lambda batch, name, delivery, no, value: (batch, f"b1/data_{name}.csv", delivery, no, value, batch)
    feed = [line(0, "notes", 1, 1, "1,x"), line(1, "pdmp5", 2, 1, "1,x"), line(1, "pdmp6", 1, 1, "1,2"), line(2, "pdmp5", 2, 2, "1,2,y"),
            line(2, "pdmp5", 2, 2, "1,2,y"), line(3, "pdmp5", 4, 1, "1,2"), line(3, "pdmp6", 3, 7, "1,,z"), line(4, "pdmp5", 3, 1, "1,x")]
    want = {0: [], 1: [("x", 5, 1)], 2: [("x", 5, 1), ("y", 5, 2), ("y", 5, 2)], 3: [("", 6, 7)], 4: [("", 6, 7)]}
    out, parsed, parse = os.path.join(scratch, "judged-once"), [], streams.parsed_lines
    monkeypatch.setattr(streams, "parsed_lines", lambda lines: parsed.append(lines.count()) or parse(lines))
    for number in want:
        spark.createDataFrame([r for r in feed if r[0] == number], FEED).coalesce(1).write.mode("append").parquet(f"{out}/inbox")
        lines = spark.readStream.schema(spark.read.parquet(f"{out}/inbox").schema).parquet(f"{out}/inbox")
        streams.malformed_lines_stream(lines, f"{out}/sink", f"{out}/landing", f"{out}/checkpoint").awaitTermination()
        got = streams.read_malformed(spark, f"{out}/sink").collect()
        assert sorted((r.first_bad_token, int(r.file_path[-5]), r.line_no) for r in got) == want[number]
    assert parsed == [0, 2, 2, 2, 1]
