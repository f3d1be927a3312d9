"""Merges into stored tables."""

import os

from compare import _key, rows_of_spark

from rockframe.operators import features as feats
from rockframe.plans import upserts

LINES = "file_path string, delivery_id long, line_no long, value string, ingested_at long"
CYCLES = ("cycle_id long, fault_class string, pdmp array<float>, pin array<float>, po array<float>, "
          "individual int, kind string")


def _rows(df):
    return sorted(rows_of_spark(df), key=_key)


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs}


def test_refresh_adds_files_and_a_stopped_merge_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "merged-stage")
    # Made-up recordings of two groups; the second delivery changes one of them.
    old = [(f"b{g}/data_pdmp5.csv", 1, k, f"{k},1,2,{g}", 1) for g in (1, 2) for k in (1, 2, 3)]
    new = [("b2/data_pdmp5.csv", 2, k, f"{k},9", 5) for k in (1, 2)]
    upserts.refresh_group_stage(spark, spark.createDataFrame(old, LINES), path)
    first, files = upserts.read_group_stage(spark, path), _files(path)
    before = _rows(first)
    raw = spark.createDataFrame(old + new, LINES)
    late = raw.where("file_path like 'b2/%'")
    upserts.rebuild_groups(raw, upserts.sensor_file_lines(late).select(*upserts.GROUP).distinct()).write.parquet(f"{path}/rows/version=2")
    assert _rows(upserts.read_group_stage(spark, path)) == before

    upserts.refresh_group_stage(spark, raw, path, since=5)
    assert files.items() <= _files(path).items()
    got = {(r.folder, r.line_no): r.pdmp for r in upserts.read_group_stage(spark, path).collect()}
    assert got == {**{("b1", k): [1, 2, 1] for k in (1, 2, 3)}, ("b2", 1): [9], ("b2", 2): [9]}


def test_upsert_notices_every_change_of_a_series(spark, scratch):
    path = os.path.join(scratch, "merged-features")
    s = [float(k % 7) for k in range(400)]
    gap = lambda k: s[:k] + [None] + s[k:]
    old = [(1, "1", s, None, s), (2, "1", s, None, s), (3, "1", s, gap(5), s), (4, "2", s, s, s), (5, "2", s, s, s)]
    new = [(1, "1", s, [], s), (2, "1", s, s, None), (3, "1", s, gap(200), s), (4, "2", s, s, s), (6, "3", s, s, s)]
    for rows in ([], old, new, new):
        stage = spark.createDataFrame([(*r, 7, "data") for r in rows], CYCLES)
        upserts.upsert_features(spark, stage, path)
        assert _rows(upserts.read_features(spark, path, stage)) == _rows(feats.feature_table(stage))
    assert len(os.listdir(f"{path}/keys")) == 2
    changed = spark.read.parquet(f"{path}/rows/version=2").select("cycle_id").collect()
    assert {r.cycle_id for r in changed} == {1, 2, 3, 6}


def test_many_merges_leave_few_versions_to_read(spark, scratch, monkeypatch):
    path, schema = os.path.join(scratch, "compacted"), "k long, v long"
    rows = lambda *pairs: spark.createDataFrame(pairs, schema)
    read = lambda: {tuple(r) for r in upserts.read_stored(spark, path, schema, ["k"]).collect()}
    monkeypatch.setattr(upserts, "MOST_VERSIONS", 3)
    for n in range(8):
        upserts.merge_rebuilt(spark, path, rows((n, 0), (0, 0)), ["k"], rows((n, n)) if n < 7 else rows())
        assert len(upserts._versions(spark, path)) <= 3
    assert read() == {(n, n) for n in range(1, 7)}
    # A compaction that stops before its mark changes nothing, nor does one that is repeated.
    last = upserts._versions(spark, path)[-1]
    stored = upserts.read_stored(spark, path, schema, ["k"])
    upserts._write_version(path, stored.select("k"), stored, last + 1)
    assert read() == {(n, n) for n in range(1, 7)}
    upserts.compact(spark, path, schema, ["k"], last + 2)
    assert read() == {(n, n) for n in range(1, 7)} and len(upserts._versions(spark, path)) == 1
