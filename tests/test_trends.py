"""Monthly pressure levels against plain Python."""

import math
from collections import defaultdict
from datetime import date, datetime, timezone

import numpy as np
import pytest
from conftest import data_dir

from rockframe.operators import ingest
from rockframe.operators.trends import monthly_pressure
from rockframe.plans.raw_reports import unit_pressure_trend
from rockframe.sources.sensor_files import sensor_file_lines
from rockframe.sources.tables import read_raw_lines

SENSORS = ("pdmp", "pin", "po")


def level(series):
    if not series or None in series:
        return None
    total = np.float32(0)
    for v in series:
        total = np.float32(total + np.float32(v))
    return float(total) / len(series) if math.isfinite(total) else None


def trend_by_hand(raw):
    arrived = {}
    for r in sensor_file_lines(raw).where("sensor = 'pdmp'").select(*ingest.GROUP, "ingested_at").collect():
        arrived[r[:3]] = min(arrived.get(r[:3], r[3]), r[3])
    months = defaultdict(list)
    for r in ingest.consolidate_cycles(raw, with_index=False).collect():
        day = arrived[r.folder, r.kind, r.individual].astimezone(timezone.utc)
        months[r.individual, r.kind, date(day.year, day.month, 1)].append([level(r[s]) for s in SENSORS])
    out, before = {}, {}
    for key in sorted(months, key=lambda k: (str(k[0]), *k[1:])):
        levels = [np.mean(known) if (known := [c[k] for c in months[key] if c[k] is not None]) else None for k in range(3)]
        last = before.get(key[:2], [None] * 3)
        out[key] = len(months[key]), [x for a, b in zip(levels, last) for x in (a, None if None in (a, b) else a - b)]
        before[key[:2]] = levels
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_levels_and_changes_equal_those_by_hand(spark, folder):
    raw = read_raw_lines(spark, data_dir(folder))
    want = trend_by_hand(raw)
    got = {(r.individual, r.kind, r.month): r for r in unit_pressure_trend(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    for key, (cycles, values) in want.items():
        assert got[key].cycles == cycles
        assert all((a is None) == (b is None) and (a is None or abs(a - b) < 1e-3) for a, b in zip(got[key][4:], values)), key


def test_a_repeated_delivery_changes_nothing(spark):
    # Made-up recordings: one file delivered in May and again, unchanged, in July; another follows in August.
    at = lambda month: datetime(2026, month, 3, tzinfo=timezone.utc)
    first = [("b1/data_pdmp5.csv", 1, k, f"{k},1,2,{k}", at(5)) for k in (1, 2)] + [("b2/data_pdmp5.csv", 2, 1, "1,9,nan", at(8)), ("b2/data_pin5.csv", 3, 1, "1,4", at(8))]
    again = [(path, 9, line, value, at(7)) for path, _, line, value, _ in first[:2]]
    schema = "file_path string, delivery_id long, line_no long, value string, ingested_at timestamp"
    rows = [sorted(map(tuple, monthly_pressure(spark.createDataFrame(r, schema)).collect()), key=str) for r in (first, first + again)]
    assert rows[0] == rows[1] == [(5, "data", date(2026, 5, 1), 2, 1.5, None, None, None, None, None), (5, "data", date(2026, 8, 1), 1, None, None, 4.0, None, None, None)]
