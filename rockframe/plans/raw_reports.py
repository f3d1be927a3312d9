"""Reports over the raw sensor-file lines: files, deliveries, parsing, alignment.

Each function takes ``(spark, root)``, reads ``drill_lines`` (and the unit
register where needed) under ``root`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rockframe.operators import ingest, trends
from rockframe.sources.tables import read_raw_lines, read_units


def list_sensor_files(spark: SparkSession, root: str) -> DataFrame:
    """Recognised sensor files with keys, chosen delivery and line counts."""
    return ingest.list_sensor_files(read_raw_lines(spark, root))


def latest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per path: the kept upload and what it supersedes."""
    return ingest.latest_deliveries(read_raw_lines(spark, root))


def parse_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every content line of every sensor file, parsed into label and samples."""
    return ingest.parse_sensor_lines(read_raw_lines(spark, root))


def align_sensors(spark: SparkSession, root: str) -> DataFrame:
    """pdmp lines with the pin and po lines of the same number attached."""
    return ingest.align_sensors(read_raw_lines(spark, root))


def sensor_line_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per group: line counts per sensor, missing and unmatched lines."""
    return ingest.sensor_line_gaps(read_raw_lines(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cycles whose pin or po label differs from the pdmp label."""
    return ingest.label_conflicts(read_raw_lines(spark, root))


def global_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1..N number of every consolidated cycle."""
    return ingest.global_index(read_raw_lines(spark, root))


def unit_cycle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cycles per unit and kind from the raw files, with register status."""
    return ingest.unit_cycle_counts(read_raw_lines(spark, root), read_units(spark, root))


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Sensor files arriving more than a day after the first of their group."""
    return ingest.late_deliveries(read_raw_lines(spark, root))


def delivery_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Daily intake of lines, uploads, paths and characters."""
    return ingest.delivery_timeline(read_raw_lines(spark, root))


def delivery_diff(spark: SparkSession, root: str) -> DataFrame:
    """Lines changed between each path's two newest uploads."""
    return ingest.delivery_diff(read_raw_lines(spark, root))


# DuckDB statements of the same results over a ``drill_lines`` view (and
# ``drill_units``), used by the tests as independent oracles.

_FILES = r"""
k AS (
  SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM drill_lines),
f AS (
  SELECT *,
    regexp_full_match(name, '(data|ref)_(pdmp|pin|po)([0-9]+)\.csv') AS is_sensor,
    CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1)
         ELSE '' END AS folder,
    regexp_extract(name, '^(data|ref)_', 1) AS kind,
    regexp_extract(name, '^(?:data|ref)_(pdmp|pin|po)', 1) AS sensor,
    TRY_CAST(regexp_extract(name, '([0-9]+)\.csv$', 1) AS INTEGER) AS individual
  FROM k),
newest AS (SELECT file_path, max(delivery_id) AS delivery_id FROM drill_lines GROUP BY 1),
content AS (
  SELECT f.* FROM f JOIN newest USING (file_path, delivery_id) WHERE f.is_sensor)
"""

_PARSED = _FILES + r""",
tok AS (
  SELECT file_path, folder, kind, sensor, individual, line_no, value,
    string_split(value, ',') AS t FROM content),
parsed AS (
  SELECT *, t[1] AS label, t[2:] AS raw,
    list_transform(t[2:], lambda s: CASE
      WHEN regexp_full_match(trim(s, ' ' || chr(9) || chr(13)),
                             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN coalesce(TRY_CAST(trim(s, ' ' || chr(9) || chr(13)) AS DOUBLE),
                      CASE WHEN starts_with(trim(s, ' ' || chr(9) || chr(13)), '-')
                           THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END)::FLOAT
      WHEN regexp_full_match(lower(trim(s, ' ' || chr(9) || chr(13))), '[+-]?nan')
        THEN 'nan'::FLOAT
      WHEN regexp_full_match(lower(trim(s, ' ' || chr(9) || chr(13))), '[+-]?(inf|infinity)')
        THEN CASE WHEN starts_with(trim(s, ' ' || chr(9) || chr(13)), '-')
                  THEN '-inf'::FLOAT ELSE 'inf'::FLOAT END
      END) AS samples
  FROM tok)
"""

LIST_SENSOR_FILES_SQL = "WITH " + _FILES + """,
d AS (
  SELECT file_path, delivery_id, count(*) AS lines, max(ingested_at) AS at
  FROM f WHERE is_sensor GROUP BY 1, 2)
SELECT d.file_path, any_value(f.folder) AS folder, any_value(f.kind) AS kind,
  any_value(f.sensor) AS sensor, any_value(f.individual) AS individual,
  max(d.delivery_id) AS delivery_id, arg_max(d.at, d.delivery_id) AS ingested_at,
  arg_max(d.lines, d.delivery_id) AS lines, count(DISTINCT d.delivery_id) AS deliveries
FROM d JOIN f USING (file_path) GROUP BY d.file_path
"""

REJECTED_FILES_SQL = "WITH " + _FILES + """
SELECT file_path, count(*) AS n_rows, count(DISTINCT delivery_id) AS deliveries
FROM f WHERE NOT is_sensor GROUP BY file_path
"""

_UPLOADS = """
u AS (SELECT file_path, delivery_id, count(*) AS lines FROM drill_lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY delivery_id DESC) AS rk
      FROM u),
diff AS (
  SELECT coalesce(a.file_path, b.file_path) AS file_path,
    coalesce(a.line_no, b.line_no) AS line_no, b.value AS old_value, a.value AS new_value
  FROM (SELECT l.* FROM drill_lines l JOIN r USING (file_path, delivery_id)
        WHERE r.rk = 1 AND file_path IN (SELECT file_path FROM r WHERE rk = 2)) a
  FULL JOIN (SELECT l.* FROM drill_lines l JOIN r USING (file_path, delivery_id)
             WHERE r.rk = 2) b
  ON a.file_path = b.file_path AND a.line_no = b.line_no
  WHERE a.value IS DISTINCT FROM b.value)
"""

DELIVERY_DIFF_SQL = "WITH " + _UPLOADS + "SELECT * FROM diff"

LATEST_DELIVERIES_SQL = "WITH " + _UPLOADS + """
SELECT file_path, max(delivery_id) AS delivery_id,
  max(lines) FILTER (WHERE rk = 1) AS lines,
  count(*) FILTER (WHERE rk > 1) AS superseded,
  max(lines) FILTER (WHERE rk > 1) AS superseded_max_lines,
  file_path IN (SELECT file_path FROM diff) AS changed
FROM r GROUP BY file_path
"""

DELIVERY_TIMELINE_SQL = """
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_day, count(*) AS lines,
  count(DISTINCT delivery_id) AS deliveries, count(DISTINCT file_path) AS files,
  sum(length(value)) AS chars
FROM drill_lines GROUP BY 1
"""

LATE_DELIVERIES_SQL = "WITH " + _FILES + """,
a AS (
  SELECT f.file_path, any_value(folder) AS folder, any_value(kind) AS kind,
    any_value(individual) AS individual, any_value(sensor) AS sensor,
    min(ingested_at) AS arrived
  FROM f JOIN newest USING (file_path, delivery_id) WHERE is_sensor GROUP BY f.file_path),
g AS (SELECT *, min(arrived) OVER (PARTITION BY folder, kind, individual) AS first FROM a)
SELECT file_path, folder, kind, individual, sensor,
  floor((epoch_us(arrived) - epoch_us(first)) / 1000000)::BIGINT AS delay_s
FROM g WHERE epoch_us(arrived) - epoch_us(first) > 86400000000
"""

PARSE_LINES_SQL = "WITH " + _PARSED + """
SELECT file_path, line_no, label, samples, len(raw)::INT AS n_tokens,
  len(list_filter(samples, lambda x: x IS NULL))::INT AS n_invalid
FROM parsed
"""

MALFORMED_LINES_SQL = "WITH " + _PARSED + """,
b AS (
  SELECT file_path, line_no, raw,
    list_position(list_transform(samples, lambda x: x IS NULL), true)::INT AS first_bad_pos,
    len(list_filter(samples, lambda x: x IS NULL))::INT AS n_invalid
  FROM parsed)
SELECT file_path, line_no, first_bad_pos, raw[first_bad_pos] AS first_bad_token, n_invalid
FROM b WHERE n_invalid > 0
"""

_ALIGNED = _FILES + """,
lab AS (SELECT folder, kind, individual, sensor, line_no, string_split(value, ',')[1] AS label
        FROM content),
al AS (
  SELECT p.folder, p.kind, p.individual, p.line_no,
    i.line_no IS NOT NULL AS has_pin, o.line_no IS NOT NULL AS has_po,
    p.label AS pdmp_label, i.label AS pin_label, o.label AS po_label
  FROM (SELECT * FROM lab WHERE sensor = 'pdmp') p
  LEFT JOIN (SELECT * FROM lab WHERE sensor = 'pin') i
    ON i.folder = p.folder AND i.kind = p.kind AND i.individual = p.individual
       AND i.line_no = p.line_no
  LEFT JOIN (SELECT * FROM lab WHERE sensor = 'po') o
    ON o.folder = p.folder AND o.kind = p.kind AND o.individual = p.individual
       AND o.line_no = p.line_no)
"""

ALIGN_SENSORS_SQL = "WITH " + _ALIGNED + "SELECT * FROM al"

LABEL_CONFLICTS_SQL = "WITH " + _ALIGNED + """
SELECT folder, kind, individual, line_no, pdmp_label, pin_label, po_label FROM al
WHERE (pin_label IS NOT NULL AND pin_label <> pdmp_label)
   OR (po_label IS NOT NULL AND po_label <> pdmp_label)
"""

GLOBAL_INDEX_SQL = "WITH " + _FILES + """
SELECT row_number() OVER (ORDER BY kind, individual, folder::BLOB, line_no) AS index,
  folder, kind, individual, line_no
FROM content WHERE sensor = 'pdmp'
"""

SENSOR_LINE_GAPS_SQL = "WITH " + _FILES + """,
l AS (
  SELECT folder, kind, individual, line_no,
    count(*) FILTER (WHERE sensor = 'pdmp') AS a, count(*) FILTER (WHERE sensor = 'pin') AS i,
    count(*) FILTER (WHERE sensor = 'po') AS o
  FROM content GROUP BY 1, 2, 3, 4)
SELECT folder, kind, individual, sum(a)::BIGINT AS pdmp_lines, sum(i)::BIGINT AS pin_lines,
  sum(o)::BIGINT AS po_lines, count(*) FILTER (WHERE a > 0 AND i = 0) AS missing_pin,
  count(*) FILTER (WHERE a > 0 AND o = 0) AS missing_po,
  coalesce(sum(i + o) FILTER (WHERE a = 0), 0)::BIGINT AS unmatched
FROM l GROUP BY 1, 2, 3
"""

UNIT_CYCLE_COUNTS_SQL = "WITH " + _FILES + """,
c AS (
  SELECT individual, count(*) FILTER (WHERE kind = 'data') AS data_cycles,
    count(*) FILTER (WHERE kind = 'ref') AS ref_cycles, count(DISTINCT folder) AS folders
  FROM content WHERE sensor = 'pdmp' GROUP BY individual)
SELECT c.*, lower(trim(u.site)) AS site, u.individual IS NOT NULL AS registered
FROM c LEFT JOIN drill_units u USING (individual)
"""

CONSOLIDATE_CYCLES_SQL = "WITH " + _PARSED + """,
p AS (SELECT * FROM parsed WHERE sensor = 'pdmp'),
i AS (SELECT * FROM parsed WHERE sensor = 'pin'),
o AS (SELECT * FROM parsed WHERE sensor = 'po')
SELECT row_number() OVER (ORDER BY p.kind, p.individual, p.folder::BLOB, p.line_no) AS index,
  p.label AS fault_class, p.samples AS pdmp, i.samples AS pin, o.samples AS po,
  p.individual, p.kind, p.folder, p.line_no
FROM p
LEFT JOIN i ON i.folder = p.folder AND i.kind = p.kind AND i.individual = p.individual
  AND i.line_no = p.line_no
LEFT JOIN o ON o.folder = p.folder AND o.kind = p.kind AND o.individual = p.individual
  AND o.line_no = p.line_no
"""


def unit_pressure_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pressure level of each unit and its change since the month before with cycles."""
    return trends.monthly_pressure(read_raw_lines(spark, root))
