"""Raw sensor-file lines: recognising files, choosing deliveries, parsing.

A raw line row carries ``file_path, delivery_id, line_no, value,
ingested_at``. A sensor file is a path whose last segment is
``{data|ref}_{pdmp|pin|po}{unit}.csv`` (case-sensitive); its folder is the
path before the last slash. A path can be uploaded several times; the upload
with the greatest ``delivery_id`` is the file's content.

Lines are parsed where they are read, so floats rather than text cross any
later shuffle. How many tasks share that work is up to the reader's split size
(``spark.sql.files.maxPartitionBytes``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockframe.functions.series import ColumnOrName, col

KINDS = ("data", "ref")
SENSORS = ("pdmp", "pin", "po")
# Last path segment of a sensor file: kind, sensor, unit digits.
SENSOR_FILE_NAME = r"^(data|ref)_(pdmp|pin|po)([0-9]+)\.csv\z"
# A sample token after trimming: a decimal number with optional sign,
# fraction and exponent.
DECIMAL_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_TOKEN = r"^(?i)[+-]?nan$"
INF_TOKEN = r"^(?i)([+-]?)(inf|infinity)$"
# Characters trimmed from both ends of a sample token.
TOKEN_PAD = " \t\r"
# White space around names in the unit register.
WHITE_SPACE = " \t\r\n\f\v"
# Consecutive line numbers per block: the unit by which the lines of one file
# (or recording group) are spread over partitions.
LINE_BUCKET = 4096


def file_name(path: ColumnOrName) -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def file_folder(path: ColumnOrName) -> Column:
    p = col(path)
    return F.when(p.contains("/"), F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def with_file_keys(lines: DataFrame, path: str = "file_path") -> DataFrame:
    """Add ``is_sensor_file, folder, kind, sensor, individual``."""
    name = file_name(path)
    is_sensor = name.rlike(SENSOR_FILE_NAME)
    return lines.withColumns(
        {
            "is_sensor_file": is_sensor,
            "folder": F.when(is_sensor, file_folder(path)),
            "kind": F.when(is_sensor, F.regexp_extract(name, SENSOR_FILE_NAME, 1)),
            "sensor": F.when(is_sensor, F.regexp_extract(name, SENSOR_FILE_NAME, 2)),
            "individual": F.when(
                is_sensor, F.regexp_extract(name, SENSOR_FILE_NAME, 3).try_cast("int")
            ),
        }
    )


def sensor_file_lines(lines: DataFrame) -> DataFrame:
    """Rows of recognised sensor files (all deliveries), with their keys."""
    return with_file_keys(lines).where("is_sensor_file").drop("is_sensor_file")


def newest_deliveries(lines: DataFrame) -> DataFrame:
    """``file_path, delivery_id``: the newest upload of every path.

    A partial/final aggregate: one small row per path crosses the shuffle.
    """
    return lines.groupBy("file_path").agg(F.max("delivery_id").alias("delivery_id"))


def newest_content(lines: DataFrame) -> DataFrame:
    """Only the rows of each path's newest upload.

    The per-path table is small (one row per file), so the semi join is
    usually broadcast by Spark's size check; beyond the threshold it is a
    shuffle join whose skewed partitions AQE splits.
    """
    latest = newest_deliveries(lines)
    return lines.join(latest, ["file_path", "delivery_id"], "left_semi")


def sensor_content(lines: DataFrame) -> DataFrame:
    """Newest content of every sensor file, keyed by folder, kind, sensor, unit."""
    return newest_content(sensor_file_lines(lines))


def line_bucket(line_no: str = "line_no") -> Column:
    return F.floor((F.col(line_no) - 1) / LINE_BUCKET).cast("long")


def parsed_content(raw: DataFrame) -> DataFrame:
    """Newest content of every sensor file, parsed."""
    return parsed_lines(sensor_content(raw))


def parse_token(token: Column) -> Column:
    """One sample token -> float (via the nearest double), NULL if invalid."""
    t = F.trim(token, F.lit(TOKEN_PAD))
    inf = F.regexp_extract(t, INF_TOKEN, 1)
    return (
        F.when(t.rlike(DECIMAL_TOKEN), t.try_cast("double").cast("float"))
        .when(t.rlike(NAN_TOKEN), F.lit(float("nan")).cast("float"))
        .when(t.rlike(INF_TOKEN),
              F.when(inf == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))).cast("float"))
    )


def tokens(value: ColumnOrName) -> Column:
    """Comma split with no quoting; empty tokens are kept."""
    return F.split(col(value), ",", -1)


def sample_tokens(value: ColumnOrName) -> Column:
    t = tokens(value)
    return F.slice(t, 2, F.greatest(F.array_size(t) - 1, F.lit(0)))


# Sample text made only of these characters holds decimal numbers, blanks
# and malformed numbers; for such text a plain array cast reads every token
# exactly as :func:`parse_token` does (Java's number parser trims blanks,
# sends overflow to infinity and rejects the rest), without a per-token
# lambda. Text with any other character (letters of nan, inf, suffixes, hex)
# takes the token-by-token path.
PLAIN_NUMBERS = r"^[0-9eE.,+\- \t\r]*$"


def parse_line(value: ColumnOrName) -> dict[str, Column]:
    """``label`` (token 0 unchanged), ``samples``, ``n_tokens``, ``n_invalid``."""
    v = col(value)
    raw = sample_tokens(v)
    after_label = F.substring(v, F.instr(v, ",") + 1, F.lit(2**31 - 1))
    plain = F.instr(v, ",") == 0
    plain = plain | after_label.rlike(PLAIN_NUMBERS)
    samples = F.when(plain, raw.try_cast("array<double>").cast("array<float>")).otherwise(
        F.transform(raw, parse_token)
    )
    return {
        "label": F.element_at(tokens(v), 1),
        "samples": samples,
        "n_tokens": F.array_size(raw),
        # One reference to ``samples``: an interpreted filter would parse twice.
        "n_invalid": F.array_size(F.filter(samples, lambda x: x.isNull())),
    }


def parsed_lines(content: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed label and series to content rows."""
    return content.withColumns(parse_line(value))


def malformed(parsed: DataFrame, value: str = "value") -> DataFrame:
    """Lines with at least one invalid sample token, with the first one."""
    pos = F.array_position(F.transform("samples", lambda v: v.isNull()), True).cast("int")
    return (
        parsed.where(F.col("n_invalid") > 0)
        .withColumn("first_bad_pos", pos)
        .withColumn("first_bad_token", F.element_at(sample_tokens(value), F.col("first_bad_pos")))
    )
