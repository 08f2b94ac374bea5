"""Uploaded CSV files held as one row per line: parsing, checking and copies.

Each ``file_id`` is one CSV file whose lines are ``line`` in ``line_no`` order.
Parsing is done line by line with native column expressions, so a file is
never gathered into one task and a very large upload spreads over as many
tasks as its lines fill:

* one trailing carriage return is part of the line end;
* line 1 is the header and is skipped, whatever it holds; empty lines are skipped;
* fields are split at commas and bound by position to the reading schema
  (time text, outdoor, indoor, energy), never by header name; a field in
  double quotes loses its quotes; missing fields are null, extra fields ignored;
* a number field that is empty or not a decimal number is null, and the text
  ``NaN`` is not-a-number; the rest of the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.functions.timeparts import measurement_time

# Header line of a reading file, and the variant that lists indoor before outdoor.
HEADER = "Timestamp,Outdoor Temp,Indoor Temp,Energy Consumption"
SWAPPED_HEADER = "Timestamp,Indoor Temp,Outdoor Temp,Energy Consumption"
BYTE_ORDER_MARK = "﻿"

DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
QUOTED_REGEX = r'^".*"$'

READING_FIELDS = ("ts_text", "outdoor_temp", "indoor_temp", "energy")


def line_body(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def unquote(field: Column) -> Column:
    """A field in double quotes loses them."""
    quoted = (F.length(field) >= 2) & field.rlike(QUOTED_REGEX)
    return F.when(quoted, F.substr(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def parse_number(field: Column) -> Column:
    """Decimal number, ``NaN`` for the text NaN, null for anything else."""
    text = unquote(field)
    return F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
        text.rlike(DECIMAL_REGEX), text.cast("double")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with ``body`` (carriage return removed)."""
    return lines.withColumn("body", line_body("line")).where((F.col("line_no") > 1) & (F.col("body") != ""))


def _parsed(rows: DataFrame) -> DataFrame:
    """Adds the four fields of each line's ``body``, bound by position."""
    fields = [F.get(F.split(F.col("body"), ",", -1), i) for i in range(4)]
    return rows.withColumns(dict(zip(READING_FIELDS, (unquote(fields[0]), *map(parse_number, fields[1:])))))


def ingest_uploads(lines: DataFrame) -> DataFrame:
    """Typed readings from uploaded lines: ``file_id`` and the four positional fields."""
    return _parsed(data_lines(lines)).select("file_id", *READING_FIELDS)


def upload_measurements(lines: DataFrame) -> DataFrame:
    """Like ``ingest_uploads``, but each file is read by its own header.

    Files that list indoor before outdoor have these two put right, and in files without a
    header the first line is data too.  Returns ``site_id``, ``file_id``, ``line_no`` and the four fields.
    """
    status = file_header_status(lines).select("file_id", "header_status")
    rows = lines.withColumn("body", line_body("line")).where("body <> ''").join(status, "file_id")
    rows = _parsed(rows.where("line_no > 1 or header_status = 'missing'"))
    swapped = F.col("header_status") == "swapped"
    right = {a: F.when(swapped, F.col(b)).otherwise(F.col(a)) for a, b in (("outdoor_temp", "indoor_temp"), ("indoor_temp", "outdoor_temp"))}
    return rows.withColumns(right).select("site_id", "file_id", "line_no", *READING_FIELDS)


def header_status(line: Column | str = "line") -> Column:
    """``'ok'``, ``'swapped'`` or ``'missing'`` for a header line.

    One leading byte-order mark and one trailing carriage return are ignored;
    otherwise the text must match exactly, case included.
    """
    body = line_body(line)
    text = F.when(body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2), F.length(body))).otherwise(body)
    return (
        F.when(text == F.lit(HEADER), F.lit("ok"))
        .when(text == F.lit(SWAPPED_HEADER), F.lit("swapped"))
        .otherwise(F.lit("missing"))
    )


def is_bad_data_line(body: Column) -> Column:
    """True when a data line does not hold a usable reading."""
    fields = F.split(body, ",", -1)
    number_bad = F.lit(False)
    for i in (1, 2, 3):
        f = F.get(fields, i)
        ok = (f == F.lit("")) | (f == F.lit("NaN")) | unquote(f).rlike(DECIMAL_REGEX)
        number_bad = number_bad | ~ok
    return (F.size(fields) != 4) | measurement_time(F.get(fields, 0)).isNull() | number_bad


def validate_uploads(lines: DataFrame) -> DataFrame:
    """One row per file: header status, data lines and malformed data lines.

    A single hash aggregation by file (the name is constant per file and rides
    along in the key); partial aggregation keeps a very large file from
    landing in one task before the shuffle.
    """
    body = line_body("line")
    is_data = (F.col("line_no") > 1) & (body != F.lit(""))
    status_code = F.when(F.col("line_no") == 1, header_status("line"))
    per_file = lines.groupBy("file_id", "file_name").agg(
        F.max(F.when(status_code == "ok", 2).when(status_code == "swapped", 1).when(status_code.isNotNull(), 0)).alias(
            "_status"
        ),
        F.count(F.when(is_data, F.lit(1))).alias("data_lines"),
        F.count(F.when(is_data & is_bad_data_line(body), F.lit(1))).alias("bad_lines"),
    )
    return per_file.select(
        "file_id",
        "file_name",
        F.when(F.col("_status") == 2, "ok").when(F.col("_status") == 1, "swapped").otherwise("missing").alias(
            "header_status"
        ),
        "data_lines",
        "bad_lines",
    )


def file_header_status(lines: DataFrame) -> DataFrame:
    """``file_id``, ``file_name`` and ``header_status`` from each file's first line."""
    firsts = lines.where(F.col("line_no") == 1).select("file_id", "file_name", header_status("line").alias("header_status"))
    names = lines.select("file_id", "file_name").distinct()
    return names.join(firsts.select("file_id", "header_status"), "file_id", "left").select(
        "file_id", "file_name", F.coalesce(F.col("header_status"), F.lit("missing")).alias("header_status")
    )


def ingest_checked(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings from files whose header is exactly right, and the rejected files.

    Returns ``(rows, rejected)`` where ``rejected`` lists ``file_id``,
    ``file_name`` and ``header_status`` of files with a swapped or missing header.
    Lines meet the small one-row-per-file status table in a semi join.
    """
    status = file_header_status(lines)
    accepted = status.where(F.col("header_status") == "ok").select("file_id")
    rows = ingest_uploads(lines.join(accepted, "file_id", "left_semi"))
    rejected = status.where(F.col("header_status") != "ok")
    return rows, rejected


def duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier file line for line, with the smallest such ``file_id``.

    Each file gets a 128-bit fingerprint: two independent 64-bit hashes of
    every (line_no, line) pair combined with XOR, which does not depend on
    line order or partitioning, plus its line count.  Files with equal
    fingerprints form a group whose smallest id is the original; each other
    member is paired with that original only (never all pairs), and the pair
    is confirmed by comparing every line exactly.
    """
    h1 = F.xxhash64(F.lit("a"), F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.lit("b"), F.col("line_no"), F.col("line"))
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(h1).alias("h1"), F.bit_xor(h2).alias("h2")
    )
    originals = prints.groupBy("n", "h1", "h2").agg(F.min("file_id").alias("original_file_id"))
    pairs = prints.join(originals, ["n", "h1", "h2"]).where(F.col("file_id") != F.col("original_file_id"))
    pairs = pairs.select("file_id", "original_file_id", "n")
    copy_lines = lines.join(pairs, "file_id").select("file_id", "original_file_id", "n", "line_no", "line")
    originals_needed = pairs.select(F.col("original_file_id").alias("file_id")).distinct()
    orig_lines = lines.join(originals_needed, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("orig_line")
    )
    matched = copy_lines.join(orig_lines, ["original_file_id", "line_no"]).where(
        F.col("line") == F.col("orig_line")
    )
    confirmed = matched.groupBy("file_id", "original_file_id", "n").agg(F.count(F.lit(1)).alias("same"))
    return confirmed.where(F.col("same") == F.col("n")).select("file_id", "original_file_id")


INGEST_UPLOADS_SQL = r"""
WITH l AS (
  SELECT file_id, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM upload_lines),
d AS (SELECT file_id, string_split(body, ',') AS f FROM l WHERE line_no > 1 AND body <> ''),
u AS (SELECT file_id,
             list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN x[2:length(x) - 1] ELSE x END) AS f
      FROM d)
SELECT file_id, f[1] AS ts_text,
       CASE WHEN f[2] = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN f[2]::DOUBLE END AS outdoor_temp,
       CASE WHEN f[3] = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN f[3]::DOUBLE END AS indoor_temp,
       CASE WHEN f[4] = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN f[4]::DOUBLE END AS energy
FROM u
"""

DUPLICATE_UPLOADS_SQL = """
WITH files AS (SELECT file_id, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS content,
                      count(*) AS n FROM upload_lines GROUP BY file_id),
g AS (SELECT file_id, min(file_id) OVER (PARTITION BY content, n) AS original_file_id FROM files)
SELECT file_id, original_file_id FROM g WHERE file_id <> original_file_id
"""

_NUMBER_OK = "(x = '' OR x = 'NaN' OR regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') " \
    "OR (length(x) >= 2 AND x LIKE '\"%\"' AND regexp_full_match(x[2:length(x) - 1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')))"

VALIDATE_UPLOADS_SQL = f"""
WITH l AS (
  SELECT file_id, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM upload_lines),
h AS (
  SELECT file_id,
         CASE WHEN h = 'Timestamp,Outdoor Temp,Indoor Temp,Energy Consumption' THEN 'ok'
              WHEN h = 'Timestamp,Indoor Temp,Outdoor Temp,Energy Consumption' THEN 'swapped'
              ELSE 'missing' END AS header_status
  FROM (SELECT file_id, CASE WHEN prefix(body, chr(65279)) THEN body[2:] ELSE body END AS h FROM l WHERE line_no = 1)),
d AS (
  SELECT file_id, string_split(body, ',') AS f FROM l WHERE line_no > 1 AND body <> ''),
b AS (
  SELECT file_id,
         len(f) <> 4
         OR NOT (length(f[1]) = 16 AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                 AND try_strptime(f[1], '%Y-%m-%dT%H:%M') IS NOT NULL)
         OR NOT list_bool_and(list_transform(f[2:4], lambda x: {_NUMBER_OK})) AS bad
  FROM d)
SELECT f.file_id, f.file_name, coalesce(h.header_status, 'missing') AS header_status,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.bad_lines, 0) AS bad_lines
FROM (SELECT DISTINCT file_id, file_name FROM upload_lines) f
LEFT JOIN h ON f.file_id = h.file_id
LEFT JOIN (SELECT file_id, count(*) AS data_lines, count(*) FILTER (WHERE bad) AS bad_lines FROM b GROUP BY file_id) c
  ON f.file_id = c.file_id
"""

INGEST_UPLOADS_CHECKED_SQL = f"""
SELECT * FROM ({INGEST_UPLOADS_SQL}) WHERE file_id IN (SELECT file_id FROM ({VALIDATE_UPLOADS_SQL}) WHERE header_status = 'ok')
"""

FEATURE_FILE_FROM_UPLOADS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN length(ts_text) = 16
                            AND regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                          THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M') END AS ts
           FROM ({INGEST_UPLOADS_SQL}))
SELECT CAST(isodow(ts) AS INTEGER) AS week_day,
       CAST(CASE WHEN hour(ts) < 6 THEN 1 WHEN hour(ts) < 10 THEN 2 WHEN hour(ts) < 20 THEN 3 ELSE 4 END AS INTEGER)
         AS day_period,
       (avg(indoor_temp) + 40) / 84 AS norm_indoor, (avg(outdoor_temp) + 40) / 84 AS norm_outdoor
FROM r WHERE ts IS NOT NULL
GROUP BY CAST(ts AS DATE), 1, 2
"""
