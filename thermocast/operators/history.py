"""One measurement history per site, from live readings and from uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.timeparts import measurement_time
from thermocast.operators.readings import MEASUREMENT_TIME_SQL, dedupe_readings, time_problem
from thermocast.operators.time_weighted import MEASUREMENTS_SQL
from thermocast.sources.uploads import INGEST_UPLOADS_SQL, VALIDATE_UPLOADS_SQL, upload_measurements

# The lines of uploaded files with their place, read as by ingest_uploads, line 1 included.
_UPLOADED_LINES_SQL = (
    INGEST_UPLOADS_SQL.replace("SELECT file_id, line_no,", "SELECT site_id, file_id, line_no,")
    .replace("SELECT file_id, string_split", "SELECT site_id, file_id, line_no, string_split")
    .replace("WHERE line_no > 1 AND", "WHERE")
    .replace("SELECT file_id,\n             list", "SELECT site_id, file_id, line_no,\n             list")
    .replace("SELECT file_id, f[1]", "SELECT site_id, file_id, line_no, f[1]")
)

SITE_HISTORY_SQL = f"""
WITH u AS (SELECT l.*, s.header_status, {MEASUREMENT_TIME_SQL} AS ts
           FROM ({_UPLOADED_LINES_SQL}) l JOIN ({VALIDATE_UPLOADS_SQL}) s ON l.file_id = s.file_id
           WHERE line_no > 1 OR header_status = 'missing'),
a AS (SELECT site_id, ts, outdoor_temp, indoor_temp, energy, 'reading' AS source, reading_id AS id, 0 AS line_no FROM ({MEASUREMENTS_SQL})
      UNION ALL
      SELECT site_id, ts, CASE WHEN header_status = 'swapped' THEN indoor_temp ELSE outdoor_temp END,
             CASE WHEN header_status = 'swapped' THEN outdoor_temp ELSE indoor_temp END, energy, 'upload', file_id, line_no FROM u)
SELECT site_id, ts, outdoor_temp, indoor_temp, energy, source
FROM (SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY source, id DESC, line_no DESC) AS n FROM a WHERE ts IS NOT NULL) WHERE n = 1
"""


def measurements(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """All measurements of both sources, with ``source``, their place in it and ``ts`` (null if unusable)."""
    live = dedupe_readings(readings).withColumns({"source": F.lit("reading"), "source_id": F.col("reading_id"), "line_no": F.lit(0)})
    sent = upload_measurements(lines).withColumns({"source": F.lit("upload"), "source_id": F.col("file_id")})
    columns = ["site_id", "ts_text", "outdoor_temp", "indoor_temp", "energy", "source", "source_id", "line_no"]
    return live.select(columns).unionByName(sent.select(columns)).withColumn("ts", measurement_time("ts_text"))


def unusable_measurements(found: DataFrame) -> DataFrame:
    """Readings and uploaded lines without a valid time, with the reason."""
    return found.where("ts is null").select("site_id", "source", "source_id", "line_no", "ts_text", time_problem().alias("reason"))


def site_history(found: DataFrame) -> DataFrame:
    """One row per site and measurement time.

    A live reading counts before any upload, then the largest reading or file id, then
    the last line.  All values come from that one row, nulls included.
    """
    order = F.struct(F.col("source") == "reading", "source_id", "line_no")
    values = F.struct("outdoor_temp", "indoor_temp", "energy", "source")
    return found.where("ts is not null").groupBy("site_id", "ts").agg(F.max_by(values, order).alias("row")).select("site_id", "ts", "row.*")
