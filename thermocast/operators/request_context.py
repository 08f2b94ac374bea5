"""What was known about a site when a request asked about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.operators.readings import READINGS_WITH_CALENDAR_SQL, valid_readings
from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

REQUEST_CONTEXT_SQL = f"""
WITH known AS (
  SELECT q.request_id, r.*,
         row_number() OVER (PARTITION BY q.request_id ORDER BY r.ts DESC, r.received_at DESC, r.reading_id DESC) AS n
  FROM scoring_requests q JOIN ({READINGS_WITH_CALENDAR_SQL}) r
    ON q.site_id = r.site_id AND r.ts <= q.requested_at AND r.received_at <= q.requested_at)
SELECT q.request_id, q.site_id, q.requested_at, k.reading_id, k.ts AS measured_at, k.outdoor_temp AS measured_outdoor,
       k.indoor_temp AS measured_indoor, CAST(floor(epoch(q.requested_at - k.ts) / 60) AS BIGINT) AS age_minutes
FROM scoring_requests q LEFT JOIN (SELECT * FROM known WHERE n = 1) k ON q.request_id = k.request_id
"""


def request_context(requests: DataFrame, readings: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each request with the latest measurement of its site that had arrived by then.

    A reading is known from its arrival on, or from its measurement time if that is later
    (a clock ahead of time).  Of several with one measurement time, the last delivered
    counts, then the largest id.  Requests of sites without any known reading have nulls.

    Requests and readings are lined up by site and day.  What earlier days leave behind is
    one row for each day, so a site with a large share of the rows is spread over its days.
    """
    fields = ("ts", "received_at", "reading_id", "outdoor_temp", "indoor_temp")
    known_from = F.greatest("ts", "received_at")
    arrivals = valid_readings(readings, settings).select("site_id", known_from.alias("at"), F.struct(*fields).alias("reading"))
    asked = requests.select("site_id", F.col("requested_at").alias("at"), "request_id")
    events = arrivals.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    is_request = F.col("request_id").isNotNull()

    so_far = Window.partitionBy("site_id", "day").orderBy("at", is_request).rowsBetween(Window.unboundedPreceding, 0)
    today = events.withColumn("today", F.max("reading").over(so_far)).where(is_request)
    days = events.groupBy("site_id", "day").agg(F.max("reading").alias("reading"))
    before = Window.partitionBy("site_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("site_id", "day", F.max("reading").over(before).alias("earlier"))
    found = today.join(earlier, ["site_id", "day"]).withColumn("known", F.greatest("today", "earlier"))
    return found.select(
        "request_id",
        "site_id",
        F.col("at").alias("requested_at"),
        "known.reading_id",
        F.col("known.ts").alias("measured_at"),
        F.col("known.outdoor_temp").alias("measured_outdoor"),
        F.col("known.indoor_temp").alias("measured_indoor"),
        F.timestamp_diff("MINUTE", F.col("known.ts"), F.col("at")).alias("age_minutes"),
    )
