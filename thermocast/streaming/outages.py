"""Warnings about sites that have fallen silent, sent while they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.plans.change_log import KeyedChangeLog

LIVE_OUTAGE_ALERTS_SQL = """
WITH t AS (SELECT site_id, received_at, lead(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS back,
                  max(received_at) OVER () AS latest FROM readings),
s AS (SELECT * FROM t WHERE coalesce(back, latest) > received_at + INTERVAL 24 HOUR)
SELECT site_id, 'silent' AS event, received_at AS last_received_at, received_at + INTERVAL 24 HOUR AS at FROM s
UNION ALL SELECT site_id, 'back', received_at, back FROM s WHERE back IS NOT NULL
"""

LAST_SEEN = "site_id long, last_received_at timestamp_ntz"


def outage_messages(arrivals: DataFrame, last_seen: DataFrame, silent_hours: int = 24) -> DataFrame:
    """What a micro-batch of arrivals gives to report: ``silent`` and ``back`` messages.

    ``last_seen`` has each site's latest arrival before the micro-batch.  Time passes with the
    arrivals of all sites, so a site is reported as soon as another one has sent something more than
    ``silent_hours`` (24 or more) after its last row.  What the arrivals before already
    made known is not reported again, so the messages do not depend on how rows are batched.

    A silence always spans midnight, so of each site's day only the first and last arrival matter.
    """
    if silent_hours < 24:
        raise ValueError("silences are told apart by day: silent_hours must be 24 or more")
    silence = F.make_dt_interval(hours=F.lit(silent_hours))
    times = arrivals.where("received_at is not null").select("site_id", "received_at").union(last_seen)
    days = times.groupBy("site_id", F.to_date("received_at").alias("day")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    told, now = last_seen.agg(F.max("last_received_at")).scalar(), times.agg(F.max("received_at")).scalar()
    gaps = days.select("site_id", F.col("last").alias("last_received_at"), F.lead("first").over(Window.partitionBy("site_id").orderBy("day")).alias("back"))
    due = F.col("last_received_at") + silence
    gaps = gaps.withColumns({"due": due, "told": F.coalesce(told > due, F.lit(False))}).where(F.coalesce("back", now) > due)
    silent = F.when(~F.col("told"), F.struct(F.lit("silent").alias("event"), F.col("due").alias("at")))
    back = F.when(F.col("back").isNotNull(), F.struct(F.lit("back").alias("event"), F.col("back").alias("at")))
    messages = gaps.select("site_id", "last_received_at", F.explode(F.array_compact(F.array(silent, back))).alias("message"))
    return messages.select("site_id", "message.event", "last_received_at", "message.at")


def report_outages(last_seen: KeyedChangeLog, messages: KeyedChangeLog, silent_hours: int = 24, compact_every: int = 500):
    """A ``foreachBatch`` handler for readings in order of arrival.

    ``last_seen`` (by ``site_id``) is all it remembers; ``messages`` gets each message once.
    Both are written as attempts, so a micro-batch that runs again after a restart starts
    from the state before it and gives the same messages.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        seen = last_seen.current(before=batch_id)
        seen = batch.sparkSession.createDataFrame([], LAST_SEEN) if seen is None else seen.select("site_id", "last_received_at")
        arrivals = batch.select("site_id", "received_at").cache()
        try:
            messages.mark_applied([batch_id], batch_id, messages.write_batch(outage_messages(arrivals, seen, silent_hours), batch_id))
            latest = arrivals.where("received_at is not null").groupBy("site_id").agg(F.max("received_at").alias("last_received_at"))
            last_seen.mark_applied([batch_id], batch_id, last_seen.write_batch(latest, batch_id))
        finally:
            arrivals.unpersist()
        if (batch_id + 1) % compact_every == 0:
            last_seen.compact()

    return handler
