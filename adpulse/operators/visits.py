"""Visits: runs of a user's impressions without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import MINUTE_MS, epoch_ms_to_ntz, floor_ms, has_time
from adpulse.operators.attribution import click_pairs
from adpulse.operators.cleaning import DEDUPE_IMPRESSIONS_SQL

PAUSE_MS = 30 * MINUTE_MS


def user_sessions(imps: DataFrame, clicks: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per visit: its first and last impression, its size, its campaigns and its clicks.

    ``imps`` holds one row per impression id (see ``dedupe_impressions``). A pause of ``pause_ms`` or more ends a visit.
    Impressions without a user or a time are left out.

    Impressions in one aligned interval of ``pause_ms`` always share a visit. So only intervals are put in order: a user has
    48 a day at most, however busy. Impressions and clicks then take the visit of their interval from a join, which Spark can
    split where one interval is very busy.
    """
    cell = ["user_id", "_cell"]
    placed = (imps.where(F.col("user_id").isNotNull() & has_time("event_timestamp"))
              .select("user_id", floor_ms("event_timestamp", pause_ms).alias("_cell"), "event_timestamp", "impression_id", "campaign_id"))
    in_order = Window.partitionBy("user_id").orderBy("_cell")
    starts = (placed.groupBy(*cell).agg(F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"))
              .withColumn("_pause", F.col("_first") - F.lag("_last").over(in_order))
              .withColumn("_opens", F.when(F.col("_pause").isNull() | (F.col("_pause") >= pause_ms), F.col("_first")))
              .select(*cell, F.max("_opens").over(in_order).alias("_start")))
    hits = placed.join(click_pairs(clicks), F.col("impression_id") == F.col("_cimp")).select(*cell, "click_id")
    # A row is an impression, with its time and campaign, or a click. So each campaign and each click of a visit ends as one row,
    # and counting rows counts them.
    seen = (placed.select(*cell, "event_timestamp", "campaign_id").unionByName(hits, allowMissingColumns=True).join(starts, cell)
            .groupBy("user_id", "_start", "campaign_id", "click_id")
            .agg(F.max("event_timestamp").alias("_last"), F.count("event_timestamp").alias("_n")))
    return seen.groupBy("user_id", "_start").agg(
        F.max("_last").alias("_end"), F.sum("_n").alias("impressions"), F.count("campaign_id").alias("campaigns"), F.count("click_id").alias("clicks"),
    ).select("user_id", epoch_ms_to_ntz("_start").alias("session_start"), epoch_ms_to_ntz("_end").alias("session_end"),
             "impressions", "campaigns", "clicks")


# Reference SQL (DuckDB).
USER_SESSIONS_SQL = f"""
WITH i AS (
  SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, impression_id) AS pause
  FROM ({DEDUPE_IMPRESSIONS_SQL}) WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), s AS (
  SELECT *, count(CASE WHEN pause IS NULL OR pause >= {PAUSE_MS} THEN 1 END)
              OVER (PARTITION BY user_id ORDER BY event_timestamp, impression_id) AS visit FROM i
)
SELECT s.user_id, epoch_ms(min(s.event_timestamp)) AS session_start, epoch_ms(max(s.event_timestamp)) AS session_end,
       count(DISTINCT s.impression_id) AS impressions, count(DISTINCT s.campaign_id) AS campaigns, count(DISTINCT c.click_id) AS clicks
FROM s LEFT JOIN ad_clicks c USING (impression_id) GROUP BY s.user_id, s.visit
"""
