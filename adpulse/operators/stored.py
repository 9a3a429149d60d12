"""Reports and checks over the stored per-minute metric tables.

Stored window times are wall-clock values (TIMESTAMP_NTZ) and are never
shifted by a time zone. The dashboard series sum every stored row, replayed
copies included, exactly as a chart over the raw table shows them; the
retention and reconciliation jobs first reduce each table to one row per
key with the cleaning operators.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import MINUTE_MS, guarded_ratio
from adpulse.functions.columns import trunc_wall_clock
from adpulse.operators.cleaning import dedupe_stored_ctr, dedupe_stored_engagement
from adpulse.operators.metrics import CTR_BY_CAMPAIGN_SQL, ENGAGEMENT_BY_DEVICE_SQL


def ctr_over_time(stored_ctr: DataFrame, grain: str = "minute") -> DataFrame:
    """CTR per campaign and grain interval, from summed counts (never averaged ratios)."""
    sums = (stored_ctr.groupBy("campaign_id", trunc_wall_clock("window_start", grain).alias("window_start"))
            .agg(F.sum("impressions").cast("long").alias("impressions"),
                 F.sum("clicks").cast("long").alias("clicks")))
    return sums.withColumn("ctr", guarded_ratio("clicks", "impressions"))


def impressions_per_device(stored_engagement: DataFrame) -> DataFrame:
    return (stored_engagement.groupBy("device_type")
            .agg(F.sum("impressions").cast("long").alias("impressions")))


def click_trend(stored_engagement: DataFrame, grain: str = "minute") -> DataFrame:
    return (stored_engagement.groupBy(trunc_wall_clock("window_start", grain).alias("window_start"))
            .agg(F.sum("clicks").cast("long").alias("clicks")))


def rollup_ctr_hourly(stored_ctr: DataFrame) -> DataFrame:
    """Hourly campaign rows from the de-duplicated per-minute rows."""
    hour = trunc_wall_clock("window_start", "hour")
    rolled = (dedupe_stored_ctr(stored_ctr)
              .groupBy("campaign_id", hour.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("minutes"),
                   F.sum("impressions").cast("long").alias("impressions"),
                   F.sum("clicks").cast("long").alias("clicks")))
    return rolled.select(
        "campaign_id", "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        "minutes", "impressions", "clicks", guarded_ratio("clicks", "impressions").alias("ctr"))


def totals_reconcile(stored_ctr: DataFrame, stored_engagement: DataFrame) -> DataFrame:
    """Per stored minute, whether campaign and device tables agree on totals."""
    camp = (dedupe_stored_ctr(stored_ctr).groupBy("window_start")
            .agg(F.sum("impressions").cast("long").alias("campaign_impressions"),
                 F.sum("clicks").cast("long").alias("campaign_clicks")))
    dev = (dedupe_stored_engagement(stored_engagement).groupBy("window_start")
           .agg(F.sum("impressions").cast("long").alias("device_impressions"),
                F.sum("clicks").cast("long").alias("device_clicks")))
    joined = camp.join(dev, "window_start", "full_outer")
    agree = (F.col("campaign_impressions").isNotNull() & F.col("device_impressions").isNotNull()
             & (F.col("campaign_impressions") == F.col("device_impressions"))
             & (F.col("campaign_clicks") == F.col("device_clicks")))
    return joined.select("window_start", "campaign_impressions", "device_impressions",
                         "campaign_clicks", "device_clicks",
                         F.coalesce(agree, F.lit(False)).alias("agree"))


def _on_campaign_window(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    r = right.withColumnRenamed("campaign_id", "_rc").withColumnRenamed("window_start", "_rw")
    cond = F.col("campaign_id").eqNullSafe(F.col("_rc")) & (F.col("window_start") == F.col("_rw"))
    return left.join(r, cond, how)


def impressions_in_stored_range(imps: DataFrame, stored_ctr: DataFrame) -> DataFrame:
    """Impressions of the time range the stored table spans; Parquet statistics skip the files outside it."""
    lo, hi = stored_ctr.agg(F.min("window_start"), F.max("window_start")).first()
    if lo is None:
        return imps.limit(0)
    first, last = ((t - datetime(1970, 1, 1)) // timedelta(milliseconds=1) for t in (lo, hi))
    return imps.where((F.col("event_timestamp") >= first) & (F.col("event_timestamp") < last + MINUTE_MS))


def stored_vs_recomputed(stored_ctr: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys in both tables whose impressions or clicks differ."""
    s = dedupe_stored_ctr(stored_ctr).select(
        "campaign_id", "window_start", F.col("impressions").alias("stored_impressions"),
        F.col("clicks").alias("stored_clicks"))
    r = recomputed.select("campaign_id", "window_start",
                          F.col("impressions").alias("recomputed_impressions"),
                          F.col("clicks").alias("recomputed_clicks"))
    both = _on_campaign_window(s, r, "inner")
    return (both.where((F.col("stored_impressions") != F.col("recomputed_impressions"))
                       | (F.col("stored_clicks") != F.col("recomputed_clicks")))
            .select("campaign_id", "window_start", "stored_impressions", "recomputed_impressions",
                    "stored_clicks", "recomputed_clicks"))


def missing_windows(stored_ctr: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Recomputed campaign windows inside the stored time range that the table lacks."""
    lo, hi = stored_ctr.agg(F.min("window_start"), F.max("window_start")).first()
    if lo is None:
        return recomputed.select("campaign_id", "window_start", "impressions", "clicks").limit(0)
    candidates = recomputed.where(F.col("window_start").between(F.lit(lo), F.lit(hi)))
    keys = stored_ctr.select("campaign_id", "window_start").distinct()
    return (_on_campaign_window(candidates, keys, "left_anti")
            .select("campaign_id", "window_start", "impressions", "clicks"))


def sent_and_stored(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Campaign windows of what was sent beside what was stored, 0 where one side lacks the window."""
    keys = ["campaign_id", "window_start", "window_end"]
    sides = [df.select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in ("impressions", "clicks")]) for side, df in (("sent", sent), ("stored", stored))]
    counts = ["sent_impressions", "sent_clicks", "stored_impressions", "stored_clicks"]
    return sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def long_results(stored_ctr: DataFrame, stored_engagement: DataFrame) -> DataFrame:
    """Both stored tables as one long table: metric, dimension, window, counts, ctr."""
    c = stored_ctr.select(F.lit("ctr_by_campaign").alias("metric"),
                          F.col("campaign_id").alias("dimension"),
                          "window_start", "window_end", "impressions", "clicks", "ctr")
    d = stored_engagement.select(F.lit("engagement_by_device").alias("metric"),
                                 F.col("device_type").alias("dimension"),
                                 "window_start", "window_end", "impressions", "clicks",
                                 F.lit(None).cast("double").alias("ctr"))
    return c.unionByName(d)


# Reference SQL (DuckDB).
CTR_OVER_TIME_SQL = """
SELECT campaign_id, date_trunc('minute', window_start) AS window_start,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       CASE WHEN sum(impressions) = 0 THEN 0.0 ELSE sum(clicks)::DOUBLE / sum(impressions) END AS ctr
FROM stored_ctr_by_campaign GROUP BY 1, 2
"""

IMPRESSIONS_PER_DEVICE_SQL = """
SELECT device_type, sum(impressions)::BIGINT AS impressions FROM stored_engagement_by_device GROUP BY 1
"""

CLICK_TREND_SQL = """
SELECT date_trunc('minute', window_start) AS window_start, sum(clicks)::BIGINT AS clicks
FROM stored_engagement_by_device GROUP BY 1
"""

READ_RESULTS_SQL = """
SELECT 'ctr_by_campaign' AS metric, campaign_id AS dimension, window_start, window_end, impressions, clicks, ctr
FROM stored_ctr_by_campaign
UNION ALL
SELECT 'engagement_by_device', device_type, window_start, window_end, impressions, clicks, NULL::DOUBLE
FROM stored_engagement_by_device
"""

_DEDUPED_CTR = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, window_start
    ORDER BY impressions DESC, clicks DESC, ctr DESC, window_end DESC) AS rn
  FROM stored_ctr_by_campaign) WHERE rn = 1)"""

_DEDUPED_ENGAGEMENT = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY device_type, window_start
    ORDER BY impressions DESC, clicks DESC, window_end DESC) AS rn
  FROM stored_engagement_by_device) WHERE rn = 1)"""

ROLLUP_STORED_CTR_HOURLY_SQL = f"""
SELECT campaign_id, date_trunc('hour', window_start) AS window_start,
       date_trunc('hour', window_start) + INTERVAL 1 HOUR AS window_end,
       count(*) AS minutes, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       CASE WHEN sum(impressions) = 0 THEN 0.0 ELSE sum(clicks)::DOUBLE / sum(impressions) END AS ctr
FROM {_DEDUPED_CTR} GROUP BY 1, 2
"""

STORED_TOTALS_RECONCILE_SQL = f"""
WITH c AS (SELECT window_start, sum(impressions)::BIGINT AS ci, sum(clicks)::BIGINT AS cc
           FROM {_DEDUPED_CTR} GROUP BY 1),
     d AS (SELECT window_start, sum(impressions)::BIGINT AS di, sum(clicks)::BIGINT AS dc
           FROM {_DEDUPED_ENGAGEMENT} GROUP BY 1)
SELECT coalesce(c.window_start, d.window_start) AS window_start,
       c.ci AS campaign_impressions, d.di AS device_impressions,
       c.cc AS campaign_clicks, d.dc AS device_clicks,
       coalesce(c.ci IS NOT NULL AND d.di IS NOT NULL AND c.ci = d.di AND c.cc = d.dc, false) AS agree
FROM c FULL OUTER JOIN d ON c.window_start = d.window_start
"""


def _with_recomputed(select_sql: str) -> str:
    return f"WITH r AS ({CTR_BY_CAMPAIGN_SQL})\n{select_sql}"


STORED_VS_RECOMPUTED_CTR_SQL = _with_recomputed(f"""
SELECT s.campaign_id, s.window_start, s.impressions AS stored_impressions,
       r.impressions AS recomputed_impressions, s.clicks AS stored_clicks, r.clicks AS recomputed_clicks
FROM {_DEDUPED_CTR} s JOIN r ON s.campaign_id IS NOT DISTINCT FROM r.campaign_id AND s.window_start = r.window_start
WHERE s.impressions <> r.impressions OR s.clicks <> r.clicks
""")

MISSING_STORED_WINDOWS_SQL = _with_recomputed("""
SELECT r.campaign_id, r.window_start, r.impressions, r.clicks FROM r
WHERE r.window_start BETWEEN (SELECT min(window_start) FROM stored_ctr_by_campaign)
                         AND (SELECT max(window_start) FROM stored_ctr_by_campaign)
  AND NOT EXISTS (SELECT 1 FROM stored_ctr_by_campaign s
                  WHERE s.campaign_id IS NOT DISTINCT FROM r.campaign_id AND s.window_start = r.window_start)
""")

MERGE_CTR_RESULTS_SQL = _with_recomputed("""
SELECT s.* FROM stored_ctr_by_campaign s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE s.campaign_id IS NOT DISTINCT FROM r.campaign_id
                  AND s.window_start = r.window_start)
UNION ALL
SELECT * FROM r
""")

MERGE_ENGAGEMENT_RESULTS_SQL = f"""
WITH r AS ({ENGAGEMENT_BY_DEVICE_SQL})
SELECT s.* FROM stored_engagement_by_device s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE s.device_type IS NOT DISTINCT FROM r.device_type
                  AND s.window_start = r.window_start)
UNION ALL
SELECT * FROM r
"""

_SOUND = """date_trunc('minute', window_start) = window_start AND window_end = window_start + INTERVAL 1 MINUTE
  AND impressions >= 0 AND clicks >= 0"""

REPAIRED_RESULTS_SQL = f"""
WITH c AS ({CTR_BY_CAMPAIGN_SQL}), d AS ({ENGAGEMENT_BY_DEVICE_SQL}),
computed AS (
  SELECT 'ctr_by_campaign' AS metric, campaign_id AS dimension, window_start, window_end, impressions, clicks FROM c
  UNION ALL SELECT 'engagement_by_device', device_type, window_start, window_end, impressions, clicks FROM d
), stored AS (SELECT * EXCLUDE (ctr) FROM ({READ_RESULTS_SQL}) WHERE {_SOUND}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metric, dimension, window_start ORDER BY fresh DESC, impressions DESC, clicks DESC) AS rn
  FROM (SELECT *, 1 AS fresh FROM computed UNION ALL SELECT *, 0 FROM stored)
)
SELECT metric, dimension, window_start, window_end, impressions, clicks,
       CASE WHEN metric = 'ctr_by_campaign' THEN CASE WHEN impressions = 0 THEN 0.0 ELSE clicks::DOUBLE / impressions END END AS ctr
FROM ranked WHERE rn = 1
"""
