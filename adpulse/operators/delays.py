"""How long after the impression clicks arrive, to choose the attribution bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import utc_day
from adpulse.operators.attribution import STREAM_BOUND_MS, matched_delays

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def delay_bucket(delay_ms, bound_ms: int = STREAM_BOUND_MS):
    return (F.when(delay_ms < 0, F.lit("early"))
            .when(delay_ms <= bound_ms, F.lit("within_10s"))
            .otherwise(F.lit("slow")))


def click_delay_profile(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per impression day and delay bucket: distinct clicks, smallest and largest delay."""
    m = matched_delays(imps, clicks)
    return (m.groupBy(utc_day("imp_ms").alias("day"), delay_bucket(F.col("delay_ms")).alias("bucket"))
            .agg(F.count_distinct("click_id").alias("clicks"),
                 F.min("delay_ms").alias("min_delay_ms"),
                 F.max("delay_ms").alias("max_delay_ms")))


def approx_click_delay_quantiles(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per campaign.

    ``percentile_approx`` keeps a bounded-size summary per group and merges
    partial summaries across tasks, so a very busy campaign never needs all
    its delays in memory.
    """
    m = matched_delays(imps, clicks, ["campaign_id"])
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (m.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("matches"), q.alias("_q"))
            .select("campaign_id", "matches",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p90_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


CLICK_DELAY_PROFILE_SQL = """
WITH m AS (
  SELECT DISTINCT c.click_id, c.impression_id, i.event_timestamp AS its, c.event_timestamp AS cts
  FROM ad_clicks c JOIN ad_impressions i ON c.impression_id = i.impression_id
  WHERE c.click_id IS NOT NULL AND i.event_timestamp IS NOT NULL AND c.event_timestamp IS NOT NULL
)
SELECT CAST(epoch_ms(its) AS DATE) AS day,
       CASE WHEN cts - its < 0 THEN 'early' WHEN cts - its <= 10000 THEN 'within_10s' ELSE 'slow' END AS bucket,
       count(DISTINCT click_id) AS clicks, min(cts - its) AS min_delay_ms, max(cts - its) AS max_delay_ms
FROM m GROUP BY ALL
"""
