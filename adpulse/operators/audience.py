"""Reach, spend, leaderboards and approximate variants of the metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import DAY_MS, MINUTE_MS, epoch_ms_to_ntz, floor_ms, utc_day
from adpulse.operators.attribution import click_pairs
from adpulse.operators.metrics import (
    CTR_BY_CAMPAIGN_DAILY_SQL,
    WINDOW_KEY,
    attributed_click_counts,
    combine_counts,
    with_ctr,
)

# Relative standard deviation of the HyperLogLog sketches; far inside the
# 5 % error the approximate reports promise.
APPROX_RSD = 0.01


def _approx_distinct(name: str, rsd: float) -> Column:
    """Approximate distinct non-null values from a sketch that starts small and grows with them up to a fixed size.

    Most groups hold few values, so memory follows the input and not the number of groups times the largest sketch.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches skip empty text, which is a value here; its hash is not skipped.
    hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(size))).cast("long")


def unique_users_by_campaign(imps: DataFrame) -> DataFrame:
    """Exact daily reach per campaign: users, impressions, frequency, busiest user.

    Every step is an aggregate combined on the map side; a very active user
    is one row per (campaign, day) after the first aggregation.
    """
    ts = F.col("event_timestamp")
    pairs = (imps.where(ts.isNotNull())
             .select("campaign_id", utc_day(ts).alias("day"), "user_id", "impression_id")
             .distinct())
    per_user = (pairs.where(F.col("user_id").isNotNull())
                .groupBy("campaign_id", "day", "user_id")
                .agg(F.count("impression_id").alias("_n")))
    user_stats = (per_user.groupBy("campaign_id", "day")
                  .agg(F.count(F.lit(1)).alias("users"), F.max("_n").alias("max_per_user"),
                       F.lit(0).cast("long").alias("impressions")))
    imp_stats = (pairs.groupBy("campaign_id", "day")
                 .agg(F.count_distinct("impression_id").alias("impressions"),
                      F.lit(0).cast("long").alias("users"), F.lit(0).cast("long").alias("max_per_user")))
    both = user_stats.unionByName(imp_stats).groupBy("campaign_id", "day").agg(
        F.sum("users").cast("long").alias("users"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.max("max_per_user").cast("long").alias("max_per_user"))
    return both.select(
        "campaign_id", "day", "users", "impressions",
        F.when(F.col("users") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("impressions") / F.col("users")).alias("frequency"),
        "max_per_user")


def approx_unique_users_by_campaign(imps: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate daily reach: one sketch of bounded size per (campaign, day)."""
    ts = F.col("event_timestamp")
    return (imps.where(ts.isNotNull())
            .groupBy("campaign_id", utc_day(ts).alias("day"))
            .agg(_approx_distinct("user_id", rsd).alias("users")))


def approx_ctr_by_campaign(imps: DataFrame, clicks: DataFrame, window_ms: int = MINUTE_MS,
                           rsd: float = APPROX_RSD) -> DataFrame:
    """Per-campaign, per-minute CTR from HyperLogLog sketches.

    The join is the exact unbounded attribution; only the per-group distinct
    counts are approximate, so each group holds a sketch of bounded size instead
    of its id sets.
    """
    ts = F.col("event_timestamp")
    i = imps.where(ts.isNotNull()).select(
        "campaign_id", floor_ms(ts, window_ms).alias("_w"), "impression_id")
    joined = i.join(click_pairs(clicks), F.col("impression_id") == F.col("_cimp"), "left")
    counts = joined.groupBy("campaign_id", "_w").agg(
        _approx_distinct("impression_id", rsd).alias("impressions"),
        _approx_distinct("click_id", rsd).alias("clicks"))
    return with_ctr(counts.select(
        "campaign_id",
        epoch_ms_to_ntz("_w").alias("window_start"),
        epoch_ms_to_ntz(F.col("_w") + F.lit(window_ms)).alias("window_end"),
        "impressions", "clicks"))


def spend_by_campaign(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Daily spend, impressions, clicks and cost per click per campaign.

    Spend counts each distinct impression once, at the largest non-null cost
    among its rows in the group, so a redelivered impression is paid once.
    """
    # One aggregate per (campaign, day, impression id) gives both the distinct
    # impression count and the spend, so impressions cross the network once
    # here and once in the click join.
    ts = F.col("event_timestamp")
    per_id = (imps.where(ts.isNotNull())
              .groupBy("campaign_id", floor_ms(ts, DAY_MS).alias(WINDOW_KEY), "impression_id")
              .agg(F.max("cost").alias("_cost")))
    per_day = per_id.groupBy("campaign_id", WINDOW_KEY).agg(
        F.count("impression_id").alias("impressions"),
        F.sum(F.when(F.col("impression_id").isNotNull(), F.col("_cost"))).alias("_spend"))
    clicked = attributed_click_counts(imps, clicks, ["campaign_id"], DAY_MS)
    counts = combine_counts(per_day, clicked, ["campaign_id"], DAY_MS, extra=["_spend"])
    spend_col = F.coalesce(F.col("_spend"), F.lit(0.0))
    return counts.select(
        "campaign_id", F.col("window_start").cast("date").alias("day"), "impressions", "clicks",
        spend_col.alias("spend"),
        F.when(F.col("clicks") == 0, F.lit(None).cast("double"))
        .otherwise(spend_col / F.col("clicks")).alias("cost_per_click"))


def top_campaigns_by_clicks(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the most clicks per day, ranked without gaps.

    ``row_number() <= k`` lets Spark apply a per-task group limit before the
    shuffle, so each task ships at most ``k`` rows per day.
    """
    w = Window.partitionBy("day").orderBy(F.desc("clicks"), F.desc("impressions"), F.asc("campaign_id"))
    ranked = (daily.where(F.col("campaign_id").isNotNull())
              .withColumn("day", F.col("window_start").cast("date"))
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select(
        "day", "rank", "campaign_id", "impressions", "clicks", "ctr")


# Reference SQL (DuckDB).
UNIQUE_USERS_BY_CAMPAIGN_SQL = """
WITH i AS (
  SELECT campaign_id, CAST(epoch_ms(event_timestamp) AS DATE) AS day, user_id, impression_id
  FROM ad_impressions WHERE event_timestamp IS NOT NULL
), per_user AS (
  SELECT campaign_id, day, user_id, count(DISTINCT impression_id) AS n FROM i
  WHERE user_id IS NOT NULL GROUP BY ALL
), g AS (
  SELECT campaign_id, day, count(DISTINCT user_id) AS users, count(DISTINCT impression_id) AS impressions
  FROM i GROUP BY ALL
)
SELECT g.campaign_id, g.day, g.users, g.impressions,
       CASE WHEN g.users = 0 THEN NULL ELSE g.impressions::DOUBLE / g.users END AS frequency,
       coalesce((SELECT max(n) FROM per_user p WHERE p.campaign_id IS NOT DISTINCT FROM g.campaign_id
                 AND p.day = g.day), 0) AS max_per_user
FROM g
"""

SPEND_BY_CAMPAIGN_SQL = """
WITH i AS (
  SELECT *, CAST(epoch_ms(event_timestamp) AS DATE) AS day FROM ad_impressions WHERE event_timestamp IS NOT NULL
), c AS (
  SELECT DISTINCT impression_id, click_id FROM ad_clicks WHERE impression_id IS NOT NULL AND click_id IS NOT NULL
), counts AS (
  SELECT i.campaign_id, i.day, count(DISTINCT i.impression_id) AS impressions, count(DISTINCT c.click_id) AS clicks
  FROM i LEFT JOIN c ON c.impression_id = i.impression_id GROUP BY ALL
), per_id AS (
  SELECT campaign_id, day, impression_id, max(cost) AS cost FROM i WHERE impression_id IS NOT NULL GROUP BY ALL
), spend AS (
  SELECT campaign_id, day, sum(cost) AS spend FROM per_id GROUP BY ALL
)
SELECT counts.campaign_id, counts.day, impressions, clicks, coalesce(spend, 0.0) AS spend,
       CASE WHEN clicks = 0 THEN NULL ELSE coalesce(spend, 0.0) / clicks END AS cost_per_click
FROM counts LEFT JOIN spend ON counts.campaign_id IS NOT DISTINCT FROM spend.campaign_id AND counts.day = spend.day
"""

TOP_CAMPAIGNS_BY_CLICKS_DAILY_SQL = """
WITH d AS ({daily})
SELECT * FROM (
  SELECT CAST(window_start AS DATE) AS day,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, impressions DESC,
                                 campaign_id ASC) AS INTEGER) AS rank,
         campaign_id, impressions, clicks, ctr
  FROM d WHERE campaign_id IS NOT NULL)
WHERE rank <= 10
""".replace("{daily}", CTR_BY_CAMPAIGN_DAILY_SQL)
