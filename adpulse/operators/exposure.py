"""What repeated views of a campaign bring, and which campaigns reach the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import MINUTE_MS, guarded_ratio
from adpulse.operators.attribution import click_pairs
from adpulse.operators.cleaning import DEDUPE_IMPRESSIONS_SQL


def numbered_in_time(rows: DataFrame, keys: list[str], time_ms: str, tie: str, name: str, block_ms: int = MINUTE_MS) -> DataFrame:
    """Number the rows of each key from 1, in order of time and tie, both without nulls.

    Rows are sorted only within blocks of time, and a key's blocks are then counted up. So a task sorts one minute of a
    key at most, and holds one row for each of its minutes, whatever share of the table the key has.
    """
    block = [*keys, "_block"]
    placed = rows.withColumn("_block", F.expr(f"`{time_ms}` div {block_ms}"))
    inside = Window.partitionBy(*block).orderBy(time_ms, tie)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
              .select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (placed.withColumn("_nth", F.row_number().over(inside)).join(before, block)
            .withColumn(name, F.col("_before") + F.col("_nth")).drop("_block", "_nth", "_before"))


def ctr_by_exposure(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR by how often the user has seen the campaign, this time included.

    ``imps`` holds one row per impression id (see ``dedupe_impressions``). Impressions without a user, campaign or time
    have no place in a series and are left out. Exposures run from 1 without gaps.
    """
    placed = imps.select("impression_id", "user_id", "campaign_id", "event_timestamp").dropna()
    seen = numbered_in_time(placed, ["user_id", "campaign_id"], "event_timestamp", "impression_id", "exposure")
    seen = seen.select("exposure", "impression_id")
    hits = seen.join(click_pairs(clicks), F.col("impression_id") == F.col("_cimp"))
    counts = (seen.groupBy("exposure").agg(F.count(F.lit(1)).alias("impressions"))
              .unionByName(hits.groupBy("exposure").agg(F.count_distinct("click_id").alias("clicks")), allowMissingColumns=True))
    summed = counts.groupBy("exposure").agg(F.sum("impressions").alias("impressions"),
                                            F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"))
    return summed.select("exposure", "impressions", "clicks", guarded_ratio("clicks", "impressions").alias("ctr"))


def campaign_audience_overlap(imps: DataFrame) -> DataFrame:
    """Users that each pair of campaigns shares, for pairs that share any.

    Users who saw the same campaigns are counted first and then enter as one, so pairs are formed once for each distinct
    choice of campaigns. How often a user saw them, or how many users did, adds no pairs.
    """
    audiences = (imps.select("user_id", "campaign_id").dropna()
                 .groupBy("user_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
                 .groupBy("campaigns").agg(F.count(F.lit(1)).alias("users")))
    firsts = audiences.select("users", "campaigns", F.posexplode("campaigns").alias("_at", "campaign_a"))
    # Rebalancing tells Spark the true size of this table, one row for each campaign. While it is small enough to broadcast, the
    # pairs need not move to meet it.
    reach = firsts.groupBy("campaign_a").agg(F.sum("users").alias("users")).hint("rebalance")
    pairs = firsts.select("users", "campaign_a", F.explode(F.slice("campaigns", F.col("_at") + 2, F.size("campaigns"))).alias("campaign_b"))
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("users").alias("shared_users"))
    return (shared.join(reach.toDF("campaign_a", "users_a"), "campaign_a").join(reach.toDF("campaign_b", "users_b"), "campaign_b")
            .select("campaign_a", "campaign_b", "users_a", "users_b", "shared_users"))


# Reference SQL (DuckDB).
CTR_BY_EXPOSURE_SQL = f"""
WITH i AS (
  SELECT impression_id, row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY event_timestamp, impression_id) AS exposure
  FROM ({DEDUPE_IMPRESSIONS_SQL}) WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT exposure, count(DISTINCT i.impression_id) AS impressions, count(DISTINCT c.click_id) AS clicks,
       count(DISTINCT c.click_id)::DOUBLE / count(DISTINCT i.impression_id) AS ctr
FROM i LEFT JOIN ad_clicks c USING (impression_id) GROUP BY exposure
"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT campaign_id, user_id FROM ad_impressions WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL),
     r AS (SELECT campaign_id, count(*) AS users FROM m GROUP BY 1)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, any_value(ra.users) AS users_a, any_value(rb.users) AS users_b,
       count(*) AS shared_users
FROM m a JOIN m b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
JOIN r ra ON ra.campaign_id = a.campaign_id JOIN r rb ON rb.campaign_id = b.campaign_id
GROUP BY 1, 2
"""
