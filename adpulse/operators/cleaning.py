"""Collapse at-least-once deliveries to one row per key.

Picking one row per key is done with ``min``/``max`` over a struct whose
leading fields are the sort keys. Unlike a ``row_number`` window this is an
ordinary aggregate: it is combined on the map side, so a key repeated a
billion times costs one row per map task in the shuffle and never lands in
one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per non-null key: the first by ``order``, ascending, nulls last.

    Strings compare by code point (Spark compares UTF-8 bytes, which orders
    the same way). Columns are copied unchanged from the kept row.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for c in order:
        fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    fields += [F.col(c) for c in payload]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    picked = (df.where(not_null)
              .groupBy(*keys)
              .agg(F.min(F.struct(*fields)).alias("_row")))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def largest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key (NULL is one key value): the largest by ``order``, descending."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c) for c in order] + [F.col(c) for c in payload]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def dedupe_impressions(imps: DataFrame) -> DataFrame:
    """One row per impression id; ties broken by time, then every other column."""
    return first_per_key(imps, ["impression_id"],
                         ["event_timestamp", "user_id", "campaign_id", "ad_id", "device_type",
                          "browser", "cost"])


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click id; ties broken by time, impression id, user id."""
    return first_per_key(clicks, ["click_id"], ["event_timestamp", "impression_id", "user_id"])


def dedupe_stored_ctr(stored: DataFrame) -> DataFrame:
    """One stored campaign row per (campaign, window): the most complete version."""
    return largest_per_key(stored, ["campaign_id", "window_start"],
                           ["impressions", "clicks", "ctr", "window_end"])


def dedupe_stored_engagement(stored: DataFrame) -> DataFrame:
    """One stored device row per (device, window): the most complete version."""
    return largest_per_key(stored, ["device_type", "window_start"],
                           ["impressions", "clicks", "window_end"])


# Reference SQL (DuckDB) for the cleaning operators.
DEDUPE_IMPRESSIONS_SQL = """
SELECT impression_id, user_id, campaign_id, ad_id, device_type, browser, event_timestamp, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY
    event_timestamp ASC NULLS LAST, user_id ASC NULLS LAST, campaign_id ASC NULLS LAST,
    ad_id ASC NULLS LAST, device_type ASC NULLS LAST, browser ASC NULLS LAST, cost ASC NULLS LAST) AS rn
  FROM ad_impressions WHERE impression_id IS NOT NULL)
WHERE rn = 1
"""

DEDUPE_CLICKS_SQL = """
SELECT click_id, impression_id, user_id, event_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY
    event_timestamp ASC NULLS LAST, impression_id ASC NULLS LAST, user_id ASC NULLS LAST) AS rn
  FROM ad_clicks WHERE click_id IS NOT NULL)
WHERE rn = 1
"""

DEDUPE_STORED_CTR_SQL = """
SELECT campaign_id, window_start, window_end, impressions, clicks, ctr FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, window_start ORDER BY
    impressions DESC, clicks DESC, ctr DESC, window_end DESC) AS rn
  FROM stored_ctr_by_campaign)
WHERE rn = 1
"""

DEDUPE_STORED_ENGAGEMENT_SQL = """
SELECT device_type, window_start, window_end, impressions, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY device_type, window_start ORDER BY
    impressions DESC, clicks DESC, window_end DESC) AS rn
  FROM stored_engagement_by_device)
WHERE rn = 1
"""
