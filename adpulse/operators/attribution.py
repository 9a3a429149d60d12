"""Attribution of clicks to impressions.

A click belongs to an impression when both name the same non-null
``impression_id``. The batch form has no time bound. The streaming form, and
its batch twin, also require the click to be made ``0..within_ms``
milliseconds after the impression, the bound a stream needs to expire state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import event_time

STREAM_BOUND_MS = 10_000


def bound_condition(imp_ms: Column, click_ms: Column, within_ms: int) -> Column:
    """Click made 0 to ``within_ms`` ms after the impression, both times known."""
    delay = click_ms - imp_ms
    return imp_ms.isNotNull() & click_ms.isNotNull() & delay.between(0, within_ms)


def attribute_clicks(imps: DataFrame, clicks: DataFrame, within_ms: int | None = None) -> DataFrame:
    """Row-level left outer join of impressions to clicks.

    Rows are a multiset: every impression row appears once per matching
    click row, or once with null click columns. Clicks with no impression
    are dropped. The click's own ``user_id`` is not compared.

    Skew: a heavily repeated impression sits on the left (preserved) side,
    which adaptive execution may split; the output size is what the join
    means, so nothing is deduplicated here.
    """
    i = imps.select("impression_id", "user_id", "campaign_id", "device_type",
                    F.col("event_timestamp").alias("_its"))
    c = clicks.where(F.col("impression_id").isNotNull()).select(
        F.col("impression_id").alias("_cimp"), "click_id", F.col("event_timestamp").alias("_cts"))
    cond = F.col("impression_id") == F.col("_cimp")
    if within_ms is not None:
        cond = cond & bound_condition(F.col("_its"), F.col("_cts"), within_ms)
    return i.join(c, cond, "left").select(
        "impression_id", "user_id", "campaign_id", "device_type",
        event_time("_its").alias("impression_time"),
        "click_id",
        event_time("_cts").alias("click_time"),
    )


def click_pairs(clicks: DataFrame, keep_time: bool = False) -> DataFrame:
    """Distinct (impression id, click id[, click time]) of clicks that can attribute.

    Deduplicating before the join collapses redeliveries on the map side,
    so a repeated click never multiplies join output.
    """
    cols = [F.col("impression_id").alias("_cimp"), F.col("click_id")]
    cond = F.col("impression_id").isNotNull() & F.col("click_id").isNotNull()
    if keep_time:
        cols.append(F.col("event_timestamp").alias("_cts"))
        cond = cond & F.col("event_timestamp").isNotNull()
    return clicks.where(cond).select(*cols).distinct()


def matched_delays(imps: DataFrame, clicks: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Distinct matches (dims, click_id, impression_id, impression ms, click ms, delay_ms).

    A match is a click row and an impression row with equal non-null
    impression id, a non-null click id and both times known; an impression
    id whose rows carry several dimension values matches in each.
    """
    dims = dims or []
    i = (imps.where(F.col("impression_id").isNotNull() & F.col("event_timestamp").isNotNull())
         .select(*dims, "impression_id", F.col("event_timestamp").alias("imp_ms"))
         .distinct())
    c = (clicks.where(F.col("impression_id").isNotNull() & F.col("click_id").isNotNull()
                      & F.col("event_timestamp").isNotNull())
         .select(F.col("impression_id").alias("_cimp"), "click_id",
                 F.col("event_timestamp").alias("click_ms"))
         .distinct())
    return (i.join(c, F.col("impression_id") == F.col("_cimp"))
            .select(*dims, "click_id", "impression_id", "imp_ms", "click_ms",
                    (F.col("click_ms") - F.col("imp_ms")).alias("delay_ms")))


# Reference SQL (DuckDB) for the row-level joins.
ATTRIBUTE_CLICKS_SQL = """
SELECT i.impression_id, i.user_id, i.campaign_id, i.device_type,
       make_timestamptz(i.event_timestamp * 1000) AS impression_time,
       c.click_id, make_timestamptz(c.event_timestamp * 1000) AS click_time
FROM ad_impressions i LEFT JOIN ad_clicks c ON c.impression_id = i.impression_id
"""

ATTRIBUTE_CLICKS_STREAM_SQL = """
SELECT i.impression_id, i.user_id, i.campaign_id, i.device_type,
       make_timestamptz(i.event_timestamp * 1000) AS impression_time,
       c.click_id, make_timestamptz(c.event_timestamp * 1000) AS click_time
FROM ad_impressions i LEFT JOIN ad_clicks c ON c.impression_id = i.impression_id
  AND c.event_timestamp - i.event_timestamp BETWEEN 0 AND 10000
"""
