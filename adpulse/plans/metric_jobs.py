"""Batch jobs over the typed event tables: the published metrics and their variants.

Each job takes a session and the folder holding the tables and returns the
result DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import attribution, metrics
from adpulse.operators.attribution import STREAM_BOUND_MS
from adpulse.sources.tables import read_clicks, read_impressions


def _events(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_impressions(spark, base), read_clicks(spark, base)


def campaign_ctr(spark: SparkSession, base: str) -> DataFrame:
    """Per-campaign, per-minute CTR with unbounded attribution."""
    return metrics.ctr_by_campaign(*_events(spark, base))


def campaign_ctr_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Per-campaign, per-minute CTR counting clicks 0-10 s after their impression."""
    return metrics.ctr_by_campaign(*_events(spark, base), within_ms=STREAM_BOUND_MS)


def device_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per-device, per-minute impressions and clicks, unbounded attribution."""
    return metrics.engagement_by_device(*_events(spark, base))


def device_engagement_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Per-device, per-minute impressions and clicks within the 10-second bound."""
    return metrics.engagement_by_device(*_events(spark, base), within_ms=STREAM_BOUND_MS)


def campaign_device_ctr(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ctr_by_campaign_device(*_events(spark, base))


def campaign_ctr_daily(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ctr_by_campaign_daily(*_events(spark, base))


def ad_ctr_hourly(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ctr_by_ad_hourly(*_events(spark, base))


def browser_ctr_daily(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ctr_by_browser_daily(*_events(spark, base))


def clicks_attributed(spark: SparkSession, base: str) -> DataFrame:
    """Row-level impression-click left join without a time bound."""
    return attribution.attribute_clicks(*_events(spark, base))


def clicks_attributed_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Row-level left join keeping only clicks 0-10 s after their impression."""
    return attribution.attribute_clicks(*_events(spark, base), within_ms=STREAM_BOUND_MS)


def bound_gap(spark: SparkSession, base: str) -> DataFrame:
    """Campaign windows whose clicks change under the streaming bound."""
    return metrics.attribution_bound_gap(*_events(spark, base), within_ms=STREAM_BOUND_MS)
