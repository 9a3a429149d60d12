"""Batch jobs over the typed event tables: cleaning, checks, reach, delays,
anomalies and seeded load-test data."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import (anomalies, audience, capping, cleaning, click_model, delays, exposure, metrics, quality, synth,
                               user_groups, visits)
from adpulse.operators.quality import MIN_EPOCH_MS
from adpulse.session import checkpoint_root, scratch_path
from adpulse.sources.tables import read_clicks, read_impressions, read_messages


def _events(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_impressions(spark, base), read_clicks(spark, base)


def impressions_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.dedupe_impressions(read_impressions(spark, base))


def clicks_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.dedupe_clicks(read_clicks(spark, base))


def impression_rule_failures(spark: SparkSession, base: str) -> DataFrame:
    return quality.validate_impressions(read_impressions(spark, base))


def click_rule_failures(spark: SparkSession, base: str) -> DataFrame:
    return quality.validate_clicks(read_clicks(spark, base))


def clicks_without_impression(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_clicks(*_events(spark, base))


def clicks_with_other_user(spark: SparkSession, base: str) -> DataFrame:
    return quality.click_user_mismatch(*_events(spark, base))


def delivery_rates(spark: SparkSession, base: str) -> DataFrame:
    """Rows, null ids, distinct ids and repeats for the four event sources."""
    imps, clicks = _events(spark, base)
    return quality.redelivery_rates([
        ("ad_impressions", imps, "impression_id"),
        ("ad_clicks", clicks, "click_id"),
        ("impression_messages", read_messages(spark, base, "impression_messages"), "key"),
        ("click_messages", read_messages(spark, base, "click_messages"), "key"),
    ])


def daily_reach(spark: SparkSession, base: str) -> DataFrame:
    return audience.unique_users_by_campaign(read_impressions(spark, base))


def daily_reach_approx(spark: SparkSession, base: str) -> DataFrame:
    return audience.approx_unique_users_by_campaign(read_impressions(spark, base))


def campaign_ctr_approx(spark: SparkSession, base: str) -> DataFrame:
    return audience.approx_ctr_by_campaign(*_events(spark, base))


def exposure_ctr(spark: SparkSession, base: str) -> DataFrame:
    """CTR by how often a user has seen the campaign, to choose a frequency cap."""
    imps, clicks = _events(spark, base)
    return exposure.ctr_by_exposure(cleaning.dedupe_impressions(imps), clicks)


def shared_audiences(spark: SparkSession, base: str) -> DataFrame:
    return exposure.campaign_audience_overlap(read_impressions(spark, base))


def visits_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Each user's visits, with what they saw and clicked."""
    imps, clicks = _events(spark, base)
    return visits.user_sessions(cleaning.dedupe_impressions(imps), clicks)


def frequency_caps_compared(spark: SparkSession, base: str) -> DataFrame:
    """What each frequency cap would save in spend and lose in clicks."""
    imps, clicks = _events(spark, base)
    return capping.frequency_cap_simulation(cleaning.dedupe_impressions(imps), clicks)


def users_linked_by_clicks(spark: SparkSession, base: str) -> DataFrame:
    return user_groups.linked_user_groups(*_events(spark, base))


def click_chances(spark: SparkSession, base: str) -> DataFrame:
    """The latest fifth of impressions, scored by a model of the earlier ones that is saved and loaded again."""
    checkpoint_root(spark)
    imps, clicks = _events(spark, base)
    known = cleaning.dedupe_impressions(imps).where(F.col("event_timestamp") >= MIN_EPOCH_MS)
    labelled = click_model.with_outcome(known, clicks).checkpoint()
    cutoff = click_model.time_not_exceeded_by(labelled, tenths=8)
    if cutoff is None:
        return labelled.select("impression_id", "clicked", F.lit(0.5).alias("probability"))
    saved = scratch_path(spark, "click-model")
    click_model.train(labelled.where(F.col("event_timestamp") <= cutoff)).save(saved)
    return click_model.score(PipelineModel.load(saved), labelled.where(F.col("event_timestamp") > cutoff))


def daily_spend(spark: SparkSession, base: str) -> DataFrame:
    return audience.spend_by_campaign(*_events(spark, base))


def daily_top_campaigns(spark: SparkSession, base: str) -> DataFrame:
    return audience.top_campaigns_by_clicks(metrics.ctr_by_campaign_daily(*_events(spark, base)))


def delay_profile(spark: SparkSession, base: str) -> DataFrame:
    return delays.click_delay_profile(*_events(spark, base))


def delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return delays.approx_click_delay_quantiles(*_events(spark, base))


def ctr_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.campaign_ctr_anomalies(*_events(spark, base))


def ctr_history_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Every campaign period scored against the CTR of the campaign's earlier periods."""
    periods = anomalies.period_counts(*_events(spark, base))
    return anomalies.score_periods(anomalies.ctr_history_model(periods))


def load_test_impressions(spark: SparkSession, base: str) -> DataFrame:
    """Seeded impressions as many as the real table, from its first millisecond time."""
    imps = read_impressions(spark, base)
    ts = F.col("event_timestamp")
    n, start = imps.agg(F.count(F.lit(1)), F.min(F.when(ts >= MIN_EPOCH_MS, ts))).first()
    parts = max(1, spark.sparkContext.defaultParallelism)
    return synth.synthesize_impressions(spark, n, start if start is not None else MIN_EPOCH_MS,
                                        partitions=parts)


def seeded_boosts(spark: SparkSession, base: str) -> DataFrame:
    return synth.campaign_boosts(read_impressions(spark, base))


def seeded_clicks(spark: SparkSession, base: str) -> DataFrame:
    imps = read_impressions(spark, base)
    return synth.sample_clicks(cleaning.dedupe_impressions(imps), synth.campaign_boosts(imps))
