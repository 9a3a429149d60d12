"""Jobs over the stored per-minute metric tables: dashboard series, cleaning,
retention, reconciliation, merges, backfills and table creation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse import schemas
from adpulse.operators import cleaning, metrics, quality, stored
from adpulse.plans import results
from adpulse.session import scratch_path
from adpulse.sources.tables import read_clicks, read_impressions, read_table, table_path


def _stored_ctr(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_ctr_by_campaign")


def _stored_engagement(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_engagement_by_device")


def campaign_ctr_series(spark: SparkSession, base: str) -> DataFrame:
    return stored.ctr_over_time(_stored_ctr(spark, base))


def device_impression_totals(spark: SparkSession, base: str) -> DataFrame:
    return stored.impressions_per_device(_stored_engagement(spark, base))


def click_series(spark: SparkSession, base: str) -> DataFrame:
    return stored.click_trend(_stored_engagement(spark, base))


def stored_ctr_cleaned(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.dedupe_stored_ctr(_stored_ctr(spark, base))


def stored_engagement_cleaned(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.dedupe_stored_engagement(_stored_engagement(spark, base))


def stored_ctr_hourly(spark: SparkSession, base: str) -> DataFrame:
    return stored.rollup_ctr_hourly(_stored_ctr(spark, base))


def stored_ctr_rule_failures(spark: SparkSession, base: str) -> DataFrame:
    return quality.audit_stored_ctr(_stored_ctr(spark, base))


def stored_totals_agreement(spark: SparkSession, base: str) -> DataFrame:
    return stored.totals_reconcile(_stored_ctr(spark, base), _stored_engagement(spark, base))


def _recomputed_ctr(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ctr_by_campaign(read_impressions(spark, base), read_clicks(spark, base))


def _recomputed_stored_range(spark: SparkSession, base: str) -> DataFrame:
    imps = stored.impressions_in_stored_range(read_impressions(spark, base), _stored_ctr(spark, base))
    return metrics.ctr_by_campaign(imps, read_clicks(spark, base))


def stored_ctr_differences(spark: SparkSession, base: str) -> DataFrame:
    return stored.stored_vs_recomputed(_stored_ctr(spark, base), _recomputed_stored_range(spark, base))


def stored_ctr_gaps(spark: SparkSession, base: str) -> DataFrame:
    return stored.missing_windows(_stored_ctr(spark, base), _recomputed_stored_range(spark, base))


def stored_results_long(spark: SparkSession, base: str) -> DataFrame:
    return stored.long_results(_stored_ctr(spark, base), _stored_engagement(spark, base))


def result_tables_ready(spark: SparkSession, base: str) -> DataFrame:
    return results.ensure_result_tables(spark, base)


def stored_ctr_merged(spark: SparkSession, base: str) -> DataFrame:
    """The stored campaign table upserted with freshly computed rows, written as a new table
    in the shared checkpoint folder (the source folder is left as it is)."""
    target = scratch_path(spark, "stored_ctr_by_campaign")
    return results.merge_into_table(
        spark, _recomputed_ctr(spark, base), results.CTR_KEYS, schemas.CTR_BY_CAMPAIGN,
        source=table_path(base, "stored_ctr_by_campaign"), target=target)


def stored_engagement_merged(spark: SparkSession, base: str) -> DataFrame:
    target = scratch_path(spark, "stored_engagement_by_device")
    computed = metrics.engagement_by_device(read_impressions(spark, base), read_clicks(spark, base))
    return results.merge_into_table(
        spark, computed, results.DEVICE_KEYS, schemas.ENGAGEMENT_BY_DEVICE,
        source=table_path(base, "stored_engagement_by_device"), target=target)


def metrics_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Both published metrics backfilled into fresh result tables."""
    return results.backfill_metrics(spark, read_impressions(spark, base), read_clicks(spark, base),
                                    scratch_path(spark, "backfill"))


def stored_tables_repaired(spark: SparkSession, base: str) -> DataFrame:
    """Both stored tables without broken rows and copies, and up to date with the events.

    The repaired tables and the quarantined rows go to the shared checkpoint folder (the source folder is left as it is).
    """
    imps, clicks = read_impressions(spark, base), read_clicks(spark, base)
    target = scratch_path(spark, "repair")
    repaired = [
        results.repair_table(spark, computed, keys, schemas.TABLES[name], table_path(base, name),
                             quarantine=table_path(target, f"broken_{name}"), target=table_path(target, name))
        for name, computed, keys in [
            ("stored_ctr_by_campaign", metrics.ctr_by_campaign(imps, clicks), results.CTR_KEYS),
            ("stored_engagement_by_device", metrics.engagement_by_device(imps, clicks), results.DEVICE_KEYS)]]
    return stored.long_results(*repaired)
