"""Laws and brute-force checks for queries without an exact reference SQL."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from conftest import table_dirs
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import anomalies, audience, cleaning, delays, metrics
from adpulse.operators.attribution import matched_delays
from adpulse.plans import event_jobs, results, stored_jobs
from adpulse.sources.tables import read_clicks, read_impressions, read_table

BASE = table_dirs()["sf0.01"]


@pytest.fixture(scope="module")
def events(spark):
    return read_impressions(spark, BASE), read_clicks(spark, BASE)


def _within(approx, exact, rel=0.05):
    return (exact == 0 and approx == 0) or abs(approx - exact) <= math.ceil(rel * exact)


def test_approx_ctr_within_stated_error(events):
    exact = metrics.ctr_by_campaign(*events).toPandas()
    approx = audience.approx_ctr_by_campaign(*events).toPandas()
    m = exact.merge(approx, on=["campaign_id", "window_start"], how="outer", suffixes=("", "_a"),
                    indicator=True)
    assert (m["_merge"] == "both").all()
    assert all(_within(a, e) for a, e in zip(m.impressions_a, m.impressions))
    assert all(_within(a, e) for a, e in zip(m.clicks_a, m.clicks))
    assert (m.window_end == m.window_end_a).all()


def test_approx_reach_within_stated_error(events):
    exact = audience.unique_users_by_campaign(events[0]).toPandas()
    approx = audience.approx_unique_users_by_campaign(events[0]).toPandas()
    m = exact.merge(approx, on=["campaign_id", "day"], how="outer", suffixes=("", "_a"), indicator=True)
    assert (m["_merge"] == "both").all()
    assert all(_within(a, e) for a, e in zip(m.users_a, m.users))


def test_small_groups_keep_small_sketches(spark):
    """A sketch that grows with its values still tells a few hundred of them apart; empty text is a value."""
    per_group, groups = 400, 20
    imps = spark.range(per_group * groups).selectExpr(
        "concat('c', id % 20) AS campaign_id", "if(id < 20, '', concat('i', id)) AS impression_id", "concat('u', id) AS user_id",
        "1704067200000L AS event_timestamp")
    clicks = spark.createDataFrame([("", "i20", "u", 1704067200000)], schemas.CLICKS)
    found = audience.approx_ctr_by_campaign(imps, clicks).collect()
    assert [r["impressions"] for r in found] == [per_group] * groups and sum(r["clicks"] for r in found) == 1
    assert [r["users"] for r in audience.approx_unique_users_by_campaign(imps).collect()] == [per_group] * groups


def test_delay_quantiles_rank_error(events):
    got = delays.approx_click_delay_quantiles(*events).toPandas().set_index("campaign_id", drop=False)
    matches = matched_delays(*events, ["campaign_id"]).toPandas()
    for camp, g in matches.groupby("campaign_id", dropna=False):
        row = got[got.campaign_id.isna()].iloc[0] if pd.isna(camp) else got.loc[camp]
        values = np.sort(g.delay_ms.to_numpy())
        n = len(values)
        assert row.matches == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            ranks = np.nonzero(values == row[col])[0] + 1
            assert len(ranks) and min(abs(r - q * n) for r in ranks) <= tol


def test_anomalies_match_brute_force(events):
    imps, clicks = events
    got = anomalies.campaign_ctr_anomalies(imps, clicks).toPandas()
    periods = anomalies.period_counts(imps, clicks).toPandas()
    named = imps.where(F.col("campaign_id").isNotNull())
    base = metrics.attributed_counts(named, clicks, ["campaign_id"], window_ms=None).toPandas()
    base = base.assign(b=base.clicks / base.impressions.replace(0, np.nan))[["campaign_id", "b"]]
    p = periods.merge(base, on="campaign_id")
    p["expected_clicks"] = p.impressions * p.b
    p = p[p.expected_clicks >= 5]
    p["z"] = (p.clicks - p.expected_clicks) / np.sqrt(p.expected_clicks)
    want = p[(p.z >= 3) | (p.z <= -3)]
    assert sorted(zip(got.campaign_id, got.period_start)) == sorted(zip(want.campaign_id, want.period_start))
    assert set(got.direction) <= {"high", "low"}


def test_history_model_uses_only_earlier_periods(events):
    periods = anomalies.period_counts(*events)
    scored = anomalies.score_periods(anomalies.ctr_history_model(periods)).toPandas()
    for _, g in scored.sort_values("period_start").groupby("campaign_id"):
        assert (g.prior_impressions.to_numpy() == np.concatenate([[0], np.cumsum(g.impressions)[:-1]])).all()


def test_stored_cleaning_is_idempotent(spark):
    stored = read_table(spark, BASE, "stored_ctr_by_campaign")
    once = cleaning.dedupe_stored_ctr(stored)
    assert once.exceptAll(cleaning.dedupe_stored_ctr(once)).count() == 0
    dev = cleaning.dedupe_stored_engagement(read_table(spark, BASE, "stored_engagement_by_device"))
    assert dev.exceptAll(cleaning.dedupe_stored_engagement(dev)).count() == 0


def test_merge_twice_gives_the_same_table(spark, scratch_dir, events):
    computed = metrics.ctr_by_campaign(*events)
    src = f"{BASE}/stored_ctr_by_campaign.parquet"
    first = results.merge_into_table(spark, computed, results.CTR_KEYS, schemas.CTR_BY_CAMPAIGN,
                                     source=src, target=f"{scratch_dir}/merged").toPandas()
    second = results.merge_into_table(spark, computed, results.CTR_KEYS, schemas.CTR_BY_CAMPAIGN,
                                      source=f"{scratch_dir}/merged").toPandas()
    cols = list(first.columns)
    pd.testing.assert_frame_equal(first.sort_values(cols).reset_index(drop=True),
                                  second.sort_values(cols).reset_index(drop=True))


def test_backfill_rerun_adds_no_copies(spark, scratch_dir, events):
    once = results.backfill_metrics(spark, *events, scratch_dir).count()
    twice = results.backfill_metrics(spark, *events, scratch_dir)
    assert twice.count() == once
    assert twice.groupBy("metric", "dimension", "window_start").count().where("count > 1").count() == 0


def test_ensure_result_tables_creates_only_missing(spark, scratch_dir):
    out = results.ensure_result_tables(spark, scratch_dir).collect()
    assert {(r.table_name, r.rows) for r in out} == {("stored_ctr_by_campaign", 0),
                                                     ("stored_engagement_by_device", 0)}
    assert {r.columns for r in out} == {
        "campaign_id,window_start,window_end,impressions,clicks,ctr",
        "device_type,window_start,window_end,impressions,clicks"}
    kept = stored_jobs.result_tables_ready(spark, BASE).collect()
    assert {r.rows for r in kept} == {read_table(spark, BASE, n).count() for n in schemas.RESULT_TABLES}


def test_idempotent_append_skips_stored_keys(spark, scratch_dir, events):
    computed = metrics.ctr_by_campaign(*events, within_ms=10_000)
    path = f"{scratch_dir}/target"
    read_table(spark, BASE, "stored_ctr_by_campaign").write.parquet(path)
    start = spark.read.parquet(path).count()
    results.append_to_table(spark, computed, results.CTR_KEYS, schemas.CTR_BY_CAMPAIGN, path)
    after_one = spark.read.parquet(path).count()
    results.append_to_table(spark, computed, results.CTR_KEYS, schemas.CTR_BY_CAMPAIGN, path)
    assert spark.read.parquet(path).count() == after_one > start


def test_campaign_totals_roll_up_from_cells(spark):
    # Law: where every impression id has one campaign and device, cells sum to campaigns.
    imps = read_impressions(spark, BASE)
    single = (imps.groupBy("impression_id")
              .agg(F.count_distinct(F.coalesce("campaign_id", F.lit("~")),
                                    F.coalesce("device_type", F.lit("~"))).alias("n"))
              .where("n = 1").select("impression_id"))
    clean = imps.join(single, "impression_id")
    clicks = read_clicks(spark, BASE)
    cells = metrics.ctr_by_campaign_device(clean, clicks).groupBy("campaign_id", "window_start").agg(
        F.sum("impressions").alias("i"), F.sum("clicks").alias("c"))
    camp = metrics.ctr_by_campaign(clean, clicks).select("campaign_id", "window_start",
                                                          F.col("impressions").alias("i"),
                                                          F.col("clicks").alias("c"))
    assert cells.exceptAll(camp).count() == 0 and camp.exceptAll(cells).count() == 0


def test_synthesis_job_matches_the_real_table_size(spark):
    n = read_impressions(spark, BASE).count()
    assert event_jobs.load_test_impressions(spark, BASE).count() == n
