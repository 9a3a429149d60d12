"""Arrival-order behaviour of the streaming metrics, driven step by step.

Each step writes new files with made-up rows and processes everything
available. A flush row (ids that match nothing, far ahead in time) on both
inputs moves the watermark past the real windows; a second flush lets the
next micro-batch close them.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adpulse import schemas
from adpulse.streaming import jobs

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC

IMP_ARROW = pa.schema([(f.name, pa.int64() if f.name == "event_timestamp" else
                        pa.float64() if f.name == "cost" else pa.string()) for f in schemas.IMPRESSIONS.fields])
CLICK_ARROW = pa.schema([(f.name, pa.int64() if f.name == "event_timestamp" else pa.string())
                         for f in schemas.CLICKS.fields])


def imp(iid, sec, campaign="A", device="mobile"):
    return (iid, "u", campaign, "ad", device, "chrome", T0 + int(sec * 1000), 0.1)


def click(cid, iid, sec):
    return (cid, iid, "u", T0 + int(sec * 1000))


def test_named_result_table_shows_rows_written_later(spark, scratch_dir):
    from adpulse.sources.tables import register_stored_table
    one, other, name = f"{scratch_dir}/one", f"{scratch_dir}/other", f"results_{uuid.uuid4().hex}"
    spark.createDataFrame([], "a long").write.parquet(one)
    spark.range(5).toDF("a").write.parquet(other)
    assert register_stored_table(spark, name, one)
    spark.range(3).toDF("a").write.mode("append").parquet(one)
    assert spark.table(name).count() == 3
    assert not register_stored_table(spark, name, other) and spark.table(name).count() == 3
    assert register_stored_table(spark, name, other, replace=True) and spark.table(name).count() == 5
    assert spark.read.parquet(one).count() == 3


def test_short_history_weakens_the_score(spark):
    from adpulse.operators import anomalies
    periods = spark.createDataFrame([("short", 1, 100, 50, 50, 5), ("long", 1, 100, 50, 50_000, 5_000)],
                                    "campaign_id string, period_start int, impressions long, clicks long, "
                                    "prior_impressions long, prior_clicks long")
    z = {r.campaign_id: r.z for r in anomalies.score_periods(periods).collect()}
    assert 3 < z["short"] < z["long"]


def test_streamed_anomaly_scores_match_batch(spark, scratch_dir):
    from pyspark.sql import functions as F

    from adpulse.operators import anomalies
    from adpulse.sources.tables import read_clicks, read_impressions
    from adpulse.streaming.anomalies import score_period_stream
    from conftest import table_dirs

    base = table_dirs()["sf0.01"]
    periods = anomalies.period_counts(read_impressions(spark, base), read_clicks(spark, base))
    batch = anomalies.score_periods(anomalies.ctr_history_model(periods)).toPandas()
    # Closed periods arrive in time order, one day per file.
    folder = f"{scratch_dir}/periods"
    hours = periods.withColumn("_h", F.date_trunc("day", "period_start"))
    for (h,) in hours.select("_h").distinct().orderBy("_h").collect():
        hours.where(F.col("_h") == h).drop("_h").coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(periods.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    q = (score_period_stream(stream).writeStream.format("parquet").option("path", f"{scratch_dir}/scores")
         .option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch_dir}/scores").toPandas()
    key = ["campaign_id", "period_start"]
    m = batch.merge(streamed, on=key, suffixes=("", "_s"))
    assert len(m) == len(batch) == len(streamed)
    assert (m.prior_impressions == m.prior_impressions_s).all() and (m.anomalous == m.anomalous_s).all()
    both = m.expected_clicks.notna()
    assert (both == m.expected_clicks_s.notna()).all()
    assert np.allclose(m.expected_clicks[both], m.expected_clicks_s[both])


def test_scores_of_event_streams_equal_the_batch_scores(spark, scratch_dir):
    from adpulse.operators import anomalies
    from adpulse.streaming.anomalies import start_period_counts, start_period_scores
    # Made-up traffic: three periods of ten minutes, the last with many more clicks; every second row is redelivered.
    imps = [imp(f"i{p}-{k}", 600 * p + k, device=("tv", "mobile")[k % 2]) for p in range(3) for k in range(60)]
    clicks = [click(f"c{p}-{k}", f"i{p}-{k}", 600 * p + k + 3) for p in range(3) for k in range(0, 60, (6, 6, 1)[p])]
    imps, clicks = imps + imps[::2], clicks + clicks[::2]
    imps.sort(key=lambda row: row[6]), clicks.sort(key=lambda row: row[3])
    cuts = [0, 95, 180, len(imps)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        upto = [imps[x - 1][6] if x else 0 for x in (a, b)]
        spark.createDataFrame(imps[a:b], schemas.IMPRESSIONS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/i")
        part = [c for c in clicks if upto[0] < c[3] <= upto[1] or k == 2 and c[3] > upto[1]]
        spark.createDataFrame(part, schemas.CLICKS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/c")
    spark.createDataFrame([imp("flush", 9000, "flush")], schemas.IMPRESSIONS).write.mode("append").parquet(f"{scratch_dir}/i")
    spark.createDataFrame([click("flush", "none", 9000)], schemas.CLICKS).write.mode("append").parquet(f"{scratch_dir}/c")
    streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/{name}")
               for name, schema in (("i", schemas.IMPRESSIONS), ("c", schemas.CLICKS))]
    start_period_counts(*streams, f"{scratch_dir}/counting", f"{scratch_dir}/periods").awaitTermination()
    start_period_scores(spark, f"{scratch_dir}/periods", f"{scratch_dir}/scoring", f"{scratch_dir}/scores").awaitTermination()
    periods = anomalies.period_counts(spark.createDataFrame(imps, schemas.IMPRESSIONS), spark.createDataFrame(clicks, schemas.CLICKS))
    expected = anomalies.score_periods(anomalies.ctr_history_model(periods))
    scores = spark.read.parquet(f"{scratch_dir}/scores").where("campaign_id != 'flush'")
    found, expected = (sorted(map(tuple, df.collect())) for df in (scores, expected))
    assert [row[:6] + row[8:] for row in found] == [row[:6] + row[8:] for row in expected] and len(found) == 3
    assert [row[6:8] for row in found[1:]] == [pytest.approx(row[6:8]) for row in expected[1:]]
    assert [row[8] for row in found] == [False, False, True]
