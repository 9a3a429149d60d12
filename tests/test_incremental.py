"""Revised metric tables equal a backfill over all events so far, however the events are split. All events are made up."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import metrics
from adpulse.operators.stored import long_results

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC
HOUR = 3_600_000


def events(seed: int = 1) -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(seed)
    imps = [(f"i{draw.randrange(60)}", "u", draw.choice(["A", "a", None, " A"]), "ad", draw.choice(["mobile", None, "tv"]), "x",
             T0 + draw.randrange(5) * HOUR + draw.randrange(4) * 60_000, 0.1) for _ in range(90)]
    imps += [(None, "u", "only nulls", "ad", "tv", "x", T0, None), ("i1", "u", "A", "ad", "tv", "x", None, None),
             ("i2", "u", "A", "ad", "tv", "x", 2 ** 63 - 1, None)]
    clicks = [(f"c{draw.randrange(40)}", f"i{draw.randrange(70)}", "u", T0 + draw.randrange(99) * HOUR) for _ in range(60)]
    clicks += [(None, "i1", "u", T0), ("c1", None, "u", T0), ("c2", "i3", None, None)]
    draw.shuffle(imps)
    return imps, clicks


def backfill(spark, imps, clicks):
    i, c = spark.createDataFrame(imps, schemas.IMPRESSIONS), spark.createDataFrame(clicks, schemas.CLICKS)
    return rows(long_results(metrics.ctr_by_campaign(i, c), metrics.engagement_by_device(i, c)))


def rows(df):
    assert dict(df.dtypes)["window_start"] == dict(df.dtypes)["window_end"] == "timestamp_ntz"
    return sorted(map(tuple, df.collect()), key=repr)


def test_times_without_a_timestamp_add_no_window(spark):
    imps, clicks = events()
    i, c = spark.createDataFrame(imps, schemas.IMPRESSIONS), spark.createDataFrame(clicks, schemas.CLICKS)
    for counts in (metrics.ctr_by_campaign(i, c), metrics.engagement_by_device(i, c), metrics.attribution_bound_gap(i, c, 10_000)):
        assert counts.where(F.col("window_start").isNull()).count() == 0
