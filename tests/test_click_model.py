"""The click model on later impressions. All events are made up."""

from __future__ import annotations

import math
import random

import pytest

from adpulse import schemas
from adpulse.operators import click_model
from adpulse.plans import event_jobs

T0 = 1_704_067_200_000


def save(spark, folder, imps, clicks):
    spark.createDataFrame(imps, schemas.IMPRESSIONS).write.parquet(f"{folder}/ad_impressions.parquet")
    spark.createDataFrame(clicks, schemas.CLICKS).write.parquet(f"{folder}/ad_clicks.parquet")


def loss(rows, chance=None):
    chances = [(r["clicked"], r["probability"] if chance is None else chance) for r in rows]
    return -sum(math.log(p if clicked else 1 - p) for clicked, p in chances) / len(chances)


def test_campaigns_tell_later_clicks(spark, scratch_dir):
    draw = random.Random(4)
    rates = {"c1": 0.5, "c2": 0.05, None: 0.2}
    imps, clicks = [], []
    for k in range(6000):
        campaign = draw.choice(list(rates))
        imps.append((f"i{k}", None, campaign, None, draw.choice(["mobile", None]), f"b{k}" if k > 5900 else "b", T0 + 7 * k, None))
        if draw.random() < rates[campaign]:
            clicks += [(None, f"i{k}", None, None)] * 2
    save(spark, scratch_dir, imps, clicks)
    rows = event_jobs.click_chances(spark, scratch_dir).collect()
    named = {c[1] for c in clicks}
    assert {r["impression_id"]: r["clicked"] for r in rows} == {f"i{k}": f"i{k}" in named for k in range(4800, 6000)}
    assert all(0 < r["probability"] < 1 for r in rows)
    assert loss(rows) < 0.9 * loss(rows, sum(f"i{k}" in named for k in range(4800)) / 4800)


@pytest.mark.parametrize("shown,clicked", [(0, 0), (1, 1), (10, 0), (10, 10)])
def test_one_sided_outcomes_still_give_chances(spark, scratch_dir, shown, clicked):
    save(spark, scratch_dir, [(f"i{k}", None, "c", None, None, None, T0 + k, None) for k in range(shown)],
         [(f"k{k}", f"i{k}", None, None) for k in range(clicked)])
    rows = event_jobs.click_chances(spark, scratch_dir).collect()
    assert len(rows) == shown // 5 and all(0 < r["probability"] < 1 for r in rows)


def test_cutoff_is_exact(spark):
    draw = random.Random(6)
    for times in ([5], [3, 3, 3, 9], [draw.randrange(10 ** 6) for _ in range(997)], [T0] * 8 + [T0 + 1] * 2, [T0] * 7 + [T0 + 1] * 3):
        expected = min(t for t in times if 10 * sum(s <= t for s in times) >= 8 * len(times))
        assert click_model.time_not_exceeded_by(spark.createDataFrame([(t,) for t in times], "event_timestamp long"), 8) == expected
