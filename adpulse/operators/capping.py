"""Replay of impressions under a frequency cap per user and campaign."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import DAY_MS
from adpulse.operators.attribution import click_pairs

CAPS = range(1, 11)
_MOMENT = ["user_id", "campaign_id", "event_timestamp"]


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many impressions every cap serves, for each moment in which some cap blocks one.

    Moments come sorted by user, campaign and time. Only the times that still count towards a cap are kept, ten at most
    for the largest.
    """
    pair, recent = None, []
    for batch in batches:
        kept, served = [], []
        for at, (user, campaign, time, shown) in enumerate(zip(*(column.to_pylist() for column in batch.columns))):
            if (user, campaign) != pair:
                pair, recent = (user, campaign), [deque() for _ in CAPS]
            now = []
            for cap, times in zip(CAPS, recent):
                while times and time - times[0] >= DAY_MS:
                    times.popleft()
                now.append(min(shown, cap - len(times)))
                times.extend([time] * now[-1])
            if min(now) < shown:
                kept.append(at)
                served.append(now)
        moments = batch.take(pa.array(kept, pa.int64())).columns[:3]
        yield pa.RecordBatch.from_arrays([*moments, pa.array(served, pa.list_(pa.int8()))], [*_MOMENT, "_served"])


def _per_cap(rows: DataFrame, **counts) -> DataFrame:
    """One row per cap with the given aggregates, each a function of whether that cap blocks a row."""
    blocked = {cap: F.coalesce(F.col("_place") > F.col("_served")[cap - 1], F.lit(False)) for cap in CAPS}
    return rows.agg(F.array(*[
        F.struct(F.lit(cap).alias("cap"), *[count(blocked[cap]).alias(name) for name, count in counts.items()]) for cap in CAPS
    ]).alias("_caps")).select(F.inline("_caps"))


def _spend(blocked: Column) -> Column:
    return F.coalesce(F.sum(F.when(blocked, F.col("cost"))), F.lit(0.0))


def frequency_cap_simulation(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions served and blocked, and clicks and spend blocked, for caps of 1 to 10 in any 24 hours.

    ``imps`` holds one row per impression id (see ``dedupe_impressions``). An impression is blocked when ``cap`` earlier
    ones of its user and campaign were served in the 24 hours before it. Impressions without a user, campaign or time are
    left out.

    A cap depends on what it served before, so one pair of user and campaign is replayed in order. What is replayed is one
    small row for each moment of a pair, sorted on disk, with ten times in memory. All work on single impressions is
    spread by user, campaign and time.
    """
    placed = (imps.select(*_MOMENT, "impression_id", "cost")
              .where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull() & F.col("event_timestamp").isNotNull()))
    # At most ten of one moment can be served under any cap.
    moments = placed.groupBy(*_MOMENT).agg(F.least(F.count(F.lit(1)), F.lit(max(CAPS))).cast("int").alias("_shown"))
    replayed = (moments.repartition("user_id", "campaign_id").sortWithinPartitions(*_MOMENT)
                .mapInArrow(_replay, "user_id string, campaign_id string, event_timestamp long, _served array<tinyint>"))
    # Ids differ, so cost decides nothing. But with it both uses of the numbered impressions read the same columns, and Spark
    # shuffles them once for both.
    numbered = placed.withColumn("_place", F.row_number().over(Window.partitionBy(*_MOMENT).orderBy("impression_id", "cost")))
    shown = _per_cap(numbered.join(replayed, _MOMENT, "left"), served=lambda b: F.count_if(~b), blocked=F.count_if, blocked_spend=_spend)
    # Clicks matter only where some cap blocks, so only those impressions go on to meet them.
    hits = numbered.join(replayed, _MOMENT).join(click_pairs(clicks), F.col("impression_id") == F.col("_cimp"))
    # A click id can name several impressions: it counts once for each cap that blocks any of them.
    lowest = F.transform("_served", lambda served: F.col("_place") - served)
    by_click = hits.select("click_id", lowest.alias("_over")).groupBy("click_id").agg(
        *[F.max(F.col("_over")[cap - 1]).alias(f"_{cap}") for cap in CAPS])
    missed = by_click.agg(F.array(*[
        F.struct(F.lit(cap).alias("cap"), F.count_if(F.col(f"_{cap}") > 0).alias("blocked_clicks")) for cap in CAPS
    ]).alias("_caps")).select(F.inline("_caps"))
    return shown.join(missed, "cap").select("cap", "served", "blocked", "blocked_clicks", "blocked_spend")
