"""Windowed impression and click counts: the published metrics.

All metrics share one plan, ``attributed_counts``, with two shuffles of the
impression rows:

1. Impressions per cell (dimensions and window of rows with a known time):
   a distinct count, which Spark partially aggregates on (cell, id) on the
   map side, so redelivered copies, however many, collapse before the shuffle.
2. Clicks per cell: the projected impressions are inner-joined on impression
   id to the distinct (impression id, click id) pairs, then click ids are
   counted distinct per cell. An inner join lets adaptive execution split a
   skewed partition on either side.
3. The two small per-cell aggregates are unioned and summed, which also
   keeps cells without clicks and treats NULL dimensions as one group.

Counts are exact distinct counts of non-null ids: a repeated id counts once
per cell, an id whose rows fall in several cells counts in each, and a cell
holding only null ids appears with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_ms_to_ntz,
    floor_ms,
    guarded_ratio,
    has_time,
)
from adpulse.operators.attribution import bound_condition, click_pairs

WINDOW_KEY = "_wms"


def placed_impressions(imps: DataFrame, dims: list[str], window_ms: int | None,
                       keep_time: bool = False) -> DataFrame:
    """(dims, window start ms, impression_id[, impression ms]) of rows with a known time."""
    ms = F.col("event_timestamp")
    cols = [F.col(d) for d in dims]
    if window_ms is not None:
        cols.append(floor_ms(ms, window_ms).alias(WINDOW_KEY))
    cols.append(F.col("impression_id"))
    if keep_time:
        cols.append(ms.alias("_its"))
    return imps.where(ms.isNotNull() if window_ms is None else has_time(ms)).select(*cols)


def impression_cells(imps: DataFrame, dims: list[str], window_ms: int | None,
                     keep_time: bool = False) -> DataFrame:
    """Distinct (dims, window start ms, impression_id[, impression ms]) of timed rows."""
    return placed_impressions(imps, dims, window_ms, keep_time).distinct()


def attributed_counts(imps: DataFrame, clicks: DataFrame, dims: list[str],
                      window_ms: int | None = MINUTE_MS, within_ms: int | None = None) -> DataFrame:
    """(dims, [window_start, window_end,] impressions, clicks) per cell.

    ``window_ms=None`` counts over the whole table per dimension value.
    ``within_ms`` limits attribution to clicks made 0..within_ms ms after
    the impression.
    """
    bounded = within_ms is not None
    keys = list(dims) + ([WINDOW_KEY] if window_ms is not None else [])
    placed = placed_impressions(imps, dims, window_ms, keep_time=bounded)
    # Impressions: a single distinct aggregate. Spark combines (cell, id) on
    # the map side, so copies collapse before the one shuffle of this branch.
    imp_counts = placed.groupBy(*keys).agg(F.count_distinct("impression_id").alias("impressions"))
    return combine_counts(imp_counts, attributed_click_counts(imps, clicks, dims, window_ms, within_ms),
                          dims, window_ms)


def attributed_click_counts(imps: DataFrame, clicks: DataFrame, dims: list[str],
                            window_ms: int | None = MINUTE_MS, within_ms: int | None = None) -> DataFrame:
    """(dims, window key, clicks): distinct attributed clicks per cell with a click.

    The projected impressions meet the distinct click pairs in an inner join
    (one shuffle of each side by impression id); a hot id on either side can
    be split by adaptive skew handling, and the join's fan-out is folded
    into the partial (cell, click) aggregate in the same stage.
    """
    bounded = within_ms is not None
    keys = list(dims) + ([WINDOW_KEY] if window_ms is not None else [])
    placed = placed_impressions(imps, dims, window_ms, keep_time=bounded)
    pairs = click_pairs(clicks, keep_time=bounded)
    cond = F.col("impression_id") == F.col("_cimp")
    if bounded:
        cond = cond & bound_condition(F.col("_its"), F.col("_cts"), within_ms)
    hits = placed.join(pairs, cond, "inner")
    return hits.groupBy(*keys).agg(F.count_distinct("click_id").alias("clicks"))


def combine_counts(imp_counts: DataFrame, click_counts: DataFrame, dims: list[str],
                   window_ms: int | None, extra: list[str] | None = None) -> DataFrame:
    """Sum per-cell impression rows (every cell) and click rows (clicked cells).

    A union and one aggregate keep cells without clicks and treat NULL
    dimension values as one group, with no null-safe join. ``extra`` columns
    of ``imp_counts`` are carried through with ``max``.
    """
    keys = list(dims) + ([WINDOW_KEY] if window_ms is not None else [])
    extra = extra or []
    both = (imp_counts.withColumn("clicks", F.lit(0).cast("long"))
            .unionByName(click_counts.withColumn("impressions", F.lit(0).cast("long")),
                         allowMissingColumns=True))
    counts = both.groupBy(*keys).agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        *[F.max(c).alias(c) for c in extra],
    )
    if window_ms is None:
        return counts
    return counts.select(
        *dims,
        epoch_ms_to_ntz(F.col(WINDOW_KEY)).alias("window_start"),
        epoch_ms_to_ntz(F.col(WINDOW_KEY) + F.lit(window_ms)).alias("window_end"),
        "impressions", "clicks", *extra,
    )


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add ``ctr`` = clicks / impressions, 0 when there are no impressions."""
    return counts.withColumn("ctr", guarded_ratio("clicks", "impressions"))


def ctr_by(imps: DataFrame, clicks: DataFrame, dims: list[str], window_ms: int = MINUTE_MS,
           within_ms: int | None = None) -> DataFrame:
    """Impressions, clicks and CTR per dimension values and tumbling window."""
    return with_ctr(attributed_counts(imps, clicks, dims, window_ms, within_ms))


def ctr_by_campaign(imps: DataFrame, clicks: DataFrame, window_ms: int = MINUTE_MS,
                    within_ms: int | None = None) -> DataFrame:
    """The campaign CTR metric: per campaign and one-minute window by default."""
    return ctr_by(imps, clicks, ["campaign_id"], window_ms, within_ms)


def engagement_by_device(imps: DataFrame, clicks: DataFrame, window_ms: int = MINUTE_MS,
                         within_ms: int | None = None) -> DataFrame:
    """The device engagement metric: impressions and clicks, no ratio."""
    return attributed_counts(imps, clicks, ["device_type"], window_ms, within_ms)


def ctr_by_campaign_device(imps: DataFrame, clicks: DataFrame, window_ms: int = MINUTE_MS,
                           within_ms: int | None = None) -> DataFrame:
    """The finest cell both published metrics roll up from."""
    return ctr_by(imps, clicks, ["campaign_id", "device_type"], window_ms, within_ms)


def ctr_by_campaign_daily(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    return ctr_by(imps, clicks, ["campaign_id"], DAY_MS)


def ctr_by_ad_hourly(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    return ctr_by(imps, clicks, ["ad_id"], HOUR_MS)


def ctr_by_browser_daily(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Raw browser strings are kept whole; long user-agent texts form their own groups."""
    return ctr_by(imps, clicks, ["browser"], DAY_MS)


def attribution_bound_gap(imps: DataFrame, clicks: DataFrame, within_ms: int,
                          window_ms: int = MINUTE_MS) -> DataFrame:
    """Campaign windows whose click count shrinks under a ``within_ms`` bound.

    One join computes both counts: each (cell, click) hit records whether
    any of its matches lies within the bound.
    """
    keys = ["campaign_id", WINDOW_KEY]
    cells = impression_cells(imps, ["campaign_id"], window_ms, keep_time=True)
    # Click time may be null: such a click counts unbounded but never bounded.
    pairs = (clicks.where(F.col("impression_id").isNotNull() & F.col("click_id").isNotNull())
             .select(F.col("impression_id").alias("_cimp"), "click_id",
                     F.col("event_timestamp").alias("_cts"))
             .distinct())
    hits = (cells.where(F.col("impression_id").isNotNull())
            .join(pairs, F.col("impression_id") == F.col("_cimp"))
            .select(*keys, "click_id",
                    bound_condition(F.col("_its"), F.col("_cts"), within_ms).alias("_in")))
    per_click = hits.groupBy(*keys, "click_id").agg(F.max(F.coalesce("_in", F.lit(False))).alias("_in"))
    per_cell = (per_click.groupBy(*keys)
                .agg(F.count("click_id").alias("clicks_unbounded"),
                     F.count_if("_in").alias("clicks_bounded"))
                .where(F.col("clicks_unbounded") != F.col("clicks_bounded")))
    imp_counts = (cells.groupBy(*keys).agg(F.count_distinct("impression_id").alias("impressions"))
                  .withColumnRenamed("campaign_id", "_camp").withColumnRenamed(WINDOW_KEY, "_w"))
    joined = per_cell.join(
        imp_counts,
        F.col("campaign_id").eqNullSafe(F.col("_camp")) & (F.col(WINDOW_KEY) == F.col("_w")))
    return joined.select(
        "campaign_id",
        epoch_ms_to_ntz(F.col(WINDOW_KEY)).alias("window_start"),
        "impressions", "clicks_unbounded", "clicks_bounded",
        (F.col("clicks_unbounded") - F.col("clicks_bounded")).alias("lost"),
    )


def windowed_counts_sql(dims: list[str], window_ms: int, within_ms: int | None = None,
                         ratio: bool = True) -> str:
    """DuckDB SQL stating the metric's meaning directly: a left join and COUNT(DISTINCT)."""
    dim_list = ", ".join(f"i.{d}" for d in dims)
    bound = ""
    time_filter = ""
    if within_ms is not None:
        bound = f" AND c.event_timestamp - i.event_timestamp BETWEEN 0 AND {within_ms}"
        time_filter = " AND event_timestamp IS NOT NULL"
    ctr = (",\n       CASE WHEN count(DISTINCT i.impression_id) = 0 THEN 0.0\n"
           "            ELSE count(DISTINCT c.click_id)::DOUBLE / count(DISTINCT i.impression_id) END AS ctr"
           if ratio else "")
    return f"""
WITH i AS (
  SELECT *, event_timestamp - ((event_timestamp % {window_ms}) + {window_ms}) % {window_ms} AS w
  FROM ad_impressions WHERE event_timestamp IS NOT NULL
), c AS (
  SELECT DISTINCT impression_id, click_id, event_timestamp FROM ad_clicks
  WHERE impression_id IS NOT NULL AND click_id IS NOT NULL{time_filter}
)
SELECT {dim_list}, epoch_ms(i.w) AS window_start, epoch_ms(i.w + {window_ms}) AS window_end,
       count(DISTINCT i.impression_id) AS impressions,
       count(DISTINCT c.click_id) AS clicks{ctr}
FROM i LEFT JOIN c ON c.impression_id = i.impression_id{bound}
GROUP BY {dim_list}, i.w
"""


# Reference SQL (DuckDB, tables as views under their own names) for each metric.
CTR_BY_CAMPAIGN_SQL = windowed_counts_sql(["campaign_id"], MINUTE_MS)
CTR_BY_CAMPAIGN_BOUNDED_SQL = windowed_counts_sql(["campaign_id"], MINUTE_MS, within_ms=10_000)
ENGAGEMENT_BY_DEVICE_SQL = windowed_counts_sql(["device_type"], MINUTE_MS, ratio=False)
ENGAGEMENT_BY_DEVICE_BOUNDED_SQL = windowed_counts_sql(["device_type"], MINUTE_MS, within_ms=10_000,
                                                        ratio=False)
CTR_BY_CAMPAIGN_DEVICE_SQL = windowed_counts_sql(["campaign_id", "device_type"], MINUTE_MS)
CTR_BY_CAMPAIGN_DAILY_SQL = windowed_counts_sql(["campaign_id"], DAY_MS)
CTR_BY_AD_HOURLY_SQL = windowed_counts_sql(["ad_id"], HOUR_MS)
CTR_BY_BROWSER_DAILY_SQL = windowed_counts_sql(["browser"], DAY_MS)

ATTRIBUTION_BOUND_GAP_SQL = f"""
WITH u AS ({CTR_BY_CAMPAIGN_SQL}), b AS ({CTR_BY_CAMPAIGN_BOUNDED_SQL})
SELECT u.campaign_id, u.window_start, u.impressions, u.clicks AS clicks_unbounded,
       b.clicks AS clicks_bounded, u.clicks - b.clicks AS lost
FROM u JOIN b ON u.campaign_id IS NOT DISTINCT FROM b.campaign_id AND u.window_start = b.window_start
WHERE u.clicks <> b.clicks
"""
