"""Detection of campaign periods whose clicks stray from what CTR predicts.

Two detectors work on per-campaign, 10-minute period counts (the period of
the campaign click multipliers):

* ``campaign_ctr_anomalies`` compares each period with the campaign's CTR
  over the whole table, for after-the-fact review.
* ``ctr_history_model`` / ``score_periods`` learn each campaign's CTR from
  the periods *before* the one being scored, so a period can be judged the
  moment it closes. The learned state is two running sums per campaign,
  which is what a streaming job keeps between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import PERIOD_MS
from adpulse.operators.metrics import windowed_counts_sql, attributed_counts
from adpulse.operators.synth import OUTLIER_HIGH, OUTLIER_LOW

Z_THRESHOLD = 3.0
MIN_EXPECTED_CLICKS = 5.0


def period_counts(imps: DataFrame, clicks: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Impressions and clicks per non-null campaign and period (period_start)."""
    named = imps.where(F.col("campaign_id").isNotNull())
    return (attributed_counts(named, clicks, ["campaign_id"], period_ms)
            .withColumnRenamed("window_start", "period_start").drop("window_end"))


def _flag(scored: DataFrame) -> DataFrame:
    z = (F.col("clicks") - F.col("expected_clicks")) / F.sqrt("expected_clicks")
    return (scored.where(F.col("expected_clicks") >= MIN_EXPECTED_CLICKS)
            .withColumn("z", z)
            .withColumn("direction", F.when(F.col("z") >= Z_THRESHOLD, F.lit("high"))
                        .when(F.col("z") <= -Z_THRESHOLD, F.lit("low"))))


def campaign_ctr_anomalies(imps: DataFrame, clicks: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Periods whose clicks are at least 3 standard deviations (Poisson) off the
    campaign's whole-table CTR, among periods expecting at least 5 clicks."""
    periods = period_counts(imps, clicks, period_ms)
    named = imps.where(F.col("campaign_id").isNotNull())
    baseline = (attributed_counts(named, clicks, ["campaign_id"], window_ms=None)
                .select(F.col("campaign_id").alias("_camp"),
                        F.try_divide(F.col("clicks"), F.col("impressions")).alias("_base")))
    scored = (periods.join(baseline, F.col("campaign_id") == F.col("_camp"))
              .withColumn("expected_clicks", F.col("impressions") * F.col("_base")))
    return (_flag(scored).where(F.col("direction").isNotNull())
            .select("campaign_id", "period_start", "impressions", "clicks", "expected_clicks", "z",
                    "direction"))


def ctr_history_model(periods: DataFrame) -> DataFrame:
    """Per campaign and period, the impressions and clicks of all earlier periods.

    The window runs over one campaign's *period rows* (one per 10 minutes),
    not its events, so its size is bounded by the time span, however busy
    the campaign.
    """
    before = (Window.partitionBy("campaign_id").orderBy("period_start")
              .rowsBetween(Window.unboundedPreceding, -1))
    return periods.select(
        "*",
        F.coalesce(F.sum("impressions").over(before), F.lit(0)).cast("long").alias("prior_impressions"),
        F.coalesce(F.sum("clicks").over(before), F.lit(0)).cast("long").alias("prior_clicks"))


def score_periods(with_history: DataFrame) -> DataFrame:
    """Score each period against the CTR learned from earlier periods.

    The variance is that of the period's clicks plus that of the learned CTR,
    so a short history weakens the score instead of removing it. Periods with
    too few expected clicks are scored but never flagged.
    """
    prior_ctr = F.try_divide(F.col("prior_clicks"), F.col("prior_impressions"))
    expected = F.col("impressions") * prior_ctr
    spread = F.sqrt(F.col("expected_clicks") * (1 + F.col("impressions") / F.col("prior_impressions")))
    z = (F.col("clicks") - F.col("expected_clicks")) / spread
    scored = (with_history
              .withColumn("expected_clicks", expected)
              .withColumn("z", F.when(F.col("expected_clicks") > 0, z)))
    flagged = (F.col("expected_clicks") >= MIN_EXPECTED_CLICKS) & (F.abs(F.col("z")) >= Z_THRESHOLD)
    return scored.select(
        "campaign_id", "period_start", "impressions", "clicks", "prior_impressions", "prior_clicks",
        "expected_clicks", "z", F.coalesce(flagged, F.lit(False)).alias("anomalous"))


def detector_backtest(imps: DataFrame, clicks: DataFrame, boosts: DataFrame) -> DataFrame:
    """How the history model judges periods whose outliers are known.

    ``boosts`` names the outliers planted in the clicks (see ``synth.campaign_boosts``). Per kind of period, high, low or
    none: its number, and how many of them score at least Z_THRESHOLD above or below what the history predicts.
    """
    scored = score_periods(ctr_history_model(period_counts(imps, clicks)))
    planted = boosts.where("outlier").select(
        F.col("campaign_id").alias("_camp"), F.col("period_start").alias("_start"),
        F.when(F.col("boost") >= OUTLIER_HIGH[0], "high").when(F.col("boost") <= OUTLIER_LOW[1], "low").alias("_kind"))
    matched = scored.join(planted, (F.col("campaign_id") == F.col("_camp")) & (F.col("period_start") == F.col("_start")), "left")
    return (matched.groupBy(F.coalesce("_kind", F.lit("none")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("periods"), F.count_if(F.col("z") >= Z_THRESHOLD).alias("flagged_high"),
                 F.count_if(F.col("z") <= -Z_THRESHOLD).alias("flagged_low")))


_PERIODS_SQL = f"""
SELECT campaign_id, window_start AS period_start, impressions, clicks
FROM ({windowed_counts_sql(["campaign_id"], PERIOD_MS, ratio=False)})
WHERE campaign_id IS NOT NULL
"""

# Reference SQL (DuckDB) for both detectors.
CAMPAIGN_CTR_ANOMALIES_SQL = f"""
WITH p AS ({_PERIODS_SQL}),
b AS (
  SELECT i.campaign_id, count(DISTINCT c.click_id)::DOUBLE / nullif(count(DISTINCT i.impression_id), 0) AS base
  FROM ad_impressions i
  LEFT JOIN (SELECT DISTINCT impression_id, click_id FROM ad_clicks
             WHERE impression_id IS NOT NULL AND click_id IS NOT NULL) c ON c.impression_id = i.impression_id
  WHERE i.event_timestamp IS NOT NULL AND i.campaign_id IS NOT NULL
  GROUP BY 1
), s AS (
  SELECT p.*, p.impressions * b.base AS expected_clicks FROM p JOIN b USING (campaign_id)
)
SELECT campaign_id, period_start, impressions, clicks, expected_clicks,
       (clicks - expected_clicks) / sqrt(expected_clicks) AS z,
       CASE WHEN (clicks - expected_clicks) / sqrt(expected_clicks) >= {Z_THRESHOLD} THEN 'high' ELSE 'low' END
         AS direction
FROM s
WHERE expected_clicks >= {MIN_EXPECTED_CLICKS}
  AND abs((clicks - expected_clicks) / sqrt(expected_clicks)) >= {Z_THRESHOLD}
"""

CTR_ANOMALY_MODEL_SQL = f"""
WITH p AS ({_PERIODS_SQL}),
h AS (
  SELECT *, coalesce(sum(impressions) OVER w, 0)::BIGINT AS prior_impressions,
            coalesce(sum(clicks) OVER w, 0)::BIGINT AS prior_clicks
  FROM p
  WINDOW w AS (PARTITION BY campaign_id ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), e AS (
  SELECT *, CASE WHEN prior_impressions > 0
                 THEN impressions * (prior_clicks::DOUBLE / prior_impressions) END AS expected_clicks
  FROM h
), s AS (
  SELECT *, CASE WHEN expected_clicks > 0 THEN (clicks - expected_clicks)
                 / sqrt(expected_clicks * (1 + impressions::DOUBLE / prior_impressions)) END AS z
  FROM e
)
SELECT campaign_id, period_start, impressions, clicks, prior_impressions, prior_clicks, expected_clicks, z,
       coalesce(expected_clicks >= {MIN_EXPECTED_CLICKS} AND abs(z) >= {Z_THRESHOLD}, false) AS anomalous
FROM s
"""
