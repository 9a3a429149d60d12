"""Streaming CTR anomaly scoring: each closed campaign period is judged on arrival.

``start_period_counts`` turns the two event streams into closed periods
(campaign_id, period_start, impressions, clicks) in a folder, and
``start_period_scores`` follows that folder. The file sink's log tells the
second stream which files count, so a retried batch is scored once. The learned model is two running sums per campaign,
kept as streaming state by ``applyInPandasWithState``: every new period is
scored against the CTR of the campaign's earlier periods, then added to the
sums. The Python function sees one campaign's new period rows per
micro-batch (aggregates, not events), and scores match the batch
``anomalies.score_periods`` over the same periods.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adpulse.operators.anomalies import MIN_EXPECTED_CLICKS, Z_THRESHOLD
from adpulse.streaming import metrics as sm

PERIOD = "10 minutes"
PERIOD_SCHEMA = "campaign_id string, period_start timestamp_ntz, impressions long, clicks long"
SCORE_SCHEMA = ("campaign_id string, period_start timestamp_ntz, impressions long, clicks long, "
                "prior_impressions long, prior_clicks long, expected_clicks double, z double, "
                "anomalous boolean")
STATE_SCHEMA = "prior_impressions long, prior_clicks long"


def _score(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    prior_i, prior_c = state.get if state.exists else (0, 0)
    rows = pd.concat(list(batches)).sort_values("period_start")
    imps = rows["impressions"].to_numpy(dtype="int64")
    clicks = rows["clicks"].to_numpy(dtype="int64")
    before_i = prior_i + np.concatenate([[0], np.cumsum(imps)[:-1]])
    before_c = prior_c + np.concatenate([[0], np.cumsum(clicks)[:-1]])
    with np.errstate(divide="ignore", invalid="ignore"):
        expected = np.where(before_i > 0, imps * (before_c / before_i), np.nan)
        z = np.where(expected > 0, (clicks - expected) / np.sqrt(expected * (1 + imps / before_i)), np.nan)
    flagged = (expected >= MIN_EXPECTED_CLICKS) & (np.abs(z) >= Z_THRESHOLD)
    state.update((int(prior_i + imps.sum()), int(prior_c + clicks.sum())))
    yield pd.DataFrame({
        "campaign_id": rows["campaign_id"].to_numpy(), "period_start": rows["period_start"].to_numpy(),
        "impressions": imps, "clicks": clicks, "prior_impressions": before_i, "prior_clicks": before_c,
        "expected_clicks": expected, "z": z, "anomalous": np.nan_to_num(flagged, nan=0).astype(bool),
    })


def score_period_stream(periods: DataFrame) -> DataFrame:
    """Scores for a stream of closed campaign periods, in append mode."""
    # Ship the scoring function by value, so Python workers need only numpy
    # and pandas, not this package on their path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (periods.select("campaign_id", "period_start", "impressions", "clicks")
            .groupBy("campaign_id")
            .applyInPandasWithState(_score, SCORE_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def _append_files(rows: DataFrame, checkpoint: str, path: str, processing_time: str | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()


def start_period_counts(imps: DataFrame, clicks: DataFrame, checkpoint: str, periods: str, delay: str = sm.WATERMARK_DELAY,
                        period: str = PERIOD, processing_time: str | None = None) -> StreamingQuery:
    """Append every campaign's closed periods, counted from two event streams, to the folder ``periods``."""
    counts = sm.period_counts(sm.attributed_stream(imps, clicks, delay), period)
    return _append_files(counts, checkpoint, periods, processing_time)


def start_period_scores(spark: SparkSession, periods: str, checkpoint: str, scores: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Score periods as ``start_period_counts`` appends them, and append the scores to a folder."""
    stream = spark.readStream.schema(PERIOD_SCHEMA).parquet(periods)
    return _append_files(score_period_stream(stream), checkpoint, scores, processing_time)
