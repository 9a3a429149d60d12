"""A model of how likely an impression is to be clicked."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import MINUTE_MS

# Values of these columns share 2^16 weights, so the model's size does not depend on how many ads there are.
TRAITS = ["campaign_id", "ad_id", "device_type", "browser"]
WEIGHTS = 1 << 16
LEAST_CHANCE = 1e-6


def with_outcome(imps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, one row per id, with whether any click names them."""
    named = clicks.where(F.col("impression_id").isNotNull()).select("impression_id", F.lit(True).alias("clicked")).distinct()
    return imps.join(named, "impression_id", "left").withColumn("clicked", F.coalesce("clicked", F.lit(False)))


def time_not_exceeded_by(rows: DataFrame, tenths: int) -> int | None:
    """The smallest ``event_timestamp`` that at least ``tenths`` of ten rows do not exceed; None without rows.

    Rows are counted by minute, then by millisecond within the one minute that holds the answer.
    """
    needed = (rows.count() * tenths + 9) // 10
    before, found = 0, None
    for size in (MINUTE_MS, 1):
        counts = rows.groupBy(F.expr(f"event_timestamp div {size}").alias("step")).agg(F.count(F.lit(1)).alias("n"))
        reached = counts.withColumn("upto", before + F.sum("n").over(Window.orderBy("step")))
        first = reached.where(F.col("upto") >= needed).orderBy("step").first()
        if first is None:
            return None
        found, before = first["step"], first["upto"] - first["n"]
        rows = rows.where(F.expr(f"event_timestamp div {size}") == found)
    return found


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the chance of a click to an impression's campaign, ad, device and browser.

    The penalty falls on the weights as they are, so a value that few impressions have hardly moves their chances.
    """
    hasher = FeatureHasher(inputCols=TRAITS, outputCol="_features", numFeatures=WEIGHTS)
    fit = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chances", regParam=0.001,
                             standardization=False, maxIter=30)
    return Pipeline(stages=[hasher, fit]).fit(labelled.withColumn("_label", F.col("clicked").cast("double")))


def score(model: PipelineModel, imps: DataFrame) -> DataFrame:
    """The chance of a click, above 0 and below 1. Unseen and null values leave it to the impression's other columns."""
    chance = vector_to_array("_chances")[1]
    return model.transform(imps).select(
        "impression_id", "clicked", F.greatest(F.lit(LEAST_CHANCE), F.least(F.lit(1 - LEAST_CHANCE), chance)).alias("probability"))
