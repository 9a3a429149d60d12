"""Intermediate tables on the cluster's shared folder, and the documents table they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import scratch_path


#: Rows that Python gets at once, at most. Texts are long: Spark's default of 10,000 would hold tens of megabytes of them in
#: every buffer on the way, on both sides, and idle Python workers keep what they once took.
BATCH_ROWS = 1_000


def use_short_batches(spark: SparkSession) -> None:
    """Hand rows to Python in short batches for the rest of the session, unless its own are shorter."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A corpus table kept as <name>.parquet under a folder."""
    use_short_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to the shared folder and read it back.

    This cuts lineage: what follows survives lost executors and never repeats the work above it.
    """
    spark = df.sparkSession
    use_short_batches(spark)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
