"""Readers for the event tables and stored result tables.

Tables are Parquet folders or files named ``<table>.parquet`` under a base
path. They are read with their declared schema so that a changed file can
never silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a known table with its declared schema, or any other table as stored."""
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(table_path(base, name))


def read_impressions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_impressions")


def read_clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_clicks")


def read_messages(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Topic records kept as a table (``impression_messages`` or ``click_messages``)."""
    return read_table(spark, base, name)


def register_table(spark: SparkSession, name: str, df: DataFrame, replace: bool = False) -> bool:
    """Name a DataFrame for SQL.

    With ``replace=False`` an existing definition is kept, as a job that is
    resubmitted must not redefine sources other jobs already use. Returns
    True when the name was (re)defined.
    """
    if not replace and spark.catalog.tableExists(name):
        return False
    df.createOrReplaceTempView(name)
    return True


def register_stored_table(spark: SparkSession, name: str, path: str, replace: bool = False) -> bool:
    """Name the Parquet table at ``path`` for SQL; each query reads the files it has by then.

    Existing definitions are kept unless ``replace`` is True. Either way no stored row changes. Returns
    True when the name was (re)defined.
    """
    if not replace and spark.catalog.tableExists(name):
        return False
    # A view made from SQL text lists the files anew at each use; one made from a DataFrame keeps its first list.
    quoted_name, quoted_path = (part.replace("`", "``") for part in (name, path))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{quoted_name}` AS SELECT * FROM parquet.`{quoted_path}`")
    return True
