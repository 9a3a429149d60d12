"""Stored result tables in a relational database, over JDBC.

Needs the database's JDBC driver on the classpath. Window times are
wall-clock values: they are written as TIMESTAMP_NTZ and read back with
``preferTimestampNTZ`` so no time zone shifts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.columns import conform


def read_stored(spark: SparkSession, url: str, table: str, schema=None,
                properties: dict[str, str] | None = None) -> DataFrame:
    df = spark.read.option("preferTimestampNTZ", True).jdbc(url, table, properties=dict(properties or {}))
    return conform(df, schema) if schema is not None else df


def append_stored(df: DataFrame, url: str, table: str, schema,
                  properties: dict[str, str] | None = None) -> None:
    """Append rows given in the table's column order; the caller skips stored keys
    (see ``plans.results.append_new_keys``)."""
    conform(df, schema).write.jdbc(url, table, "append", dict(properties or {}))
