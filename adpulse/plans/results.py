"""Stored result tables: creation, idempotent upserts, backfills and read-back.

Result tables are Parquet folders. Writes are idempotent by key, so a rerun
of a job (or a retried task) replaces its own rows instead of adding copies:

* ``upsert_rows`` removes every stored row whose key a computed row has,
  compared null-safely, and adds the computed rows once.
* ``append_new_keys`` adds only computed rows whose key is not stored yet,
  leaving every stored row, copies included, as it was.

Before a table is rewritten in place, the new contents are checkpointed to
the shared checkpoint folder, which cuts the lineage back to the files that
are about to be replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adpulse import schemas
from adpulse.functions import guarded_ratio
from adpulse.operators import cleaning, metrics
from adpulse.operators.quality import has_sound_window
from adpulse.operators.stored import long_results
from adpulse.session import checkpoint_root
from adpulse.sources.tables import table_path


def _key_match(left_keys: list[str], right_prefix: str):
    cond = None
    for k in left_keys:
        c = F.col(k).eqNullSafe(F.col(f"{right_prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def _keys_of(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys]).distinct()


def upsert_rows(stored: DataFrame, computed: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows without a computed key, plus every computed row."""
    kept = stored.join(_keys_of(computed, keys, "_k_"), _key_match(keys, "_k_"), "left_anti")
    return kept.unionByName(computed.select(*stored.columns))


def append_new_keys(stored: DataFrame, computed: DataFrame, keys: list[str]) -> DataFrame:
    """Computed rows whose key no stored row has: what an idempotent append writes."""
    return computed.join(_keys_of(stored, keys, "_k_"), _key_match(keys, "_k_"), "left_anti")


def stored_in_range(stored: DataFrame, rows: DataFrame, time_col: str = "window_start",
                    bounds: tuple | None = None) -> DataFrame:
    """Stored rows within the time range of ``rows`` (or the given ``bounds``), so the
    keys compared against a micro-batch are its own windows, not the table's whole
    history. The range is one small aggregate; Parquet statistics then skip files
    outside it."""
    lo, hi = bounds if bounds is not None else rows.agg(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return stored.limit(0)
    return stored.where(F.col(time_col).between(F.lit(lo), F.lit(hi)))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or no rows when nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_into_table(spark: SparkSession, computed: DataFrame, keys: list[str], schema,
                     source: str, target: str | None = None) -> DataFrame:
    """Upsert ``computed`` into the table at ``source`` and write it to ``target``
    (in place when ``target`` is omitted); returns the table as written.

    The computed rows serve both as keys and as rows, so they are saved once first.
    """
    checkpoint_root(spark)
    merged = upsert_rows(read_or_empty(spark, source, schema), computed.checkpoint(), keys)
    if target in (None, source):
        merged = merged.checkpoint()  # the write below replaces the files it would read
    target = target or source
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def append_to_table(spark: SparkSession, computed: DataFrame, keys: list[str], schema,
                    path: str) -> DataFrame:
    """Append only the computed rows whose key is not stored yet; rerunning adds nothing."""
    stored = stored_in_range(read_or_empty(spark, path, schema), computed)
    append_new_keys(stored, computed, keys).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def ensure_result_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create each missing stored table empty with its declared columns.

    ``mode("ignore")`` writes nothing when the table exists, so existing
    rows are never overwritten or truncated. Returns one row per table with
    its row count and column names.
    """
    parts = []
    for name, (schema, _) in schemas.RESULT_TABLES.items():
        path = table_path(base, name)
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        table = spark.read.parquet(path)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(",".join(table.columns)).alias("columns")))
    return reduce(DataFrame.unionByName, parts)


CTR_KEYS = ["campaign_id", "window_start"]
DEVICE_KEYS = ["device_type", "window_start"]


def backfill_metrics(spark: SparkSession, imps: DataFrame, clicks: DataFrame, target: str) -> DataFrame:
    """Batch backfill of both published metrics into ``target``'s two tables.

    Rows are upserted by key, so a rerun over the same input replaces its
    own rows. Returns both tables as one long table.
    """
    ctr = metrics.ctr_by_campaign(imps, clicks)
    dev = metrics.engagement_by_device(imps, clicks)
    ctr_path = table_path(target, "ctr_by_campaign")
    dev_path = table_path(target, "engagement_by_device")
    merge_into_table(spark, ctr, CTR_KEYS, schemas.CTR_BY_CAMPAIGN, ctr_path)
    merge_into_table(spark, dev, DEVICE_KEYS, schemas.ENGAGEMENT_BY_DEVICE, dev_path)
    return long_results(spark.read.schema(schemas.CTR_BY_CAMPAIGN).parquet(ctr_path),
                        spark.read.schema(schemas.ENGAGEMENT_BY_DEVICE).parquet(dev_path))


def repair_table(spark: SparkSession, computed: DataFrame, keys: list[str], schema, source: str, quarantine: str,
                 target: str | None = None) -> DataFrame:
    """Mend the metric table at ``source`` and write it to ``target`` (in place when omitted); returns it as written.

    Broken rows move to the table at ``quarantine``, the most complete row of each key stays, and computed rows replace
    those of their keys or are added. Ratios are derived from the counts again. A second repair changes nothing, and one
    that is run again after a failure quarantines no row twice.
    """
    checkpoint_root(spark)
    stored = read_or_empty(spark, source, schema)
    broken = stored.where(~has_sound_window())
    append_new_keys(read_or_empty(spark, quarantine, schema), broken, schema.names).checkpoint().write.mode("append").parquet(quarantine)
    best = [c for c in ("impressions", "clicks", "ctr", "window_end") if c in schema.names]
    repaired = upsert_rows(cleaning.largest_per_key(stored.where(has_sound_window()), keys, best), computed.checkpoint(), keys)
    if "ctr" in schema.names:
        repaired = repaired.withColumn("ctr", guarded_ratio("clicks", "impressions"))
    if target in (None, source):
        repaired = repaired.checkpoint()  # the write below replaces the files it would read
    target = target or source
    repaired.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)
