"""Streaming jobs: metrics, topic ingestion and de-duplication.

Every job takes streaming DataFrames (from Kafka, or from a folder of
files), a checkpoint location for offsets and state, and an output
location; it returns the started ``StreamingQuery``. By default a job runs
with ``availableNow``: it processes everything available in micro-batches
and stops, which is also how a backlog is replayed after a restart.
Continuous operation uses a processing-time trigger instead.
"""

from __future__ import annotations

import threading
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from adpulse import schemas
from adpulse.sources import messages
from adpulse.sources.tables import register_stored_table, register_table
from adpulse.streaming import metrics as sm
from adpulse.streaming.sinks import BatchFn, folder_writer, metric_tables_writer, write_batch_folder

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so large join and window state lives on disk
    instead of executor memory; changelog checkpointing makes each commit write
    only the changes. A join keeps one store per partition instead of four, and
    rows are written without first looking up whether they are new, so progress
    reports don't give the number of rows in state. Call before a query's first
    run: the checkpoint records the provider and the join's layout."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    spark.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")


def start_batches(df: DataFrame, checkpoint: str, batch_fn: BatchFn, name: str | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Hand every micro-batch of a stream to ``batch_fn``."""
    writer = (df.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()


def start_window_metrics(imps: DataFrame, clicks: DataFrame, checkpoint: str, batch_fn: BatchFn,
                         delay: str = sm.WATERMARK_DELAY, within: str = sm.ATTRIBUTION_BOUND,
                         name: str | None = None,
                         processing_time: str | None = None, window: str = sm.WINDOW) -> StreamingQuery:
    """The ids in closed windows of two event streams, handed to ``batch_fn``."""
    ids = sm.window_ids(sm.attributed_stream(imps, clicks, delay, within), window)
    return start_batches(ids, checkpoint, batch_fn, name, processing_time)


def start_metric_tables(imps: DataFrame, clicks: DataFrame, checkpoint: str, ctr_path: str,
                        device_path: str, cells_folder: str | None = None, **kwargs) -> StreamingQuery:
    """Both published metrics from two event streams, appended once per closed window."""
    return start_window_metrics(imps, clicks, checkpoint,
                                metric_tables_writer(ctr_path, device_path, cells_folder), **kwargs)


def start_ad_metrics_job(spark: SparkSession, impression_records: DataFrame, click_records: DataFrame,
                         checkpoint: str, ctr_path: str, device_path: str, quarantine_folder: str,
                         rocksdb_state: bool = True, redefine_results: bool = False, **kwargs) -> list[StreamingQuery]:
    """The whole job: decode both topics, quarantine bad records, and append the
    per-minute campaign and device metrics to the stored tables.

    The sources and result tables are named for SQL; existing definitions
    are kept. When a job is redeployed, ``redefine_results`` makes the result
    names stand for its own tables: no stored row changes, and SQL on the
    names sees every window from the moment it is appended. Join and window
    state live in RocksDB unless ``rocksdb_state`` is False; a checkpoint keeps
    the provider it was created with.
    """
    if rocksdb_state:
        use_rocksdb_state(spark)
    imps = messages.decode_impressions(impression_records)
    clicks = messages.decode_clicks(click_records)
    register_table(spark, "ad_impressions", imps)
    register_table(spark, "ad_clicks", clicks)
    for name, path, schema in [("ctr_by_campaign", ctr_path, schemas.CTR_BY_CAMPAIGN),
                               ("engagement_by_device", device_path, schemas.ENGAGEMENT_BY_DEVICE)]:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        register_stored_table(spark, name, path, replace=redefine_results)
    bad = (messages.quarantine(impression_records, schemas.IMPRESSION_FIELDS)
           .unionByName(messages.quarantine(click_records, schemas.CLICK_FIELDS)))
    quarantine_query = start_batches(bad, f"{checkpoint}/quarantine",
                                     folder_writer(quarantine_folder, lambda b: b), None, kwargs.get("processing_time"))
    metrics_query = start_metric_tables(imps, clicks, f"{checkpoint}/metrics", ctr_path, device_path, **kwargs)
    return [metrics_query, quarantine_query]


def start_ingest(records: DataFrame, fields: dict[str, str], checkpoint: str, typed_folder: str,
                 quarantine_folder: str, processing_time: str | None = None) -> StreamingQuery:
    """Decode a topic stream into a typed table and a quarantine table.

    Each micro-batch is classified once; valid rows and bad records go to
    the batch's own sub-folders, so a retried batch replaces them and a
    restart from the checkpoint neither loses nor repeats a record.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = messages.classify(batch, fields).persist()
        try:
            write_batch_folder(messages.typed_rows(classified, fields), typed_folder, batch_id)
            write_batch_folder(messages.quarantined_records(classified), quarantine_folder, batch_id)
        finally:
            classified.unpersist()
    return start_batches(records, checkpoint, write, None, processing_time)


def start_dedupe_impressions(records: DataFrame, checkpoint: str, output: str,
                             delay: str = sm.WATERMARK_DELAY,
                             processing_time: str | None = None) -> StreamingQuery:
    """Decoded impressions with redelivered ids dropped within the watermark.

    State holds each id only until the watermark passes its time plus the
    delay, so it stays bounded however long the stream runs.
    """
    decoded = messages.decode_impressions(records).where(
        F.col("impression_id").isNotNull() & F.col("event_timestamp").isNotNull())
    deduped = decoded.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["impression_id"])
    writer = (deduped.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()


class DroppedRows(StreamingQueryListener):
    """Input rows that stateful operators dropped as too late, added up as each micro-batch reports them.

    Register it with ``spark.streams.addListener`` before the queries start. A query's own list of recent
    progress is no substitute: it forgets all but the last micro-batches.
    """

    def __init__(self) -> None:
        self._rows: Counter[str] = Counter()
        self._ended: defaultdict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._rows[str(event.progress.runId)] += sum(
            op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def total(self, query: StreamingQuery, timeout: float = 60) -> int:
        """Rows dropped in one run of a query that has ended; waits until its last report is in."""
        if not self._ended[str(query.runId)].wait(timeout):
            raise TimeoutError("the query still runs, or the listener was added after it started")
        return self._rows[str(query.runId)]
