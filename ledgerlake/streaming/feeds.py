"""Streaming ingestion of the order change feed and streaming aggregates over it.

Sources are file streams over a landing folder. Every query keeps its
progress in a checkpoint folder, so a stopped query restarts where it left
off: file sinks commit each micro-batch exactly once, and the update-mode
aggregates write each micro-batch's updated totals into a log folder named by
batch id, which a retried batch overwrites rather than appends to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.changes import ORDER_EVENT_COLUMNS, event_is_valid

ORDER_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])

BRONZE_SCHEMA = T.StructType([*ORDER_EVENT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

# How late an event may arrive after it happened and still be counted.
LATE_EVENT_DELAY = "11 days"


def single_file_glob(folder: str, name: str) -> str:
    """A glob matching exactly ``<folder>/<name>.parquet``; file streams read globs or folders."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order change feed as a stream of Parquet files, in arrival order."""
    reader = spark.readStream.schema(ORDER_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def accepted_stream(events: DataFrame, watermark_column: str, delay: str) -> DataFrame:
    """Valid events with redelivered copies dropped.

    Copies are identical in every column, so they share the watermark
    column's value; the deduplication state for an event id is kept until
    the watermark passes it by ``delay``.
    """
    return (events.where(event_is_valid())
            .withWatermark(watermark_column, delay)
            .dropDuplicatesWithinWatermark(["event_id"]))


def _append_new_events(table_path: str):
    """Write a micro-batch's valid events that the table doesn't hold yet, in the order in which they came in.

    Redelivered copies are identical in every column, so a copy's original
    came in at the same time. Files are sorted by that time, and a scan for the
    batch's time span skips all others by their statistics. A batch that runs
    again after a stop ignores and overwrites its own earlier output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.where(event_is_valid()).dropDuplicates(["event_id"]).select(*ORDER_EVENT_COLUMNS)
        if batch_id:
            first, last = events.agg(F.unix_micros(F.min("ingest_time")), F.unix_micros(F.max("ingest_time"))).first()
            stored = spark.read.schema(BRONZE_SCHEMA).parquet(table_path).where(F.col("batch_id") < batch_id)
            same_time = F.col("ingest_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))) | F.col("ingest_time").isNull()
            events = events.join(stored.where(same_time).select("event_id"), "event_id", "left_anti")
        (events.repartitionByRange("ingest_time", "event_id").sortWithinPartitions("ingest_time")
         .write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))
    return write


def run_bronze(spark: SparkSession, source: str, table_path: str, quarantine_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Append accepted, deduplicated events to the bronze table and rejected ones to a quarantine.

    Runs until the available input is processed; rerunning resumes from the
    checkpoint without losing or repeating events. Events may arrive in any
    order and at any delay.
    """
    events = read_event_stream(spark, source, max_files_per_trigger)
    rejected = events.where(~event_is_valid()).select(*ORDER_EVENT_COLUMNS)
    queries = [
        events.writeStream.foreachBatch(_append_new_events(table_path))
        .option("checkpointLocation", f"{checkpoint}/accepted").trigger(availableNow=True).start(),
        rejected.writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/rejected").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed contents of the bronze table."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(table_path).select(*ORDER_EVENT_COLUMNS)


def _log_batches(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
    return write


def run_update_log(rows: DataFrame, log_path: str, checkpoint: str) -> None:
    """Run an update-mode aggregate, logging each micro-batch's updated rows by batch id."""
    q = (rows.writeStream.outputMode("update").foreachBatch(_log_batches(log_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_hourly_status(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Stream event counts per (hour of event time, status, order).

    The event-time watermark trails by LATE_EVENT_DELAY, so window state is
    kept for events arriving up to ten days late and nothing within that is
    dropped.
    """
    events = accepted_stream(read_event_stream(spark, source, max_files_per_trigger),
                             "event_time", LATE_EVENT_DELAY)
    per_order = events.groupBy(F.window("event_time", "1 hour").alias("window"), "status", "order_id").agg(
        F.count(F.lit(1)).alias("n_events"))
    run_update_log(per_order.select(F.col("window.start").alias("window_start"), "status", "order_id",
                                    "n_events"), log_path, checkpoint)


def hourly_status_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Final hourly counts from the update log: each key's latest (largest) running count."""
    log = spark.read.parquet(log_path)
    latest = log.groupBy("window_start", "status", "order_id").agg(F.max("n_events").alias("n_events"))
    return latest.groupBy("window_start", "status").agg(
        F.sum("n_events").cast("bigint").alias("n_events"), F.count(F.lit(1)).alias("n_orders"))


def run_current_status(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Stream each order's current event: the highest version seen, whatever the arrival order.

    Per-order state lives in the checkpoint and survives restarts. Copies do
    not need removing: taking a maximum ignores repeats.
    """
    events = read_event_stream(spark, source, max_files_per_trigger).where(event_is_valid())
    current = events.groupBy("order_id").agg(F.max(F.struct("version", "event_id", "op", "status")).alias("_c"))
    run_update_log(current.select("order_id", F.col("_c.version").alias("version"),
                                  F.col("_c.event_id").alias("event_id"), F.col("_c.op").alias("op"),
                                  F.col("_c.status").alias("status")), log_path, checkpoint)


def current_status_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Orders per current status (orders whose current event is a delete are not counted)."""
    log = spark.read.parquet(log_path)
    latest = log.groupBy("order_id").agg(F.max(F.struct("version", "event_id", "op", "status")).alias("_c"))
    live = latest.where(F.col("_c.op") != "delete")
    return live.groupBy(F.col("_c.status").alias("status")).agg(F.count(F.lit(1)).alias("n_orders"))


# DuckDB statements over the feed stating what the streams produce once all input is processed.
_VALID = """op IN ('insert', 'update', 'delete') AND CASE WHEN op = 'delete' THEN status IS NULL
  ELSE coalesce(status IN ('placed', 'shipped', 'completed', 'return_pending', 'returned'), false) END"""

ORDER_EVENTS_BRONZE_STREAM_SQL = f"""
SELECT DISTINCT event_id, order_id, user_id, order_date, status, op, version,
       CAST(event_time AS TIMESTAMP) AS event_time, CAST(ingest_time AS TIMESTAMP) AS ingest_time
FROM order_events WHERE {_VALID}
"""

HOURLY_STATUS_EVENTS_STREAM_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, order_id, status, CAST(event_time AS TIMESTAMP) AS event_time
            FROM order_events WHERE {_VALID})
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, status, count(*) AS n_events,
       count(DISTINCT order_id) AS n_orders
FROM ev GROUP BY 1, 2
"""

CURRENT_STATUS_COUNTS_STREAM_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM order_events WHERE {_VALID}),
cur AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC, event_id DESC) = 1)
SELECT status, count(*) AS n_orders FROM cur WHERE op <> 'delete' GROUP BY 1
"""
