"""Structured Streaming jobs over arriving files.

Each job keeps its progress (and, for aggregations, its per-key state) in a
checkpoint folder, so a stopped job resumes where it left off, and writes
its result through ``foreachBatch`` in a way that gives the same table when
Spark replays a micro-batch after a failure.  A micro-batch writes only the
rows that it changed; readers take the newest of each key.

* :func:`latest_state_stream` keeps the newest change-log row per order in
  the state store (``max`` of the ranking struct, the same rule as the
  batch job) and adds the changed orders to an order snapshot after each
  micro-batch.
* :func:`raw_landing_stream` lands each new CSV file once as raw JSON
  documents; a replayed batch overwrites its own output folder.
* :func:`status_change_counts_stream` counts changes per status and
  wall-clock day with a 35-day event-time watermark, which bounds the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import json_pack
from marketlake.operators.history import LOG_COLUMNS
from marketlake.operators.keys import bucket_ids

LOG_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)


def wall_clock_instant(c: Column) -> Column:
    """A wall-clock time read as UTC, as an instant; computed without the session time zone."""
    day = F.to_date(c)
    seconds = F.unix_date(day).cast("decimal(20,6)") * 86400 + (c - day.cast("timestamp_ntz")).cast("decimal(20,6)")
    return F.timestamp_micros((seconds * 1000000).cast("long"))


def instant_wall_day(c: Column) -> Column:
    """The UTC midnight instant of a day window as a wall-clock timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int")).cast("timestamp_ntz")


def latest_state_stream(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Run the order latest-state stream over the files now in ``source_dir`` and stop.

    The state store holds, per order, the newest row by (updated_at, status,
    customer_id) with NULLs lowest; update mode emits only the orders a
    micro-batch changed.  They are added to the order snapshot in
    ``table_path``, which :func:`marketlake.plans.jobs.order_snapshot` reads.
    """
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    newest = stream.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "order_status", "customer_id", "order_date")).alias("_n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("order_id", "_n.*").select(*LOG_COLUMNS).write.mode("append").parquet(table_path)

    query = (
        newest.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def raw_landing_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    source_table: str = "orders",
    files_per_batch: int = 1,
) -> None:
    """Land every CSV file now in ``source_dir`` as raw JSON documents, exactly once, and stop.

    ``raw_id`` is the micro-batch id times 2**40 plus the row's dense
    position in the batch, so it is unique over all batches; each batch
    writes its own folder with overwrite, so a replayed batch replaces its
    first attempt rather than adding to it.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(source_dir)
    )
    cols = [f.name for f in schema.fields]

    def land(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select(
            F.localtimestamp().alias("ingestion_timestamp"),
            F.lit(source_table).alias("source_table"),
            json_pack(*[f"`{c}`" for c in cols]).alias("payload"),
        )
        numbered = bucket_ids(landed, "_pos", ["payload"]).select(
            (F.lit(batch_id).cast("long") * F.lit(1 << 40) + F.col("_pos")).alias("raw_id"),
            "ingestion_timestamp",
            "source_table",
            "payload",
        )
        numbered.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """Every row landed by :func:`raw_landing_stream`."""
    return spark.read.parquet(table_path).select("raw_id", "ingestion_timestamp", "source_table", "payload")


def status_change_counts_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    lateness: str = "35 days",
    files_per_batch: int = 1,
) -> None:
    """Count change-log rows per wall-clock day and status as the log arrives, and stop when caught up.

    Rows without ``updated_at`` are ignored.  The watermark trails the
    latest event time by ``lateness``; windows older than it are final and
    leave the state store.  Each micro-batch adds its updated counts to
    ``table_path``, which :func:`status_changes` reads.
    """
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    timed = stream.where(F.col("updated_at").isNotNull()).withColumn(
        "event_time", wall_clock_instant(F.col("updated_at"))
    )
    counted = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"), "order_status")
        .agg(F.count(F.lit(1)).alias("changes"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            instant_wall_day(F.col("window.start")).alias("window_start"),
            instant_wall_day(F.col("window.end")).alias("window_end"),
            "order_status",
            "changes",
        )
        rows.write.mode("append").parquet(table_path)

    query = (
        counted.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def status_changes(spark: SparkSession, table_path: str) -> DataFrame:
    """Daily status-change counts: the latest of each day and status, which is the largest."""
    return spark.read.parquet(table_path).groupBy("window_start", "window_end", "order_status").agg(F.max("changes").alias("changes"))


def daily_status_changes(log: DataFrame) -> DataFrame:
    """The same counts computed in one batch over the whole log."""
    start = F.to_date("updated_at").cast("timestamp_ntz")
    return (
        log.where(F.col("updated_at").isNotNull())
        .groupBy(start.alias("window_start"), "order_status")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
            "order_status",
            "changes",
        )
    )
