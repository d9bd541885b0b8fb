"""The record queue as a stream: Kafka, or a folder of Parquet files as its stand-in.

Both give the same columns: ``kafka_partition, kafka_offset, topic,
kafka_timestamp, msg_key, value``. Redelivered records (same topic, partition
and offset) count once, however long after the first reading they come:
:class:`UnreadRecords` keeps the offsets read so far as ranges, of which a topic
partition has one, and few more where records are missing. A record's own append time
plays no part: one that was appended long before its neighbours is read like any other.

Starting at the latest offsets follows Kafka's rule: when the query has no
checkpoint yet, the current end offset of every partition is recorded in the
checkpoint folder and only records after it are read; a restart reuses the
recorded offsets (and Spark's own progress), never the new end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spanfold.functions.time import floor_div
from spanfold.session import path_exists as _exists
from spanfold.streaming.batch_state import BatchState
from spanfold.streaming.batch_tables import ensure_batch_table, write_batch

QUEUE_SCHEMA = ("kafka_partition int, kafka_offset bigint, topic string, kafka_timestamp timestamp, "
                "msg_key binary, value binary")
QUEUE_KEY = ["topic", "kafka_partition", "kafka_offset"]
START_OFFSETS = "start_offsets"
#: Offsets of one stretch, whose ranges are joined in one task.
STRETCH = 1 << 20
#: Ranges or positions that are broadcast, a few MB.
BROADCAST_RANGES = 100_000


def kafka_queue(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """The live topic, with the queue columns (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      "topic", F.col("timestamp").alias("kafka_timestamp"), F.col("key").alias("msg_key"),
                      "value")


def file_queue(spark: SparkSession, path: str, *, checkpoint: str, starting: str = "earliest",
               files_per_batch: int | None = None) -> DataFrame:
    """Queue records landing as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(QUEUE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(path)
    starts = BatchState(f"{checkpoint.rstrip('/')}/{START_OFFSETS}")
    start = starts.before(spark, 1)
    if start is None and starting == "latest" and not _exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        starts.store(spark.read.schema(QUEUE_SCHEMA).parquet(path).groupBy("topic", "kafka_partition").agg(
            F.max("kafka_offset").alias("_start")), 0)
        start = starts.before(spark, 1)
    if start is not None:
        # One row per topic partition: a bounded broadcast.
        stream = (stream.join(F.broadcast(start), ["topic", "kafka_partition"], "left")
                  .where(F.col("_start").isNull() | (F.col("kafka_offset") > F.col("_start")))
                  .drop("_start"))
    return stream


def offset_ranges(read: DataFrame) -> DataFrame:
    """Ranges (topic, kafka_partition, first_offset, last_offset) that overlap or touch, made into one each.

    Ranges are joined within stretches of offsets first, so no task sorts all records of a busy partition.
    """
    place = ["topic", "kafka_partition"]

    def joined(ranges: DataFrame, by: list[str]) -> DataFrame:
        before = Window.partitionBy(*by).orderBy("first_offset").rowsBetween(Window.unboundedPreceding, -1)
        starts = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(True))
        so_far = Window.partitionBy(*by).orderBy("first_offset").rowsBetween(Window.unboundedPreceding, 0)
        return (ranges.withColumn("_starts", starts).withColumn("_range", F.sum(F.col("_starts").cast("int")).over(so_far))
                .groupBy(*by, "_range").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")))

    stretches = read.withColumn("_stretch", floor_div("first_offset", STRETCH))
    return joined(joined(stretches, [*place, "_stretch"]), place).select(*place, "first_offset", "last_offset")


def _sent_if_few(rows: DataFrame) -> DataFrame:
    """Have ``rows`` sent to every task if they are few, so that what they are joined with is not shuffled."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_RANGES else rows


class UnreadRecords:
    """The records of each micro-batch that the stream has not read before, one of each position."""

    def __init__(self, checkpoint: str) -> None:
        self.state = BatchState(f"{checkpoint.rstrip('/')}/read_offsets")

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Filter ``batch`` (persisted by the caller). Only positions are shuffled, never payloads."""
        spark = batch.sparkSession
        rows = batch.withColumn("_row", F.monotonically_increasing_id())
        copies = rows.groupBy(*QUEUE_KEY).agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
        unread = rows.join(_sent_if_few(copies), QUEUE_KEY, "left").where("_first IS NULL OR _row = _first").drop("_first", "_row")
        before = self.state.before(spark, batch_id)
        if before is not None:
            read = before.withColumnsRenamed({"topic": "_topic", "kafka_partition": "_partition"})
            inside = ((F.col("topic") == F.col("_topic")) & (F.col("kafka_partition") == F.col("_partition"))
                      & F.col("kafka_offset").between(F.col("first_offset"), F.col("last_offset")))
            unread = unread.join(_sent_if_few(read), inside, "left_anti")
        return unread.select(*batch.columns)

    def remember(self, batch: DataFrame, batch_id: int) -> None:
        """Store the positions read so far. Call it when the batch's output is complete."""
        now = batch.select("topic", "kafka_partition", F.col("kafka_offset").alias("first_offset"),
                           F.col("kafka_offset").alias("last_offset"))
        before = self.state.before(batch.sparkSession, batch_id)
        self.state.store(offset_ranges(now if before is None else now.unionByName(before)).coalesce(1), batch_id)


def each_record_once(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A writer that hands each micro-batch's unread records to ``handle``, which must be safe to repeat."""
    unread = UnreadRecords(checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            handle(unread.of(batch, batch_id), batch_id)
            unread.remember(batch, batch_id)
        batch.unpersist()

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def positions(stream: DataFrame) -> DataFrame:
    """Each record's position, append time and payload length (null for a tombstone)."""
    return stream.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
                         F.octet_length("value").cast("int").alias("value_bytes"))


def store_positions(stream: DataFrame, *, checkpoint: str, table: str, location: str) -> StreamingQuery:
    """Keep the position of each record once in ``table``, until the queue has been read."""
    columns = (("topic", "string"), ("kafka_partition", "int"), ("kafka_offset", "bigint"), ("kafka_timestamp", "timestamp"),
               ("value_bytes", "int"))
    ensure_batch_table(stream.sparkSession, table, location, columns, by_day=False)
    return each_record_once(stream, checkpoint, lambda batch, batch_id: write_batch(
        positions(batch), table, batch_id, by_day=False)).trigger(availableNow=True).start()
