"""Jobs that store rollup results: day partitions, sorted layout and shards.

The stored series (``series_points``) is the union of the shards' rows, with
the shard each row lives on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.functions.time import epoch_ms_of_ntz, wall_clock
from spanfold.plans.traces import shipped_spec_backfill_job
from spanfold.session import checkpoint_dir, read_table, unique_name, work_dir
from spanfold.sinks import shards, tables


def series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_points")


def new_result_table(spark: SparkSession, purpose: str, columns=tables.RESULT_COLUMNS) -> str:
    """Create an empty day-partitioned result table in a fresh folder; return its name."""
    name = unique_name(purpose)
    tables.ensure_table(spark, name, work_dir(spark, purpose), columns)
    return name


def day_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the series by wall-clock day; report the stored rows of each day's partition."""
    name = new_result_table(spark, "day_partitions")
    tables.append(shards.union_shards(series_points(spark, tables_dir)), name)
    return spark.table(name).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def sorted_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each day sorted by service, newest first; read rows back in stored order."""
    name = new_result_table(spark, "sorted_layout")
    tables.append(shards.union_shards(series_points(spark, tables_dir)), name)
    return tables.stored_order(spark, name).select("day", "position", "service", "timestamp", "count")


def sharded_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shards' rows as one table, copies kept, shard hidden."""
    return shards.union_shards(series_points(spark, tables_dir)).select("timestamp", "service", "count")


def sharded_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread the shipped backfill over four shard tables; read them back with their shard."""
    base = work_dir(spark, "sharded_write")
    paths = [f"{base}/shard_{k}" for k in range(1, 5)]
    shards.write_shards(shipped_spec_backfill_job(spark, tables_dir), paths, 4)
    return shards.read_shards(spark, paths).select("shard", "timestamp", "service", "count")


def shard_retry_cleanup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the series in its shards, keep each result once, and read all shards as a new process finds them."""
    points, location = series_points(spark, tables_dir), work_dir(spark, "sharded")
    name, reopened = unique_name("sharded"), unique_name("reopened")
    held = shards.ensure_sharded_table(spark, name, location, [r[0] for r in points.select("shard").distinct().collect()])
    for k in held:
        tables.append(points.where(F.col("shard") == k).drop("shard"), shards.shard_table(name, k))
    shards.remove_repeats(spark, name, held)
    shards.ensure_sharded_table(spark, reopened, location)
    return spark.table(reopened).select("timestamp", "service", "count")


ARCHIVE_COLUMNS = (("service", "string"), ("hour", "timestamp_ntz"), ("points", "bigint"), ("total", "bigint"),
                   ("peak", "bigint"))


def hourly_archive(points: DataFrame) -> DataFrame:
    """One row per service and wall-clock hour; rows stored again after a retry, on any shard, count once."""
    ms = epoch_ms_of_ntz("timestamp")
    hour = wall_clock(ms - F.pmod(ms, F.lit(3_600_000)), 0)
    once = points.select("timestamp", "service", "count").distinct()
    return once.groupBy("service", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("points"), F.sum("count").alias("total"), F.max("count").alias("peak"))


def store_archive(points: DataFrame, name: str) -> None:
    """Put the archive rows of the hours in ``points`` into the archive table, in place of earlier ones."""
    checkpoint_dir(points.sparkSession)
    tables.upsert(hourly_archive(points).checkpoint(), name, [F.col("service"), F.col("hour")],
                  ("service", "-toUnixTimestamp(hour)"), time_col="hour")


def series_hourly_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored series by service and hour, in a table of its own that never expires."""
    name = new_result_table(spark, "hourly_archive", ARCHIVE_COLUMNS)
    store_archive(series_points(spark, tables_dir), name)
    return spark.table(name).select([n for n, _ in ARCHIVE_COLUMNS])


SERIES_HOURLY_ARCHIVE_SQL = """
SELECT service, date_trunc('hour', "timestamp") AS "hour", count(*) AS points, CAST(sum("count") AS BIGINT) AS total,
       max("count") AS peak
FROM (SELECT DISTINCT "timestamp", service, "count" FROM series_points) p GROUP BY 1, 2"""

DAY_PARTITIONS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS "rows" FROM series_points GROUP BY 1"""

SHARDED_TABLE_SQL = 'SELECT "timestamp", service, "count" FROM series_points'

SHARD_RETRY_CLEANUP_SQL = 'SELECT DISTINCT "timestamp", service, "count" FROM series_points'
