"""Sharded result tables: spread new rows over shard tables, read them as one, remove rows inserted twice."""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.session import checkpoint_dir, child_dirs
from spanfold.sinks import tables

SHARD = "shard"
SHARD_FOLDER = "shard-"


def assign_shards(df: DataFrame, shards: int = 4) -> DataFrame:
    """Add ``shard`` in 1..shards, dealing rows round-robin by a global row index.

    Every shard gets a row whenever there are at least ``shards`` rows. The
    index is the row's position in its partition plus the row count of earlier
    partitions: one small row per partition reaches the driver, never the data.
    The input is checkpointed first so both passes see the same partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    stable = df.checkpoint(eager=True)
    idx = (stable.withColumn("_pid", F.spark_partition_id())
           .withColumn("_local", F.monotonically_increasing_id()
                       - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    counts = sorted((r["_pid"], r["n"]) for r in idx.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    return (idx.join(F.broadcast(offsets_df), "_pid")
            .withColumn(SHARD, (F.pmod(F.col("_offset") + F.col("_local"), F.lit(shards)) + 1).cast("int"))
            .drop("_pid", "_local", "_offset"))


def write_shards(df: DataFrame, paths: Sequence[str], shards: int = 4) -> None:
    """Write each shard's rows as its own Parquet table at ``paths[shard - 1]``."""
    spread = assign_shards(df, shards)
    for k, path in enumerate(paths, start=1):
        spread.where(F.col(SHARD) == k).drop(SHARD).write.mode("errorifexists").parquet(path)


def read_shards(spark, paths: Sequence[str], with_shard: bool = True) -> DataFrame:
    """The union of shard tables, duplicates kept; optionally tagged with the shard number."""
    frames = []
    for k, path in enumerate(paths, start=1):
        d = spark.read.parquet(path)
        frames.append(d.select(F.lit(k).cast("int").alias(SHARD), *d.columns) if with_shard else d)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_shards(stored: DataFrame) -> DataFrame:
    """Present rows stored across shards as one table; the shard number is not exposed."""
    return stored.drop(SHARD)


def shard_table(name: str, shard: int) -> str:
    """Catalog name of one shard's table."""
    return f"{name}_{shard}"


def ensure_sharded_table(spark: SparkSession, name: str, location: str, shards: Sequence[int] = ()) -> list[int]:
    """Create or reopen one result table per shard, and ``name`` as a view over all of them; returns the shards.

    Shards stored at ``location`` are found there, so a new process need not name them. The view has the
    column ``day``: a filter on it reads these days' folders of each shard and no others.
    """
    stored = {int(d[len(SHARD_FOLDER):]) for d in child_dirs(spark, location) if d.startswith(SHARD_FOLDER)}
    found = sorted(stored | set(shards))
    for k in found:
        tables.ensure_table(spark, shard_table(name, k), f"{location.rstrip('/')}/{SHARD_FOLDER}{k}")
    rows = " UNION ALL ".join(f"SELECT * FROM `{shard_table(name, k)}`" for k in found)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {rows}")
    return found


def remove_repeats(spark: SparkSession, name: str, shards: Sequence[int]) -> dict[int, list[str]]:
    """Keep each result once, in the lowest shard that holds it; returns the days rewritten in each shard.

    Rows equal in all columns are one result, inserted again after a retry. Only days of which a shard loses rows,
    or holds a row that stands twice somewhere, are rewritten. The lowest shard never gives its copy up, so after an
    interruption no result is missing and the cleanup can be run again. Nothing may be appended meanwhile.
    """
    checkpoint_dir(spark)
    held = reduce(DataFrame.unionAll, (
        spark.table(shard_table(name, k)).withColumn(SHARD, F.lit(k)) for k in shards))
    row = [c for c in held.columns if c != SHARD]
    repeats = held.groupBy(*row).agg(F.count("*").alias("_n"), F.collect_set(SHARD).alias("_shards")).where(
        "_n > 1").withColumn("_keeper", F.array_min("_shards")).checkpoint()
    touched = repeats.select(F.explode("_shards").alias(SHARD), tables.DAY).distinct().collect()
    rewritten = {k: sorted(str(r[tables.DAY]) for r in touched if r[SHARD] == k) for k in shards}
    for k, days in rewritten.items():
        if days:
            stored = spark.table(shard_table(name, k)).where(F.col(tables.DAY).isin([F.lit(d).cast("date") for d in days]))
            elsewhere = repeats.where(F.col("_keeper") != k).select(*(F.col(c).alias(f"_{c}") for c in row))
            same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in row))
            left = stored.distinct().join(elsewhere, same, "left_anti").drop(tables.DAY)
            tables.replace_days(left, shard_table(name, k), only_days=days)
    return {k: days for k, days in rewritten.items() if days}
