"""Cut a corpus into shards that all hold the same mixture of sources.

Rows are shuffled within each source by a seeded hash and ranked. A row's fractional rank, its rank
over its source's rows, tells how far into its source it stands; in the order of fractional ranks
every stretch of rows holds each source in proportion, so equal cuts of that order are the shards.

Ranks are exact but never counted in one task: rows fall into ranges of the hash, or of the
fractional rank, that hold about equal numbers of rows however large one source is. Rows are
numbered within a range, and the sizes of the ranges before it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanfold.llm.texts import checkpointed, documents

#: Rows that one range holds on average.
RANGE_ROWS = 20_000
_HASHES = 1 << 40


def _numbered(rows: DataFrame, within: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """rows with their position ``name`` (from 0) by part and order, within groups; null groups are one group."""
    sizes = rows.groupBy(*within, part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*(within or [F.lit(0)])).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*(F.col(c).alias(f"_{c}") for c in [*within, part]),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*within, part).orderBy(*order))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*within, part]]
    joined = rows.withColumn("_place", place).join(starts, same)
    return joined.select(*rows.columns, (F.col("_start") + F.col("_place") - 1).alias(name))


def interleaved_shards(rows: DataFrame, key: Column, source: Column, shards: int, seed: int = 0,
                       carry: dict[str, Column] | None = None) -> DataFrame:
    """For each row: ``key``, ``carried`` (a struct of ``carry``), its ``shard`` (from 0) and its ``slot`` in it (from 0).

    Shard sizes differ by one row at most, and each source's rows are spread evenly over the shards.
    Null sources are a source of their own. Repeated rows are placed one by one; an empty table has no
    shards. The placement depends on the keys, the sources and the seed only.
    """
    carried = F.struct(F.lit(seed).alias("seed"), *(c.alias(k) for k, c in (carry or {}).items())).alias("carried")
    total = rows.count()
    ranges = max(1, total // RANGE_ROWS)
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_HASHES))
    data = rows.select(key.alias("key"), source.alias("source"), draw.alias("draw"),
                       F.floor(draw * ranges / _HASHES).alias("range"), carried)
    order = ["draw", "key", "carried"]
    ranked = _numbered(data, ["source"], "range", order, "rank")
    sizes = data.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("size"))
    twice = 2 * F.col("rank") + 1  # the fractional rank is twice / (2 * size)
    placed = checkpointed(ranked.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).select(
        "key", "carried", "draw", (twice / (2 * F.col("size"))).alias("fraction"),
        F.expr(f"(2 * rank + 1) * {ranges} div (2 * size)").alias("range")))
    at = _numbered(placed, [], "range", ["fraction", *order], "at")
    shard = F.expr(f"at * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return at.withColumn("shard", shard).select("key", "carried", F.col("shard").cast("int").alias("shard"),
                                                (F.col("at") - first).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 40 of equal row counts and equal source mixture."""
    docs = documents(spark, tables_dir)
    carry = {"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16,
             "text_crc32": F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))}
    placed = interleaved_shards(docs, F.col("doc_id"), F.col("source"), 40, carry=carry)
    return placed.select(F.col("key").alias("doc_id"), "carried.size", "carried.text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
