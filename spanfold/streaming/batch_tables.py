"""Idempotent per-micro-batch writes to catalog tables, and their upkeep.

A micro-batch may be replayed after a failure. Each attempt writes its files to
a fresh folder ``_batches/<batch_id>/<attempt>/`` and then points the table's
partitions for that batch at it, one catalog operation per partition. A replay
repoints the same partitions at its own, identical output, so every batch is
stored exactly once and nothing is ever deleted.

Upkeep removes expired rows and rewrites days that many batches have written to.
It ends with a listing, ``_upkeep/<version>/parts``, of the folders that hold the
rows of all batches up to then. A table opened at its location in a new process
takes the newest finished listing and one finished attempt of every later batch,
so it finds all of an upkeep's work or none of it.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.session import child_dirs, path_exists
from spanfold.sinks.tables import storage_order, table_location, with_day

BATCH = "batch_id"
UPKEEP = "_upkeep"
LISTING = "through bigint, day string, batch_id bigint, path string"


class Part(NamedTuple):
    """A folder with rows of one batch, or of one upkeep (numbered below 0), and of one day if stored by day."""

    day: str | None
    batch_id: int
    path: str


def ensure_batch_table(spark: SparkSession, name: str, location: str,
                       columns: Sequence[tuple[str, str]], by_day: bool) -> None:
    """Create the table (partitioned by ``day`` when ``by_day``, then ``batch_id``) if absent."""
    if spark.catalog.tableExists(name):
        want = [n for n, _ in columns] + (["day"] if by_day else []) + [BATCH]
        got = [f.name for f in spark.table(name).schema.fields]
        if got != want:
            raise RuntimeError(f"table {name} exists with columns {got}, expected {want}")
        return
    cols = ", ".join(f"`{n}` {t}" for n, t in columns)
    parts = (["`day` date"] if by_day else []) + [f"`{BATCH}` bigint"]
    part_names = (["`day`"] if by_day else []) + [f"`{BATCH}`"]
    spark.sql(f"CREATE TABLE `{name}` ({cols}, {', '.join(parts)}) USING parquet "
              f"PARTITIONED BY ({', '.join(part_names)}) LOCATION '{location}'")
    _add_parts(spark, name, _stored_parts(spark, location.rstrip("/"), by_day)[1])


def _finished_batches(spark: SparkSession, location: str, after: int) -> dict[int, str]:
    """The folder of one finished attempt of every batch later than ``after``."""
    found = {}
    for batch in child_dirs(spark, f"{location}/_batches"):
        if int(batch) > after:
            attempts = (f"{location}/_batches/{batch}/{a}" for a in child_dirs(spark, f"{location}/_batches/{batch}"))
            done = next((a for a in attempts if path_exists(spark, f"{a}/_SUCCESS")), None)
            if done:
                found[int(batch)] = done
    return found


def _newest_listing(spark: SparkSession, location: str) -> DataFrame | None:
    for version in sorted(map(int, child_dirs(spark, f"{location}/{UPKEEP}")), reverse=True):
        if path_exists(spark, f"{location}/{UPKEEP}/{version}/parts/_SUCCESS"):
            return spark.read.schema(LISTING).parquet(f"{location}/{UPKEEP}/{version}/parts")
    return None


def _covered_batch(spark: SparkSession, location: str) -> int:
    """The last batch whose rows an upkeep has taken over; -1 before the first upkeep."""
    listing = _newest_listing(spark, location)
    return -1 if listing is None else listing.where("path IS NULL").first()["through"]


def _stored_parts(spark: SparkSession, location: str, by_day: bool) -> tuple[int, list[Part]]:
    """The last finished batch, and every part that holds rows of the table."""
    listing = _newest_listing(spark, location)
    rows = [] if listing is None else listing.collect()
    through = rows[0]["through"] if rows else -1
    parts = [Part(r["day"], r[BATCH], f"{location}/{r['path']}") for r in rows if r["path"]]
    for batch, root in _finished_batches(spark, location, through).items():
        parts += _parts_of(spark, root, batch, by_day)
        through = max(through, batch)
    return through, parts


def write_batch(df: DataFrame, name: str, batch_id: int, by_day: bool,
                order_by: Sequence[str] | None = None, time_col: str = "timestamp") -> None:
    """Store one micro-batch's rows under ``batch_id``; safe to repeat for the same batch.

    A table stored ``by_day`` takes the day from ``df`` if it has the column, else from ``time_col``.
    """
    spark = df.sparkSession
    cols = [f.name for f in spark.table(name).schema.fields if f.name not in ("day", BATCH)]
    root = f"{table_location(spark, name).rstrip('/')}/_batches/{batch_id}/{uuid.uuid4().hex}"
    if by_day:
        staged = df.select(*cols, "day") if "day" in df.columns else with_day(df.select(*cols), time_col)
        # Ranges of the storage order: a large day is written by several tasks, each a sorted stretch.
        ordered = storage_order(staged, order_by) if order_by else staged
        ordered.select(*cols, "day").write.partitionBy("day").parquet(root)
    else:
        df.select(*cols).write.parquet(root)
    if batch_id > _covered_batch(spark, table_location(spark, name).rstrip("/")):  # else a replay of stored rows
        _add_parts(spark, name, _parts_of(spark, root, batch_id, by_day))
    spark.catalog.refreshTable(name)


def _parts_of(spark: SparkSession, root: str, batch_id: int, by_day: bool) -> list[Part]:
    """The parts that an attempt wrote under ``root``."""
    if not by_day:
        return [Part(None, batch_id, root)]
    return [Part(d.split("=", 1)[1], batch_id, f"{root}/{d}") for d in sorted(child_dirs(spark, root))
            if d.startswith("day=")]


def _partition(day: str | None, batch_id: int) -> str:
    return (f"`day`='{day}', " if day else "") + f"`{BATCH}`={batch_id}"


def _add_parts(spark: SparkSession, name: str, parts: list[Part]) -> None:
    """Point the table's partitions at the parts' folders."""
    for part in parts:
        spec = _partition(part.day, part.batch_id)
        spark.sql(f"ALTER TABLE `{name}` ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{part.path}'")
        spark.sql(f"ALTER TABLE `{name}` PARTITION ({spec}) SET LOCATION '{part.path}'")


def upkeep(spark: SparkSession, name: str, order_by: Sequence[str], *, time_col: str = "timestamp",
           as_of: str | None = None, ttl_days: int | None = None, compact: bool = True,
           rows_per_file: int = 1_000_000) -> list[str]:
    """Expire and compact a table partitioned by day and batch; returns the days rewritten.

    With ``as_of`` and ``ttl_days``, rows with ``time_col + ttl_days <= as_of`` go for good: whole days
    leave the table, and the day that the limit falls in is written without them. With ``compact``, every
    day that several batches wrote to becomes few files in ``order_by`` order; other days are not touched.
    Batches that finish meanwhile keep their own parts. Files no longer used stay on disk, so running
    readers are not disturbed. Run it between two batches of the stream or while the stream is stopped.
    """
    location = table_location(spark, name).rstrip("/")
    through, parts = _stored_parts(spark, location, by_day=True)
    limit, last = None, ""
    if as_of is not None and ttl_days is not None:
        limit = spark.sql(f"SELECT TIMESTAMP_NTZ'{as_of}' - INTERVAL {int(ttl_days)} DAYS AS c").first()["c"]
        last = limit.date().isoformat()
    left = [p for p in parts if p.day >= last]
    often = {d for d, n in Counter(p.day for p in left).items() if n > 1 and compact}
    days = sorted({p.day for p in left if p.day == last} | often)
    if not days and len(left) == len(parts):
        return []
    version = 1 + max(map(int, child_dirs(spark, f"{location}/{UPKEEP}")), default=0)
    root = f"{location}/{UPKEEP}/{version}"
    if days:
        columns = spark.table(name).drop("day", BATCH).schema
        rows = spark.read.schema(columns).parquet(*[p.path for p in left if p.day in days])
        files = max(1, -(-rows.count() // rows_per_file))
        if limit is not None:
            rows = rows.where(F.col(time_col) > F.lit(limit.isoformat(sep=" ")).cast("timestamp_ntz"))
        storage_order(with_day(rows, time_col), order_by, files).write.partitionBy("day").parquet(f"{root}/rows")
    now = [p for p in left if p.day not in days] + _parts_of(spark, f"{root}/rows", -version, by_day=True)
    listed = [(through, p.day, p.batch_id, p.path[len(location) + 1:]) for p in now] + [(through, None, None, None)]
    spark.createDataFrame(listed, LISTING).coalesce(1).write.parquet(f"{root}/parts")
    _add_parts(spark, name, [p for p in now if p.batch_id == -version])
    kept = {_partition(p.day, p.batch_id) for p in now}
    for r in spark.sql(f"SHOW PARTITIONS `{name}`").collect():
        held = dict(x.split("=", 1) for x in r[0].split("/"))
        spec = _partition(held["day"], int(held[BATCH]))
        if int(held[BATCH]) <= through and spec not in kept:
            spark.sql(f"ALTER TABLE `{name}` DROP PARTITION ({spec})")
    spark.catalog.refreshTable(name)
    return days
