"""The day-partitioned, sorted, expiring result table.

The result table is a Parquet table in the session catalog, partitioned by
``day`` (the date of the stored wall-clock ``timestamp``). The catalog tracks
each day's location, which gives the table its maintenance operations:

* rows are appended with each day's files sorted by the spec's ``orderBy``
  (shipped: service ascending, newest first), so readers can skip by service;
* a day is replaced (backfill, compaction, expiry of the boundary day) by
  writing the new files to a fresh folder and pointing the day's partition at
  it in one catalog operation: readers see the old files or the new ones,
  never both or neither;
* a wholly expired day is pointed at an empty folder, so that rows appended to
  it later do not bring the expired ones back.

Each such change first writes a listing, ``_days/<version>``, of the days that
have left their first folder. A table opened at its location in a new process
takes the newest finished listing, so replaced and expired rows stay gone.

Old files are left where they are, so a reader that already listed them keeps
a consistent view; removing unreferenced folders is a separate, scheduled chore.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.session import child_dirs, path_exists

RESULT_COLUMNS = (("timestamp", "timestamp_ntz"), ("service", "string"), ("count", "bigint"))
SHIPPED_ORDER = ("service", "-toUnixTimestamp(timestamp)")
DAY = "day"
#: For each moved day: its folder within the table's.
LISTING = "day string, path string"


class TableMismatch(RuntimeError):
    """An existing table whose columns differ from the declared ones."""


def order_columns(order_by: Sequence[str], available: Sequence[str] | None = None) -> list[Column]:
    """Sort columns for an ``orderBy`` list: ``col`` ascending, ``-toUnixTimestamp(col)`` descending.

    Entries naming a column not in ``available`` are skipped.
    """
    cols = []
    for entry in order_by:
        e = entry.strip()
        descending = e.startswith("-toUnixTimestamp(") and e.endswith(")")
        name = e[len("-toUnixTimestamp("):-1].strip() if descending else e
        if available is not None and name not in available:
            continue
        cols.append(F.col(name).desc() if descending else F.col(name).asc())
    return cols


def with_day(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``day``: the calendar date of the stored wall clock (no zone shift)."""
    return df.withColumn(DAY, F.to_date(F.col(time_col)))


def storage_order(df: DataFrame, order_by: Sequence[str] = SHIPPED_ORDER,
                  num_partitions: int | None = None) -> DataFrame:
    """Range-partition by day and the sort order, then sort each partition.

    Each write task then holds one contiguous slice of the order, so a day's
    files, taken in part-number order, are sorted as a whole.
    """
    keys = [F.col(DAY).asc(), *order_columns(order_by, df.columns)]
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    return ranged.sortWithinPartitions(*keys)


def _ddl(columns: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def _same_columns(actual, columns: Sequence[tuple[str, str]]) -> bool:
    want = [(n, t) for n, t in columns] + [(DAY, "date")]
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    return got == want


def ensure_table(spark: SparkSession, name: str, location: str,
                 columns: Sequence[tuple[str, str]] = RESULT_COLUMNS) -> bool:
    """Create the day-partitioned table from declared columns if absent.

    Returns True when it was created. An existing table (in the catalog, or
    files already at ``location``) with other columns raises :class:`TableMismatch`
    and is never altered.
    """
    if spark.catalog.tableExists(name):
        if not _same_columns(spark.table(name).schema, columns):
            raise TableMismatch(f"table {name} exists with columns {spark.table(name).schema.simpleString()}")
        return False
    existing = _existing_schema(spark, location)
    if existing is not None and not _same_columns(existing, columns):
        raise TableMismatch(f"files at {location} hold columns {existing.simpleString()}")
    spark.sql(f"CREATE TABLE `{name}` ({_ddl(columns)}, `{DAY}` date) USING parquet "
              f"PARTITIONED BY (`{DAY}`) LOCATION '{location}'")
    if existing is not None:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
    root = table_location(spark, name).rstrip("/")
    moved = _moved_days(spark, root)
    present = set(days(spark, name))
    for day, path in moved.items():
        _point_day(spark, name, day, f"{root}/{path}", day in present)
    return existing is None and not moved


def _existing_schema(spark: SparkSession, location: str):
    if not path_exists(spark, location):
        return None
    try:
        return spark.read.parquet(location).schema
    except Exception:
        return None


def append(df: DataFrame, name: str, order_by: Sequence[str] = SHIPPED_ORDER,
           time_col: str = "timestamp") -> None:
    """Append result rows to the table, each day's files in storage order."""
    spark = df.sparkSession
    cols = [f.name for f in spark.table(name).schema.fields]
    storage_order(with_day(df, time_col), order_by).select(*cols).write.insertInto(name)


def days(spark: SparkSession, name: str) -> list[str]:
    """The day partitions the catalog lists for the table (one entry per day)."""
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS `{name}`").collect()]


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()
    for r in rows:
        if r[0] == "Location":
            loc = r[1]
            return loc[len("file:"):] if loc.startswith("file:") else loc
    raise ValueError(f"no location for {name}")


def _fresh_version_dir(spark: SparkSession, name: str) -> str:
    return f"{table_location(spark, name).rstrip('/')}/_versions/{uuid.uuid4().hex}"


def _moved_days(spark: SparkSession, location: str) -> dict[str, str]:
    """The newest finished listing: the folder of each moved day."""
    for version in sorted(map(int, child_dirs(spark, f"{location}/_days")), reverse=True):
        if path_exists(spark, f"{location}/_days/{version}/_SUCCESS"):
            rows = spark.read.schema(LISTING).parquet(f"{location}/_days/{version}").collect()
            return {r["day"]: r["path"] for r in rows}
    return {}


def _move_days(spark: SparkSession, name: str, root: str, moved: Sequence[str]) -> None:
    """Point each day at its folder under ``root``, after listing the change for processes to come.

    Two changes at once would write the same listing, so the later one fails before it changes anything.
    """
    if not moved:
        return
    location = table_location(spark, name).rstrip("/")
    listed = _moved_days(spark, location)
    listed.update({day: f"{root[len(location) + 1:]}/{DAY}={day}" for day in moved})
    version = 1 + max(map(int, child_dirs(spark, f"{location}/_days")), default=0)
    spark.createDataFrame(list(listed.items()), LISTING).coalesce(1).write.parquet(
        f"{location}/_days/{version}")
    present = set(days(spark, name))
    for day in moved:
        _point_day(spark, name, day, f"{root}/{DAY}={day}", day in present)
    spark.catalog.refreshTable(name)


def _point_day(spark: SparkSession, name: str, day: str, location: str, exists: bool) -> None:
    if exists:
        spark.sql(f"ALTER TABLE `{name}` PARTITION (`{DAY}`='{day}') SET LOCATION '{location}'")
    else:
        spark.sql(f"ALTER TABLE `{name}` ADD PARTITION (`{DAY}`='{day}') LOCATION '{location}'")


def replace_days(df: DataFrame, name: str, order_by: Sequence[str] = SHIPPED_ORDER,
                 only_days: Sequence[str] | None = None, time_col: str = "timestamp") -> list[str]:
    """Replace whole days of the table with the rows of ``df``.

    The rows are written once, sorted, under a fresh folder; then each day's
    partition is pointed at its new folder. Days absent from ``df`` but named in
    ``only_days`` become empty. Other days are untouched. Returns the days swapped.
    """
    spark = df.sparkSession
    cols = [f.name for f in spark.table(name).schema.fields]
    staged = with_day(df, time_col)
    if only_days is not None:
        staged = staged.where(F.col(DAY).cast("string").isin(list(only_days)))
    root = _fresh_version_dir(spark, name)
    written = {str(r[0]) for r in staged.select(DAY).distinct().collect()}
    storage_order(staged, order_by).select(*cols).write.partitionBy(DAY).parquet(root)
    targets = list(only_days) if only_days is not None else sorted(written)
    empty_schema = spark.table(name).drop(DAY).schema
    for day in targets:
        if day not in written:
            spark.createDataFrame([], empty_schema).write.parquet(f"{root}/{DAY}={day}")
    _move_days(spark, name, root, targets)
    return targets


def upsert(df: DataFrame, name: str, keys: Sequence[Column], order_by: Sequence[str] = SHIPPED_ORDER,
           time_col: str = "timestamp") -> list[str]:
    """Store the rows of ``df`` in place of stored rows of the same day that are equal in ``keys``.

    Other rows stay as they are, and only days that ``df`` has rows for are rewritten. ``df`` is read
    several times, so it should be checkpointed or read from a table. Returns the days rewritten.
    """
    spark = df.sparkSession
    touched = sorted(str(r[0]) for r in with_day(df, time_col).select(DAY).distinct().collect())
    if not touched:
        return []
    fresh = df.select(F.struct(*keys).alias("_key")).distinct()
    stored = spark.table(name).where(F.col(DAY).isin([F.lit(d).cast("date") for d in touched])).drop(DAY)
    kept = stored.withColumn("_key", F.struct(*keys)).join(fresh, "_key", "left_anti").drop("_key")
    return replace_days(kept.unionByName(df), name, order_by, only_days=touched, time_col=time_col)


def compact(spark: SparkSession, name: str, order_by: Sequence[str] = SHIPPED_ORDER,
            rows_per_file: int = 1_000_000, time_col: str = "timestamp") -> list[str]:
    """Rewrite every day into few files sorted by ``order_by``; rows are unchanged."""
    table = spark.table(name)
    total = table.count()
    n = max(1, -(-total // rows_per_file))
    root = _fresh_version_dir(spark, name)
    cols = [f.name for f in table.schema.fields]
    day_list = sorted(str(r[0]) for r in table.select(DAY).distinct().collect())
    storage_order(with_day(table.drop(DAY), time_col), order_by, n).select(*cols).write \
        .option("maxRecordsPerFile", rows_per_file).partitionBy(DAY).parquet(root)
    _move_days(spark, name, root, day_list)
    return day_list


def expire(spark: SparkSession, name: str, as_of: str, ttl_days: int | None,
           time_col: str = "timestamp", order_by: Sequence[str] = SHIPPED_ORDER) -> dict:
    """Remove rows with ``timestamp + ttl_days <= as_of`` (``as_of`` on the stored wall clock).

    Days wholly before the cutoff are emptied; the boundary day is rewritten
    without its expired rows. ``ttl_days=None`` expires nothing.
    """
    if ttl_days is None:
        return {"dropped": [], "rewritten": []}
    cutoff = spark.sql(f"SELECT TIMESTAMP_NTZ'{as_of}' - INTERVAL {int(ttl_days)} DAYS AS c").first()["c"]
    cutoff_day = cutoff.date().isoformat()
    present, rewritten = days(spark, name), []
    old = [day for day in present if day < cutoff_day]
    # Rows may have been appended to a day since it expired.
    filled = {str(r[0]) for r in spark.table(name).where(F.col(DAY) < F.lit(cutoff_day).cast("date"))
              .select(DAY).distinct().collect()} if old else set()
    dropped = [day for day in old if day in filled]
    _move_days(spark, name, _fresh_version_dir(spark, name), dropped)
    if cutoff_day in present:
        keep = (spark.table(name).where(F.col(DAY) == F.lit(cutoff_day).cast("date"))
                .where(F.col(time_col) > F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
                .drop(DAY))
        replace_days(keep, name, order_by, only_days=[cutoff_day], time_col=time_col)
        rewritten.append(cutoff_day)
    return {"dropped": dropped, "rewritten": rewritten}


def read_days(spark: SparkSession, name: str, first_day: str, last_day: str,
              time_col: str = "timestamp") -> DataFrame:
    """Rows of an inclusive range of wall-clock days; only those partitions are read."""
    lo = F.lit(first_day).cast("date")
    hi = F.lit(last_day).cast("date")
    t = F.col(time_col)
    return (spark.table(name)
            .where((F.col(DAY) >= lo) & (F.col(DAY) <= hi))
            .where((t >= lo.cast("timestamp_ntz")) & (t < F.date_add(hi, 1).cast("timestamp_ntz"))))


def stored_order(spark: SparkSession, name: str) -> DataFrame:
    """Rows with their 1-based ``position`` in stored order within each day.

    Files of a day are taken in name order and rows in file order. Positions
    come from per-file row counts (one small row per file) and each row's index
    in its file, so no day is ever gathered into a single task.
    """
    rows = spark.table(name).select("*", F.col("_metadata.file_name").alias("_file"),
                                    F.col("_metadata.row_index").alias("_row"))
    from pyspark.sql import Window

    files = rows.groupBy(DAY, "_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(DAY).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (rows.join(F.broadcast(offsets), [DAY, "_file"])
            .withColumn("position", (F.col("_offset") + F.col("_row") + 1).cast("int"))
            .drop("_file", "_row", "_offset"))
