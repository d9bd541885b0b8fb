"""Event-time lateness: the watermark, closing times and late rows, computed exactly.

The rule: the watermark seen by a row is the largest event time among rows
that arrived strictly earlier, minus the lateness bound. A window
``[kW, (k+1)W)`` closes at the first arrival of a row whose event time reaches
``end + lateness``; rows of that window arriving after it are late and
dropped, and the window is emitted once, when it closes.

Spark's streaming watermark advances once per micro-batch (and uses the
previous batch's maximum), so it keeps some rows this rule drops. These
operators state the rule as joins and scans, for batch tables and for each
micro-batch of a stream alike:

``closing_times``
    One row per window with its ``closed_at``. Rows are first reduced to one
    row per event-time unit (the gcd of window and lateness) with the unit's
    earliest arrival; a window closes at the earliest arrival over all units at
    or after its threshold, a suffix minimum. The suffix scan runs in buckets of
    at most ``BUCKET_UNITS`` units, and over the buckets level by level, so no
    task ever holds more than one bucket and nothing broadcast exceeds
    ``TOP_LEVEL_ROWS`` rows, however skewed or scattered the input.

``with_watermark``
    The watermark per row: a prefix maximum over distinct arrival times, split
    into balanced ranges by approximate quantiles and combined with one small
    row per range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanfold.functions.time import floor_div, ms_to_timestamp, truncating_div
from spanfold.session import checkpoint_dir

BUCKET_UNITS = 1024
DEFAULT_LATENESS_MS = 10_000


TOP_LEVEL_ROWS = 1 << 20


def _suffix_min(keys: DataFrame, key: str, value: str, out: str, carry: tuple[str, ...] = (),
                key_span: int | None = None, depth: int = 0) -> DataFrame:
    """For each distinct ``key``: the minimum ``value`` over all keys >= it.

    Keys are cut into buckets of ``BUCKET_UNITS`` consecutive values, scanned
    in parallel; each bucket's minimum is then combined with those of later
    buckets. When the buckets span at most ``TOP_LEVEL_ROWS`` values that last
    scan is one small sorted pass and its result is broadcast; otherwise the
    bucket table is scanned the same way, one level up, so no task or
    broadcast ever grows with the data.
    """
    value_type = keys.schema[value].dataType
    bucket, inner, bmin, after_c, probe = (f"_b{depth}", f"_in{depth}", f"_bm{depth}", f"_after{depth}",
                                           f"_p{depth}")
    if key_span is None:
        row = keys.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        if row["lo"] is None:
            return keys.select(key, *carry, F.lit(None).cast(value_type).alias(out))
        key_span = row["hi"] - row["lo"] + 1
    b = keys.withColumn(bucket, floor_div(key, BUCKET_UNITS))
    inside = Window.partitionBy(bucket).orderBy(F.col(key).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn(inner, F.min(value).over(inside))
    buckets = keys.groupBy(floor_div(key, BUCKET_UNITS).alias(bucket)).agg(F.min(value).alias(bmin))
    bucket_span = key_span // BUCKET_UNITS + 2
    if bucket_span <= TOP_LEVEL_ROWS:
        later = Window.orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
        after = F.broadcast(buckets.withColumn(after_c, F.min(bmin).over(later)).select(bucket, after_c))
    else:
        # Event times scattered over a huge range: cut the lineage so each level is planned once.
        checkpoint_dir(keys.sparkSession)
        buckets = buckets.checkpoint(eager=True)
        # Strictly later buckets: the inclusive suffix at bucket + 1 (a probe key with no value).
        probes = buckets.select((F.col(bucket) + 1).alias(bucket), F.lit(None).cast(value_type).alias(bmin),
                                F.lit(1).alias(probe))
        level = (buckets.withColumn(probe, F.lit(0)).unionByName(probes)
                 .groupBy(bucket).agg(F.min(bmin).alias(bmin), F.max(probe).alias(probe)))
        upper = _suffix_min(level, bucket, bmin, after_c, carry=(probe,), key_span=bucket_span, depth=depth + 1)
        after = upper.where(F.col(probe) == 1).select((F.col(bucket) - 1).alias(bucket), after_c)
    return (b.join(after, bucket, "left")
            .select(key, *carry, F.least(F.col(inner), F.col(after_c)).alias(out)))


def closing_times(df: DataFrame, *, event_ms: str, arrival: str, window_ms: int,
                  lateness_ms: int = DEFAULT_LATENESS_MS, extra_windows: DataFrame | None = None,
                  unit_span: int | None = None) -> DataFrame:
    """``(_window, closed_at)`` for every window holding rows of ``df`` (and ``extra_windows``).

    ``closed_at`` is the earliest ``arrival`` of a row with
    ``event_ms >= (k + 1) * window_ms + lateness_ms``, null while open.
    ``unit_span``, when known, bounds how many event-time units the rows and
    window thresholds span; it only chooses how the scan is staged, and saves
    a pass over the data to measure it. Without it the units are stored once,
    so that ``df`` is read only once however often the result is used.
    """
    unit = math.gcd(window_ms, lateness_ms)
    arrival_type = df.schema[arrival].dataType

    def threshold(window: Column) -> Column:
        # The unit at which window k closes: ((k + 1) * W + L) / unit, exact.
        return truncating_div((window + 1) * F.lit(window_ms) + F.lit(lateness_ms), unit)

    # Each row gives its unit (with its arrival) and its window's threshold (a mark).
    u = floor_div(event_ms, unit)
    pairs = F.array(
        F.struct(u.alias("_u"), F.col(arrival).alias("_a"), F.lit(0).alias("_t")),
        F.struct(threshold(floor_div(event_ms, window_ms)).alias("_u"),
                 F.lit(None).cast(arrival_type).alias("_a"), F.lit(1).alias("_t")))
    entries = df.select(F.explode(pairs).alias("_e")).select("_e.*")
    if extra_windows is not None:
        entries = entries.unionByName(extra_windows.select(
            threshold(F.col("_window").cast("bigint")).alias("_u"), F.lit(None).cast(arrival_type).alias("_a"),
            F.lit(1).alias("_t")))
    keys = entries.groupBy("_u").agg(F.min("_a").alias("_a"), F.max("_t").alias("_t"))
    if unit_span is None:
        checkpoint_dir(df.sparkSession)
        keys = keys.checkpoint()
    suffix = _suffix_min(keys, "_u", "_a", "closed_at", carry=("_t",), key_span=unit_span)
    # Map each threshold back to its window: k = (u * unit - L) / W - 1.
    window_of = truncating_div(F.col("_u") * F.lit(unit) - F.lit(lateness_ms), window_ms) - 1
    return suffix.where(F.col("_t") == 1).select(window_of.alias("_window"), "closed_at")


#: Rows that are broadcast, some 20 MB: every task that joins them holds them.
BROADCAST_WINDOWS = 250_000


def apply_closing(df: DataFrame, *, event_ms: str, arrival: str, window_ms: int,
                  lateness_ms: int = DEFAULT_LATENESS_MS, broadcast_limit: int = BROADCAST_WINDOWS) -> DataFrame:
    """Add ``_window``, ``closed_at`` and ``late`` (the row arrived after its window closed).

    The close-time table has one row per window, so it is counted first and
    broadcast when it holds at most ``broadcast_limit`` windows (tens of MB);
    beyond that the join is a shuffle join, where adaptive execution splits a
    hot window's partition.
    """
    closes = closing_times(df, event_ms=event_ms, arrival=arrival, window_ms=window_ms,
                           lateness_ms=lateness_ms)
    if closes.count() <= broadcast_limit:
        closes = F.broadcast(closes)
    rows = df.withColumn("_window", floor_div(event_ms, window_ms))
    out = rows.join(closes, "_window", "left")
    return out.withColumn("late", F.coalesce(F.col(arrival) > F.col("closed_at"), F.lit(False)))


def with_watermark(df: DataFrame, *, event_ms: str, arrival: str,
                   lateness_ms: int = DEFAULT_LATENESS_MS, ranges: int | None = None,
                   broadcast_limit: int = BROADCAST_WINDOWS) -> DataFrame:
    """Add ``watermark_ms``: the largest ``event_ms`` of rows arriving strictly earlier,
    minus ``lateness_ms``; null for rows of the first arrival.

    ``df`` is read twice: for one stored row per arrival time, and to add the result. At most
    ``broadcast_limit`` arrival times are broadcast, so rows that arrived together stay spread out.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    per_arrival = df.groupBy(arrival).agg(F.max(event_ms).alias("_m")).checkpoint()
    micros = F.unix_micros(F.col(arrival).cast("timestamp")).cast("double")
    keyed = per_arrival.withColumn("_key", micros)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = []
    if n > 1:
        qs = keyed.approxQuantile("_key", [i / n for i in range(1, n)], 0.001)
        bounds = sorted(set(qs))
    if bounds:
        from pyspark.ml.feature import Bucketizer

        splits = [-float("inf"), *bounds, float("inf")]
        keyed = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(keyed)
    else:
        keyed = keyed.withColumn("_range", F.lit(0.0))
    before = Window.partitionBy("_range").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_in", F.max("_m").over(before))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges_df = (keyed.groupBy("_range").agg(F.max("_m").alias("_rm"))
                 .withColumn("_prev", F.max("_rm").over(earlier)).select("_range", "_prev"))
    marks = (keyed.join(F.broadcast(ranges_df), "_range")
             .select(arrival, (F.greatest("_in", "_prev") - F.lit(lateness_ms)).alias("watermark_ms")))
    return df.join(F.broadcast(marks) if per_arrival.count() <= broadcast_limit else marks, arrival)


def window_bounds(window_col: str, window_ms: int) -> tuple[Column, Column]:
    start = F.col(window_col) * F.lit(window_ms)
    return ms_to_timestamp(start), ms_to_timestamp(start + F.lit(window_ms))
