"""One stored table over the shards, and the removal of results inserted twice."""

import datetime as dt
from collections import Counter

from spanfold.plans import result_table, traces
from spanfold.session import unique_name, work_dir
from spanfold.sinks import shards, tables
from tests.compare import spark_rows

MORNING, NEXT_DAY = dt.datetime(2024, 3, 5, 9), dt.datetime(2024, 3, 6, 9)


def _stored(spark, rows):
    name, location = unique_name("sharded"), work_dir(spark, "sharded")
    held = shards.ensure_sharded_table(spark, name, location, [1, 2, 3])
    for k in held:
        mine = [r[1:] for r in rows if r[0] == k]
        tables.append(spark.createDataFrame(mine, "timestamp timestamp_ntz, service string, count bigint"),
                      shards.shard_table(name, k))
    return name, location, held


def test_each_result_stays_once_in_a_shard_that_held_it(spark):
    name, location, held = _stored(spark, [
        (1, MORNING, "a", 5), (2, MORNING, "a", 5), (2, MORNING, "a", 6), (2, MORNING, "A", 5), (3, MORNING, None, 1),
        (3, MORNING, None, 1), (3, NEXT_DAY, "a", 5), (2, NEXT_DAY, "", 7)])
    day = [MORNING.date().isoformat()]
    assert shards.remove_repeats(spark, name, held) == {1: day, 2: day, 3: day}
    assert shards.remove_repeats(spark, name, held) == {}
    reopened = unique_name("reopened")
    assert shards.ensure_sharded_table(spark, reopened, location) == held
    of = {k: spark_rows(spark.table(shards.shard_table(reopened, k)).drop("day")) for k in held}
    assert of == {1: Counter([(MORNING, "a", 5)]), 2: Counter([(MORNING, "a", 6), (MORNING, "A", 5), (NEXT_DAY, "", 7)]),
                  3: Counter([(MORNING, None, 1), (NEXT_DAY, "a", 5)])}
    assert spark.table(reopened).count() == 6


def test_a_day_filter_reads_only_that_day_of_each_shard(spark):
    name, _, _ = _stored(spark, [(k, t, "a", k) for k in (1, 2, 3) for t in (MORNING, NEXT_DAY)])
    found = spark.table(name).where("day = DATE'2024-03-06'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(day") == 3, plan
    assert found.count() == 3


def test_new_rows_are_spread_over_all_shards_and_none_is_lost(spark, odd_dir):
    stored = result_table.sharded_write_job(spark, odd_dir)
    assert {r.shard for r in stored.select("shard").distinct().collect()} == {1, 2, 3, 4}
    assert spark_rows(stored.drop("shard")) == spark_rows(traces.shipped_spec_backfill_job(spark, odd_dir))
