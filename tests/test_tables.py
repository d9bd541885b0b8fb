import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from spanfold.plans import result_table
from spanfold.session import unique_name
from spanfold.sinks import shards, tables

ROWS = [  # timestamp (wall clock), service, count
    ("2024-01-01 08:00:00", "api", 1), ("2024-01-01 08:00:02", "db", 0), ("2024-01-01 08:00:04", "_unknown", 0),
    ("2024-01-01 08:00:05", "api", 0), ("2024-01-02 00:00:00", "", 5), ("2024-01-02 00:00:00", "", 5),
    ("2024-01-08 09:00:00", "Api", 2), ("2024-01-08 07:00:00", "api", 3),
]


def frame(spark, rows=ROWS):
    return spark.createDataFrame([(dt.datetime.fromisoformat(t), s, c) for t, s, c in rows],
                                 "timestamp timestamp_ntz, service string, count bigint")


def table(spark, rows=ROWS):
    name = unique_name("t")
    tables.ensure_table(spark, name, tempfile.mkdtemp(prefix="table-") + "/t")
    tables.append(frame(spark, rows), name)
    return name


def multiset(df):
    return sorted((str(r.timestamp), r.service, r["count"]) for r in df.collect())


def test_ensure_appends_and_rejects_other_columns(spark):
    loc = tempfile.mkdtemp(prefix="table-") + "/t"
    name = unique_name("t")
    assert tables.ensure_table(spark, name, loc) is True
    tables.append(frame(spark), name)
    assert tables.ensure_table(spark, name, loc) is False
    tables.append(frame(spark), name)
    assert spark.table(name).count() == 2 * len(ROWS)
    with pytest.raises(tables.TableMismatch):
        tables.ensure_table(spark, name, loc, (("timestamp", "timestamp_ntz"), ("value", "bigint")))
    with pytest.raises(tables.TableMismatch):
        tables.ensure_table(spark, unique_name("t"), loc, (("timestamp", "timestamp_ntz"), ("value", "bigint")))


def test_days_and_sorted_order(spark):
    name = table(spark)
    per_day = {str(r.day): r["count"] for r in spark.table(name).groupBy("day").count().collect()}
    assert per_day == {"2024-01-01": 4, "2024-01-02": 2, "2024-01-08": 2}
    rows = tables.stored_order(spark, name).orderBy("day", "position").collect()
    for day in {r.day for r in rows}:
        seq = [(r.service, r.timestamp) for r in rows if r.day == day]
        assert [r.position for r in rows if r.day == day] == list(range(1, len(seq) + 1))
        assert seq == sorted(seq, key=lambda x: (x[0].encode("utf-8"), -x[1].timestamp()))


def test_expire_as_of(spark):
    name = table(spark)
    out = tables.expire(spark, name, as_of="2024-01-08 08:00:02", ttl_days=7)
    assert out == {"dropped": [], "rewritten": ["2024-01-01"]}
    assert multiset(spark.table(name)) == sorted(
        [("2024-01-01 08:00:04", "_unknown", 0), ("2024-01-01 08:00:05", "api", 0), ("2024-01-02 00:00:00", "", 5),
         ("2024-01-02 00:00:00", "", 5), ("2024-01-08 09:00:00", "Api", 2), ("2024-01-08 07:00:00", "api", 3)])
    tables.expire(spark, name, as_of="2024-01-09 12:00:00", ttl_days=7)
    assert multiset(spark.table(name)) == sorted(
        [("2024-01-08 09:00:00", "Api", 2), ("2024-01-08 07:00:00", "api", 3)])
    assert tables.expire(spark, name, as_of="2030-01-01 00:00:00", ttl_days=None) == {"dropped": [], "rewritten": []}


def test_replace_day_twice_and_compact(spark):
    name = table(spark)
    fresh = frame(spark, [("2024-01-02 00:00:01", "new", 9), ("2024-01-03 00:00:00", "other", 1)])
    for _ in range(2):
        tables.replace_days(fresh, name, only_days=["2024-01-02"])
    got = multiset(spark.table(name))
    assert ("2024-01-02 00:00:01", "new", 9) in got
    assert ("2024-01-02 00:00:00", "", 5) not in got
    assert all(not t.startswith("2024-01-03") for t, _, _ in got)
    before = multiset(spark.table(name))
    tables.compact(spark, name, rows_per_file=2)
    assert multiset(spark.table(name)) == before


def test_table_opened_at_its_location_keeps_replaced_and_expired_rows_gone(spark):
    name = table(spark)
    tables.replace_days(frame(spark, [("2024-01-02 00:00:01", "new", 9)]), name, only_days=["2024-01-02"])
    tables.expire(spark, name, as_of="2024-01-09 00:00:00", ttl_days=7)
    tables.compact(spark, name)
    late = frame(spark, [("2024-01-01 10:00:00", "late", 1), ("2024-01-08 10:00:00", "api", 4)])
    tables.append(late, name)
    want = sorted([("2024-01-02 00:00:01", "new", 9), ("2024-01-08 09:00:00", "Api", 2), ("2024-01-08 07:00:00", "api", 3),
                   *multiset(late)])
    assert multiset(spark.table(name)) == want
    again = unique_name("t")  # a new process has no catalog entry for the table
    assert tables.ensure_table(spark, again, tables.table_location(spark, name)) is False
    assert multiset(spark.table(again)) == want
    assert tables.expire(spark, again, as_of="2024-01-09 00:00:00", ttl_days=7)["dropped"] == ["2024-01-01"]
    assert tables.expire(spark, again, as_of="2024-01-09 00:00:00", ttl_days=7)["dropped"] == []


def test_read_days_prunes_partitions(spark):
    name = table(spark)
    df = tables.read_days(spark, name, "2024-01-02", "2024-01-02")
    assert multiset(df) == [("2024-01-02 00:00:00", "", 5), ("2024-01-02 00:00:00", "", 5)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_shards_cover_all_and_lose_nothing(spark):
    base = tempfile.mkdtemp(prefix="shards-")
    rows = frame(spark, ROWS[:4]).repartition(4)
    paths = [f"{base}/s{k}" for k in range(1, 5)]
    shards.write_shards(rows, paths, 4)
    back = shards.read_shards(spark, paths)
    assert sorted(r.shard for r in back.collect()) == [1, 2, 3, 4]
    assert multiset(back) == multiset(frame(spark, ROWS[:4]))


def test_upsert_replaces_equal_keys_only(spark):
    name = table(spark)
    fresh = frame(spark, [("2024-01-01 08:00:00", "api", 7), ("2024-01-03 00:00:00", "new", 1)])
    for _ in range(2):
        tables.upsert(fresh, name, [F.col("service"), F.col("timestamp")])
        want = [r for r in ROWS if r[:2] != ("2024-01-01 08:00:00", "api")]
        assert multiset(spark.table(name)) == sorted(
            [*want, ("2024-01-01 08:00:00", "api", 7), ("2024-01-03 00:00:00", "new", 1)])


def test_hourly_archive_counts_repeated_rows_once_and_reruns(spark):
    name = result_table.new_result_table(spark, "archive", result_table.ARCHIVE_COLUMNS)
    result_table.store_archive(frame(spark), name)
    result_table.store_archive(frame(spark, [("2024-01-01 08:59:59", "api", -4)]), name)
    got = sorted((r.service, str(r.hour), r.points, r.total, r.peak) for r in spark.table(name).collect())
    assert got == sorted([
        ("api", "2024-01-01 08:00:00", 1, -4, -4), ("db", "2024-01-01 08:00:00", 1, 0, 0),
        ("_unknown", "2024-01-01 08:00:00", 1, 0, 0), ("", "2024-01-02 00:00:00", 1, 5, 5),
        ("Api", "2024-01-08 09:00:00", 1, 2, 2), ("api", "2024-01-08 07:00:00", 1, 3, 3)])
