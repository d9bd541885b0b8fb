import datetime as dt

import pytest
from pyspark.sql import functions as F

from spanfold.functions.json_paths import is_supported_path, json_path_text, normalize_path, numbers_as_text, strict_long
from spanfold.functions.time import event_ms, floor_div, wall_clock, window_index


def test_event_ms_truncates_never_rounds(spark):
    df = spark.createDataFrame([(1704067200999999999,), (0,), (1704067200000999999,)], "ns long")
    got = [r[0] for r in df.select(event_ms("ns")).collect()]
    assert got == [1704067200999, 0, 1704067200000]


def test_wall_clock_next_day_and_zone_independent(spark):
    ms = 1704124800999  # 2024-01-01 16:00:00.999 UTC
    df = spark.createDataFrame([(ms,)], "ms long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            row = df.select(wall_clock("ms").cast("string").alias("w"),
                            F.to_date(wall_clock("ms")).cast("string").alias("d")).first()
            assert row.w == "2024-01-02 00:00:00"
            assert row.d == "2024-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_window_index_is_floor_for_negative_times(spark):
    df = spark.createDataFrame([(-1,), (0,), (4999,), (5000,), (-5000,), (-5001,)], "ms long")
    assert [r[0] for r in df.select(window_index("ms", 5000)).collect()] == [-1, 0, 0, 1, -1, -2]
    assert [r[0] for r in df.select(floor_div("ms", 1000)).collect()] == [-1, 0, 4, 5, -5, -6]


@pytest.mark.parametrize("text,want", [
    ("2", 2), (" 2 ", None), ("2.5", None), ("42", 42), ("+5", 5), ("-7", -7), ("007", 7),
    ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807), ("", None),
    ("1e3", None), ("abc", None), (None, None),
])
def test_strict_long(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_long(F.col("t"))).first()[0] == want


def test_json_path_text_needs_a_whole_object(spark):
    # Made-up span records for the test, including broken ones.
    docs = ['{"service":"api","count":2}', '{"v":2.5}', '{"v":" 2 "}', '{"v":null}', '{"v":1',
            '[1,2]', None, '{"a":{"b":7}}', '{"v":1} junk', '{"v":1},5] x', '{"v":1}] x', ' {"v":3} ']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    rows = df.select(json_path_text("doc", "$.count").alias("c"), json_path_text("doc", "$.v").alias("v"),
                     json_path_text("doc", "a.b").alias("ab")).collect()
    assert [r.c for r in rows] == ["2"] + [None] * 11
    assert [r.v for r in rows] == [None, "2.5", " 2 ", *[None] * 8, "3"]
    assert [r.ab for r in rows] == [None] * 7 + ["7"] + [None] * 4


def test_paths():
    assert normalize_path("service") == "$.service"
    assert normalize_path("") == ""
    for ok in ("$.service", "$['http.method']", "$.a[0]", "$.peer.port", "count"):
        assert is_supported_path(ok), ok
    for bad in ("$..service", "$.*", "$.a[-1]", "$.a[0:2]", "$.a[?(@.b)]", "$.length()", "$.keys(1)", "$.concat($.a,$.b)", "$"):
        assert not is_supported_path(bad), bad


def test_numbers_keep_their_literal(spark):
    docs = {'{"a":2.50,"b":[1E5,-0, 7],"c":"x: 2.50, \\"9.0\\""}': ("2.50", "1E5", "-0", 'x: 2.50, "9.0"'),
            '{ "a" : -1.0e+3 , "b" : [true, 3, 1.10], "c" : "" }': ("-1.0e+3", "true", "3", ""),
            '{"a":200,"b":[0.0],"c":"é\\\\"}': ("200", "0.0", None, "é\\")}
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    text = numbers_as_text(F.col("d"))
    got = df.select("d", *(F.get_json_object(text, p) for p in ("$.a", "$.b[0]", "$.b[1]", "$.c"))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == docs


def test_a_trailing_line_break_is_no_integer(spark):
    df = spark.createDataFrame([("12\n",), ("12",), ("\n12",)], "t string")
    assert [r[0] for r in df.select(strict_long(F.col("t"))).collect()] == [None, 12, None]
