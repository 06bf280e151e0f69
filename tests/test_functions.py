"""Column functions: duration parsing and formatting, dates, tags, responses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talkshelf.functions import (
    decode_cards,
    decode_responses,
    duration_category,
    format_duration,
    normal_tag,
    parse_seconds,
    publish_month,
    speaker_names,
)

DURATIONS = [
    ("0", "00:00"), ("59", "00:59"), ("60", "01:00"), ("3600", "60:00"), ("6000", "100:00"),
    ("12.7", "00:12"), ("-1", "-1:59"), ("-61", "-2:59"), ("754", "12:34"), (" 754 ", "12:34"),
    ("n/a", None), ("", None), (None, None), ("3000000000", None), ("1e3", None), (".5", None),
    ("12:34", None), ("+5", "00:05"), ("754.", None),
]


def test_durations_format_as_minutes_and_seconds(spark):
    df = spark.createDataFrame(DURATIONS, "raw string, want string")
    got = df.select("want", format_duration(parse_seconds("raw")).alias("got")).collect()
    for row in got:
        assert row["got"] == row["want"]


def test_duration_categories(spark):
    rows = [(None, "null"), ("", "unparsed"), ("n/a", "unparsed"), ("3000000000", "unparsed"),
            ("-30", "negative"), ("754.3", "truncated"), (" 754 ", "clean"), ("0", "clean")]
    df = spark.createDataFrame(rows, "raw string, want string")
    for row in df.select("want", duration_category("raw").alias("got")).collect():
        assert row["got"] == row["want"]


def test_publish_month(spark):
    rows = [("2019-03-04T17:00:00Z", "2019-03"), ("2019-03-04", "2019-03"), ("04/03/2019", "2019-03"),
            ("", None), (None, None), ("2019-3-4", None), ("4/3/2019", None)]
    df = spark.createDataFrame(rows, "raw string, want string")
    for row in df.select("want", publish_month("raw").alias("got")).collect():
        assert row["got"] == row["want"]


def test_normal_tag_and_speakers(spark):
    df = spark.createDataFrame([(" Music ", "Ann Lee, Bo Chu &  Cy Dee ,  ")], "t string, s string")
    row = df.select(normal_tag("t").alias("n"), speaker_names("s").alias("names")).first()
    assert row["n"] == "music"
    assert row["names"] == ["Ann Lee", "Bo Chu", "Cy Dee"]


RESPONSES = [
    (1, 200, '[{"_id":"1"},{"_id":"2","likes":["u1",null]}]', "ok", 2),
    (2, 200, '{"suggestions":[{"_id":"2","title":"T"}]}', "ok", 1),
    (3, 200, "[]", "empty", 1),
    (4, 200, '{"suggestions":null}', "empty", 1),
    (5, 200, '{"suggestions":"x"}', "empty", 1),
    (6, 200, '{"m":1}', "bad_format", 1),
    (7, 200, "oops", "bad_format", 1),
    (8, 200, "", "bad_format", 1),
    (9, 200, None, "bad_format", 1),
    (10, 200, '[{"_id":"1"', "bad_format", 1),
    (11, 500, '[{"_id":"1"}]', "http_error", 1),
    (12, 200, '[{"_id": 7}, "x"]', "ok", 2),
    (13, 200, '\n\t[{"_id":"1"}]', "ok", 1),
    (14, 200, '[{"_id":"1"}] trailing', "bad_format", 1),
    (15, 200, '{"suggestions":[{"_id":"1"}]} junk', "bad_format", 1),
    (16, 200, '{"suggestions":"[{\\"_id\\":\\"9\\"}]"}', "empty", 1),
    (17, 200, '[{"_id":"1"}]] junk', "bad_format", 1),
]


@pytest.mark.parametrize("rid,status,body,outcome,rows", RESPONSES)
def test_decode_responses(spark, rid, status, body, outcome, rows):
    df = spark.createDataFrame([(rid, status, body)], "request_id long, status int, body string")
    got = decode_responses(df).collect()
    assert len(got) == rows
    assert {r["outcome"] for r in got} == {outcome}
    if outcome != "ok":
        assert got[0]["pos"] is None and got[0]["_id"] is None


def test_decoded_fields(spark):
    df = spark.createDataFrame(
        [(1, 200, '[{"_id":"1","likes":["u1","u2"]},{"_id": 7, "title": "caf\\u00e9"}, "{\\"_id\\":\\"8\\"}"]')],
        "request_id long, status int, body string",
    )
    got = {r["pos"]: r for r in decode_responses(df).collect()}
    assert got[0]["_id"] == "1" and got[0]["likes"] == ["u1", "u2"]
    assert got[1]["_id"] == "7" and got[1]["title"] == "café" and got[1]["likes"] is None
    assert got[2]["_id"] is None


def test_decoded_cards(spark):
    bodies = ['[{"_id":"1","likes":["u1"],"comprehend_analysis":{"KeyPhrases":["a",null,"a"]}}, null]', '{"suggestions":[{"_id":"1"}]}', " [] "]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string").withColumn("status", F.lit(200))
    got = [tuple(r)[2:] for r in decode_cards(df).orderBy("request_id", "pos").collect()]
    assert got == [
        ("ok", 0, "1", "", "", "", "", ["u1"], ["a", "null", "a"]), ("ok", 1, "", "", "", "", "", [], []),
        ("bad_format", *[None] * 8), ("empty", *[None] * 8)]


def test_white_space_and_line_ends_around_values(spark):
    """Tabs and line ends may stand around a duration, but not after a date."""
    rows = spark.createDataFrame([("754\n",), ("\t754\r\n",), ("7\t54",)], "d string")
    assert [r[0] for r in rows.select(parse_seconds("d")).collect()] == [754, 754, None]
    dates = spark.createDataFrame([("01/02/2020",), ("01/02/2020\n",)], "d string")
    assert [r[0] for r in dates.select(publish_month("d")).collect()] == ["2020-02", None]


def test_the_last_of_repeated_members_counts(spark):
    bodies = [(1, 200, '[{"_id":"a","_id":"b"}]'), (2, 200, '{"suggestions":[],"suggestions":[{"_id":"c"}]}')]
    found = decode_responses(spark.createDataFrame(bodies, "request_id int, status int, body string")).collect()
    assert {(r["request_id"], r["outcome"], r["_id"]) for r in found} == {(1, "ok", "b"), (2, "ok", "c")}
