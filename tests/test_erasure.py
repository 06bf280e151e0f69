"""Erasing users from the stored tables; all users and bodies here are made up for the test."""

from __future__ import annotations

import tempfile

from talkshelf.plans.erasure import erase_users_from, without_named
from talkshelf.sources.tables import read_table


def test_named_users_are_found_in_any_body(spark):
    bodies = ['{"likes": ["u1", "u2"]}', '"u1', 'junk "u1"u3"', "u1", '"u10"', None, "", '""', '"a"b"', '"a" b"', '"a"', '"u1"']
    users = spark.createDataFrame([("u1",), ("u3",), ('a"b',)], "user_id string")
    responses = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    kept = {r["request_id"] for r in without_named(responses, users).collect()}
    ids = ["u1", "u3", 'a"b']
    assert kept == {i for i, b in enumerate(bodies) if b is None or not any(f'"{u}"' in b for u in ids)}


def test_erasing_again_deletes_nothing(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="run-erase-")
    users = read_table(spark, odd_dir, "like_toggles").where("event_id % 5 = 0").select("userId").toDF("user_id")
    first = {r["table_name"]: r for r in erase_users_from(spark, odd_dir, users, f"{target}/a").collect()}
    gone = {r["user_id"] for r in users.distinct().collect()} - {"", None}
    for table, column in (("like_toggles", "userId"), ("archive_likes", "userId"), ("tag_requests", "user_id")):
        rows = [r[column] for r in read_table(spark, odd_dir, table).collect()]
        assert first[table]["deleted"] == sum(u in gone for u in rows)
        assert first[table]["kept"] == sum(u not in gone for u in rows)
    asked = {r["request_id"] for r in read_table(spark, odd_dir, "next_requests").collect() if r["user_id"] in gone}
    named = [r["request_id"] in asked or any(f'"{u}"' in (r["body"] or "") for u in gone)
             for r in read_table(spark, odd_dir, "api_responses").collect()]
    assert first["api_responses"]["deleted"] == sum(named) > 0
    again = erase_users_from(spark, f"{target}/a", users, f"{target}/b").collect()
    assert len(again) == 5
    assert all(r["deleted"] == 0 and r["kept"] == first[r["table_name"]]["kept"] for r in again)
