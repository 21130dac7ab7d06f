"""Results that must not depend on time zones, file splits, batch sizes or the order of arrival."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailvec.functions.times import format_record_ts, parse_record_ts, seconds_between
from trailvec.operators.titles import extract_sitelinks
from trailvec.streaming.client_sessions import SESSION_SCHEMA, join_close_sessions


@pytest.fixture
def setting(spark):
    """Sets a session setting for one test."""
    before = {}

    def put(key, value):
        before.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_follow_the_session_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    texts = ["2026-03-08 01:50:00", "2026-03-08 02:10:00", "2026-3-8 2:1:5", "2026-03-08 00:00:60", "2026-03-08 02:10:00\n", "2026-02-30 00:00:00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").withColumn("ts", parse_record_ts(F.col("t")))
    assert [r[0] for r in rows.orderBy("i").select(format_record_ts(F.col("ts"))).collect()] == [
        "2026-03-08 01:50:00", "2026-03-08 02:10:00", "2026-03-08 02:01:05", None, None, None]
    both = rows.agg(F.min_by("ts", "i").alias("a"), F.min_by("ts", F.when(F.col("i") == 1, 0)).alias("b"))
    assert both.select(seconds_between(F.col("b"), F.col("a"))).first()[0] == 1200.0


def test_only_string_titles_give_sitelinks(spark):
    body = '{"entities": {"Q1": {"sitelinks": {"enwiki": {"title": "A b"}, "dewiki": {"title": 5}, "frwiki": {"title": {"x": 1}}}}, "Q2": 3}}'
    found = extract_sitelinks(spark.createDataFrame([(body,), (None,), ("x",)], "body string"))
    assert [tuple(r) for r in found.collect()] == [("Q1", "en", "A_b")]


def test_late_sessions_join_when_read(spark):
    at = lambda minutes: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minutes)
    rows = [("a", "u", None, at(0), at(10), 3), ("a", "u", None, at(60), at(80), 2), ("a", "u", None, at(40), at(40), 1), ("b", "u", "-", at(41), at(41), 1),
            ("a", "u", None, at(111), at(112), 4)]
    found = join_close_sessions(spark.createDataFrame(rows, SESSION_SCHEMA), 1800).orderBy("client_ip", "session_start").collect()
    assert [(r.client_ip, r.session_start, r.session_end, r.views) for r in found] == [
        ("a", at(0), at(80), 6), ("a", at(111), at(112), 4), ("b", at(41), at(41), 1)]
