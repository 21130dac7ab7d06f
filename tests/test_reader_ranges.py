"""Readers in ranges of days against exact counts, and what a day that is done again changes."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sql_tables import duck
from trailvec.jobs import reports
from trailvec.operators import reader_ranges as rr

VIEW = "id string, year int, month int, day int, client_ip string, user_agent string, x_forwarded_for string"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_range_is_near_the_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {(r.first_day, r.last_day, r.id): r.readers for r in reports.readers_by_date_range(spark, data_dir).collect()}
    exact = {(a, b, c): n for a, b, c, n in duck(data_dir).execute(
        f"SELECT first_day, last_day, id, readers FROM ({reports.ITEM_READERS_IN_RANGES_SQL})").fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n + 2 for k, n in exact.items())


def test_a_large_count_stays_within_the_error(spark):
    views = spark.range(300_000).select(F.lit("Q1").alias("id"), F.lit(2026).alias("year"), F.lit(3).alias("month"), (F.col("id") % 3 + 1).cast("int").alias("day"),
                                        (F.col("id") % 100_000).cast("string").alias("client_ip"), F.lit(None).cast("string").alias("user_agent"),
                                        F.lit("-").alias("x_forwarded_for"))
    sketch = views.agg(F.hll_sketch_estimate(F.hll_sketch_agg(rr.client_hash(), F.lit(rr.SKETCH_BITS)))).first()[0]
    assert abs(sketch - 100_000) <= 5_000


def test_a_day_done_again_leaves_other_days_alone(spark, tmp_path):
    path, days = str(tmp_path / "readers"), [dt.date(2026, 3, d) for d in (1, 2, 3)]
    views = [("Q1", 2026, 3, 1, "a", None, "x"), ("Q1", 2026, 3, 1, "a", "x", None), ("Q1", 2026, 3, 2, "a", None, "x"), ("Q2", 2026, 3, 3, "b", "u", "-")]
    rr.write_day_summaries(spark.createDataFrame(views, VIEW), days[0], days[2], path)
    answer = lambda: {tuple(r) for r in rr.readers_in_ranges(rr.read_day_summaries(spark, path), rr.all_ranges(spark, days[0], days[2])).collect()}
    first, second, third = days
    assert answer() == {(first, first, "Q1", 2), (first, second, "Q1", 2), (first, third, "Q1", 2), (first, third, "Q2", 1), (second, second, "Q1", 1),
                        (second, third, "Q1", 1), (second, third, "Q2", 1), (third, third, "Q2", 1)}
    files = lambda day: {f.name: f.read_bytes() for f in Path(path, f"date={day}").iterdir()}
    before = files(first)
    rr.write_day_summaries(spark.createDataFrame([], VIEW), third, third, path)  # all of its views are gone
    assert files(first) == before
    assert answer() == {(first, first, "Q1", 2), (first, second, "Q1", 2), (first, third, "Q1", 2), (second, second, "Q1", 1), (second, third, "Q1", 1)}
