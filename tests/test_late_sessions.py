"""Streamed sessions with late rows against a loop over each client's rows, for any order of arrival and after a stop."""

import datetime as dt
from collections import defaultdict

import pytest

from trailvec.functions.keys import CLIENT_COLS
from trailvec.jobs import streams
from trailvec.operators.pageviews import filter_human_pageviews
from trailvec.streaming.late_sessions import read_late_sessions, start_late_sessions

GAP = dt.timedelta(seconds=1800)


def stretches(times):
    found = []
    for time in sorted(times):
        if not found or time - found[-1][-1] > GAP:
            found.append([])
        found[-1].append(time)
    return found


def expected_sessions(log):
    clients = defaultdict(list)
    for r in filter_human_pageviews(log).select(*CLIENT_COLS, "year", "month", "day", "ts").collect():
        clients[tuple(r[:3])].append((r.ts, dt.datetime(r.year, r.month, r.day) - r.ts > GAP))
    rows = []
    for client, views in clients.items():
        on_time = [s[0] for s in stretches([ts for ts, late in views if not late])]
        for session in stretches([ts for ts, _ in views]):
            start, end = session[0], session[-1]
            late = sum(late for ts, late in views if start <= ts <= end)
            rows.append((*client, start, end, len(session), late, sum(start <= first <= end for first in on_time)))
    return sorted(rows, key=repr)


def found_sessions(sessions):
    return sorted(map(tuple, sessions.collect()), key=repr)


def test_sessions_of_the_log(spark, sf01):
    found = found_sessions(streams.stream_client_sessions_late(spark, sf01))
    assert found == expected_sessions(spark.read.parquet(f"{sf01}/webrequest.parquet"))
    assert any(r[6] for r in found)


@pytest.mark.parametrize("newest_first", [False, True])
def test_any_order_and_a_stop_between(spark, sf01, tmp_path, newest_first):
    """Rows made up for the test from those of the log: many are filed a day late, and the files arrive in either order."""
    from pyspark.sql import functions as F

    log = spark.read.parquet(f"{sf01}/webrequest.parquet").where("pmod(xxhash64(client_ip), 7) = 0")
    late = F.pmod(F.xxhash64("sequence"), F.lit(5)) == 0
    log = log.withColumn("day", F.when(late, F.col("day") + 1).otherwise(F.col("day"))).checkpoint()
    parts = log.withColumn("part", F.pmod(F.xxhash64("sequence", F.lit(1)), F.lit(4)))
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    for part in sorted(range(4), reverse=newest_first):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "log"))
        start_late_sessions(stream, table, progress).awaitTermination()  # a new query each time, as after a stop
    found = found_sessions(read_late_sessions(spark, table))
    assert found == expected_sessions(log)
    assert {0, 1, 2} <= {r[7] for r in found}
