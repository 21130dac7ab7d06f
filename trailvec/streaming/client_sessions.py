"""Continuous sessionization of human page views per client.

Per client the state holds the sessions that may still change, as
(start, end, views) intervals.  Each micro-batch merges the client's new
rows into them: a row joins a session when it lies within the gap of it,
and two sessions that come within the gap of each other merge.  A session
is closed once the client's latest row is more than ``gap + lateness``
after its end; closed sessions are appended to the ``closed`` table and
leave the state, while the open ones are kept in an ``open`` table that
is replaced client by client.  Sessions are the union of both tables.

No row is dropped: there is no watermark, and a row arriving after its
session was closed still counts.  Stored intervals of a client that lie within
the gap of each other are joined when the sessions are read, so the sessions
do not depend on the order in which rows arrived.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from trailvec.functions.keys import CLIENT_COLS
from trailvec.functions.times import micros_since_epoch
from trailvec.operators import pageviews as pv
from trailvec.sources.markers import is_done, mark_done
from trailvec.streaming.keyed_table import append_log, read_latest, read_log, upsert_batch

GAP_SECONDS = 1800
LATENESS_SECONDS = 2 * 3600
OUTPUT_SCHEMA = (
    "client_ip string, user_agent string, x_forwarded_for string, session_start timestamp_ntz, "
    "session_end timestamp_ntz, views long, closed boolean"
)
STATE_SCHEMA = "starts array<long>, ends array<long>, views array<long>"
SESSION_SCHEMA = (
    "client_ip string, user_agent string, x_forwarded_for string, session_start timestamp_ntz, "
    "session_end timestamp_ntz, views bigint"
)


def merge_intervals(starts: np.ndarray, ends: np.ndarray, views: np.ndarray, gap_us: int):
    """Merge (start, end, views) intervals whose distance is at most the gap (microseconds)."""
    if len(starts) == 0:
        return starts, ends, views
    order = np.lexsort((ends, starts))
    starts, ends, views = starts[order], ends[order], views[order]
    reach = np.maximum.accumulate(ends)
    first = np.concatenate([[True], starts[1:] - reach[:-1] > gap_us])
    idx = np.flatnonzero(first)
    return (starts[idx], np.maximum.reduceat(ends, idx), np.add.reduceat(views, idx))


def _sessionizer(gap_seconds: int, lateness_seconds: int):
    gap_us, late_us = gap_seconds * 1_000_000, lateness_seconds * 1_000_000

    def update(key, pdfs, state):
        ts = [pdf["ts_us"].to_numpy(dtype="int64") for pdf in pdfs]
        new = np.concatenate(ts) if ts else np.zeros(0, dtype="int64")
        if state.exists:
            s, e, v = state.get
            starts = np.concatenate([np.asarray(s, dtype="int64"), new])
            ends = np.concatenate([np.asarray(e, dtype="int64"), new])
            views = np.concatenate([np.asarray(v, dtype="int64"), np.ones(len(new), dtype="int64")])
        else:
            starts, ends, views = new, new.copy(), np.ones(len(new), dtype="int64")
        starts, ends, views = merge_intervals(starts, ends, views, gap_us)
        latest = ends.max() if len(ends) else 0
        closed = ends + gap_us + late_us < latest
        keep = ~closed
        if keep.any():
            state.update((starts[keep].tolist(), ends[keep].tolist(), views[keep].tolist()))
        else:
            state.remove()
        n = len(starts)
        yield pd.DataFrame({
            "client_ip": [key[0]] * n, "user_agent": [key[1]] * n, "x_forwarded_for": [key[2]] * n,
            "session_start": pd.to_datetime(starts, unit="us"), "session_end": pd.to_datetime(ends, unit="us"),
            "views": views, "closed": closed,
        })

    return update


def client_sessions(human_stream: DataFrame, gap_seconds: int = GAP_SECONDS,
                    lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per client and micro-batch: its sessions after merging the batch, flagged closed or open."""
    rows = human_stream.select(*CLIENT_COLS, micros_since_epoch(F.col("ts")).alias("ts_us"))
    return rows.groupBy(*CLIENT_COLS).applyInPandasWithState(
        _sessionizer(gap_seconds, lateness_seconds), OUTPUT_SCHEMA, STATE_SCHEMA, "Update",
        GroupStateTimeout.NoTimeout,
    )


def start_client_sessions(log_stream: DataFrame, table: str, checkpoint: str, gap_seconds: int = GAP_SECONDS,
                          lateness_seconds: int = LATENESS_SECONDS, available_now: bool = True) -> StreamingQuery:
    spark = log_stream.sparkSession
    sessions = client_sessions(pv.filter_human_pageviews(log_stream), gap_seconds, lateness_seconds)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("client", F.struct(*CLIENT_COLS)).persist()
        closed_path = f"{table}/closed/batch={batch_id:012d}"
        if not is_done(spark, closed_path):
            batch.where("closed").select(*SESSION_COLS).write.mode("overwrite").parquet(closed_path)
            mark_done(spark, closed_path)
            append_log(spark, f"{table}/closed", batch_id)
        opened = batch.where(~F.col("closed")).select("client", *SESSION_COLS)
        upsert_batch(spark, f"{table}/open", opened, ["client"], batch_id,
                     touched=batch.select("client").distinct())
        batch.unpersist()

    writer = sessions.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_client_sessions(spark: SparkSession, table: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All sessions: those closed by any finished batch and the open ones, joined where they are within the gap."""
    batches = read_log(spark, f"{table}/closed")
    paths = [f"{table}/closed/batch={b:012d}" for b in batches]
    closed = spark.read.parquet(*paths).select(*SESSION_COLS) if paths else spark.createDataFrame([], SESSION_SCHEMA)
    opened = read_latest(spark, f"{table}/open", "client struct<client_ip: string, user_agent: string, "
                         "x_forwarded_for: string>, " + SESSION_SCHEMA)
    return join_close_sessions(closed.unionByName(opened.select(*SESSION_COLS)), gap_seconds)


def join_close_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of a client no more than the gap apart become one, with the views of all."""
    by_start = Window.partitionBy(*CLIENT_COLS).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(micros_since_epoch(F.col("session_start")) - micros_since_epoch(reach) > gap_seconds * 1_000_000, F.lit(True))
    numbered = sessions.withColumn("_apart", apart.cast("int")).withColumn("_session", F.sum("_apart").over(by_start))
    return numbered.groupBy(*CLIENT_COLS, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("views").alias("views"),
    ).select(*SESSION_COLS)


SESSION_COLS = ["client_ip", "user_agent", "x_forwarded_for", "session_start", "session_end", "views"]
