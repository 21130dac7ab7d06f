"""Continuous sessions of clients whose rows may arrive very late, with what late rows changed.

Each micro-batch is reduced to intervals: stretches of a client's rows without a
gap, on-time and late rows apart.  A batch only adds its own intervals to the
table, under its number, so nothing that is already there is written again and a
batch that is repeated after a stop replaces itself.  Sessions are the intervals
joined across batches; as joining does not depend on the order, neither do they.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailvec.functions.keys import CLIENT_COLS
from trailvec.functions.times import micros_since_epoch
from trailvec.operators import pageviews as pv
from trailvec.sources.markers import is_done, mark_done
from trailvec.streaming.client_sessions import GAP_SECONDS
from trailvec.streaming.keyed_table import append_log, read_log

LATENESS_SECONDS = 1800
INTERVAL_SCHEMA = ("client_ip string, user_agent string, x_forwarded_for string, late boolean, session_start timestamp_ntz, "
                   "session_end timestamp_ntz, views bigint")
SECOND = 1_000_000


def late_rows(views: DataFrame, lateness_seconds: int) -> DataFrame:
    """Adds ``late``: whether the row's time is more than the lateness before the start of its partition day."""
    day = F.make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0))
    return views.withColumn("late", micros_since_epoch(day) - micros_since_epoch(F.col("ts")) > lateness_seconds * SECOND)


def numbered_stretches(intervals: DataFrame, keys: list, gap_seconds: int) -> DataFrame:
    """Adds ``stretch``: intervals of equal keys have the same number when no gap lies between them."""
    by_start = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = micros_since_epoch(F.col("session_start")) - micros_since_epoch(reach) > gap_seconds * SECOND
    return intervals.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("stretch", F.sum("apart").over(by_start))


def joined_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Intervals of a client within the gap of each other as one, on-time and late ones apart.

    They are joined within each hour first, so that a client with very many rows
    is many tasks' work.
    """
    keys = [*CLIENT_COLS, "late"]
    for parts in ([F.date_trunc("hour", "session_start")], []):
        stretches = numbered_stretches(intervals.withColumn("part", parts[0] if parts else F.lit(None)), [*keys, "part"], gap_seconds)
        intervals = stretches.groupBy(*keys, "part", "stretch").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("views").alias("views"),
        ).select(*keys, "session_start", "session_end", "views")
    return intervals


def sessions_of_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of on-time and late rows together, with ``late_views`` and ``pieces``.

    ``pieces`` is how many sessions the on-time rows alone make of it: 0 for a
    session of late rows only, 2 or more where late rows closed a gap.
    """
    stretches = numbered_stretches(joined_intervals(intervals, gap_seconds), CLIENT_COLS, gap_seconds)
    return stretches.groupBy(*CLIENT_COLS, "stretch").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("views").alias("views"),
        F.sum(F.when(F.col("late"), F.col("views")).otherwise(0)).alias("late_views"), F.count_if(~F.col("late")).alias("pieces"),
    ).drop("stretch")


def start_late_sessions(log_stream: DataFrame, table: str, checkpoint: str, gap_seconds: int = GAP_SECONDS,
                        lateness_seconds: int = LATENESS_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Adds the intervals of every micro-batch of human page views to ``table``; ``checkpoint`` keeps what was read."""
    spark = log_stream.sparkSession
    rows = late_rows(pv.filter_human_pageviews(log_stream), lateness_seconds).select(*CLIENT_COLS, "late", "ts")

    def add(batch: DataFrame, number: int) -> None:
        path = f"{table}/batch={number:012d}"
        if is_done(spark, path):
            return
        moments = batch.groupBy(*CLIENT_COLS, "late", F.col("ts").alias("session_start")).agg(F.count("*").alias("views"))
        joined_intervals(moments.withColumn("session_end", F.col("session_start")), gap_seconds).write.mode("overwrite").parquet(path)
        mark_done(spark, path)
        append_log(spark, table, number)

    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_late_sessions(spark: SparkSession, table: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The sessions of all finished batches."""
    paths = [f"{table}/batch={number:012d}" for number in read_log(spark, table)]
    intervals = spark.read.schema(INTERVAL_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], INTERVAL_SCHEMA)
    return sessions_of_intervals(intervals, gap_seconds)
