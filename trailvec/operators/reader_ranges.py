"""Distinct readers of every item over any range of days, from one stored summary a day.

A day's summary holds one sketch of client keys for each item.  Sketches of
several days merge into that of their range, in which a client who returns
counts once, so the request log is read once for each day and never for a range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.functions.keys import CLIENT_COLS
from trailvec.operators import pageviews as pv
from trailvec.sources.tables import scan_requests

PARTITION_DAY = ["year", "month", "day"]
#: Sketches have 2^14 places: a standard error of 0.8%, 8 KB at most, and far less for items with few readers.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "id string, readers binary, date date"


def client_hash() -> Column:
    """A 64-bit hash of the client key; keys that differ only in which parts are NULL differ."""
    return F.xxhash64(*[part for c in CLIENT_COLS for part in (F.col(c), F.col(c).isNull())])


def day_reader_views(log: DataFrame, redirects: DataFrame, sitelinks: DataFrame, start, stop) -> DataFrame:
    """Item views of each partition day without those of clients who edited on that day."""
    requests = scan_requests(log, start, stop)
    titled = pv.extract_titles(pv.filter_human_pageviews(requests))
    views = pv.pageviews_from_titled(titled, pv.filter_article_redirects(redirects), sitelinks)
    keys = [*PARTITION_DAY, *CLIENT_COLS]
    editors = requests.where(F.col("uri_query").contains(pv.EDIT_MARKER)).select(*keys).distinct()
    return views.join(editors, keys, "left_anti")


def write_day_summaries(views: DataFrame, start: dt.date, stop: dt.date, path: str) -> None:
    """Write one summary for each day from ``start`` to ``stop``, in place of an earlier one of that day.

    Only the folders of these days are replaced.  Each also gets a row without a
    sketch, so that a day that has lost all of its views is replaced as well.
    """
    spark = views.sparkSession
    sketches = views.groupBy("id", F.make_date(*PARTITION_DAY).alias("date")).agg(
        F.hll_sketch_agg(client_hash(), F.lit(SKETCH_BITS)).alias("readers"))
    days = spark.range(1).select(F.lit(None).cast("string").alias("id"), F.explode(
        F.sequence(F.lit(start), F.lit(stop))).alias("date"), F.lit(None).cast("binary").alias("readers"))
    (sketches.unionByName(days).repartition("date", F.pmod(F.xxhash64("id"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def read_day_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``day``, ``id`` and the sketch ``readers`` of all stored days."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).where("readers IS NOT NULL").select(
        F.col("date").alias("day"), "id", "readers")


def readers_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct readers of every item viewed in each of the ``ranges`` (``first_day``, ``last_day``, both included)."""
    days = ranges.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return summaries.join(days, "day").groupBy("first_day", "last_day", "id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("readers"))


def all_ranges(spark: SparkSession, start: dt.date, stop: dt.date) -> DataFrame:
    """Every range of days within ``start`` to ``stop``, single days too."""
    days = F.sequence(F.lit(start), F.lit(stop))
    return spark.range(1).select(F.explode(days).alias("first_day")).select(
        "first_day", F.explode(F.sequence("first_day", F.lit(stop))).alias("last_day"))
