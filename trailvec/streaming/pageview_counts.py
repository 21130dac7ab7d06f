"""Continuous item page-view counts per day and language.

The request log is read as a file stream; redirects and sitelinks are
static tables joined to every micro-batch.  Counts are a streaming
aggregation whose state lives in the query's checkpoint, emitted in update
mode and upserted into a keyed table, so a restart neither loses nor
double counts rows.  No watermark is set: late rows count with their
partition day however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailvec.operators import pageviews as pv
from trailvec.streaming.keyed_table import read_latest, upsert_batch

KEYS = ["year", "month", "day", "lang", "id"]
SCHEMA = "year int, month int, day int, lang string, id string, views bigint"


def pageview_counts(log_stream: DataFrame, redirect: DataFrame, sitelinks: DataFrame) -> DataFrame:
    titled = pv.extract_titles(pv.filter_human_pageviews(log_stream))
    views = pv.pageviews_from_titled(titled, pv.filter_article_redirects(redirect), sitelinks)
    return views.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("views"))


def start_pageview_counts(log_stream: DataFrame, redirect: DataFrame, sitelinks: DataFrame, table: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = log_stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, table, batch, KEYS, batch_id)

    writer = (
        pageview_counts(log_stream, redirect, sitelinks).writeStream
        .outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_pageview_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, SCHEMA)
