"""Day-by-day building of the pageview table.

Each run processes the partition days of the range that are not finished
yet.  A day is written whole into its own partition folder and then marked
finished; a finished day is never rewritten, and a day whose write was
interrupted has no marker and is redone whole by the next run.  Readers see
only finished days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trailvec.operators import pageviews as pv
from trailvec.sources.markers import is_done, mark_done
from trailvec.sources.tables import scan_requests


def _days(start, stop) -> list[dt.date]:
    a, b = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(stop))
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def day_path(table: str, day: dt.date) -> str:
    return f"{table}/year={day.year}/month={day.month}/day={day.day}"


def pageviews_of_day(log: DataFrame, redirect: DataFrame, sitelinks: DataFrame, day: dt.date) -> DataFrame:
    titled = pv.extract_titles(pv.filter_human_pageviews(scan_requests(log, day, day)))
    return pv.pageviews_from_titled(titled, pv.filter_article_redirects(redirect), sitelinks)


def append_pageview_days(spark: SparkSession, log: DataFrame, redirect: DataFrame, sitelinks: DataFrame,
                         start, stop, table: str) -> list[dt.date]:
    """Write every unfinished day of [start, stop]; return the days written by this run."""
    written = []
    for day in _days(start, stop):
        path = day_path(table, day)
        if is_done(spark, path):
            continue
        rows = pageviews_of_day(log, redirect, sitelinks, day).drop("year", "month", "day")
        rows.write.mode("overwrite").parquet(path)
        mark_done(spark, path)
        written.append(day)
    return written


def read_finished_days(spark: SparkSession, table: str, start, stop) -> DataFrame:
    """The table restricted to finished days, with year, month and day from the folder names."""
    paths = [day_path(table, d) for d in _days(start, stop) if is_done(spark, day_path(table, d))]
    if not paths:
        return spark.createDataFrame([], pv.PAGEVIEW_COLS_SCHEMA)
    df = spark.read.option("basePath", table).parquet(*paths)
    return df.select(*pv.PAGEVIEW_COLS)
