"""Reading the input tables and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.config import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _day_at_least(d: dt.date) -> Column:
    y, m, day = F.col("year"), F.col("month"), F.col("day")
    return (y > d.year) | ((y == d.year) & ((m > d.month) | ((m == d.month) & (day >= d.day))))


def _day_at_most(d: dt.date) -> Column:
    y, m, day = F.col("year"), F.col("month"), F.col("day")
    return (y < d.year) | ((y == d.year) & ((m < d.month) | ((m == d.month) & (day <= d.day))))


def partition_day_between(start, stop) -> Column:
    """Partition days (year, month, day) from ``start`` to ``stop``, both included.

    Written as plain comparisons of the partition columns so that Catalyst
    prunes partitions of a partitioned log and pushes the bounds into the
    Parquet scan of an unpartitioned one.
    """
    return _day_at_least(_as_date(start)) & _day_at_most(_as_date(stop))


def scan_requests(log: DataFrame, start, stop) -> DataFrame:
    """Rows of the request log whose partition day lies in [start, stop]; the date of ``ts`` does not matter."""
    return log.where(partition_day_between(start, stop))
