"""Streaming jobs over the request log read as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trailvec.config import input_key, output_root
from trailvec.sources.tables import read_table
from trailvec.streaming.client_sessions import read_client_sessions, start_client_sessions
from trailvec.streaming.late_sessions import read_late_sessions, start_late_sessions
from trailvec.streaming.pageview_counts import read_pageview_counts, start_pageview_counts


def log_stream(spark: SparkSession, data_dir: str, name: str = "webrequest", max_files: int | None = None) -> DataFrame:
    """The log as a stream of the Parquet files named ``<name>.parquet`` (or inside that folder)."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = os.path.join(data_dir, f"{name}.parquet")
    if os.path.isdir(path.removeprefix("file:")):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _places(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """The stream's table and its progress, which lie side by side so that a later application resumes both."""
    place = f"{output_root(spark)}/streams/{job}-{input_key(data_dir)}"
    return place, f"{place}-progress"


def stream_pageview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count stream over whatever log files are available, then return the keyed table."""
    table, ckpt = _places(spark, data_dir, "pageview_counts")
    q = start_pageview_counts(log_stream(spark, data_dir), read_table(spark, data_dir, "redirect"),
                              read_table(spark, data_dir, "sitelinks"), table, ckpt)
    q.awaitTermination()
    return read_pageview_counts(spark, table)


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session stream over whatever log files are available, then return closed and open sessions."""
    table, ckpt = _places(spark, data_dir, "client_sessions")
    q = start_client_sessions(log_stream(spark, data_dir), table, ckpt)
    q.awaitTermination()
    return read_client_sessions(spark, table)


def stream_client_sessions_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream that tells late rows apart over whatever log files are available, then return its sessions."""
    table, ckpt = _places(spark, data_dir, "client_sessions_late")
    start_late_sessions(log_stream(spark, data_dir), table, ckpt).awaitTermination()
    return read_late_sessions(spark, table)
