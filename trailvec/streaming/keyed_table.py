"""A keyed table kept up to date from micro-batches, as versioned snapshots.

Each micro-batch writes a new snapshot ``v=<batch id>``: the previous
snapshot without the keys the batch touches, plus the batch's rows.  A
snapshot counts only once its marker is written, so a batch that is
replayed after a failure rewrites the same snapshot and readers never see
a half-written one.  Versions are listed in a small log table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.sources.markers import is_done, mark_done


def _version_path(table: str, batch_id: int) -> str:
    return f"{table}/v={batch_id:012d}"


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    try:
        log = spark.read.parquet(f"{table}/_log")
    except AnalysisException:
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    row = log.agg(F.max("batch_id")).first()
    return None if row is None or row[0] is None else int(row[0])


def upsert_batch(spark: SparkSession, table: str, updates: DataFrame, keys: list[str], batch_id: int,
                 touched: DataFrame | None = None) -> None:
    """Apply one micro-batch: rows of ``updates`` replace the snapshot's rows with the same ``keys``.

    With ``touched`` (a frame of ``keys``) every snapshot row of those keys
    is removed first, even when the batch brings no new row for it.
    """
    path = _version_path(table, batch_id)
    if is_done(spark, path):
        return
    prev = latest_version(spark, table, before=batch_id)
    if prev is None:
        merged = updates
    else:
        old = spark.read.parquet(_version_path(table, prev))
        gone = updates.select(*keys) if touched is None else touched.select(*keys).unionByName(updates.select(*keys))
        merged = old.join(gone.distinct(), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(path)
    mark_done(spark, path)
    append_log(spark, table, batch_id)


def read_log(spark: SparkSession, table: str) -> list[int]:
    try:
        return sorted(int(r[0]) for r in spark.read.parquet(f"{table}/_log").distinct().collect())
    except AnalysisException:
        return []


def append_log(spark: SparkSession, table: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{table}/_log")


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    v = latest_version(spark, table)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(_version_path(table, v))
