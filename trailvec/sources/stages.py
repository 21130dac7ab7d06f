"""Named stage tables of a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailvec.config import output_root


def stage_path(spark: SparkSession, release: str, stage: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark))}/releases/release={release}/stage={stage}"


def write_stage(spark: SparkSession, df: DataFrame, release: str, stage: str, root: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replace one stage table of one release with ``df`` and return the table read back.

    Each (release, stage) pair owns its own folder, so an overwrite never
    touches other releases or stages; running twice gives the same table.
    """
    path = stage_path(spark, release, stage, root)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given so that an empty result reads back as an empty table.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
