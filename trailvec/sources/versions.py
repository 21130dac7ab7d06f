"""Groups of tables that are replaced as a whole.

Every replacement is written to a folder of its own.  Only when all of its tables
are complete, one row naming that folder is added to the list of versions, and
readers follow the newest row.  A job that stops half-way therefore leaves the
tables before it as they were.  Earlier versions are kept.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LIST_SCHEMA = "number long, folder string"


def newest_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete version; 0 and None before the first."""
    try:
        row = spark.read.schema(LIST_SCHEMA).json(f"{root}/versions").orderBy("number", "folder", ascending=False).first()
    except AnalysisException:  # no version yet
        row = None
    return (row.number, row.folder) if row else (0, None)


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Write the tables as the newest version of ``root``; they may be computed from the version before."""
    folder = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    number = newest_version(spark, root)[0] + 1
    spark.createDataFrame([(number, folder)], LIST_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/versions")


def read_published(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """One table of the newest version; empty before the first."""
    folder = newest_version(spark, root)[1]
    return spark.read.schema(schema).parquet(f"{root}/{folder}/{name}") if folder else spark.createDataFrame([], schema)
