"""Full entity dumps: a JSON array in a compressed text file, with one entity a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_entity_dump(spark: SparkSession, path: str) -> DataFrame:
    """``line`` without its comma, ``id`` and the parsed ``entity`` of every entity line; ``id`` is null for a broken one.

    Lines are parsed one by one, so a broken one costs no other.  Bzip2 files are
    split between tasks; a gzip file is read by one.
    """
    lines = spark.read.text(path).select(F.regexp_replace("value", r"^\s+|\s*,?\s*$", "").alias("line"))
    whole = F.when(F.col("line").endswith("}"), F.col("line"))  # what follows a complete object is not parsed
    parsed = lines.where(~F.col("line").isin("", "[", "]")).withColumn("entity", F.try_parse_json(whole))
    return parsed.select("line", F.try_variant_get("entity", "$.id", "string").alias("id"), "entity")
