"""Per-language dimension tables gathered into one table with a language column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_language_tables(tables: dict[str, DataFrame], lang_col: str = "lang") -> DataFrame:
    """Union of the per-language tables, each tagged with its language code (columns matched by name)."""
    parts = [df.select(F.lit(lang).alias(lang_col), *df.columns) for lang, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_language_table(gathered: DataFrame, path: str, lang_col: str = "lang") -> DataFrame:
    """Write the gathered table partitioned by language (replacing it) and return it read back."""
    gathered.write.mode("overwrite").partitionBy(lang_col).parquet(path)
    return gathered.sparkSession.read.parquet(path)
