"""Session corpus as text: one session per line, tokens joined by one space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.config import output_root


def corpus_path(spark: SparkSession, release: str, lang: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark))}/releases/release={release}/corpus/lang={lang}"


def sessions_to_lines(sessions: DataFrame, tokens: str = "tokens") -> DataFrame:
    return sessions.select(F.array_join(tokens, " ").alias("value"))


def write_corpus(sessions: DataFrame, path: str) -> None:
    """Gzip text parts in ``path``, replacing whatever the folder held.

    Gzip is not splittable, so the parts stay as many as the input
    partitions and each reader task takes whole parts.
    """
    sessions_to_lines(sessions).write.mode("overwrite").option("compression", "gzip").text(path)


def read_corpus_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written corpus folder as token lists."""
    return spark.read.text(path).select(F.split("value", " ", -1).alias("tokens"))


def read_corpus(corpus_table: DataFrame, corpus: str = "wikidata") -> DataFrame:
    """Rows of one corpus of a (corpus, line) table as token lists split on single spaces."""
    return corpus_table.where(F.col("corpus") == corpus).select(F.split("line", " ", -1).alias("tokens"))
