"""Jobs over packed request histories (the session job's input format)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailvec.config import checkpoint_root, output_root
from trailvec.operators import sessions as ss
from trailvec.plans.sessions import sessions_from_packed
from trailvec.sources import histories as hs
from trailvec.sources.corpus import corpus_path, write_corpus
from trailvec.sources.tables import read_table


def _packed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packed_histories")


def read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.read_histories(_packed(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.parse_timestamps(hs.read_histories(_packed(spark, data_dir)))


def quarantine_path(spark: SparkSession, release: str, lang: str) -> str:
    return f"{output_root(spark)}/releases/release={release}/quarantine/lang={lang}"


def quarantine_history_records(spark: SparkSession, data_dir: str, release: str = "r1",
                               lang: str = ss.ALL_LANGS) -> DataFrame:
    """Skipped records with their reason, written beside the corpus of the release and returned."""
    bad = hs.quarantine_records(_packed(spark, data_dir))
    path = quarantine_path(spark, release, lang)
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_sessions(spark: SparkSession, data_dir: str, lang: str = ss.ALL_LANGS, release: str = "r1") -> DataFrame:
    """Packed histories to the session corpus of one language, written as gzip text."""
    checkpoint_root(spark)
    sessions = sessions_from_packed(_packed(spark, data_dir), lang).checkpoint()  # both written and returned
    write_corpus(sessions, corpus_path(spark, release, lang))
    return sessions


def build_sessions_en(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sessions(spark, data_dir, "en")
