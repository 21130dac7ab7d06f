"""Jobs whose stages read what the stage before them wrote into a release."""

from __future__ import annotations

from datetime import date, timedelta
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.functions.vectors import unit
from trailvec.jobs.history import START, STOP, build_histories
from trailvec.jobs.training import export_vectors, read_corpus, vectors_path
from trailvec.operators import sessions as ss
from trailvec.operators.vectors import most_similar
from trailvec.operators.block_training import train_in_blocks
from trailvec.plans.sessions import sessions_from_packed
from trailvec.sources.corpus import corpus_path, read_corpus_text, write_corpus
from trailvec.sources.stages import write_stage
from trailvec.sources.tables import read_table
from trailvec.sources.vector_files import read_vectors_text

#: Days whose jobs run at the same time: a day's many short stages leave cores idle.
DAYS_AT_ONCE = 3


def daily_releases(spark: SparkSession, data_dir: str, start: str = START, stop: str = STOP, min_count: int = 1,
                   langs: tuple[str, ...] = (ss.ALL_LANGS, "en")) -> DataFrame:
    """Histories and sessions of each day from ``start`` to ``stop`` as a release of its own, named after the day.

    Every day's sessions are built from the packed histories that its release
    wrote, so a day gives the same rows alone as in a range, and running it
    again replaces that release only.  Returns (release, lang, tokens).
    """
    first, last = date.fromisoformat(start), date.fromisoformat(stop)
    days = [str(first + timedelta(n)) for n in range((last - first).days + 1)]
    checkpoint_root(spark)

    def released(day: str) -> DataFrame:
        histories = build_histories(spark, data_dir, day, day, day, min_count)
        of_langs = [sessions_from_packed(histories.select("requests"), lang).select(F.lit(lang).alias("lang"), "tokens")
                    for lang in langs]
        sessions = of_langs[0]
        for more in of_langs[1:]:
            sessions = sessions.union(more)
        written = write_stage(spark, sessions, day, "sessions", partition_by=["lang"])
        for lang in langs:
            write_corpus(written.where(F.col("lang") == lang), corpus_path(spark, day, lang))
        return written.select(F.lit(day).alias("release"), "lang", "tokens")

    with ThreadPool(DAYS_AT_ONCE) as pool:
        parts = pool.map(inheritable_thread_target(spark)(released), days, chunksize=1)
    if not parts:
        return spark.createDataFrame([], "release string, lang string, tokens array<string>")
    table = parts[0]
    for more in parts[1:]:
        table = table.union(more)
    return table


def release_similar_titles(spark: SparkSession, data_dir: str, release: str = "r1",
                           corpora: tuple[str, ...] = (ss.ALL_LANGS, "en"), dim: int = 100, n: int = 10,
                           min_similarity: float = 0.5, skip: int = 1, lang: str = "en", epochs: int = 10,
                           min_count: int = 50) -> DataFrame:
    """Most similar titles under the vectors of each corpus of a release: (corpus, query_title, rank, title, score).

    Each corpus is written as text and trained on as read back, and neighbours
    are searched in the written vectors.  Items of the language-neutral corpus
    are shown by their titles in ``lang``; those without one are dropped after
    the neighbours are chosen, so ranks may have gaps.
    """
    checkpoint_root(spark)
    titles = read_table(spark, data_dir, "sitelinks").where(F.col("lang") == lang).select("id", "title")
    parts = []
    for corpus in corpora:
        path = corpus_path(spark, release, corpus)
        write_corpus(read_corpus(spark, data_dir, corpus), path)
        learnt = train_in_blocks(read_corpus_text(spark, path), dim, min_count=min_count, epochs=epochs).checkpoint()
        export_vectors(spark, learnt, release, corpus, dim)
        vectors, _ = read_vectors_text(spark, vectors_path(spark, release, corpus, dim, "text"))
        near = most_similar(vectors.withColumn("vector", unit("vector")).checkpoint(), n, min_similarity, skip)
        if corpus == ss.ALL_LANGS:
            near = (near.join(titles.select(F.col("id").alias("query"), F.col("title").alias("query_title")), "query")
                    .join(titles.withColumnRenamed("id", "neighbor"), "neighbor"))
        else:
            near = near.withColumnsRenamed({"query": "query_title", "neighbor": "title"})
        parts.append(near.select(F.lit(corpus).alias("corpus"), "query_title", "rank", "title", "score"))
    table = parts[0]
    for more in parts[1:]:
        table = table.union(more)
    return write_stage(spark, table, release, "similar_titles", partition_by=["corpus"])
