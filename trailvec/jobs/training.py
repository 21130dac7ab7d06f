"""Corpus and training jobs over the session corpus table, and release building."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root, output_root
from trailvec.operators import next_reads as nr, training as tr
from trailvec.jobs.history import cut_lineage, stages as history_stages_of
from trailvec.operators.block_training import encoded_corpus, train_in_blocks
from trailvec.operators.vectors import latest_vectors
from trailvec.operators.word2vec import train_negative_sampling, train_word2vec
from trailvec.plans.sessions import sessions_from_log
from trailvec.sources.corpus import corpus_path, read_corpus as corpus_rows, write_corpus as write_corpus_text
from trailvec.sources.stages import write_stage
from trailvec.sources.tables import read_table
from trailvec.sources.vector_files import write_vectors_binary, write_vectors_text

CORPUS = "wikidata"


def read_corpus(spark: SparkSession, data_dir: str, corpus: str = CORPUS) -> DataFrame:
    return corpus_rows(read_table(spark, data_dir, "session_corpus"), corpus)


def read_corpus_en(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "en")


def write_corpus(spark: SparkSession, data_dir: str, corpus: str = CORPUS, path: str | None = None) -> DataFrame:
    """Write one corpus as gzip text to a folder (replacing it) and return its lines read back."""
    path = path or f"{output_root(spark)}/corpora/corpus={corpus}"
    write_corpus_text(read_corpus(spark, data_dir, corpus), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def build_vocabulary(spark: SparkSession, data_dir: str, corpus: str = CORPUS,
                     min_count: int = tr.MIN_COUNT) -> DataFrame:
    return tr.build_vocabulary(read_corpus(spark, data_dir, corpus), min_count)


def subsample_tokens(spark: SparkSession, data_dir: str, corpus: str = CORPUS, min_count: int = tr.MIN_COUNT,
                     t: float = tr.SAMPLE, seed: int = 1) -> DataFrame:
    sessions = read_corpus(spark, data_dir, corpus)
    return tr.subsample_tokens(sessions, tr.build_vocabulary(sessions, min_count), t, seed)


def skipgram_pairs(spark: SparkSession, data_dir: str, corpus: str = CORPUS, min_count: int = tr.MIN_COUNT,
                   window: int = tr.WINDOW) -> DataFrame:
    sessions = read_corpus(spark, data_dir, corpus)
    kept = tr.restrict_to_vocabulary(sessions, tr.build_vocabulary(sessions, min_count))
    return tr.skipgram_pairs(kept, window)


def sample_negatives(spark: SparkSession, data_dir: str, corpus: str = CORPUS, min_count: int = tr.MIN_COUNT,
                     window: int = tr.WINDOW, k: int = tr.NEGATIVE, seed: int = 1) -> DataFrame:
    sessions = read_corpus(spark, data_dir, corpus)
    vocab = tr.build_vocabulary(sessions, min_count)
    pairs = tr.skipgram_rows(tr.restrict_to_vocabulary(sessions, vocab), window)
    return tr.sample_negatives(pairs, vocab, k, seed=seed)


def vectors_path(spark: SparkSession, release: str, lang: str, dim: int, kind: str) -> str:
    return f"{output_root(spark)}/releases/release={release}/vectors/lang={lang}/dim={dim}/{kind}"


def export_vectors(spark: SparkSession, vectors: DataFrame, release: str, lang: str, dim: int) -> None:
    """Write one vector set as text and as binary shards of the release."""
    write_vectors_text(vectors, vectors_path(spark, release, lang, dim, "text"), dim)
    write_vectors_binary(vectors, vectors_path(spark, release, lang, dim, "binary"), dim)


def train_embeddings(spark: SparkSession, data_dir: str, corpus: str = CORPUS, dim: int = 100,
                     release: str = "r1", epochs: int = 10) -> DataFrame:
    """Skip-gram vectors of one corpus, exported as text and binary, returned as a table."""
    checkpoint_root(spark)
    sessions = read_corpus(spark, data_dir, corpus).checkpoint(eager=True)
    vectors = train_in_blocks(sessions, dim, epochs=epochs).checkpoint(eager=True)
    export_vectors(spark, vectors, release, corpus, dim)
    return vectors


def refresh_vectors(spark: SparkSession, data_dir: str, corpus: str = CORPUS, dim: int = 50, min_count: int = tr.MIN_COUNT,
                    epochs: int = 10) -> DataFrame:
    """The exported item vectors trained further on a new corpus, with its new items.

    Returns ``token``, ``count`` in the corpus (0 outside its vocabulary),
    ``is_new`` and ``vector``.  Tokens outside the vocabulary keep their old
    vectors as they are.  The exported table is only read.
    """
    checkpoint_root(spark)
    old = latest_vectors(read_table(spark, data_dir, "item_vectors"), dim).select("token", F.col("vector").alias("old")).checkpoint()
    sessions = read_corpus(spark, data_dir, corpus).checkpoint()
    vocab = tr.build_vocabulary(sessions, min_count).checkpoint()
    learnt = train_in_blocks(sessions, dim, epochs=epochs, vocab=vocab, start=old.select("token", F.col("old").alias("vector")))
    trained = vocab.select("token", "count").join(learnt.select("token", "vector"), "token")
    return trained.join(old, "token", "full").select(
        "token", F.coalesce("count", F.lit(0)).alias("count"), F.col("old").isNull().alias("is_new"), F.coalesce("vector", "old").alias("vector"))


def evaluate_vector_sizes(spark: SparkSession, data_dir: str, corpus: str = CORPUS, dims: tuple[int, ...] = (50, 100, 300), n: int = 10,
                          epochs: int = 10) -> DataFrame:
    """How often vectors of each size find a session's last read, which they were not trained on.

    Dimension 0 always guesses the most frequent tokens.
    """
    checkpoint_root(spark)
    sessions = read_corpus(spark, data_dir, corpus).select("tokens")
    training = nr.without_last_read(sessions).checkpoint()
    vocab = tr.build_vocabulary(training).checkpoint()
    questions = nr.next_read_questions(sessions, vocab).checkpoint()
    rows = [nr.hit_counts(questions, nr.answered_by_popularity(questions, vocab, n), 0)]
    encoded = encoded_corpus(training, vocab)
    for dim in dims:
        vectors = train_in_blocks(training, dim, epochs=epochs, vocab=vocab, encoded=encoded).checkpoint()
        rows.append(nr.hit_counts(questions, nr.answered_by_vectors(questions, vectors, n), dim).checkpoint())
    return reduce(DataFrame.union, rows)


def run_key(sessions: DataFrame, *settings: object) -> str:
    """Names a training run by its settings and by what its corpus holds, so that a new corpus starts a new run."""
    content = sessions.agg(F.count("*"), F.sum(F.xxhash64("tokens").cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((*content, *settings)).encode()).hexdigest()[:16]


def train_embeddings_negative_sampling(spark: SparkSession, data_dir: str, corpus: str = CORPUS, dim: int = 100,
                                       release: str = "r1", epochs: int = 10, batches: int | None = None,
                                       seed: int = 1) -> DataFrame:
    """Negative-sampling vectors trained in resumable mini-batches; loss per epoch kept with the release.

    The run's state folder is named after its inputs and settings, so a
    rerun after a stop continues from the last finished batch.
    """
    checkpoint_root(spark)
    sessions = read_corpus(spark, data_dir, corpus)
    state_dir = f"{output_root(spark)}/releases/release={release}/training/{corpus}-{dim}-{run_key(sessions, epochs, batches, seed)}"
    vectors, losses = train_negative_sampling(sessions, state_dir, dim=dim, epochs=epochs, batches=batches,
                                              seed=seed)
    losses.write.mode("overwrite").parquet(f"{state_dir}/loss_per_epoch")
    return vectors


def build_release(spark: SparkSession, data_dir: str, release: str = "r1", langs: tuple[str, ...] = ("wikidata", "en"),
                  dims: tuple[int, ...] = (50, 100, 300), min_count: int = 50, token_min_count: int = 50,
                  epochs: int = 10, trainer: str = "blocks") -> DataFrame:
    """One corpus per language and one vector set per language and dimension, as a named release.

    The history stage runs once: the active reader views are written to the
    release and every language's sessions are built from that table.
    Corpora are written as gzip text, vectors as text and binary files, and
    the vector table partitioned by language and dimension.  ``trainer``
    picks the trainer whose model is dealt out in blocks ("blocks"), the one
    that keeps resumable tables ("negative_sampling") or MLlib's Word2Vec
    ("mllib": hierarchical softmax, with the model held on the driver).
    """
    checkpoint_root(spark)
    active = write_stage(spark, history_stages_of(spark, data_dir, min_count=min_count, readers_hook=cut_lineage).active,
                         release, "active_pageviews")
    parts = []
    for lang in langs:
        corpus = sessions_from_log(active, lang).checkpoint(eager=True)
        write_corpus_text(corpus, corpus_path(spark, release, lang))
        vocab = tr.build_vocabulary(corpus, token_min_count).checkpoint()
        encoded = encoded_corpus(corpus, vocab) if trainer == "blocks" else None
        for dim in dims:
            if trainer == "negative_sampling":
                key = run_key(corpus, min_count, token_min_count, epochs)
                state = f"{output_root(spark)}/releases/release={release}/training/{lang}-{dim}-{key}"
                vectors, _ = train_negative_sampling(corpus, state, dim=dim, min_count=token_min_count,
                                                     epochs=epochs)
            elif trainer == "blocks":
                vectors = train_in_blocks(corpus, dim, epochs=epochs, vocab=vocab, encoded=encoded)
            else:
                vectors = train_word2vec(corpus, dim, min_count=token_min_count, epochs=epochs, vocab=vocab)
            vectors = vectors.checkpoint(eager=True)
            export_vectors(spark, vectors, release, lang, dim)
            parts.append(vectors.select(F.lit(lang).alias("lang"), F.lit(dim).alias("dim"), "token", "rank",
                                        "vector"))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    return write_stage(spark, table, release, "vectors", partition_by=["lang", "dim"])


# ---------------------------------------------------------------------------
# SQL statements (DuckDB dialect).

CORPUS_SQL = "SELECT string_split(line, ' ') AS tokens FROM session_corpus WHERE corpus = 'wikidata'"

VOCABULARY_SQL = f"""
WITH c AS (SELECT tok AS token, count(*) AS count FROM (SELECT unnest(tokens) AS tok FROM ({CORPUS_SQL}) s) u
           GROUP BY tok HAVING count(*) >= 50)
SELECT token, count, row_number() OVER (ORDER BY count DESC, token) - 1 AS rank FROM c
"""

SKIPGRAM_PAIRS_SQL = f"""
WITH v AS ({VOCABULARY_SQL}),
s AS (SELECT row_number() OVER () AS sid, tokens FROM ({CORPUS_SQL}) c),
o AS (SELECT sid, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM s),
k AS (SELECT sid, token, row_number() OVER (PARTITION BY sid ORDER BY pos) AS i
      FROM o WHERE token IN (SELECT token FROM v))
SELECT a.token AS center, b.token AS context, CAST(abs(a.i - b.i) AS INTEGER) AS distance,
       (7 - abs(a.i - b.i)) / 6.0 AS weight
FROM k a JOIN k b ON a.sid = b.sid AND a.i <> b.i AND abs(a.i - b.i) <= 6
"""


def embedding_quality(spark: SparkSession, data_dir: str, corpus: str = CORPUS, min_count: int = tr.MIN_COUNT,
                      window: int = tr.WINDOW) -> DataFrame:
    """Quality report of the exported vectors against their session corpus: (metric, value).

    cooccurring_cosine and random_cosine are mean cosines of tokens that fall
    within the window of each other at least 20 times and of random
    vocabulary pairs; margin is their difference; neighbour_agreement is the
    share of tokens seen at least 500 times whose nearest neighbour is a
    token they co-occur with.
    """
    from trailvec.operators.evaluation import cooccurrence_margin, neighbour_agreement
    from trailvec.operators.vectors import latest_vectors

    sessions = read_corpus(spark, data_dir, corpus)
    kept = tr.restrict_to_vocabulary(sessions, tr.build_vocabulary(sessions, min_count)).select("tokens")
    kept = kept.checkpoint(eager=True) if checkpoint_root(spark) else kept
    raw = read_table(spark, data_dir, "item_vectors")
    dim = raw.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count")).first()["d"]
    vectors = latest_vectors(raw, dim).where(F.col("token") != "</s>")
    margin = cooccurrence_margin(vectors, kept, window)
    agreement = neighbour_agreement(vectors, kept, window)
    rows = [("cooccurring_cosine", margin["cooccurring"]), ("random_cosine", margin["random"]),
            ("margin", margin["margin"]), ("neighbour_agreement", agreement)]
    return spark.createDataFrame(rows, "metric string, value double")

WRITTEN_CORPUS_SQL = "SELECT line FROM session_corpus WHERE corpus = 'wikidata'"
