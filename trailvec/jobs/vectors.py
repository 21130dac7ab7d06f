"""Vector-table jobs: cleaning, lookup, exact neighbours, projection; and their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.functions.vectors import is_finite_vector, unit
from trailvec.operators import approx, clusters
from trailvec.operators import vectors as vx
from trailvec.operators.neighbours import rank_pairs, score_pairs
from trailvec.operators.projection import project_pca as pca
from trailvec.sources.stages import write_stage
from trailvec.sources.tables import read_table


def clean_vectors(spark: SparkSession, data_dir: str, dim: int = vx.DIM) -> DataFrame:
    return vx.normalize_vectors(read_table(spark, data_dir, "item_vectors"), dim)


def normalize_vectors(spark: SparkSession, data_dir: str, dim: int = vx.DIM, release: str = "r1") -> DataFrame:
    """Clean vectors; rows of the wrong length are written to the release's 'rejected_vectors' table."""
    write_stage(spark, vx.rejected_vectors(read_table(spark, data_dir, "item_vectors"), dim), release,
                "rejected_vectors")
    return clean_vectors(spark, data_dir, dim)


def top_items(spark: SparkSession, data_dir: str, n_items: int = 10000) -> DataFrame:
    return vx.top_items(clean_vectors(spark, data_dir), n_items)


def lookup_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the tokens named in the link table (sources and targets)."""
    links = read_table(spark, data_dir, "page_links")
    tokens = links.select(F.col("source").alias("token")).union(links.select(F.col("target").alias("token")))
    return vx.lookup_vectors(tokens, clean_vectors(spark, data_dir))


def similarity_join(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    return vx.similarity_join(clean_vectors(spark, data_dir), min_similarity)


def most_similar(spark: SparkSession, data_dir: str, n: int = 10, min_similarity: float = 0.5,
                 skip: int = 1) -> DataFrame:
    return vx.most_similar(clean_vectors(spark, data_dir), n, min_similarity, skip)


def most_similar_to_vector(spark: SparkSession, data_dir: str, n: int = 10, min_similarity: float = 0.5,
                           skip: int = 1) -> DataFrame:
    """Each clean token queried by its raw stored vector."""
    raw = vx.latest_vectors(read_table(spark, data_dir, "item_vectors")).select(
        F.col("token").alias("query"), "vector")
    return vx.most_similar_to_vector(clean_vectors(spark, data_dir), raw, n, min_similarity, skip)


def project_pca(spark: SparkSession, data_dir: str, k: int = 20, n_items: int = 10000) -> DataFrame:
    return pca(top_items(spark, data_dir, n_items), k)


def topic_clusters(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """All items in at most ``k`` topics, each named by its most popular item."""
    checkpoint_root(spark)
    return clusters.topic_clusters(clean_vectors(spark, data_dir), k)


def shared_embedding_neighbours(spark: SparkSession, data_dir: str, dim: int = 64, n: int = 10,
                                min_similarity: float = 0.2, skip: int = 1) -> DataFrame:
    """Neighbours over a generic (vec_id, embedding) table with the skip-best-hit rule."""
    emb = read_table(spark, data_dir, "embeddings")
    side = emb.where(is_finite_vector(F.col("embedding"), dim)).select(
        F.col("vec_id").alias("key"), unit(F.col("embedding").cast("array<double>")).alias("vec"))
    pairs = score_pairs(side, side, min_similarity, keep_top=n + skip)
    return rank_pairs(pairs, n, skip, self_first=True).select("query", "rank", "neighbor", "score")


# ---------------------------------------------------------------------------
# SQL statements (DuckDB dialect).

CLEAN_VECTORS_SQL = """
WITH k AS (
  SELECT token, arg_max(rank, rank) AS rank, arg_max(vector, rank) AS vector
  FROM item_vectors WHERE len(vector) = 50 GROUP BY token)
SELECT token, rank,
  CASE WHEN sqrt(list_sum(list_transform(vector, lambda x: x * x))) > 0
       THEN list_transform(vector, lambda x: x / sqrt(list_sum(list_transform(vector, lambda y: y * y))))
       ELSE list_transform(vector, lambda x: x * 0.0) END AS vector
FROM k
"""

TOP_ITEMS_SQL = f"SELECT * FROM ({CLEAN_VECTORS_SQL}) c ORDER BY rank LIMIT 10000"

LOOKUP_VECTORS_SQL = f"""
SELECT c.token, c.vector FROM ({CLEAN_VECTORS_SQL}) c
WHERE c.token IN (SELECT source FROM page_links UNION SELECT target FROM page_links)
"""

SIMILAR_PAIRS_SQL = f"""
WITH c AS ({CLEAN_VECTORS_SQL})
SELECT a.token AS query, b.token AS neighbor, list_dot_product(a.vector, b.vector) AS score
FROM c a, c b WHERE list_dot_product(a.vector, b.vector) > 0.5
"""

MOST_SIMILAR_SQL = f"""
WITH p AS ({SIMILAR_PAIRS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY query
        ORDER BY round(score, 12) DESC, (neighbor = query) DESC, neighbor) AS rn FROM p)
SELECT query, CAST(rn - 1 AS INTEGER) AS rank, neighbor, score FROM r WHERE rn BETWEEN 2 AND 11
"""

MOST_SIMILAR_TO_VECTOR_SQL = f"""
WITH c AS ({CLEAN_VECTORS_SQL}),
raw AS (SELECT token, arg_max(vector, rank) AS vector FROM item_vectors WHERE len(vector) = 50 GROUP BY token),
p AS (SELECT q.token AS query, c.token AS neighbor, list_dot_product(q.vector, c.vector) AS score
      FROM raw q, c WHERE list_dot_product(q.vector, c.vector) > 0.5),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 12) DESC, neighbor) AS rn FROM p)
SELECT query, CAST(rn - 1 AS INTEGER) AS rank, neighbor, score FROM r WHERE rn BETWEEN 2 AND 11
"""

SHARED_EMBEDDING_NEIGHBOURS_SQL = """
WITH e AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))),
u AS (SELECT vec_id, CASE WHEN sqrt(list_sum(list_transform(v, lambda x: x * x))) > 0
        THEN list_transform(v, lambda x: x / sqrt(list_sum(list_transform(v, lambda y: y * y))))
        ELSE list_transform(v, lambda x: x * 0.0) END AS v FROM e),
p AS (SELECT a.vec_id AS query, b.vec_id AS neighbor, list_dot_product(a.v, b.v) AS score
      FROM u a, u b WHERE list_dot_product(a.v, b.v) > 0.2),
r AS (SELECT *, row_number() OVER (PARTITION BY query
        ORDER BY round(score, 12) DESC, (neighbor = query) DESC, neighbor) AS rn FROM p)
SELECT query, CAST(rn - 1 AS INTEGER) AS rank, neighbor, score FROM r WHERE rn BETWEEN 2 AND 11
"""


def approx_most_similar(spark: SparkSession, data_dir: str, n: int = 10, min_similarity: float = 0.5,
                        skip: int = 1, probes: int | None = None) -> DataFrame:
    return approx.approx_most_similar(clean_vectors(spark, data_dir), n, min_similarity, skip, probes=probes)
