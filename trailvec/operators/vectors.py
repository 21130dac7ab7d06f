"""Item-vector tables: cleaning, lookup, exact neighbour search and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.vectors import as_doubles, unit
from trailvec.operators.neighbours import DEFAULT_BLOCK_ROWS, rank_pairs, score_pairs

DIM = 50


def rejected_vectors(raw: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows whose vector does not have exactly ``dim`` values."""
    return raw.where(F.size("vector") != dim)


def latest_vectors(raw: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows of the right length, one per token: the one with the largest rank (the later line).

    ``max_by`` is a partial aggregation, so a token repeated many times is
    reduced map-side.
    """
    return (
        raw.where(F.size("vector") == dim)
        .groupBy("token")
        .agg(F.max_by(F.struct(F.col("rank"), as_doubles(F.col("vector")).alias("vector")), F.col("rank")).alias("r"))
        .select("token", "r.rank", "r.vector")
    )


def normalize_vectors(raw: DataFrame, dim: int = DIM) -> DataFrame:
    """Clean vectors: right length, last row per token, unit length (zero stays zero)."""
    return latest_vectors(raw, dim).withColumn("vector", unit(F.col("vector")))


def top_items(clean: DataFrame, n_items: int = 10000) -> DataFrame:
    """The ``n_items`` rows with the smallest rank (a bounded top-k, no global sort of the table)."""
    return clean.orderBy("rank").limit(n_items)


def lookup_vectors(tokens: DataFrame, clean: DataFrame, token_col: str = "token") -> DataFrame:
    """Vector of each distinct query token; unknown tokens give no row."""
    q = tokens.select(F.col(token_col).alias("token")).distinct()
    return clean.join(q, "token", "left_semi").select("token", "vector")


def _side(df: DataFrame, key: str = "token", vec: str = "vector") -> DataFrame:
    return df.select(F.col(key).alias("key"), F.col(vec).alias("vec"))


def similarity_join(clean: DataFrame, min_similarity: float = 0.5, queries: DataFrame | None = None,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every ordered pair (query, neighbor), self included, with dot product above the threshold."""
    q = _side(queries if queries is not None else clean)
    return score_pairs(q, _side(clean), min_similarity, block_rows=block_rows)


def most_similar(clean: DataFrame, n: int = 10, min_similarity: float = 0.5, skip: int = 1,
                 queries: DataFrame | None = None, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Top ``n`` neighbours of each query token after skipping the ``skip`` best (ties: self, then token)."""
    q = _side(queries if queries is not None else clean)
    pairs = score_pairs(q, _side(clean), min_similarity, keep_top=n + skip, block_rows=block_rows)
    return rank_pairs(pairs, n, skip, self_first=True).select("query", "rank", "neighbor", "score")


def most_similar_to_vector(clean: DataFrame, queries: DataFrame, n: int = 10, min_similarity: float = 0.5,
                           skip: int = 1, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Top ``n`` for raw (not normalised) query vectors ``(query, vector)``; ties by neighbour only."""
    q = queries.select(F.col("query").alias("key"), as_doubles(F.col("vector")).alias("vec"))
    pairs = score_pairs(q, _side(clean), min_similarity, keep_top=n + skip, block_rows=block_rows)
    return rank_pairs(pairs, n, skip, self_first=False).select("query", "rank", "neighbor", "score")
