"""Approximate answers for very large inputs: distinct readers, heavy hitters, nearest neighbours."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.functions.keys import client_struct
from trailvec.operators.neighbours import DEFAULT_BLOCK_ROWS, rank_pairs, score_pairs


def approx_clients_per_item(pageviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(id, n_estimate): HyperLogLog++ estimate of distinct client keys per item.

    The sketch is merged map-side, so a hot item costs one small sketch per
    task rather than a shuffle of its (id, client) pairs.
    """
    return pageviews.groupBy("id").agg(
        F.approx_count_distinct(client_struct(), rsd).cast("long").alias("n_estimate"))


def _misra_gries(counters: int):
    """Per-partition frequent-item summary: at most ``counters`` (id, count) rows.

    Counts are exact within a batch, then the summary is cut back to
    ``counters`` entries by subtracting the (counters+1)-th largest count, as in
    the mergeable Misra-Gries summary; each estimate undercounts by at most
    (rows seen) / (counters + 1).
    """
    def summarise(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            summary = summary.add(pdf["id"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                summary = _reduce(summary, counters)
        if len(summary):
            yield pd.DataFrame({"id": summary.index.astype(str), "count": summary.to_numpy(dtype="int64")})
    return summarise


def _reduce(summary: pd.Series, counters: int) -> pd.Series:
    """Subtract the (counters+1)-th largest count and keep what stays positive."""
    cut = np.partition(summary.to_numpy(), len(summary) - counters - 1)[len(summary) - counters - 1]
    reduced = summary - cut
    return reduced[reduced > 0]


def approx_top_items(pageviews: DataFrame, k: int = 100, error: float = 0.0005) -> DataFrame:
    """(id, views_estimate) for up to ``k`` most viewed items, one pass, bounded memory per task.

    Each task keeps a Misra-Gries summary of ceil(1/error) counters; the
    summaries are summed per id (a small shuffle) and reduced once more, so
    every estimate is below the true count by at most ``error`` times the
    number of rows.
    """
    counters = max(k, math.ceil(1.0 / error))
    partial = pageviews.select("id").where(F.col("id").isNotNull()).mapInPandas(
        _misra_gries(counters), "id string, count long")
    summed = partial.groupBy("id").agg(F.sum("count").alias("count"))
    # Merge step of the summary: at most counters + 1 rows reach the driver, once.
    top = summed.orderBy(F.col("count").desc(), F.col("id")).limit(counters + 1).collect()
    cut = top[counters]["count"] if len(top) > counters else 0
    kept = [(r["id"], int(r["count"] - cut)) for r in top[:counters] if r["count"] > cut]
    kept.sort(key=lambda x: (-x[1], x[0]))
    return pageviews.sparkSession.createDataFrame(kept[:k], "id string, views_estimate long")


def _nearest_centroids(centroids: np.ndarray, probes: int):
    def assign(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            s = m @ centroids.T
            p = min(probes, centroids.shape[0])
            best = np.argsort(-s, axis=1, kind="stable")[:, :p]
            yield pd.DataFrame({"key": pdf["key"].to_numpy(), "vec": pdf["vec"].to_numpy(),
                                "buckets": [list(map(int, b)) for b in best]})
    return assign


def probes_for_recall(side: DataFrame, centroids: np.ndarray, neighbours: int, min_similarity: float, recall: float,
                      seed: int, sample: int = 500) -> int:
    """Cells to probe so that a sample of queries finds that share of its true neighbours.

    The sampled queries are compared with every row, in one pass; each task
    returns its best ``neighbours`` of every query with the place of their cell
    among the query's nearest ones.
    """
    drawn = side.orderBy(F.xxhash64(F.lit(seed + 1), F.col("key")), F.col("key")).limit(sample).select("vec").collect()
    queries = np.stack([np.asarray(r["vec"], dtype=np.float64) for r in drawn])
    places = np.argsort(np.argsort(-(queries @ centroids.T), axis=1, kind="stable"), axis=1)

    def compared(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            cell = (m @ centroids.T).argmax(axis=1)
            scores = queries @ m.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours]
            query = np.repeat(np.arange(len(queries)), best.shape[1])
            found = pd.DataFrame({"query": query, "score": scores[query, best.ravel()], "place": places[query, cell[best.ravel()]]})
            yield found[found["score"] >= min_similarity]

    ranked = side.mapInPandas(compared, "query int, score double, place int").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "place")))
    # The first is the query itself.  At most ``sample`` times ``neighbours`` rows.
    needed = sorted(r["place"] for r in ranked.where((F.col("rank") > 1) & (F.col("rank") <= neighbours)).select("place").collect())
    return needed[math.ceil(recall * len(needed)) - 1] + 1 if needed else 1


def approx_most_similar(clean: DataFrame, n: int = 10, min_similarity: float = 0.5, skip: int = 1,
                        centroids: int | None = None, probes: int | None = None, recall: float = 0.95, bucket_rows: int = DEFAULT_BLOCK_ROWS,
                        seed: int = 11) -> DataFrame:
    """Approximate top-n neighbours (same columns and tie rules as the exact search).

    Inverted-file search: a sample of the vectors serves as centroids
    (about sqrt(N) of them, chosen by a seeded hash, so their number is a
    proven bound on what reaches the driver); each candidate is filed under
    its nearest centroid and each query probes its ``probes`` nearest; by
    default as many as a sample of queries needs to find ``recall`` of its true
    neighbours, since more cells have to be probed as the table grows.
    Scoring then happens only inside shared buckets, with buckets split
    into blocks of at most ``bucket_rows`` rows, so a crowded bucket
    never becomes one hot task.  Scores are exact dot products.
    """
    checkpoint_root(clean.sparkSession)
    side = clean.select(F.col("token").alias("key"), F.col("vector").alias("vec"))
    total = side.count()
    if total == 0:
        return clean.sparkSession.createDataFrame([], "query string, rank int, neighbor string, score double")
    c = centroids or max(1, int(math.sqrt(total)))
    sample = (
        side.where(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x) > 0)
        .orderBy(F.xxhash64(F.lit(seed), F.col("key")), F.col("key")).limit(c)
        .select("vec").collect()
    )
    if not sample:
        return clean.sparkSession.createDataFrame([], "query string, rank int, neighbor string, score double")
    cents = np.stack([np.asarray(r["vec"], dtype=np.float64) for r in sample])
    if probes is None:
        probes = probes_for_recall(side, cents, n + max(skip, 1), min_similarity, recall, seed)
    assigned = side.mapInPandas(_nearest_centroids(cents, probes),
                                "key string, vec array<double>, buckets array<int>").checkpoint()
    cands = assigned.select("key", "vec", F.col("buckets")[0].alias("bucket"))
    queries = assigned.select("key", "vec", F.explode("buckets").alias("bucket"))
    pairs = score_pairs(queries, cands, min_similarity, keep_top=n + skip, block_rows=bucket_rows,
                        groups=("bucket",))
    # A candidate lives in one bucket and a query probes distinct buckets, so no pair is scored twice.
    return rank_pairs(pairs, n, skip, self_first=True).select("query", "rank", "neighbor", "score")
