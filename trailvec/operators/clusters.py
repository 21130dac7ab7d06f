"""Topics of a vector table by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.vectors import l2_norm

RUNS = 5


def topic_clusters(clean: DataFrame, k: int = 40, runs: int = RUNS, seed: int = 1) -> DataFrame:
    """(token, topic, distance): at most ``k`` groups of unit vectors, each named by its token of smallest rank.

    The best of several k-means runs is kept.  ``distance`` is the distance to
    the mean of the group.  Tokens with an all-zero vector are left out.  A
    table of ``k`` or fewer different vectors has one group for each.
    """
    rows = clean.where(l2_norm(F.col("vector")) > 0).select("token", "rank", "vector", array_to_vector("vector").alias("v"))
    rows = rows.checkpoint()
    if rows.select("vector").distinct().limit(k + 1).count() <= k:
        grouped = rows.withColumn("group", F.col("vector"))
    else:
        models = (KMeans(k=k, maxIter=200, tol=0.0, seed=seed + run, featuresCol="v", predictionCol="group").fit(rows)
                  for run in range(runs))
        grouped = min(models, key=lambda model: model.summary.trainingCost).transform(rows)
    groups = grouped.groupBy("group").agg(F.min_by("token", F.struct("rank", "token")).alias("topic"),
                                          vector_to_array(Summarizer.mean(F.col("v"))).alias("mean"))
    apart = F.zip_with("vector", "mean", lambda x, y: x - y)
    return grouped.join(groups, "group").select("token", "topic", l2_norm(apart).alias("distance"))
