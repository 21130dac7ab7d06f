"""Quality checks of trained vectors against the corpus they came from.

Two measures, both computed on Spark:

* ``cooccurrence_margin``: mean cosine of token pairs that fall within the
  window of each other at least ``min_pairs`` times, minus the mean cosine
  of random vocabulary pairs;
* ``neighbour_agreement``: share of frequent tokens whose nearest
  neighbour (other than itself) is a token they co-occur with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.vectors import dot, unit
from trailvec.operators.neighbours import rank_pairs, score_pairs
from trailvec.operators.ordering import with_global_index
from trailvec.operators.training import WINDOW, skipgram_pairs


def cooccurrences(sessions: DataFrame, window: int = WINDOW) -> DataFrame:
    """(center, context, n): how often two tokens fall within the window of each other."""
    return skipgram_pairs(sessions, window).groupBy("center", "context").agg(F.count(F.lit(1)).alias("n"))


def cooccurrence_margin(vectors: DataFrame, sessions: DataFrame, window: int = WINDOW, min_pairs: int = 20,
                        random_pairs: int = 10000, seed: int = 7) -> dict:
    units = vectors.select("token", unit(F.col("vector")).alias("v"))
    co = cooccurrences(sessions, window).where((F.col("n") >= min_pairs) & (F.col("center") != F.col("context")))
    a = units.select(F.col("token").alias("center"), F.col("v").alias("a"))
    b = units.select(F.col("token").alias("context"), F.col("v").alias("b"))
    near = co.join(a, "center").join(b, "context").agg(F.avg(dot(F.col("a"), F.col("b")))).first()[0]
    ranked = vectors.select("token", "rank")
    n_vocab = ranked.count()
    draws = vectors.sparkSession.range(random_pairs).select(
        F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(1)), F.lit(n_vocab)).alias("ia"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(2)), F.lit(n_vocab)).alias("ib"),
    )
    positions = with_global_index(units.join(ranked, "token"), [F.col("rank")], name="_p")
    pa = positions.select(F.col("_p").alias("ia"), F.col("v").alias("a"))
    pb = positions.select(F.col("_p").alias("ib"), F.col("v").alias("b"))
    rand = draws.join(pa, "ia").join(pb, "ib").agg(F.avg(dot(F.col("a"), F.col("b")))).first()[0]
    return {"cooccurring": near, "random": rand,
            "margin": None if near is None or rand is None else near - rand}


def neighbour_agreement(vectors: DataFrame, sessions: DataFrame, window: int = WINDOW,
                        min_count: int = 500) -> float | None:
    counts = sessions.select(F.explode("tokens").alias("token")).groupBy("token").count()
    frequent = vectors.join(counts.where(F.col("count") >= min_count), "token", "left_semi")
    side = vectors.select(F.col("token").alias("key"), unit(F.col("vector")).alias("vec"))
    q = frequent.select(F.col("token").alias("key"), unit(F.col("vector")).alias("vec"))
    nn = rank_pairs(score_pairs(q, side, -2.0, keep_top=2, exclude_self=True), 1, 0, self_first=False)
    co = cooccurrences(sessions, window).select(F.col("center").alias("query"), F.col("context").alias("neighbor"))
    row = nn.join(co, ["query", "neighbor"], "left_semi").count()
    total = frequent.count()
    return None if total == 0 else row / total
