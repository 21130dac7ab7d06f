"""Run reports: data checks of the log, stage row counts, corpus summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.keys import CLIENT_COLS, client_struct
from trailvec.functions.text import has_malformed_escape

LOG_RULES = ["repeated_delivery", "late", "null_client_part", "null_project", "bad_escape", "null_query"]


def validate_request_log(requests: DataFrame) -> DataFrame:
    """(rule, n): rows breaking each data rule, in one pass over the rows (plus a distinct count)."""
    null_part = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in CLIENT_COLS])
    flags = {
        "late": F.to_date("ts") != F.make_date("year", "month", "day"),
        "null_client_part": null_part,
        "null_project": F.col("normalized_host.project").isNull(),
        "bad_escape": has_malformed_escape(F.col("uri_path")),
        "null_query": F.col("uri_query").isNull(),
    }
    sums = [F.sum(F.coalesce(cond, F.lit(False)).cast("long")).alias(name) for name, cond in flags.items()]
    agg = requests.agg(
        (F.count(F.lit(1)) - F.count_distinct("sequence")).alias("repeated_delivery"), *sums)
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n")) for r in LOG_RULES])
    return agg.select(F.explode(pairs).alias("r")).select("r.rule", F.coalesce("r.n", F.lit(0)).alias("n"))


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """(stage, n) for named stages, as one union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")
             for name, df in stages.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def corpus_statistics(sessions: DataFrame, lang: str, min_count: int = 50) -> DataFrame:
    """(lang, sessions, tokens, distinct_tokens, vocabulary) of one corpus."""
    per_session = sessions.agg(F.count(F.lit(1)).alias("sessions"),
                               F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("tokens"))
    counts = sessions.select(F.explode("tokens").alias("token")).groupBy("token").count()
    per_token = counts.agg(F.count(F.lit(1)).alias("distinct_tokens"),
                           F.coalesce(F.sum((F.col("count") >= min_count).cast("long")), F.lit(0))
                           .alias("vocabulary"))
    cols = ["sessions", "tokens", "distinct_tokens", "vocabulary"]
    # The two one-row aggregates are stacked and folded into one row.
    stacked = per_session.select(*[F.col(c) if c in per_session.columns else F.lit(None).cast("long").alias(c)
                                   for c in cols]).unionByName(
        per_token.select(*[F.col(c) if c in per_token.columns else F.lit(None).cast("long").alias(c)
                           for c in cols]))
    return stacked.groupBy(F.lit(lang).alias("lang")).agg(*[F.max(c).cast("long").alias(c) for c in cols])


def session_length_distribution(sessions: DataFrame, lang: str) -> DataFrame:
    return sessions.groupBy(F.size("tokens").alias("n_tokens")).agg(F.count(F.lit(1)).alias("sessions")).select(
        F.lit(lang).alias("lang"), F.col("n_tokens").cast("int"), "sessions")


def daily_item_readers(readers: DataFrame) -> DataFrame:
    """(year, month, day, id, readers, views): distinct clients (NULL parts equal) and rows per item and day."""
    return readers.groupBy("year", "month", "day", "id").agg(
        F.count_distinct(client_struct()).alias("readers"), F.count(F.lit(1)).alias("views"))


def reading_flows(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """(source, target, moves, share, linked): moves between neighbouring tokens of the sessions.

    ``share`` is the pair's part of all moves that leave the source; ``linked``
    tells whether ``links`` has the pair.
    """
    steps = F.arrays_zip(F.slice("tokens", 1, F.size("tokens") - 1).alias("source"), F.expr("slice(tokens, 2, size(tokens))").alias("target"))
    moves = sessions.where(F.size("tokens") > 1).select(F.explode(steps).alias("m")).groupBy("m.source", "m.target").agg(F.count("*").alias("moves"))
    leaving = moves.groupBy("source").agg(F.sum("moves").alias("leaving"))
    known = links.select("source", "target").distinct().withColumn("linked", F.lit(True))
    return (moves.join(leaving, "source").join(known, ["source", "target"], "left")
            .select("source", "target", "moves", (F.col("moves") / F.col("leaving")).alias("share"),
                    F.coalesce("linked", F.lit(False)).alias("linked")))
