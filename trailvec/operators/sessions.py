"""Session stage on typed rows: ordered client histories to anonymous sessions.

All windows partition by the client key, so the whole chain needs a single
exchange; the grouping into sessions reuses that partitioning because its
keys extend the client key.  Client histories are bounded (at most 1000
views after the activity filter), so no window partition is unbounded.

The order of the steps matters and follows the session job: language
filter, blacklist, collapse of repeated titles, then the 30-minute split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailvec.functions.keys import CLIENT_COLS
from trailvec.functions.times import seconds_between

# Item ids whose view removes a client (the main page).
BLACKLIST = ["Q5296"]
# Corpus value that keeps every language and uses item ids as tokens.
ALL_LANGS = "wikidata"
GAP_SECONDS = 1800
MIN_LEN = 2
MAX_LEN = 29

ORDERED_COLS = [*CLIENT_COLS, "position", "sequence", "ts", "lang", "title", "id"]


def _by_client(key: list[str] = CLIENT_COLS):
    return Window.partitionBy(*key)


def _in_order(key: list[str] = CLIENT_COLS, order: str = "position"):
    return Window.partitionBy(*key).orderBy(order)


def order_histories(active: DataFrame, key: list[str] = CLIENT_COLS, tie: str = "sequence") -> DataFrame:
    """Number each client's views with a time from 1, by ts then the tie-breaker."""
    w = Window.partitionBy(*key).orderBy("ts", tie)
    return (
        active.where(F.col("ts").isNotNull())
        .withColumn("position", F.row_number().over(w).cast("bigint"))
        .select(*key, "position", *[c for c in active.columns if c not in key])
    )


def filter_language(ordered: DataFrame, lang: str = ALL_LANGS) -> DataFrame:
    """One language's views; the corpus value 'wikidata' keeps all.  Positions keep their values."""
    if lang == ALL_LANGS:
        return ordered
    return ordered.where(F.col("lang") == lang)


def drop_blacklisted_clients(ordered: DataFrame, blacklist: list[str] = BLACKLIST,
                             key: list[str] = CLIENT_COLS) -> DataFrame:
    """Drop every row of a client having any row whose id is blacklisted."""
    hit = F.max(F.col("id").isin(blacklist).cast("int")).over(_by_client(key))
    return ordered.withColumn("_black", hit).where(F.coalesce(F.col("_black"), F.lit(0)) == 0).drop("_black")


def collapse_repeats(ordered: DataFrame, by: str = "title", key: list[str] = CLIENT_COLS,
                     order: str = "position") -> DataFrame:
    """Drop a row whose ``by`` value equals the client's previous row's; the first of a run stays."""
    prev = F.lag(by).over(_in_order(key, order))
    return (
        ordered.withColumn("_prev", prev)
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(by)))
        .drop("_prev")
    )


def sessionize(ordered: DataFrame, gap_seconds: float = GAP_SECONDS, key: list[str] = CLIENT_COLS,
               order: str = "position") -> DataFrame:
    """Number sessions from 1; a new one starts when ts is more than the gap after the previous row."""
    w = _in_order(key, order)
    prev_ts = F.lag("ts").over(w)
    brk = F.when(prev_ts.isNotNull() & (seconds_between(F.col("ts"), prev_ts) > gap_seconds), 1).otherwise(0)
    running = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ordered.withColumn("_brk", brk)
        .withColumn("session_no", (F.sum("_brk").over(running) + 1).cast("bigint"))
        .drop("_brk")
    )


def select_tokens(sessions: DataFrame, lang: str = ALL_LANGS, key: list[str] = CLIENT_COLS) -> DataFrame:
    """Token is the item id for the language-neutral corpus, the title otherwise."""
    token = F.col("id") if lang == ALL_LANGS else F.col("title")
    return sessions.select(*key, "position", "session_no", token.alias("token"))


def assemble_sessions(tokens: DataFrame, key: list[str] = CLIENT_COLS, order: str = "position",
                      extra: dict | None = None) -> DataFrame:
    """One row per client and session: tokens in order and their number."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col("token").alias("t"))))
    aggs = [ordered.alias("_recs")]
    for name, col in (extra or {}).items():
        aggs.append(col.alias(name))
    out = tokens.groupBy(*key, "session_no").agg(*aggs)
    out = out.withColumn("tokens", F.transform("_recs", lambda r: r["t"])).drop("_recs")
    return out.select(*key, "session_no", F.size("tokens").alias("n_tokens"), "tokens",
                      *list((extra or {}).keys()))


def filter_session_length(sessions: DataFrame, min_len: int = MIN_LEN, max_len: int = MAX_LEN) -> DataFrame:
    """Keep sessions of ``min_len`` to ``max_len`` tokens; longer ones go whole."""
    return sessions.where(F.col("n_tokens").between(min_len, max_len))


def anonymize_sessions(sessions: DataFrame) -> DataFrame:
    """Only the token lists leave the job."""
    return sessions.select("tokens")


def sessions_from_ordered(ordered: DataFrame, lang: str = ALL_LANGS, blacklist: list[str] = BLACKLIST,
                          gap_seconds: float = GAP_SECONDS, min_len: int = MIN_LEN, max_len: int = MAX_LEN,
                          scope: str = "client", key: list[str] = CLIENT_COLS) -> DataFrame:
    """Ordered views to sessions with client key; ``scope='session'`` drops only blacklisted sessions."""
    df = filter_language(ordered, lang)
    if scope == "client":
        df = drop_blacklisted_clients(df, blacklist, key)
    elif scope != "session":
        raise ValueError(f"scope must be 'client' or 'session', not {scope!r}")
    df = collapse_repeats(df, "title", key)
    df = sessionize(df, gap_seconds, key)
    if scope == "client":
        toks = select_tokens(df, lang, key)
        out = assemble_sessions(toks, key)
    else:
        toks = _with_black(df, lang, blacklist, key)
        out = assemble_sessions(toks, key, extra={"_black": F.max("_black")})
        out = out.where(~F.coalesce(F.col("_black"), F.lit(False))).drop("_black")
    return filter_session_length(out, min_len, max_len)


def _with_black(df: DataFrame, lang: str, blacklist: list[str], key: list[str]) -> DataFrame:
    token = F.col("id") if lang == ALL_LANGS else F.col("title")
    return df.select(*key, "position", "session_no", token.alias("token"),
                     F.col("id").isin(blacklist).alias("_black"))
