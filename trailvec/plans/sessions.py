"""Session job: histories to the anonymous session corpus of one language.

Two entry points share the operators of ``trailvec.operators.sessions``:
``sessions_from_log`` takes typed rows of the history job, and
``sessions_from_packed`` takes packed history lines as the session job
reads them from the history table.  In the packed form the times are text
until after the collapse step, so records with a bad time still take part
in ordering, the blacklist and the collapse, as in the original job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailvec.operators import sessions as ss
from trailvec.operators.sorted_sessions import assemble_bounded, sessionize_sorted
from trailvec.sources.histories import parse_timestamps, read_histories


def sessions_from_log(active: DataFrame, lang: str = ss.ALL_LANGS, blacklist: list[str] = ss.BLACKLIST,
                      gap_seconds: float = ss.GAP_SECONDS, min_len: int = ss.MIN_LEN,
                      max_len: int = ss.MAX_LEN, scope: str = "client") -> DataFrame:
    """Views of active readers to anonymous sessions (one row per session, tokens in order)."""
    ordered = ss.order_histories(active)
    kept = ss.sessions_from_ordered(ordered, lang, blacklist, gap_seconds, min_len, max_len, scope)
    return ss.anonymize_sessions(kept)


def sessions_from_packed(packed: DataFrame, lang: str = ss.ALL_LANGS, blacklist: list[str] = ss.BLACKLIST,
                         gap_seconds: float = ss.GAP_SECONDS, min_len: int = ss.MIN_LEN,
                         max_len: int = ss.MAX_LEN, column: str = "requests") -> DataFrame:
    """Packed history lines to anonymous sessions, in the session job's order of steps."""
    key = ["client_no"]
    recs = read_histories(packed, column)
    # Order by the time text, ties by written position; the order number is the window order.
    w = Window.partitionBy(*key).orderBy("ts", "position")
    recs = recs.withColumn("_order", F.row_number().over(w))
    df = ss.filter_language(recs, lang)
    df = ss.drop_blacklisted_clients(df, blacklist, key)
    df = ss.collapse_repeats(df, "title", key, order="_order")
    df = parse_timestamps(df)
    df = ss.sessionize(df, gap_seconds, key, order="_order")
    token = F.col("id") if lang == ss.ALL_LANGS else F.col("title")
    toks = df.select(*key, "_order", "session_no", token.alias("token"))
    sessions = ss.assemble_sessions(toks, key, order="_order")
    return ss.anonymize_sessions(ss.filter_session_length(sessions, min_len, max_len))


def event_sessions(events: DataFrame, client: str = "user_id", item_key: str = "k",
                   gap_seconds: float = ss.GAP_SECONDS, min_len: int = ss.MIN_LEN,
                   max_len: int = ss.MAX_LEN, partitions: int | None = None) -> DataFrame:
    """Reading sessions of a generic event table: (client, session_no, n, session).

    The item is the integer under ``item_key`` of the JSON ``props``; rows
    without a client, a time or an integer item are dropped.  Each client's
    rows are ordered by ts, event id and item; repeats of the previous item
    collapse; a gap over ``gap_seconds`` starts a session.  Sessions are
    numbered before the length filter.  Event tables have no activity bound,
    so a client's history is cut into sorted slices rather than held in one
    window partition (see ``sorted_sessions``).
    """
    item = F.from_json(F.col("props"), f"struct<{item_key}: bigint>")[item_key]
    rows = events.select(F.col(client).cast("bigint").alias("client"), "ts", F.col("event_id").alias("tie"),
                         item.alias("item")).where(
        F.col("client").isNotNull() & F.col("ts").isNotNull() & F.col("item").isNotNull())
    numbered = sessionize_sorted(rows, gap_seconds, partitions)
    return assemble_bounded(numbered, min_len, max_len)
