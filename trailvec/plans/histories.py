"""History job: a date range of the request log to one request history per reading client.

``history_stages`` declares the whole chain lazily; Catalyst pushes the
partition-day bounds and the pageview filters into the log scan and prunes
the columns each step needs.  ``build_histories`` adds the packed export
and the release table write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.keys import CLIENT_COLS
from trailvec.functions.times import format_record_ts
from trailvec.operators import pageviews as pv
from trailvec.sources.tables import scan_requests


@dataclass
class HistoryStages:
    """Lazy DataFrames of every step of the history job."""

    requests: DataFrame
    human_pageviews: DataFrame
    titled: DataFrame
    pageviews: DataFrame
    editors: DataFrame
    reader_pageviews: DataFrame
    clients_per_item: DataFrame
    supported: DataFrame
    disambiguation_pages: DataFrame
    eligible: DataFrame
    active: DataFrame


def history_stages(log: DataFrame, redirect: DataFrame, sitelinks: DataFrame, page_props: DataFrame,
                   start, stop, min_count: int = 50, min_n: int = 2, max_n: int = 1000,
                   title_patterns: list[str] = pv.TITLE_PATTERNS, readers_hook=None) -> HistoryStages:
    """All steps from the log scan to the views of active readers.

    ``readers_hook`` may replace the reader page views by a materialised copy
    (a written table), because both the support count and the support filter
    read them.
    """
    requests = scan_requests(log, start, stop)
    human = pv.filter_human_pageviews(requests)
    titled = pv.extract_titles(human)
    pageviews = pv.pageviews_from_titled(titled, pv.filter_article_redirects(redirect), sitelinks)
    editors = pv.find_editors(requests)
    readers = pv.exclude_editors(pageviews, editors)
    if readers_hook is not None:
        readers = readers_hook(readers)
    counts = pv.clients_per_item(readers)
    supported = pv.filter_min_support(readers, counts, min_count)
    pages = pv.disambiguation_pages(page_props)
    eligible = pv.filter_title_patterns(pv.exclude_disambiguation(supported, pages), title_patterns)
    active = pv.filter_client_activity(eligible, min_n, max_n)
    return HistoryStages(requests, human, titled, pageviews, editors, readers, counts, supported, pages,
                         eligible, active)


def pack_record(ts="ts", id_="id", title="title", lang="lang"):
    """One history record: 'ts|<yyyy-MM-dd HH:mm:ss>|id|<id>|title|<title>|lang|<lang>' (NULL if a field is)."""
    return F.concat(
        F.lit("ts|"), format_record_ts(F.col(ts)), F.lit("|id|"), F.col(id_),
        F.lit("|title|"), F.col(title), F.lit("|lang|"), F.col(lang),
    )


def pack_histories(active: DataFrame, key: list[str] = CLIENT_COLS) -> DataFrame:
    """One packed history per client (records joined by '||', time order) and its row count.

    The client key is dropped; only the packed records leave.
    """
    rec = F.struct(F.col("ts"), F.col("sequence"), pack_record().alias("r"))
    grouped = active.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.array_sort(F.collect_list(rec)).alias("_recs"),
    )
    return grouped.select(
        F.array_join(F.transform("_recs", lambda r: r["r"]), "||").alias("requests"),
        "n_requests",
    )
