"""History stage: from request rows to the eligible page views of reading clients.

Each function is one step and keeps the column set of the step before it,
so the steps compose with ``DataFrame.transform``.  Joins are plain
equi-joins without hints: AQE turns a join into a broadcast only after
measuring the small side, and splits partitions of hot keys (the main page,
a shared proxy) on the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.keys import CLIENT_COLS, client_struct
from trailvec.functions.text import contains_any, title_from_path

VIEW_COLS = ["sequence", "year", "month", "day", "ts", *CLIENT_COLS]
HUMAN_COLS = [*VIEW_COLS, "normalized_host", "uri_path", "uri_query"]
PAGEVIEW_COLS = [*VIEW_COLS, "lang", "title", "id"]
PAGEVIEW_COLS_SCHEMA = (
    "sequence bigint, year int, month int, day int, ts timestamp_ntz, client_ip string, user_agent string, "
    "x_forwarded_for string, lang string, title string, id string"
)

# Query-string marker of an edit request (also matches 'action=editredlink').
EDIT_MARKER = "action=edit"
# Title substrings of disambiguation and non-article pages.
TITLE_PATTERNS = ["disambig", ":"]
MAIN_NAMESPACE = 0


def filter_human_pageviews(requests: DataFrame, source: str = "text", project_class: str = "wikipedia",
                           agent: str = "user") -> DataFrame:
    """Article page views by human readers on the text servers; NULL in any tested column fails."""
    return requests.where(
        F.col("is_pageview")
        & (F.col("webrequest_source") == source)
        & (F.col("normalized_host.project_class") == project_class)
        & (F.col("agent_type") == agent)
    ).select(*HUMAN_COLS)


def extract_titles(views: DataFrame, marker: str = "/wiki/") -> DataFrame:
    """Language from the host, raw title from the form-decoded path.

    Rows whose path has a malformed escape or yields an empty title are dropped.
    """
    raw = title_from_path(F.col("uri_path"), marker)
    return (
        views.select(*VIEW_COLS, F.col("normalized_host.project").alias("lang"), raw.alias("raw_title"))
        .where(F.length("raw_title") > 0)
    )


def filter_article_redirects(redirect: DataFrame, namespace: int = MAIN_NAMESPACE) -> DataFrame:
    """Redirects with both ends in the main namespace."""
    return redirect.where(
        (F.col("rd_from_page_namespace") == namespace)
        & (F.col("rd_to_page_namespace") == namespace)
        & F.col("lang").isNotNull()
    )


def resolve_redirects(titled: DataFrame, redirects: DataFrame) -> DataFrame:
    """Replace a raw title by its redirect target, one hop only; several matches give several rows."""
    rd = redirects.select(
        F.col("lang").alias("_rd_lang"), F.col("rd_from_page_title").alias("_rd_from"),
        F.col("rd_to_page_title").alias("_rd_to"),
    )
    joined = titled.join(
        rd, (titled["lang"] == rd["_rd_lang"]) & (titled["raw_title"] == rd["_rd_from"]), "left"
    )
    return joined.select(*VIEW_COLS, "lang", F.coalesce("_rd_to", "raw_title").alias("title"))


def attach_item_ids(resolved: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """Inner join to sitelinks on (lang, title); unmapped titles vanish, repeated keys multiply."""
    sl = sitelinks.select("lang", "title", "id")
    return resolved.join(sl, ["lang", "title"], "inner").select(*PAGEVIEW_COLS)


def title_item_map(redirects: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """(lang, raw_title) -> (title, id): redirect resolution and item lookup fused on the dimension side.

    A raw title that is a redirect source maps through each of its targets;
    any other title maps to itself.  Joining page views to this table once
    gives the same rows as ``resolve_redirects`` followed by ``attach_item_ids``,
    but shuffles the large side one time instead of two.
    """
    sl = sitelinks.select("lang", "title", "id")
    rd = redirects.select("lang", F.col("rd_from_page_title").alias("raw_title"),
                          F.col("rd_to_page_title").alias("title"))
    via_redirect = rd.join(sl, ["lang", "title"], "inner")
    sources = rd.select("lang", F.col("raw_title").alias("title"))
    direct = sl.join(sources, ["lang", "title"], "left_anti").withColumn("raw_title", F.col("title"))
    return via_redirect.unionByName(direct)


def pageviews_from_titled(titled: DataFrame, redirects: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """``attach_item_ids(resolve_redirects(titled))`` with one join of the large side."""
    mapping = title_item_map(redirects, sitelinks)
    return titled.join(mapping, ["lang", "raw_title"], "inner").select(*PAGEVIEW_COLS)


def find_editors(requests: DataFrame, marker: str = EDIT_MARKER) -> DataFrame:
    """Distinct client keys with any request whose query string contains the marker."""
    return requests.where(F.col("uri_query").contains(marker)).select(*CLIENT_COLS).distinct()


def exclude_editors(pageviews: DataFrame, editors: DataFrame) -> DataFrame:
    """Drop every view of an editing client; a NULL key part never matches, so such clients stay."""
    ed = editors.select(*[F.col(c).alias(f"_ed_{c}") for c in CLIENT_COLS])
    cond = [pageviews[c] == ed[f"_ed_{c}"] for c in CLIENT_COLS]
    return pageviews.join(ed, cond, "left_anti")


def clients_per_item(pageviews: DataFrame) -> DataFrame:
    """Exact number of distinct client keys per item (NULL parts equal).

    Planned as a two-level aggregation: (id, client) pairs are de-duplicated
    map-side first, so a hot item never gathers its raw rows in one task.
    """
    return pageviews.groupBy("id").agg(F.count_distinct(client_struct()).alias("n"))


def filter_min_support(pageviews: DataFrame, counts: DataFrame, min_count: int = 50) -> DataFrame:
    """Views of items with at least ``min_count`` distinct readers."""
    supported = counts.where(F.col("n") >= min_count).select("id")
    return pageviews.join(supported, "id", "left_semi").select(*pageviews.columns)


def disambiguation_pages(page_props: DataFrame, prop: str = "disambiguation",
                         namespace: int = MAIN_NAMESPACE) -> DataFrame:
    """Distinct main-namespace pages carrying the property, per language."""
    return (
        page_props.where((F.col("propname") == prop) & (F.col("page_namespace") == namespace)
                         & F.col("lang").isNotNull())
        .select("lang", F.col("page_title").alias("title"))
        .distinct()
    )


def exclude_disambiguation(pageviews: DataFrame, pages: DataFrame) -> DataFrame:
    """Drop views whose (lang, title) is a disambiguation page."""
    return pageviews.join(pages.select("lang", "title"), ["lang", "title"], "left_anti").select(*pageviews.columns)


def filter_title_patterns(pageviews: DataFrame, patterns: list[str] = TITLE_PATTERNS) -> DataFrame:
    """Keep titles containing none of the literal patterns (case-sensitive)."""
    return pageviews.where(~contains_any(F.col("title"), patterns))


def filter_client_activity(pageviews: DataFrame, min_n: int = 2, max_n: int = 1000) -> DataFrame:
    """Views of clients with ``min_n`` to ``max_n`` rows over the whole range (NULL key parts equal).

    Counting is a partial aggregation and the filter a semi-join on the
    client struct, so the hot proxy client is counted map-side and its rows
    are split by AQE's skew handling rather than sorted in one window task.
    """
    counts = (
        pageviews.groupBy(client_struct().alias("_client")).count()
        .where(F.col("count").between(min_n, max_n)).select("_client")
    )
    return (
        pageviews.withColumn("_client", client_struct())
        .join(counts, "_client", "left_semi")
        .drop("_client")
    )


def collect_histories(active: DataFrame) -> DataFrame:
    """One row per client: its row count and its views with a time, ordered by ts then sequence."""
    rec = F.struct("ts", "sequence", "id", "title", "lang")
    return active.groupBy(*CLIENT_COLS).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.array_sort(F.collect_list(F.when(F.col("ts").isNotNull(), rec))).alias("requests"),
    )
