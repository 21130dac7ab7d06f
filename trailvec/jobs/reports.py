"""Report jobs: log checks, stage counts, corpus summaries, daily item readers; and their SQL."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.jobs.history import (
    ACTIVE_PAGEVIEWS_SQL, EDITORS_SQL, ELIGIBLE_PAGEVIEWS_SQL, HUMAN_PAGEVIEWS_SQL, ITEM_PAGEVIEWS_SQL,
    ARTICLE_REDIRECTS_SQL, READER_PAGEVIEWS_SQL, REQUESTS_IN_RANGE_SQL, RESOLVED_PAGEVIEWS_SQL, START, STOP, SUPPORTED_PAGEVIEWS_SQL, TITLED_PAGEVIEWS_SQL,
    cut_lineage, filter_article_redirects, scan_requests, stages,
)
from trailvec.config import input_key, output_root
from trailvec.jobs.sessions import sessions_sql
from trailvec.jobs.training import CORPUS_SQL, read_corpus
from trailvec.plans.sessions import sessions_from_log
from trailvec.operators import lost_titles as lt
from trailvec.operators import reader_ranges as rr
from trailvec.operators import reports as rp
from trailvec.plans.histories import pack_histories
from trailvec.sources.stages import write_stage
from trailvec.sources.tables import read_table

LANGS = ("wikidata", "en")


def validate_request_log(spark: SparkSession, data_dir: str, start=START, stop=STOP, release: str = "r1") -> DataFrame:
    """Rule counts of the range; written to the release with the range they cover."""
    checks = rp.validate_request_log(scan_requests(spark, data_dir, start, stop))
    stamped = checks.select(F.lit(str(start)).alias("start"), F.lit(str(stop)).alias("stop"), "rule", "n")
    written = write_stage(spark, stamped, release, f"log_checks/start={start}/stop={stop}")
    return written.select("rule", "n")


def stage_counts(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    st = stages(spark, data_dir, min_count=min_count, readers_hook=cut_lineage)
    return rp.stage_counts({
        "requests": st.requests, "human_pageviews": st.human_pageviews, "titled": st.titled,
        "pageviews": st.pageviews, "editors": st.editors, "reader_pageviews": st.reader_pageviews,
        "supported": st.supported, "eligible": st.eligible, "active": st.active,
        "histories": pack_histories(st.active),
    })


def lost_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewed titles without an item, with the views lost and the reason, for mending redirects and title tables."""
    return lt.lost_titles(stages(spark, data_dir).titled, filter_article_redirects(spark, data_dir), read_table(spark, data_dir, "sitelinks"))


def readers_by_date_range(spark: SparkSession, data_dir: str, start=START, stop=STOP, release: str = "r1") -> DataFrame:
    """Estimated readers of every item in every range of days, answered from the summaries of single days.

    Each day of the range is summarised anew; summaries of other days stay as they are.
    """
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(stop))
    path = f"{output_root(spark)}/releases/release={release}/readers_by_day-{input_key(data_dir)}"
    views = rr.day_reader_views(read_table(spark, data_dir, "webrequest"), read_table(spark, data_dir, "redirect"),
                                read_table(spark, data_dir, "sitelinks"), start, stop)
    rr.write_day_summaries(views, first, last, path)
    return rr.readers_in_ranges(rr.read_day_summaries(spark, path), rr.all_ranges(spark, first, last))


def _active_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active reader views computed once and shared by every corpus language."""
    return stages(spark, data_dir, readers_hook=cut_lineage).active.checkpoint(eager=True)


def corpus_statistics(spark: SparkSession, data_dir: str, langs=LANGS, min_count: int = 50) -> DataFrame:
    active = _active_once(spark, data_dir)
    parts = [rp.corpus_statistics(sessions_from_log(active, lang), lang, min_count) for lang in langs]
    return reduce(lambda a, b: a.unionByName(b), parts)


def session_length_distribution(spark: SparkSession, data_dir: str, langs=LANGS) -> DataFrame:
    active = _active_once(spark, data_dir)
    parts = [rp.session_length_distribution(sessions_from_log(active, lang), lang) for lang in langs]
    return reduce(lambda a, b: a.unionByName(b), parts)


def daily_item_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_item_readers(stages(spark, data_dir).reader_pageviews)


# ---------------------------------------------------------------------------
# SQL statements (DuckDB dialect).

LOG_CHECKS_SQL = f"""
WITH r AS ({REQUESTS_IN_RANGE_SQL})
SELECT 'repeated_delivery' AS rule, count(*) - count(DISTINCT sequence) AS n FROM r
UNION ALL SELECT 'late', count(*) FILTER (WHERE CAST(ts AS DATE) <> make_date(year, month, day)) FROM r
UNION ALL SELECT 'null_client_part', count(*) FILTER (WHERE client_ip IS NULL OR user_agent IS NULL
                                                      OR x_forwarded_for IS NULL) FROM r
UNION ALL SELECT 'null_project', count(*) FILTER (WHERE normalized_host.project IS NULL) FROM r
UNION ALL SELECT 'bad_escape', count(*) FILTER (
  WHERE regexp_matches(uri_path, '%([^0-9A-Fa-f]|[0-9A-Fa-f]([^0-9A-Fa-f]|$)|$)')) FROM r
UNION ALL SELECT 'null_query', count(*) FILTER (WHERE uri_query IS NULL) FROM r
"""

STAGE_COUNTS_SQL = f"""
SELECT 'requests' AS stage, count(*) AS n FROM ({REQUESTS_IN_RANGE_SQL}) x
UNION ALL SELECT 'human_pageviews', count(*) FROM ({HUMAN_PAGEVIEWS_SQL}) x
UNION ALL SELECT 'titled', count(*) FROM ({TITLED_PAGEVIEWS_SQL}) x
UNION ALL SELECT 'pageviews', count(*) FROM ({ITEM_PAGEVIEWS_SQL}) x
UNION ALL SELECT 'editors', count(*) FROM ({EDITORS_SQL}) x
UNION ALL SELECT 'reader_pageviews', count(*) FROM ({READER_PAGEVIEWS_SQL}) x
UNION ALL SELECT 'supported', count(*) FROM ({SUPPORTED_PAGEVIEWS_SQL}) x
UNION ALL SELECT 'eligible', count(*) FROM ({ELIGIBLE_PAGEVIEWS_SQL}) x
UNION ALL SELECT 'active', count(*) FROM ({ACTIVE_PAGEVIEWS_SQL}) x
UNION ALL SELECT 'histories', count(*) FROM (
  SELECT DISTINCT client_ip, user_agent, x_forwarded_for FROM ({ACTIVE_PAGEVIEWS_SQL}) y) x
"""

DAILY_ITEM_READERS_SQL = f"""
SELECT year, month, day, id, count(DISTINCT (client_ip, user_agent, x_forwarded_for)) AS readers,
       count(*) AS views
FROM ({READER_PAGEVIEWS_SQL}) r GROUP BY year, month, day, id
"""


def _stats_sql(lang: str) -> str:
    return f"""
SELECT '{lang}' AS lang, (SELECT count(*) FROM s) AS sessions,
       (SELECT coalesce(sum(len(tokens)), 0) FROM s) AS tokens,
       (SELECT count(*) FROM t) AS distinct_tokens,
       (SELECT count(*) FROM t WHERE c >= 50) AS vocabulary
"""


CORPUS_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH s AS ({sessions_sql(lang)}),
        t AS (SELECT tok, count(*) AS c FROM (SELECT unnest(tokens) AS tok FROM s) u GROUP BY tok)
        {_stats_sql(lang)})""" for lang in LANGS)

SESSION_LENGTH_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"""SELECT '{lang}' AS lang, CAST(len(tokens) AS INTEGER) AS n_tokens, count(*) AS sessions
        FROM ({sessions_sql(lang)}) s GROUP BY len(tokens)""" for lang in LANGS)


def reading_flows(spark: SparkSession, data_dir: str, corpus: str = "wikidata") -> DataFrame:
    """How often readers go straight from one item to the next, and whether a link serves the move."""
    return rp.reading_flows(read_corpus(spark, data_dir, corpus), read_table(spark, data_dir, "page_links"))


READING_FLOWS_SQL = f"""
WITH s AS ({CORPUS_SQL}),
m AS (SELECT unnest(tokens[:-2]) AS source, unnest(tokens[2:]) AS target FROM s WHERE len(tokens) > 1),
g AS (SELECT source, target, count(*) AS moves FROM m GROUP BY ALL)
SELECT source, target, moves, moves / sum(moves) OVER (PARTITION BY source) AS share,
       EXISTS (SELECT 1 FROM page_links l WHERE l.source = g.source AND l.target = g.target) AS linked
FROM g
"""

LOST_TITLES_SQL = f"""
WITH RECURSIVE v AS ({RESOLVED_PAGEVIEWS_SQL}), r AS ({ARTICLE_REDIRECTS_SQL}),
l AS (SELECT lang, title, count(*) AS views FROM v
      WHERE NOT EXISTS (SELECT 1 FROM sitelinks s WHERE s.lang = v.lang AND s.title = v.title) GROUP BY lang, title),
w AS (
  SELECT lang, title, title AS at, [title] AS passed, FALSE AS looped, FALSE AS found FROM l
  UNION ALL
  SELECT w.lang, w.title, r.rd_to_page_title, list_append(w.passed, r.rd_to_page_title),
         list_contains(w.passed, r.rd_to_page_title),
         EXISTS (SELECT 1 FROM sitelinks s WHERE s.lang = r.lang AND s.title = r.rd_to_page_title)
  FROM w JOIN r ON r.lang = w.lang AND r.rd_from_page_title = w.at WHERE NOT w.looped AND NOT w.found)
SELECT l.lang, l.title, l.views,
       CASE WHEN l.lang IS NULL THEN 'no language' WHEN bool_or(w.found) THEN 'double redirect'
            WHEN bool_or(w.looped) THEN 'redirect loop' ELSE 'no item' END AS reason,
       max(CASE WHEN w.found THEN w.at END) AS target
FROM l JOIN w ON l.lang IS NOT DISTINCT FROM w.lang AND l.title = w.title GROUP BY l.lang, l.title, l.views
"""

ITEM_READERS_IN_RANGES_SQL = f"""
WITH v AS ({TITLED_PAGEVIEWS_SQL}), d AS ({ARTICLE_REDIRECTS_SQL}),
e AS (SELECT DISTINCT year, month, day, client_ip, user_agent, x_forwarded_for FROM webrequest WHERE contains(uri_query, 'action=edit')),
p AS (SELECT DISTINCT make_date(v.year, v.month, v.day) AS date, s.id, v.client_ip, v.user_agent, v.x_forwarded_for
      FROM v LEFT JOIN d ON v.lang = d.lang AND v.raw_title = d.rd_from_page_title
      JOIN sitelinks s ON s.lang = v.lang AND s.title = coalesce(d.rd_to_page_title, v.raw_title)
      WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.year = v.year AND e.month = v.month AND e.day = v.day AND e.client_ip = v.client_ip
                        AND e.user_agent = v.user_agent AND e.x_forwarded_for = v.x_forwarded_for)),
r AS (SELECT a.date AS first_day, b.date AS last_day FROM (SELECT DISTINCT date FROM p) a JOIN (SELECT DISTINCT date FROM p) b ON a.date <= b.date)
SELECT r.first_day, r.last_day, p.id, count(DISTINCT (client_ip, user_agent, x_forwarded_for)) AS readers
FROM r JOIN p ON p.date BETWEEN r.first_day AND r.last_day GROUP BY ALL
"""
