"""History-stage jobs over a folder of tables (request log and its dimension tables).

The SQL constants state, in plain SQL over the same tables, what each job
returns; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from trailvec.config import checkpoint_root
from trailvec.operators import approx
from trailvec.operators import pageviews as pv
from trailvec.operators import sessions as ss
from trailvec.plans.histories import HistoryStages, history_stages, pack_histories
from trailvec.sources.stages import write_stage
from trailvec.sources.tables import read_table, scan_requests as scan_log

START = "2026-03-02"
STOP = "2026-03-08"
MIN_COUNT = 50


def stages(spark: SparkSession, data_dir: str, start=START, stop=STOP, min_count: int = MIN_COUNT,
           readers_hook=None) -> HistoryStages:
    return history_stages(
        read_table(spark, data_dir, "webrequest"), read_table(spark, data_dir, "redirect"),
        read_table(spark, data_dir, "sitelinks"), read_table(spark, data_dir, "page_props"),
        start, stop, min_count, readers_hook=readers_hook,
    )


def scan_requests(spark: SparkSession, data_dir: str, start=START, stop=STOP) -> DataFrame:
    """Log rows of the partition days from start to stop, all columns as stored."""
    return scan_log(read_table(spark, data_dir, "webrequest"), start, stop)


def filter_human_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).human_pageviews


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).titled


def filter_article_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.filter_article_redirects(read_table(spark, data_dir, "redirect"))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles after one redirect hop (the two-join form, kept as its own step)."""
    titled = stages(spark, data_dir).titled
    return pv.resolve_redirects(titled, filter_article_redirects(spark, data_dir))


def attach_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).pageviews


def find_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).editors


def exclude_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).reader_pageviews


def clients_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).clients_per_item


def filter_min_support(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    return stages(spark, data_dir, min_count=min_count).supported


def disambiguation_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.disambiguation_pages(read_table(spark, data_dir, "page_props"))


def exclude_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages(spark, data_dir)
    return pv.exclude_disambiguation(st.supported, st.disambiguation_pages)


def filter_title_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).eligible


def filter_client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).active


def collect_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return pv.collect_histories(stages(spark, data_dir).active)


def order_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.order_histories(stages(spark, data_dir).active).select(*ss.ORDERED_COLS)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise reader page views in the checkpoint folder: the support count and the support
    filter both read them, and later stages restart from here after a lost executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def packed_histories(spark: SparkSession, data_dir: str, start=START, stop=STOP,
                     min_count: int = MIN_COUNT) -> DataFrame:
    """Packed histories, not yet written."""
    return pack_histories(stages(spark, data_dir, start, stop, min_count, readers_hook=cut_lineage).active)


def build_histories(spark: SparkSession, data_dir: str, release: str = "r1", start=START, stop=STOP,
                    min_count: int = MIN_COUNT) -> DataFrame:
    """Write the release's histories table (replacing an earlier one) and return it read back.

    Reader page views are kept in executor storage while the job runs (the
    support count and the support filter both read them) and released at
    the end, so the job leaves no intermediate table behind.
    """
    kept = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]

    try:
        active = stages(spark, data_dir, start, stop, min_count, readers_hook=keep).active
        return write_stage(spark, pack_histories(active), release, "histories")
    finally:
        for df in kept:
            df.unpersist()


def write_pageviews_stage(spark: SparkSession, data_dir: str, release: str = "r1") -> DataFrame:
    """Replace the release's 'pageviews' stage table with the item-id page views."""
    return write_stage(spark, stages(spark, data_dir).pageviews, release, "pageviews")


# ---------------------------------------------------------------------------
# The same steps in plain SQL (DuckDB dialect) over the input tables.

_RANGE = "make_date(year, month, day) BETWEEN DATE '2026-03-02' AND DATE '2026-03-08'"

REQUESTS_IN_RANGE_SQL = f"SELECT * FROM webrequest WHERE {_RANGE}"

HUMAN_PAGEVIEWS_SQL = f"""
SELECT sequence, year, month, day, ts, client_ip, user_agent, x_forwarded_for, normalized_host, uri_path, uri_query
FROM webrequest
WHERE {_RANGE} AND is_pageview AND webrequest_source = 'text'
  AND normalized_host.project_class = 'wikipedia' AND agent_type = 'user'
"""

TITLED_PAGEVIEWS_SQL = f"""
WITH human AS ({HUMAN_PAGEVIEWS_SQL}),
decoded AS (
  SELECT *, url_decode(replace(uri_path, '+', '%20')) AS d FROM human
  WHERE NOT regexp_matches(uri_path, '%([^0-9A-Fa-f]|[0-9A-Fa-f]([^0-9A-Fa-f]|$)|$)')
)
SELECT sequence, year, month, day, ts, client_ip, user_agent, x_forwarded_for,
       normalized_host.project AS lang,
       CASE WHEN strpos(d, '/wiki/') > 0 THEN substr(d, strpos(d, '/wiki/') + 6) ELSE '' END AS raw_title
FROM decoded
WHERE length(CASE WHEN strpos(d, '/wiki/') > 0 THEN substr(d, strpos(d, '/wiki/') + 6) ELSE '' END) > 0
"""

ARTICLE_REDIRECTS_SQL = """
SELECT * FROM redirect WHERE rd_from_page_namespace = 0 AND rd_to_page_namespace = 0 AND lang IS NOT NULL
"""

RESOLVED_PAGEVIEWS_SQL = f"""
WITH t AS ({TITLED_PAGEVIEWS_SQL}), r AS ({ARTICLE_REDIRECTS_SQL})
SELECT t.sequence, t.year, t.month, t.day, t.ts, t.client_ip, t.user_agent, t.x_forwarded_for, t.lang,
       coalesce(r.rd_to_page_title, t.raw_title) AS title
FROM t LEFT JOIN r ON t.lang = r.lang AND t.raw_title = r.rd_from_page_title
"""

ITEM_PAGEVIEWS_SQL = f"""
WITH v AS ({RESOLVED_PAGEVIEWS_SQL})
SELECT v.*, s.id FROM v JOIN sitelinks s ON v.lang = s.lang AND v.title = s.title
"""

EDITORS_SQL = f"""
SELECT DISTINCT client_ip, user_agent, x_forwarded_for FROM webrequest
WHERE {_RANGE} AND contains(uri_query, 'action=edit')
"""

READER_PAGEVIEWS_SQL = f"""
WITH p AS ({ITEM_PAGEVIEWS_SQL}), e AS ({EDITORS_SQL})
SELECT p.* FROM p WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.client_ip = p.client_ip AND e.user_agent = p.user_agent
                    AND e.x_forwarded_for = p.x_forwarded_for)
"""

CLIENTS_PER_ITEM_SQL = f"""
WITH r AS ({READER_PAGEVIEWS_SQL})
SELECT id, count(DISTINCT (client_ip, user_agent, x_forwarded_for)) AS n FROM r GROUP BY id
"""

SUPPORTED_PAGEVIEWS_SQL = f"""
WITH r AS ({READER_PAGEVIEWS_SQL}),
c AS (SELECT id, count(DISTINCT (client_ip, user_agent, x_forwarded_for)) AS n FROM r GROUP BY id)
SELECT r.* FROM r WHERE r.id IN (SELECT id FROM c WHERE n >= 50)
"""

DISAMBIGUATION_PAGES_SQL = """
SELECT DISTINCT lang, page_title AS title FROM page_props
WHERE propname = 'disambiguation' AND page_namespace = 0 AND lang IS NOT NULL
"""

NON_DISAMBIGUATION_PAGEVIEWS_SQL = f"""
WITH s AS ({SUPPORTED_PAGEVIEWS_SQL}), d AS ({DISAMBIGUATION_PAGES_SQL})
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.lang = s.lang AND d.title = s.title)
"""

ELIGIBLE_PAGEVIEWS_SQL = f"""
SELECT * FROM ({NON_DISAMBIGUATION_PAGEVIEWS_SQL}) x
WHERE NOT contains(title, 'disambig') AND NOT contains(title, ':')
"""

ACTIVE_PAGEVIEWS_SQL = f"""
WITH e AS ({ELIGIBLE_PAGEVIEWS_SQL}),
c AS (SELECT client_ip, user_agent, x_forwarded_for, count(*) AS n FROM e GROUP BY ALL)
SELECT e.* FROM e JOIN c
  ON e.client_ip IS NOT DISTINCT FROM c.client_ip AND e.user_agent IS NOT DISTINCT FROM c.user_agent
 AND e.x_forwarded_for IS NOT DISTINCT FROM c.x_forwarded_for
WHERE c.n BETWEEN 2 AND 1000
"""

ORDERED_HISTORIES_SQL = f"""
SELECT client_ip, user_agent, x_forwarded_for,
       row_number() OVER (PARTITION BY client_ip, user_agent, x_forwarded_for ORDER BY ts, sequence) AS position,
       sequence, ts, lang, title, id
FROM ({ACTIVE_PAGEVIEWS_SQL}) a WHERE ts IS NOT NULL
"""


def approx_clients_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_clients_per_item(stages(spark, data_dir).reader_pageviews)


def approx_top_items(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return approx.approx_top_items(stages(spark, data_dir).pageviews, k)

COLLECTED_HISTORIES_SQL = f"""
SELECT client_ip, user_agent, x_forwarded_for, count(*) AS n_requests,
       coalesce(list(struct_pack(ts := ts, sequence := sequence, id := id, title := title, lang := lang)
                     ORDER BY ts, sequence, id, title, lang) FILTER (WHERE ts IS NOT NULL), []) AS requests
FROM ({ACTIVE_PAGEVIEWS_SQL}) a GROUP BY client_ip, user_agent, x_forwarded_for
"""

PACKED_HISTORIES_SQL = f"""
WITH r AS (SELECT client_ip, user_agent, x_forwarded_for, ts, sequence,
                  'ts|' || strftime(ts, '%Y-%m-%d %H:%M:%S') || '|id|' || id || '|title|' || title
                  || '|lang|' || lang AS rec
           FROM ({ACTIVE_PAGEVIEWS_SQL}) a)
SELECT string_agg(rec, '||' ORDER BY ts, sequence, rec) AS requests, count(*) AS n_requests
FROM r GROUP BY client_ip, user_agent, x_forwarded_for
"""
