"""Jobs over the generic event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailvec.plans.sessions import event_sessions as sessions_of_events
from trailvec.sources.tables import read_table


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_of_events(read_table(spark, data_dir, "events"))


EVENT_SESSIONS_SQL = """
WITH r AS (
  SELECT CAST(user_id AS BIGINT) AS client, ts, event_id, CAST(json_extract(props, '$.k') AS BIGINT) AS item
  FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND json_type(props, '$.k') IN ('UBIGINT', 'BIGINT')),
o AS (SELECT *, row_number() OVER (PARTITION BY client ORDER BY ts, event_id, item) AS position FROM r),
c AS (SELECT * FROM (SELECT *, lag(item) OVER (PARTITION BY client ORDER BY position) AS pi FROM o) x
      WHERE pi IS NULL OR pi <> item),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NOT NULL AND epoch(ts) - epoch(lag(ts) OVER w) > 1800
                     THEN 1 ELSE 0 END AS brk
      FROM c WINDOW w AS (PARTITION BY client ORDER BY position)),
s AS (SELECT *, 1 + sum(brk) OVER (PARTITION BY client ORDER BY position
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT client, CAST(session_no AS BIGINT) AS session_no, CAST(count(*) AS INTEGER) AS n,
       list(item ORDER BY position) AS session
FROM s GROUP BY client, session_no HAVING count(*) BETWEEN 2 AND 29
"""
