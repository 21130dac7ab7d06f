"""The anonymous client key.

There is no user id in the request log; a client is the triple below.  A
struct of the three parts is a join key under which NULL parts are equal,
matching how GROUP BY and window partitions treat them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIENT_COLS = ["client_ip", "user_agent", "x_forwarded_for"]


def client_struct(cols: list[str] = CLIENT_COLS) -> Column:
    return F.struct(*[F.col(c) for c in cols])
