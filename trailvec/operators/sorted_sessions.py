"""Sessionization that splits hot clients across tasks.

A window partitioned by client puts all of one client's rows in one task;
when one client holds a large share of the rows, that task is the whole
job.  Here the rows are range-partitioned and sorted by (client, time,
tie-breakers), so a hot client's history is cut into consecutive slices on
several tasks, and each task scans its slice in order.

What crosses a slice boundary is small: the previous row (for the collapse
of repeated items), the last kept row (for the gap test) and the session
count its client has reached.  Each slice reports, for every way its
predecessors can affect it, what it passes on; the driver chains these
reports in slice order (one small row per slice), and a second scan numbers
the sessions with the exact carry-in of its slice.

Rules per client, in order: drop a row whose item equals the previous
row's item; start a session when the time since the previous kept row is
more than the gap.  Sessions are numbered from 1 before any length filter.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.functions.times import micros_since_epoch

_FAR = 1 << 62
ORDER = ["client", "ts_us", "tie", "item"]


def local_pass(client: np.ndarray, item: np.ndarray, ts: np.ndarray, gap_us: int, carry: dict | None):
    """Kept row indexes and their session numbers in one sorted slice, given the carry-in."""
    n = len(client)
    prev_same = np.zeros(n, dtype=bool)
    prev_same[1:] = (client[1:] == client[:-1]) & (item[1:] == item[:-1])
    if carry is not None and n:
        prev_same[0] = carry["last_client"] == client[0] and carry["last_item"] == item[0]
    kept = np.flatnonzero(~prev_same)
    kc, kt = client[kept], ts[kept]
    m = len(kept)
    starts = np.ones(m, dtype=bool)
    if m > 1:
        starts[1:] = (kc[1:] != kc[:-1]) | (kt[1:] - kt[:-1] > gap_us)
    offset = 0
    if m and carry is not None and carry["kept_client"] is not None and carry["kept_client"] == kc[0]:
        starts[0] = kt[0] - carry["kept_ts"] > gap_us
        offset = carry["session_no"]
    number = np.zeros(m, dtype="int64")
    if m:
        first_of_client = np.concatenate([[True], kc[1:] != kc[:-1]])
        group = np.cumsum(first_of_client) - 1
        csum = np.cumsum(starts.astype("int64"))
        before = (csum - starts.astype("int64"))[np.flatnonzero(first_of_client)]
        number = csum - before[group]
        number[group == 0] += offset
    return kept, number


def _arrays(pdf: pd.DataFrame):
    return (pdf["client"].to_numpy(dtype="int64"), pdf["item"].to_numpy(dtype="int64"),
            pdf["ts_us"].to_numpy(dtype="int64"))


def _report(gap_us: int):
    """Per slice: first and last rows, and what it passes on under each kind of carry-in."""
    def run(batches):
        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        client, item, ts = _arrays(pdf)
        first_c, first_i = int(client[0]), int(item[0])
        variants = {}
        for collapsed in (False, True):
            for link in ("none", "new", "continue"):
                carry = {
                    "last_client": first_c if collapsed else None, "last_item": first_i if collapsed else None,
                    "kept_client": None if link == "none" else first_c,
                    "kept_ts": -_FAR if link == "new" else _FAR, "session_no": 0,
                }
                kept, number = local_pass(client, item, ts, gap_us, carry)
                if len(kept):
                    exit_c = int(client[kept[-1]])
                    variants[f"{int(collapsed)}{link}"] = {
                        "first_kept": [int(client[kept[0]]), int(ts[kept[0]])],
                        "exit": [exit_c, int(ts[kept[-1]]), int(number[-1])],
                        "exit_is_first": exit_c == int(client[kept[0]]) == first_c,
                    }
                else:
                    variants[f"{int(collapsed)}{link}"] = {"first_kept": None, "exit": None, "exit_is_first": False}
        yield pd.DataFrame({
            "_pid": [int(pdf["_pid"].iloc[0])], "first_client": [first_c], "first_item": [first_i],
            "last_client": [int(client[-1])], "last_item": [int(item[-1])], "variants": [json.dumps(variants)],
        })
    return run


def chain_carries(reports: list[dict], gap_us: int) -> dict:
    """Carry-in of every slice, from the slice reports in slice order."""
    carries, carry = {}, None
    for r in sorted(reports, key=lambda x: x["_pid"]):
        carries[r["_pid"]] = carry
        variants = json.loads(r["variants"])
        collapsed = carry is not None and carry["last_client"] == r["first_client"] \
            and carry["last_item"] == r["first_item"]
        first_kept = variants[f"{int(collapsed)}none"]["first_kept"]
        link = "none"
        if carry is not None and carry["kept_client"] is not None and first_kept is not None \
                and first_kept[0] == r["first_client"] == carry["kept_client"]:
            link = "continue" if first_kept[1] - carry["kept_ts"] <= gap_us else "new"
        v = variants[f"{int(collapsed)}{link}"]
        if v["exit"] is None:
            kept_client, kept_ts, session_no = carry["kept_client"], carry["kept_ts"], carry["session_no"]
        else:
            kept_client, kept_ts, session_no = v["exit"]
            if link != "none" and v["exit_is_first"]:
                session_no += carry["session_no"]
        carry = {"last_client": r["last_client"], "last_item": r["last_item"],
                 "kept_client": kept_client, "kept_ts": kept_ts, "session_no": session_no}
    return carries


def sessionize_sorted(rows: DataFrame, gap_seconds: float = 1800, partitions: int | None = None) -> DataFrame:
    """(client, session_no, position, item) of the kept rows.

    ``rows`` has ``client`` (bigint), ``ts`` (timestamp), ``tie`` (bigint)
    and ``item`` (bigint), ordered within a client by (ts, tie, item).
    ``position`` orders the rows of a client.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    gap_us = int(round(gap_seconds * 1_000_000))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.select(F.col("client").cast("long"), micros_since_epoch(F.col("ts")).alias("ts_us"),
                        F.col("tie").cast("long"), F.col("item").cast("long"))
    fixed = keyed.repartitionByRange(parts, *ORDER).sortWithinPartitions(*ORDER).checkpoint(eager=True)
    with_pid = fixed.withColumn("_pid", F.spark_partition_id())
    schema = "_pid int, first_client long, first_item long, last_client long, last_item long, variants string"
    reports = [r.asDict() for r in with_pid.mapInPandas(_report(gap_us), schema).collect()]
    carries = chain_carries(reports, gap_us)

    def number(batches):
        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        pid = int(pdf["_pid"].iloc[0])
        client, item, ts = _arrays(pdf)
        kept, num = local_pass(client, item, ts, gap_us, carries.get(pid))
        yield pd.DataFrame({"client": client[kept], "session_no": num,
                            "position": (pid << 40) + kept.astype("int64"), "item": item[kept]})

    return with_pid.mapInPandas(number, "client long, session_no long, position long, item long")


def assemble_bounded(numbered: DataFrame, min_len: int, max_len: int) -> DataFrame:
    """(client, session_no, n, session) for sessions of min_len..max_len items.

    Sizes are counted first (a partial aggregation), so only sessions that
    pass the length filter are gathered; a long session of a hot client is
    never collected into one row.
    """
    sizes = numbered.groupBy("client", "session_no").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n").between(min_len, max_len))
    small = numbered.join(sizes.select("client", "session_no"), ["client", "session_no"], "left_semi")
    recs = F.array_sort(F.collect_list(F.struct("position", "item")))
    return small.groupBy("client", "session_no").agg(recs.alias("_r")).select(
        "client", "session_no", F.size("_r").cast("int").alias("n"),
        F.transform("_r", lambda r: r["item"]).alias("session"))
