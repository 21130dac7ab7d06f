"""File formats, resumable jobs, streams and approximate answers."""

import datetime as dt
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from trailvec.jobs import history, packed, streams, training, vectors
from trailvec.operators import approx
from trailvec.sources.corpus import read_corpus_text, write_corpus

RECORD_TS = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):([0-5]?\d):([0-5]?\d)", re.ASCII)


def test_corpus_round_trip(spark, tmp_path, sf01):
    sessions = training.read_corpus(spark, sf01)
    path = str(tmp_path / "corpus")
    write_corpus(sessions, path)
    write_corpus(sessions, path)          # replaces, never appends
    got = sorted(tuple(r.tokens) for r in read_corpus_text(spark, path).collect())
    want = sorted(tuple(r.tokens) for r in sessions.collect())
    assert got == want
    assert all(p.name.endswith(".gz") for p in (tmp_path / "corpus").glob("part-*"))


def test_packed_jobs_match_plain_python(spark, sf01):
    lines = pd.read_parquet(f"{sf01}/packed_histories.parquet").requests.tolist()
    kept, bad = [], []
    for line in lines:
        for pos, rec in enumerate(line.split("||"), 1):
            f = rec.split("|")
            if len(f) % 2:
                bad.append((pos, rec, "odd_fields"))
                continue
            d = {f[i]: f[i + 1] for i in range(0, len(f), 2)}
            if any(k not in d for k in ("ts", "id", "title", "lang")):
                bad.append((pos, rec, "missing_field"))
                continue
            m = RECORD_TS.fullmatch(d["ts"])
            ok = False
            if m:
                try:
                    dt.datetime(*map(int, m.groups()))
                    ok = True
                except ValueError:
                    ok = False
            if not ok:
                bad.append((pos, rec, "bad_ts"))
            kept.append((pos, d["ts"], d["id"], d["title"], d["lang"]))
    got = sorted((r.position, r.ts, r.id, r.title, r.lang) for r in packed.read_histories(spark, sf01).collect())
    assert got == sorted(kept)
    got_bad = sorted((r.position, r.record, r.reason) for r in packed.quarantine_history_records(spark, sf01).collect())
    assert got_bad == sorted(bad)


def test_streaming_counts_equal_batch_and_survive_rerun(spark, sf01):
    got = sorted(tuple(r) for r in streams.stream_pageview_counts(spark, sf01).collect())
    views = history.stages(spark, sf01, start="2000-01-01", stop="2100-01-01").pageviews
    want = sorted(tuple(r) for r in views.groupBy("year", "month", "day", "lang", "id").count().collect())
    assert got == want
    assert sorted(tuple(r) for r in streams.stream_pageview_counts(spark, sf01).collect()) == want


def test_streaming_sessions_equal_batch(spark, sf01):
    from trailvec.operators import sessions as ss
    got = sorted(tuple(r) for r in streams.stream_client_sessions(spark, sf01).collect())
    human = history.stages(spark, sf01, start="2000-01-01", stop="2100-01-01").human_pageviews
    ordered = ss.order_histories(human.select(*ss.CLIENT_COLS, "sequence", "ts"))
    numbered = ss.sessionize(ordered)
    want = numbered.groupBy(*ss.CLIENT_COLS, "session_no").agg(
        F.min("ts"), F.max("ts"), F.count(F.lit(1))).drop("session_no")
    assert got == sorted(tuple(r) for r in want.collect())


def test_approximate_answers(spark, sf01):
    exact = {(r.query, r.neighbor) for r in vectors.most_similar(spark, sf01).collect()}
    approx_rows = vectors.approx_most_similar(spark, sf01).collect()
    got = {(r.query, r.neighbor) for r in approx_rows}
    assert len(got & exact) >= 0.9 * len(exact)
    assert len(got) == len(approx_rows)
    readers = history.stages(spark, sf01).reader_pageviews
    n = {r.id: r.n for r in history.clients_per_item(spark, sf01).collect()}
    est = {r.id: r.n_estimate for r in approx.approx_clients_per_item(readers).collect()}
    assert est.keys() == n.keys() and all(abs(est[k] - n[k]) <= 0.05 * n[k] + 2 for k in n)
    pv = history.stages(spark, sf01).pageviews
    total = pv.count()
    true = {r.id: r["count"] for r in pv.groupBy("id").count().collect()}
    top = {r.id: r.views_estimate for r in approx.approx_top_items(pv, 100).collect()}
    kth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    assert all(abs(top[k] - true[k]) <= 0.001 * total for k in top)
    assert all(k in top for k, c in true.items() if c > kth + 0.002 * total)


def test_streaming_counts_resume_when_more_files_arrive(spark, sf01, tmp_path):
    import shutil

    log = pd.read_parquet(f"{sf01}/webrequest.parquet")
    folder = tmp_path / "tables"
    (folder / "webrequest.parquet").mkdir(parents=True)
    for name in ["redirect", "sitelinks"]:
        shutil.copy(f"{sf01}/{name}.parquet", folder / f"{name}.parquet")
    early = log[log["day"] <= 4]
    early.to_parquet(folder / "webrequest.parquet" / "part-0.parquet", index=False)
    first = streams.stream_pageview_counts(spark, str(folder)).count()
    log[log["day"] > 4].to_parquet(folder / "webrequest.parquet" / "part-1.parquet", index=False)
    got = sorted(tuple(r) for r in streams.stream_pageview_counts(spark, str(folder)).collect())
    views = history.stages(spark, sf01, start="2000-01-01", stop="2100-01-01").pageviews
    want = sorted(tuple(r) for r in views.groupBy("year", "month", "day", "lang", "id").count().collect())
    assert 0 < first < len(want)
    assert got == want


def test_streaming_sessions_resume_when_more_files_arrive(spark, sf01, tmp_path):
    from trailvec.operators import sessions as ss

    log = pd.read_parquet(f"{sf01}/webrequest.parquet")
    folder = tmp_path / "tables"
    (folder / "webrequest.parquet").mkdir(parents=True)
    log[log["day"] <= 4].to_parquet(folder / "webrequest.parquet" / "part-0.parquet", index=False)
    streams.stream_client_sessions(spark, str(folder)).count()
    log[log["day"] > 4].to_parquet(folder / "webrequest.parquet" / "part-1.parquet", index=False)
    got = sorted(tuple(r) for r in streams.stream_client_sessions(spark, str(folder)).collect())
    human = history.stages(spark, sf01, start="2000-01-01", stop="2100-01-01").human_pageviews
    numbered = ss.sessionize(ss.order_histories(human.select(*ss.CLIENT_COLS, "sequence", "ts")))
    want = numbered.groupBy(*ss.CLIENT_COLS, "session_no").agg(
        F.min("ts"), F.max("ts"), F.count(F.lit(1))).drop("session_no")
    assert got == sorted(tuple(r) for r in want.collect())


def test_approximate_neighbours_of_a_larger_table(spark):
    """Vectors made up for the test, without clear clusters."""
    import numpy as np
    from trailvec.operators.approx import approx_most_similar

    m = np.random.default_rng(6).normal(size=(12_000, 12))
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    table = spark.createDataFrame([(str(i), v) for i, v in enumerate(m.tolist())], "token string, vector array<double>")
    found = {(r.query, r.neighbor) for r in approx_most_similar(table).collect()}
    queries = range(0, len(m), 40)
    true = {(str(q), str(i)) for q in queries for i in np.argsort(-(m @ m[q]))[1:11]}
    assert len(true & found) / len(true) > 0.9
