"""Small hand-built cases of the rules each stage follows.

Every request, client, title and API response below is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailvec.operators import pageviews as pv
from trailvec.operators import sessions as ss
from trailvec.operators import titles as tt
from trailvec.operators import vectors as vx
from trailvec.plans.histories import history_stages
from trailvec.plans.sessions import sessions_from_log, sessions_from_packed

LOG_SCHEMA = (
    "sequence bigint, hostname string, year int, month int, day int, ts timestamp_ntz, client_ip string, "
    "user_agent string, x_forwarded_for string, normalized_host struct<project:string,project_class:string>, "
    "uri_path string, uri_query string, is_pageview boolean, webrequest_source string, agent_type string"
)
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def log_row(seq, client, path, seconds=0, lang="en", query="", pageview=True, xff="-"):
    ts = T0 + dt.timedelta(seconds=seconds)
    return (seq, "h", ts.year, ts.month, ts.day, ts, client, "ua", xff, (lang, "wikipedia"), path, query,
            pageview, "text", "user")


@pytest.mark.parametrize("path,title", [
    ("/wiki/Caf%C3%A9", "Café"),
    ("/wiki/C%2B%2B", "C++"),
    ("/wiki/C++", "C  "),
    ("/wiki/AC/DC", "AC/DC"),
    ("/x/wiki/A/wiki/B", "A/wiki/B"),
    ("/wiki/caf%c3%a9", "café"),
    ("/wiki/", None),
    ("/w/index.php", None),
    ("/wiki/100%", None),
    ("/wiki/Bad%ZZtitle", None),
    ("/wiki/x%+1", None),
])
def test_title_extraction(spark, path, title):
    df = spark.createDataFrame([log_row(1, "c", path)], LOG_SCHEMA)
    got = [r.raw_title for r in pv.extract_titles(pv.filter_human_pageviews(df)).collect()]
    assert got == ([] if title is None else [title])


def dims(spark):
    redirect = spark.createDataFrame([
        ("en", "A", 0, "B", 0), ("en", "B", 0, "C", 0), ("en", "R4", 0, "A", 4),
    ], "lang string, rd_from_page_title string, rd_from_page_namespace int, rd_to_page_title string, "
       "rd_to_page_namespace int")
    sitelinks = spark.createDataFrame([
        ("Q1", "en", "A"), ("Q2", "en", "B"), ("Q3", "en", "C"), ("Q4", "en", "R4"),
        ("Q9", "en", "X_(disambiguation)"), ("Q10", "en", "Film:_Part_2"), ("Q11", "en", "Disambiguation"),
        ("Q12", "en", "P"), ("Q13", "de", "P"),
    ], "id string, lang string, title string")
    props = spark.createDataFrame([("de", "P", 0, "disambiguation"), ("en", "P", 4, "disambiguation")],
                                  "lang string, page_title string, page_namespace int, propname string")
    return redirect, sitelinks, props


def test_history_rules(spark):
    redirect, sitelinks, props = dims(spark)
    rows = [
        log_row(1, "r1", "/wiki/A", 0), log_row(2, "r1", "/wiki/R4", 10),
        log_row(3, "r1", "/wiki/Unknown", 20),
        log_row(4, "ed", "/wiki/A", 0), log_row(5, "ed", "/w/index.php", 5, query="?action=editredlink",
                                                  pageview=False),
        log_row(6, "edn", "/wiki/A", 0, xff=None), log_row(7, "edn", "/wiki/A", 5, xff=None),
        log_row(8, "edn", "/w/index.php", 9, query="?action=edit", pageview=False, xff=None),
        log_row(9, "r2", "/wiki/X_(disambiguation)", 0), log_row(10, "r2", "/wiki/Film:_Part_2", 1),
        log_row(11, "r2", "/wiki/Disambiguation", 2), log_row(12, "r2", "/wiki/P", 3),
        log_row(13, "one", "/wiki/C", 0),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    st = history_stages(log, redirect, sitelinks, props, "2026-03-02", "2026-03-02", min_count=1)
    views = {(r.client_ip, r.title) for r in st.pageviews.collect()}
    assert ("r1", "B") in views          # one hop only: A -> B, not C
    assert ("r1", "R4") in views         # redirect out of namespace 0 is ignored
    assert not any(t == "Unknown" for _, t in views)
    readers = {r.client_ip for r in st.reader_pageviews.collect()}
    assert "ed" not in readers and "edn" in readers   # a NULL key part never matches the editor list
    eligible = {(r.client_ip, r.title) for r in st.eligible.collect()}
    assert ("r2", "Disambiguation") in eligible and ("r2", "P") in eligible
    assert ("r2", "X_(disambiguation)") not in eligible and ("r2", "Film:_Part_2") not in eligible
    active = {r.client_ip for r in st.active.collect()}
    assert "one" not in active and "r1" in active


def test_support_counts_distinct_clients_over_languages(spark):
    redirect, sitelinks, props = dims(spark)
    sl = sitelinks.union(spark.createDataFrame([("Q12", "de", "Pd"), ("Q20", "en", "E")], sitelinks.schema))
    rows = [log_row(i, "solo", "/wiki/E", i) for i in range(5)]
    rows += [log_row(10, "x", "/wiki/P", 0), log_row(11, "x", "/wiki/C", 1),
             log_row(12, "y", "/wiki/Pd", 0, lang="de"), log_row(13, "y", "/wiki/C", 1)]
    st = history_stages(spark.createDataFrame(rows, LOG_SCHEMA), redirect, sl, props, "2026-03-02",
                        "2026-03-02", min_count=2)
    ids = {r.id for r in st.supported.collect()}
    assert "Q12" in ids            # two clients in two languages
    assert "Q3" in ids             # x and y
    assert "Q20" not in ids        # one client, five views


def test_activity_bounds(spark):
    redirect, sitelinks, props = dims(spark)
    rows, seq = [], 0
    for client, n in [("c1", 1), ("c2", 2), ("c1000", 1000), ("c1001", 1001)]:
        for i in range(n):
            seq += 1
            rows.append(log_row(seq, client, "/wiki/C", i))
    st = history_stages(spark.createDataFrame(rows, LOG_SCHEMA), redirect, sitelinks, props, "2026-03-02",
                        "2026-03-02", min_count=1)
    counts = {r.client_ip: r["count"] for r in st.active.groupBy("client_ip").count().collect()}
    assert counts == {"c2": 2, "c1000": 1000}


ORDERED_SCHEMA = ("client_ip string, user_agent string, x_forwarded_for string, sequence bigint, "
                  "ts timestamp_ntz, lang string, title string, id string")
ITEMS = {"A": "Q1", "B": "Q2", "C": "Q3", "D": "Q4", "Main": "Q5296"}


def views_of(spark, client_views):
    rows, seq = [], 0
    for client, views in client_views.items():
        for v in views:
            title, sec = v[0], v[1]
            lang = v[2] if len(v) > 2 else "en"
            item = v[3] if len(v) > 3 else ITEMS.get(title, "Q99")
            seq += 1
            rows.append((client, "ua", "-", seq, T0 + dt.timedelta(seconds=sec), lang, title, item))
    return spark.createDataFrame(rows, ORDERED_SCHEMA)


SESSION_CASES = [
    ("gap", [("A", 0), ("B", 1800), ("C", 3601), ("D", 3660)], [["A", "B"], ["C", "D"]],
     [["Q1", "Q2"], ["Q3", "Q4"]]),
    ("collapse_crosses_gap", [("A", 0), ("B", 60), ("B", 7200), ("C", 7260)], [["A", "B"]], [["Q1", "Q2"]]),
    ("collapse_keeps_first_time", [("A", 0), ("A", 1500), ("B", 3000)], [], []),
    ("return_is_not_repeat", [("A", 0), ("B", 60), ("A", 120)], [["A", "B", "A"]], [["Q1", "Q2", "Q1"]]),
    ("blacklist_covers_client", [("A", 0), ("B", 60), ("Main", 90000)], [], []),
    ("language_filter_first", [("A", 0), ("B", 60), ("Main", 120, "de")], [["A", "B"]], []),
    ("same_item_two_titles", [("A", 0), ("A_de", 60, "de", "Q1")], [], [["Q1", "Q1"]]),
    ("same_title_two_items", [("A", 0), ("A", 60, "de", "Q9"), ("B", 120)], [["A", "B"]], [["Q1", "Q2"]]),
    ("other_language_bridges", [("A", 0), ("X", 1500, "de", "Q8"), ("B", 3000)], [], [["Q1", "Q8", "Q2"]]),
    ("longest", [("A" if i % 2 == 0 else "B", 60 * i) for i in range(29)],
     [["A", "B"] * 14 + ["A"]], [["Q1", "Q2"] * 14 + ["Q1"]]),
    ("too_long", [("A" if i % 2 == 0 else "B", 60 * i) for i in range(30)], [], []),
    ("tie_by_sequence", [("B", 0), ("A", 0)], [["B", "A"]], [["Q2", "Q1"]]),
]


@pytest.mark.parametrize("name,views,en,wikidata", SESSION_CASES, ids=[c[0] for c in SESSION_CASES])
def test_session_rules(spark, name, views, en, wikidata):
    df = views_of(spark, {"c": views})
    for lang, want in [("en", en), ("wikidata", wikidata)]:
        got = [list(r.tokens) for r in sessions_from_log(df, lang).collect()]
        assert sorted(got) == sorted(want), lang


def test_session_scope_drops_only_blacklisted_session(spark):
    df = views_of(spark, {"c": [("A", 0), ("B", 60), ("Main", 90000), ("C", 90060)]})
    got = [list(r.tokens) for r in sessions_from_log(df, "wikidata", scope="session").collect()]
    assert got == [["Q1", "Q2"]]


def test_packed_history(spark):
    line = ("ts|2016-03-01 00:01:00|id|Q2|title|B|lang|en||ts|2016-03-01 00:00:00|id|Q1|title|A|lang|en||"
            "ts|2016-03-01 00:02:00|id|Q3|title|C|x|lang|en||ts|bad|id|Q4|title|D|lang|en")
    packed = spark.createDataFrame([(line,)], "requests string")
    got = [list(r.tokens) for r in sessions_from_packed(packed, "en").collect()]
    assert got == [["A", "B"]]


def test_packed_fields_last_wins_and_missing(spark):
    from trailvec.sources.histories import quarantine_records, read_histories
    line = ("ts|2016-03-01 00:01:00|id|Q2|id|Q7|title|B|lang|en||ts|2016-03-01 00:00:00|id|Q1|lang|en||"
            "ts|2016-3-1 0:0:5|id|Q3|title|C|lang|en|x|1||ts|2016-02-30 00:00:00|id|Q4|title|D|lang|en")
    packed = spark.createDataFrame([(line,), (line,)], "requests string")
    recs = read_histories(packed).collect()
    assert {r.id for r in recs if r.position == 1} == {"Q7"}
    assert len({r.client_no for r in recs}) == 2
    bad = sorted((r.position, r.reason) for r in quarantine_records(packed).collect())
    assert bad == [(2, "missing_field"), (2, "missing_field"), (4, "bad_ts"), (4, "bad_ts")]


VEC_ROWS = [("Q1", 0, [2.0, 0.0]), ("Q2", 1, [4.0, 3.0]), ("Q3", 2, [3.0, 4.0]), ("Q4", 3, [0.0, 5.0]),
            ("Q5", 4, [-1.0, 0.0]), ("Q6", 5, [0.0, 0.0])]


@pytest.fixture()
def clean2(spark):
    raw = spark.createDataFrame(VEC_ROWS, "token string, rank bigint, vector array<double>")
    return vx.normalize_vectors(raw, 2)


def neighbours(df):
    return [(r.neighbor, round(r.score, 6)) for r in df.orderBy("query", "rank").collect()]


def test_normalize(clean2):
    got = {r.token: [round(x, 6) for x in r.vector] for r in clean2.collect()}
    assert got["Q1"] == [1.0, 0.0] and got["Q2"] == [0.8, 0.6] and got["Q6"] == [0.0, 0.0]


@pytest.mark.parametrize("query,kwargs,want", [
    ("Q1", {}, [("Q2", 0.8), ("Q3", 0.6)]),
    ("Q1", {"n": 1}, [("Q2", 0.8)]),
    ("Q1", {"min_similarity": 0.0}, [("Q2", 0.8), ("Q3", 0.6)]),
    ("Q2", {}, [("Q3", 0.96), ("Q1", 0.8), ("Q4", 0.6)]),
    ("Q6", {}, []),
    ("Q404", {}, []),
])
def test_most_similar(spark, clean2, query, kwargs, want):
    q = clean2.where(F.col("token") == query)
    assert neighbours(vx.most_similar(clean2, queries=q, **kwargs)) == want


def test_most_similar_to_raw_vector(spark, clean2):
    q = spark.createDataFrame([("v", [2.0, 1.0])], "query string, vector array<double>")
    assert neighbours(vx.most_similar_to_vector(clean2, q)) == [("Q1", 2.0), ("Q3", 2.0), ("Q4", 1.0)]


def test_similar_titles_drop_after_topk(spark, clean2):
    sl = spark.createDataFrame([("Q1", "en", "One"), ("Q2", "en", "Two"), ("Q4", "en", "Four")],
                               "id string, lang string, title string")
    got = [(r.query_title, r.rank, r.title, round(r.score, 6))
           for r in tt.similar_titles(clean2, sl, "en", n=2, min_similarity=0.5).collect()
           if r.query_title == "Two"]
    assert got == [("Two", 2, "One", 0.8)]


def test_entity_json(spark):
    docs = spark.createDataFrame([
        (1, '{"entities": {"Q1": {"sitelinks": {"enwiki": {"title": "Big Bang"}, "dewiki": {"title": "Urknall"},'
            ' "enwikiquote": {"title": "Q"}}}, "Q2": {}, "-1": {"missing": ""}}}'),
        (2, '{"error": {}}'),
        (3, '{"entities": {"Q3": {"sitelinks": {"dewiki": {"title": "M\\u00fcnchen"}}}}}'),
    ], "response_id long, body string")
    got = sorted(tuple(r) for r in tt.extract_sitelinks(docs, ["en", "de"]).collect())
    assert got == [("Q1", "de", "Urknall"), ("Q1", "en", "Big_Bang"), ("Q3", "de", "München")]


def test_blacklist_and_collapse_operators_keep_columns(spark):
    df = ss.order_histories(views_of(spark, {"c": [("A", 0), ("A", 10), ("B", 20)]}))
    out = ss.collapse_repeats(df)
    assert out.columns == df.columns and out.count() == 2


def test_event_sessions_split_a_hot_user_across_slices(spark):
    import random

    from trailvec.plans.sessions import event_sessions
    rnd = random.Random(3)
    rows, eid = [], 0
    for user, n in [(1, 3000), (2, 40), (3, 5)]:
        t = 0
        for _ in range(n):
            t += rnd.choice([1, 60, 600, 1800, 1801, 7200])
            eid += 1
            rows.append((eid, T0 + dt.timedelta(seconds=t), float(user), "view", 0.0,
                         '{"k": %d}' % rnd.choice([1, 1, 2, 3])))
    rows.append((eid + 1, T0, None, "view", 0.0, '{"k": 1}'))       # no user
    rows.append((eid + 2, T0, 2.0, "view", 0.0, '{"x": 1}'))        # no item
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id double, event_type string, "
                                         "value double, props string")

    def model():
        import json
        by = {}
        for e, ts, u, _, _, props in rows:
            k = json.loads(props).get("k")
            if u is None or k is None:
                continue
            by.setdefault(int(u), []).append((ts, e, k))
        out = []
        for u, views in by.items():
            views.sort()
            kept, prev = [], None
            for v in views:
                if prev is not None and v[2] == prev:
                    continue
                kept.append(v)
                prev = v[2]
            no, cur, last = 0, [], None
            sessions = []
            for v in kept:
                if last is None or (v[0] - last).total_seconds() > 1800:
                    if cur:
                        sessions.append((no, cur))
                    no, cur = no + 1, []
                cur.append(v[2])
                last = v[0]
            sessions.append((no, cur))
            out += [(u, n, len(s), tuple(s)) for n, s in sessions if 2 <= len(s) <= 29]
        return sorted(out)

    want = model()
    for parts in [1, 16]:
        got = sorted((r.client, r.session_no, r.n, tuple(r.session))
                     for r in event_sessions(events, partitions=parts).collect())
        assert got == want


def test_pca_matches_numpy(spark, sf01):
    import numpy as np

    from trailvec.jobs.vectors import project_pca, top_items
    got = {r.token: np.asarray(r.coords) for r in project_pca(spark, sf01, k=5).collect()}
    rows = top_items(spark, sf01).collect()
    toks = [r.token for r in rows]
    m = np.stack([np.asarray(r.vector) for r in rows])
    c = m - m.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(c, rowvar=False))
    axes = vecs[:, np.argsort(vals)[::-1][:5]]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(5)])
    want = c @ axes
    for i, t in enumerate(toks):
        assert np.allclose(got[t], want[i], atol=1e-6)
    assert np.allclose(np.stack(list(got.values())).mean(axis=0), 0, atol=1e-9)
