"""Properties of the session job against a plain Python model, on generated histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trailvec.operators import sessions as ss
from trailvec.plans.sessions import sessions_from_log

T0 = dt.datetime(2026, 3, 2)
SCHEMA = ("client_ip string, user_agent string, x_forwarded_for string, sequence bigint, ts timestamp_ntz, "
          "lang string, title string, id string")
TITLES = {"A": "Q1", "B": "Q2", "C": "Q3", "Main": "Q5296"}

view = st.tuples(st.sampled_from(["c1", "c2", "c3"]), st.sampled_from([None, "-"]),
                 st.integers(0, 20000), st.sampled_from(["en", "de"]), st.sampled_from(list(TITLES)))


def model(rows, lang):
    """The session rules applied client by client in plain Python."""
    by_client = {}
    for seq, (c, xff, sec, lg, title) in enumerate(rows):
        by_client.setdefault((c, xff), []).append((sec, seq, lg, title, TITLES[title]))
    out = []
    for views in by_client.values():
        views.sort(key=lambda v: (v[0], v[1]))
        if lang != "wikidata":
            views = [v for v in views if v[2] == lang]
        if any(v[4] == "Q5296" for v in views):
            continue
        kept, prev = [], None
        for v in views:
            if prev is not None and v[3] == prev:
                continue
            kept.append(v)
            prev = v[3]
        sessions, cur = [], []
        for v in kept:
            if cur and v[0] - cur[-1][0] > 1800:
                sessions.append(cur)
                cur = []
            cur.append(v)
        if cur:
            sessions.append(cur)
        tok = 4 if lang == "wikidata" else 3
        out += [tuple(v[tok] for v in s) for s in sessions if 2 <= len(s) <= 29]
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(view, min_size=0, max_size=40), lang=st.sampled_from(["wikidata", "en"]))
def test_sessions_match_model_and_ignore_partitioning(spark, rows, lang):
    data = [(c, "ua", xff, i, T0 + dt.timedelta(seconds=sec), lg, title, TITLES[title])
            for i, (c, xff, sec, lg, title) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    want = model(rows, lang)
    got = sorted(tuple(r.tokens) for r in sessions_from_log(df, lang).collect())
    assert got == want
    shuffled = df.repartition(3).orderBy("ts", ascending=False)
    assert sorted(tuple(r.tokens) for r in sessions_from_log(shuffled, lang).collect()) == want
    assert all(2 <= len(t) <= 29 for t in got)


def test_no_gap_inside_a_session_exceeds_the_limit(spark, sf01):
    from trailvec.jobs.history import stages
    df = ss.sessionize(ss.collapse_repeats(ss.order_histories(stages(spark, sf01, min_count=2).active)))
    rows = df.select(*ss.CLIENT_COLS, "position", "session_no", "ts").collect()
    by = {}
    for r in rows:
        by.setdefault((r.client_ip, r.user_agent, r.x_forwarded_for), []).append(r)
    for views in by.values():
        views.sort(key=lambda r: r.position)
        for a, b in zip(views, views[1:]):
            gap = (b.ts - a.ts).total_seconds()
            assert (b.session_no == a.session_no) == (gap <= 1800)


def test_scores_never_rise_with_rank(spark, sf01):
    from trailvec.jobs.vectors import most_similar
    rows = most_similar(spark, sf01).collect()
    by = {}
    for r in rows:
        by.setdefault(r.query, []).append((r.rank, r.score))
    for ranked in by.values():
        ranked.sort()
        assert [k for k, _ in ranked] == list(range(1, len(ranked) + 1))
        assert all(a[1] >= b[1] - 1e-12 for a, b in zip(ranked, ranked[1:]))
