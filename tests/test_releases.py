"""Jobs that chain the stages of a release, and topics of vectors."""

from collections import Counter
from threading import Barrier

import numpy as np

from trailvec.jobs import history, releases, training, vectors
from trailvec.operators.clusters import topic_clusters
from trailvec.plans.sessions import sessions_from_log
from trailvec.sources.corpus import corpus_path, read_corpus_text


def test_each_day_is_a_release_of_its_own(spark, sf01):
    found = releases.daily_releases(spark, sf01, "2026-03-03", "2026-03-04")
    rows = Counter((r.release, r.lang, tuple(r.tokens)) for r in found.collect())
    assert {(r[0], r[1]) for r in rows} == {(day, lang) for day in ("2026-03-03", "2026-03-04") for lang in ("wikidata", "en")}
    # The same sessions from typed rows, which are never packed or written.
    active = history.stages(spark, sf01, "2026-03-04", "2026-03-04", min_count=1).active
    for lang in ("wikidata", "en"):
        typed = Counter(tuple(r.tokens) for r in sessions_from_log(active.where("title not like '%|%'"), lang).collect())
        assert typed == Counter({tokens: n for (day, of, tokens), n in rows.items() if (day, of) == ("2026-03-04", lang)})
        assert read_corpus_text(spark, corpus_path(spark, "2026-03-04", lang)).count() == sum(typed.values())
    alone = Counter((r.release, r.lang, tuple(r.tokens)) for r in releases.daily_releases(spark, sf01, "2026-03-04", "2026-03-04").collect())
    assert alone == Counter({key: n for key, n in rows.items() if key[0] == "2026-03-04"})


def test_days_run_at_the_same_time(spark, monkeypatch):
    """Each day waits for the other one before it starts; the history is made up for the test."""
    both = Barrier(2, timeout=60)

    def histories(spark, data_dir, day, *_):
        both.wait()
        line = "||".join(f"ts|{day} 10:0{i}:00|id|Q{i}|title|T{i}|lang|en" for i in (1, 2))
        return spark.createDataFrame([(line, 2)], "requests string, n_requests long")

    monkeypatch.setattr(releases, "build_histories", histories)
    found = releases.daily_releases(spark, "", "2026-04-01", "2026-04-02", langs=("en",))
    assert sorted(tuple(r) for r in found.collect()) == [(day, "en", ["T1", "T2"]) for day in ("2026-04-01", "2026-04-02")]


def test_similar_titles_of_a_release(spark, sf01):
    found = releases.release_similar_titles(spark, sf01, release="near", dim=20, min_count=10).collect()
    scores = {(r.corpus, r.query_title, r.title): r.score for r in found}
    assert {r.corpus for r in found} == {"wikidata", "en"} and len(scores) == len(found)
    tokens = {r.token for r in training.build_vocabulary(spark, sf01, "en", 10).collect()}
    for (corpus, a, b), score in scores.items():
        assert score > 0.5 and a != b and abs(scores.get((corpus, b, a), score) - score) < 1e-9
        assert corpus != "en" or {a, b} <= tokens
    ranked = sorted((r.corpus, r.query_title, r.rank, -r.score) for r in found)
    assert all(x[:2] != y[:2] or x[3] <= y[3] + 1e-9 for x, y in zip(ranked, ranked[1:]))


def test_topics_are_near_their_means(spark, sf01):
    clean = {r.token: (r["rank"], np.array(r.vector)) for r in vectors.clean_vectors(spark, sf01).collect() if any(r.vector)}
    found = {r.token: r for r in vectors.topic_clusters(spark, sf01).collect()}
    assert found.keys() == clean.keys()
    groups = {topic: [t for t in found if found[t].topic == topic] for topic in {r.topic for r in found.values()}}
    assert len(groups) <= 40 and all(min(members, key=lambda t: clean[t][0]) == topic for topic, members in groups.items())
    means = {topic: np.mean([clean[t][1] for t in members], axis=0) for topic, members in groups.items()}
    assert all(abs(np.linalg.norm(clean[t][1] - means[r.topic]) - r.distance) < 1e-9 for t, r in found.items())
    nearest = sum(r.distance <= min(np.linalg.norm(clean[t][1] - m) for m in means.values()) + 1e-9 for t, r in found.items())
    assert nearest >= 0.99 * len(found)
    points, total = np.stack([v for _, v in clean.values()]), sum(r.distance ** 2 for r in found.values())
    for seed in range(10):  # plain k-means from random rows
        centres = points[np.random.default_rng(seed).choice(len(points), 40, replace=False)]
        for _ in range(60):
            apart = (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)
            group = apart.argmin(1)
            centres = np.stack([points[group == g].mean(0) if (group == g).any() else centres[g] for g in range(40)])
        assert total <= 1.1 * apart.min(1).sum()


def test_few_vectors_have_a_topic_each(spark):
    rows = spark.createDataFrame([("a", 3, [1.0, 0.0]), ("b", 1, [1.0, 0.0]), ("c", 2, [0.0, 1.0]), ("d", 0, [0.0, 0.0])],
                                 "token string, rank long, vector array<double>")
    assert {tuple(r) for r in topic_clusters(rows, 5).collect()} == {("a", "b", 0.0), ("b", "b", 0.0), ("c", "c", 0.0)}
    assert topic_clusters(rows.limit(0), 5).count() == 0
