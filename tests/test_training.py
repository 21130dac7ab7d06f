"""Training inputs and trainers on a corpus with planted topics."""

import random

import pytest

TOPICS = [[f"t{t}w{w}" for w in range(10)] for t in range(4)]
TOPIC_OF = {w: t for t, words in enumerate(TOPICS) for w in words}


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(2000):
        topic = rnd.randrange(4)
        rows.append(([rnd.choice(TOPICS[topic]) for _ in range(rnd.randint(2, 10))],))
    return spark.createDataFrame(rows, "tokens array<string>").repartition(4).checkpoint()


def nearest_topic_share(vectors):
    import numpy as np
    vs = {r.token: np.asarray(r.vector) for r in vectors.collect()}
    toks = sorted(vs)
    m = np.stack([vs[t] / (np.linalg.norm(vs[t]) or 1.0) for t in toks])
    s = m @ m.T
    np.fill_diagonal(s, -2)
    best = s.argmax(axis=1)
    return sum(TOPIC_OF[toks[i]] == TOPIC_OF[toks[j]] for i, j in enumerate(best)) / len(toks)


def test_a_new_corpus_starts_a_new_run(spark):
    from trailvec.jobs.training import run_key

    rows = [(["a", "b"],), (["b", "c"],)]
    sessions = lambda rows: spark.createDataFrame(rows, "tokens array<string>")
    assert run_key(sessions(rows), 1) == run_key(sessions(rows[::-1]), 1)
    assert len({run_key(sessions(rows), 1), run_key(sessions(rows), 2), run_key(sessions(rows[:1]), 1)}) == 3
