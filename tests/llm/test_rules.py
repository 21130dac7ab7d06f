"""Scores, rules and mixing against brute force and held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trailvec.llm import jobs
from trailvec.llm.fertility import judge_fertility
from trailvec.llm.language_id import LanguageModel, fit_language_model, identify_languages
from trailvec.llm.mixing import block_slots, mix_sources
from trailvec.llm.quality import rising_curve, score_quality
from trailvec.llm.url_reputation import host_reputation, judge_urls


def test_counts_of_odd_texts(documents, vocabulary):
    found = judge_fertility(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in found.collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and (not r.base_failed or not r.kept)
    assert judge_fertility(documents.limit(0), vocabulary("piece_bpe_32k.model")).count() == 0


def test_copies_of_a_text_do_not_narrow_the_rules(spark, vocabulary):
    """The texts are made up for the test: random words of three kinds, and one text that a third of all rows repeat."""
    random.seed(4)
    words = "the of and house river mountain considerable weather understanding green table morning to in it was".split()
    texts = [" ".join(random.choices(words, [random.uniform(0.3, 1) for _ in words], k=200)) for _ in range(240)]
    kept = []
    for copies in (0, 120):
        rows = [(i, t, "en") for i, t in enumerate(texts + texts[:1] * copies)]
        found = judge_fertility(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary("piece_bpe_32k.model"))
        kept.append({r.doc_id for r in found.where("kept").collect() if r.doc_id < len(texts)})
    assert kept[0] == kept[1] and len(kept[0]) > 230


def test_rules_hold_for_few_texts_and_rare_scripts(spark, vocabulary):
    """The texts are made up for the test: random words, and one text with symbols between its letters."""
    random.seed(5)
    english = "the of and house river mountain considerable weather understanding green table morning to in it was".split()
    greek = "και το σπίτι ποτάμι βουνό είναι καιρός πράσινο τραπέζι πρωί στην από με θάλασσα για άνθρωπος".split()
    hindi = "और घर नदी पहाड़ है मौसम हरा मेज सुबह में से के लिए समुद्र मनुष्य पानी".split()
    prose = lambda words: " ".join(random.choices(words, k=150))
    rows = [(i, prose(english), "en") for i in range(40)] + [(40, re.sub(r"(\w)", r"\1~^", prose(english)), "en")]
    rows += [(50 + i, prose(words), lang) for i, (words, lang) in enumerate([(greek, "el"), (hindi, "hi"), (greek, None)] * 3)]
    found = judge_fertility(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary("piece_bpe_32k.model"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {40}


@pytest.fixture(scope="module")
def labels(spark, sf01):
    return spark.read.parquet(f"{sf01}/labels.parquet")


def test_rules_keep_good_documents(spark, sf01, labels):
    found = jobs.fertility_verdicts(spark, sf01).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.6


def test_held_out_quality(spark, sf01, labels):
    found = jobs.quality_scores(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) / len(found) > 0.93
    assert all(0 <= r.score <= 1 for r in found)


def test_quality_without_labels(documents):
    scored = score_quality(documents, None)
    assert scored.columns == [*documents.columns, "quality_score"] and scored.count() == documents.count()


def test_rising_curve_never_falls():
    random.seed(2)
    scores = np.array([random.random() for _ in range(500)])
    knots, shares = rising_curve(scores, (scores + np.array([random.gauss(0, 0.3) for _ in scores]) > 0.5).astype(float))
    assert (np.diff(knots) > 0).all() and (np.diff(shares) >= 0).all() and shares[0] < 0.3 < 0.7 < shares[-1]


def test_held_out_languages(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf01).where("held_out").join(documents, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97


def test_languages_of_odd_texts(spark, documents):
    model = fit_language_model(spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20, "text string, language string"))
    found = {r.doc_id: r for r in identify_languages(documents, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (3, 4, 5, 11)) and found[0].lang_pred == "en"
    untrained = fit_language_model(spark.createDataFrame([], "text string, language string"))
    assert isinstance(untrained, LanguageModel) and untrained.predict(pa.array(["a", None]))[0] == ["und", "und"]


@pytest.mark.parametrize("weights", [[1 / 3, 1 / 3, 1 / 3], [0.0002, 0.3333, 0.6665], None])
def test_slots_stay_within_one_block(weights):
    random.seed(1)
    weights = weights or [random.random() ** 3 + 1e-3 for _ in range(30)]
    shares, slots = np.array(weights) / sum(weights), 100_000
    found = block_slots(weights, [int(share * slots) + 2 for share in shares])
    for share, own in zip(shares, found):
        done = np.bincount([slot for slot in own if slot < slots], minlength=slots).cumsum()
        assert np.abs(done - share * np.arange(1, slots + 1)).max() < 1 + 1e-6
    assert len({slot for own in found for slot in own}) == sum(map(len, found))


def test_mixing_keeps_rows_and_shares(spark, documents):
    odd = mix_sources(documents)
    assert odd.count() == documents.count() and odd.columns == [*documents.columns, "mix_slot", "mix_place"]
    assert mix_sources(documents.limit(0)).count() == 0
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, "a").when(F.col("id") < 5500, "b").alias("source"))
    mixed = mix_sources(rows, {"a": 0.5, "b": 0.3, None: 0.2}, block=10).collect()
    blocks = Counter((r.mix_slot, r.source) for r in mixed)
    assert len(blocks) == len({slot for slot, _ in blocks}) and set(blocks.values()) == {10}
    for t in (7, 50, 200):  # before any source runs out
        for source, weight in (("a", 0.5), ("b", 0.3), (None, 0.2)):
            assert abs(sum(slot < t for slot, s in blocks if s == source) - weight * t) < 1


def test_mixing_leaves_other_columns_alone(spark):
    """Rows made up for the test: repeated and missing ids, and columns named like those that the operator might use."""
    rows = [(i % 3 or None, f"s{i % 2}", i, i + 1, i + 2, i + 3) for i in range(40)]
    names = ["doc_id", "source", "hash", "row", "before", "slots"]
    mixed = mix_sources(spark.createDataFrame(rows, names), block=4)
    assert mixed.columns == [*names, "mix_slot", "mix_place"]
    found = mixed.collect()
    assert sorted((r[2:6] for r in found)) == sorted(r[2:] for r in rows) and len({r[6:] for r in found}) == 40
    assert {r.mix_slot for r in mix_sources(spark.createDataFrame(rows, names), block=4, most_blocks=2).collect()} == {0, 1}


def expected_reputation(hosts):
    """Shares of hosts given as (host, domain, suffix, good, judged), each level shrunk towards the next."""
    def level(groups, parents):
        beyond = full = 0
        for parent in parents:
            own = [(g, n) for key, p, g, n in groups if p == parent and n]
            if own:
                total = sum(n for _, n in own)
                middle = sum(g for g, _ in own) / total
                beyond += sum(n * (g / n - middle) ** 2 for g, n in own) - middle * (1 - middle) * (len(own) - 1)
                full += middle * (1 - middle) * (total - sum(n * n for _, n in own) / total - len(own) + 1)
        strength = min(max(full / beyond - 1, 1), 1000) if full > 0 and beyond > 0 else 1000
        return {key: (g + strength * parents[p]) / (n + strength) for key, p, g, n in groups}

    def summed(rows):
        sums = {}
        for key, parent, good, judged in rows:
            old = sums.get(key, (parent, 0, 0))
            sums[key] = (parent, old[1] + good, old[2] + judged)
        return [(key, *value) for key, value in sums.items()]

    domains = summed([(d, s, g, n) for _, d, s, g, n in hosts])
    suffixes = summed([(s, 0, g, n) for _, s, g, n in domains])
    every = {0: (sum(g for *_, g, _ in suffixes) + 1) / (sum(n for *_, n in suffixes) + 2)}
    return level([(h, d, g, n) for h, d, _, g, n in hosts], level(domains, level(suffixes, every)))


def test_reputation_equals_the_posterior(spark):
    random.seed(7)
    hosts = []
    for suffix in ("com", "org", "co.uk"):
        for d in range(6):
            liked = random.random()
            for h in range(random.randint(1, 5)):
                judged = random.choice([0, 1, 3, 20, 150])
                hosts.append((f"h{h}.d{d}.{suffix}", f"d{d}.{suffix}", suffix, sum(random.random() < liked for _ in range(judged)), judged))
    rows = [(h, i < good if i < judged else None) for h, _, _, good, judged in hosts for i in range(judged + 1)]
    found = {r.host: r.share for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert found == pytest.approx(expected_reputation(hosts))


def test_urls(spark):
    urls = ["HTTP://Sub.Example.ORG/es/a?b#c", "https://x.org/en/1", "https://example.org/en/12", "http://a.com/fr/1", "http://a.com/fr?x",
            "no scheme", None, "http://bad.com/de/1", "x://h#/a/", "http://a\nb.net/p://q"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(100 + i, "http://bad.com/de/2", "h") for i in range(200)]
                                  + [(999, "http://bad.com/en/", "h")], "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages, jobs.URL_RULES).collect()}
    assert [(found[i].host, found[i].path) for i in range(len(urls))] == [
        ("sub.example.org", "/es/a"), ("x.org", "/en/1"), ("example.org", "/en/12"), ("a.com", "/fr/1"), ("a.com", "/fr"), ("", ""), ("", ""),
        ("bad.com", "/de/1"), ("h", ""), ("a\nb.net", "/p://q")]
    assert [found[i].rule for i in range(6)] == ["example.org/es/", "org/", "example.org/en/1", "com/fr/", None, None]
    assert found[0].verdict == "block" and found[1].verdict == "allow" and found[999].verdict == "block"
