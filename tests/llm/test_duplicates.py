"""Fingerprints, links and components against brute force."""

import hashlib
import itertools
import random
import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trailvec.llm import jobs
from trailvec.llm.components import connected_components
from trailvec.llm.edited_texts import compare_edits, edited
from trailvec.llm.minhash import likeness, signatures
from trailvec.llm.near_copies import near_copy_groups, rare_shingle_pairs, signed_texts
from trailvec.llm.simhash import close_links, covering_masks, near_duplicates, signed, text_fingerprints


def components_of(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root
    return root


def test_every_close_pair_is_hidden_by_a_mask():
    masks = covering_masks(list(range(64)), 3)
    for bits in itertools.combinations(range(64), 3):
        assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_fingerprints_of_odd_texts(documents):
    texts = [r.text for r in documents.select("text").collect()]
    found = text_fingerprints(pa.array(texts), 3)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, fingerprint in zip(texts, found.tolist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        assert fingerprint == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_links_join_all_close_fingerprints(spark):
    random.seed(4)
    values = {random.getrandbits(64) for _ in range(40)}
    for base in list(values)[:6]:  # chains and dense groups around a few of them
        for _ in range(60):
            base ^= 1 << random.randrange(20)
            values.add(base)
    values = sorted(signed(v) for v in values)
    near = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3]
    expected = components_of(values, near)
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for bucket in (512, 4):  # with 4, buckets are masked a second time
        links = [tuple(r) for r in close_links(rows, 3, bucket).collect()]
        assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3 or expected[a] == expected[b] for a, b in links)
        assert components_of(values, links) == expected


def test_components_of_random_graphs(spark):
    random.seed(6)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 430)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == components_of(nodes, [x for x in links if x[0] != x[1]])
    assert len(found) == len(nodes)


def stages_of(spark, work) -> int:
    """Stages that ran while ``work`` was done; each writes files in every one of its tasks."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "counted")
    try:
        work()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    return sum(1 for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks)


def test_components_take_few_stages(spark):
    links = spark.createDataFrame([(i, i // 3) for i in range(1, 200)], "a long, b long")
    assert stages_of(spark, lambda: connected_components(links).collect()) <= 32


def test_near_duplicates_of_odd_rows(documents):
    found = {(r.doc_id, r.component_id) for r in near_duplicates(documents).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 3), (4, 3), (5, 3), (9, 9)} <= found
    assert near_duplicates(documents).count() == documents.count()
    assert near_duplicates(documents.limit(0)).count() == 0


def test_likeness_estimates_jaccard():
    random.seed(8)
    words = [f"w{random.randrange(10 ** 6)}" for _ in range(3000)]
    for shift in (0, 150, 700, 3000):
        a, b = words[:2000], (words[shift:] + [f"v{i}" for i in range(shift)])[:2000]
        sets = [{tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (a, b)]
        both = signatures(pa.array([" ".join(a), " ".join(b)]), hashes=512)
        assert abs(likeness(both[:1], both[1:])[0] - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.08


def test_edits_follow_the_order_of_ids(spark, documents):
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in documents.select("doc_id", "text").collect()))
    following = [*rows[1:], rows[0]]
    expected = sorted((key if there else -1, len(text), hashlib.sha256(edited(text, after[2]).encode()).hexdigest())
                      for (there, key, text), after in zip(rows, following))
    found = compare_edits(documents.repartition(5)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    assert compare_edits(documents.limit(0)).count() == 0
    assert np.isclose([r.near_next for r in found if r.doc_id == 0], 1.0).all()


def test_near_copies_equal_brute_force(spark):
    """Chains, dense groups of copies with one change each, and texts that share a passage; all made up for the test."""
    random.seed(12)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(120)]
        for copy in range(1 + 4 * (group % 4)):
            if group % 3 == 0:  # a chain: each copy is made from the one before
                words[8 * copy:8 * copy + 3] = [f"c{group}x{copy}"]
                texts.append(" ".join(words))
            else:
                at = random.randrange(120)
                texts.append(" ".join([*words[:at], f"c{copy}", *words[at:]]))
        texts.append(" ".join([*passage, *words[:50]]))
    texts += [texts[3], texts[3].upper(), "", " \n", None, "two words", "Two words", "two  words more"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    near = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(3)
    assert {r.doc_id: r.component_id for r in near_copy_groups(rows).collect()} == components_of(range(len(texts)), near)


def test_rare_shingles_find_every_close_pair(spark):
    """Pages of one template with few words of their own, made up for the test: some pairs are close, most are not."""
    random.seed(3)
    template = [f"t{i}" for i in range(100)]
    texts = [" ".join([*template, *(f"x{random.randrange(3)}y{i}" for i in range(random.randrange(10, 60)))]) for _ in range(60)]
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    near = {(i, j) for i, j in itertools.combinations(range(60), 2) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "id long, node long, text string")
    left, firsts = rows.select("node", F.col("node").alias("group")), rows.select("node", F.col("id").alias("first_id"))
    found = {(r.a, r.b) for r in rare_shingle_pairs(left, signed_texts(rows, 5), rows, firsts, 0.8, 5).collect()}
    assert near and near <= found and len(found) < 60 * 59 / 2


def test_near_copies_of_odd_rows(documents):
    found = near_copy_groups(documents).collect()
    assert len(found) == documents.count()
    assert {(0, 0), (1, 0), (3, 3), (4, 3), (5, 3), (9, 9), (None, None)} <= {(r.doc_id, r.component_id) for r in found}
    assert near_copy_groups(documents.limit(0)).count() == 0


def test_fingerprints_come_with_groups(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.edited_text_likeness(spark, str(tmp_path)).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(found) == documents.count() and groups[0] == groups[1] == groups[2] == 0 and groups[6] == 6
