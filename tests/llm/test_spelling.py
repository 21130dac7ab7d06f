"""Spelling groups against a comparison of all pairs."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from trailvec.llm.spelling import group_spellings, letter_runs, one_edit_apart


def single_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_groups(words: list[str], least_length: int, least_count: int) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_length and c >= least_count}
    near = {w: [x for x in n if single_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("block", [256, 5])  # with 5, groups are cut into several blocks
def test_groups_equal_a_comparison_of_all_pairs(spark, block):
    """Random words of a small alphabet, so that many are near, with ties, doubled letters and letters beyond ASCII."""
    random.seed(5)
    words = ["".join(random.choices("aabé😀", k=random.randint(3, 8))) for _ in range(260)]
    words = [w for w in words for _ in range(random.choice([1, 2, 2, 4, 9, 30]))] + ["x" * 300] * 3 + ["x" * 299] * 9
    rows = spark.createDataFrame([(w, i) for i, w in enumerate([*words, None, ""])], "word string, n long").repartition(5)
    found = {tuple(r) for r in group_spellings(rows, 4, 2, block=block).collect()}
    assert found == expected_groups(words, 4, 2)


def test_words_of_a_large_group_meet_once(spark):
    """All words with one beginning and two free letters: each is near the 50 that differ in one of the two."""
    words = ["begin" + a + b for a, b in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=2)]
    found = group_spellings(spark.createDataFrame([(w,) for w in words * 3], "word string"))
    assert {(r.n, r.n_near, r.form) for r in found.collect()} == {(3, 50, None)}


def test_every_pair_belongs_to_one_segment():
    words = np.array(["".join(w) for k in (3, 4, 5) for w in itertools.product("ab", repeat=k)])
    for longer in (4, 5):
        size = np.array([longer - 1 <= len(w) <= longer for w in words])
        some = words[size]
        found = sum(one_edit_apart(some, some, longer, s).astype(int) for s in ((0, 1), (1, 3), (3, longer)))
        assert found.tolist() == [[int(single_edit(a, b) and max(len(a), len(b)) == longer) for b in some] for a in some]


def test_words_of_odd_texts(spark, documents):
    words = Counter(r.word for r in letter_runs(documents).collect())
    assert words["word"] == 18_000 and words["straße"] == 1 and words["über"] == 1 and words["stanbul"] == 1
    assert {r.word for r in group_spellings(letter_runs(documents), 4).collect()} >= {"word"}
    assert group_spellings(letter_runs(documents.limit(0))).count() == 0
