"""Token alignment against loops over single tokens."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trailvec.llm.alignment import align_tokenizers, byte_level_letters
from trailvec.llm.pair_table import PairTable
from trailvec.llm.pieces import PieceEncoder

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def token_ranges(ids, spelt):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(spelt(i))))
        at += len(spelt(i))
    return out


def expected_rows(rows, bytes_path, pieces_path):
    tokenizer, model = Tokenizer.from_file(bytes_path), SentencePieceProcessor(model_file=pieces_path)
    tokenizer.encode_special_tokens = True
    letters = byte_level_letters()
    spelt_a = lambda i: bytes(letters[c] for c in tokenizer.id_to_token(i))
    spelt_b = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    texts = []
    for key, text in rows:
        a = token_ranges(tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, spelt_a)
        b = token_ranges(model.encode(text or ""), spelt_b)
        if not text or any(b"".join(s(i) for i, *_ in x) != b" " + text.encode() for x, s in ((a, spelt_a), (b, spelt_b))):
            a, b = [], []
        links, at = [], 0
        for i, start, end in a:
            while at and b[at - 1][2] > start:
                at -= 1
            while at < len(b) and b[at][1] < end:
                if b[at][2] > start:
                    links.append((i, b[at][0]))
                at += 1
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(i) for i, _, e in a if s < e <= t) + "|" + ",".join(str(i) for i, _, e in b if s < e <= t)
                  for s, t in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        texts.append((key, len(a), len(b), len(groups), links, digest))
    counts = Counter(pair for *_, links, _ in texts for pair in set(links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(key, a, b, g, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), digest)
            for key, a, b, g, links, digest in texts]


@pytest.mark.parametrize("at_once", [10 ** 6, 20])  # with 20, counts are looked up in several passes
def test_alignment_equals_loops(spark, documents, vocabulary, at_once):
    """Texts made up for the test: with special strings, symbols that one vocabulary cannot tell from a space, and odd spacing."""
    long = documents.where("length(text) > 10000")
    rows = documents.subtract(long).select("doc_id", "text").union(spark.createDataFrame([
        (50, "<s> and </s> or <unk> or <|endoftext|>"), (51, "a▁b"), (52, "  two  spaces "), (53, " "), (54, "Unaffable naïveté\n\n\tréchauffé"),
        (55, "x\x00y <0x41>")], "doc_id long, text string"))
    found = [tuple(r) for r in align_tokenizers(rows, vocabulary(BYTES), vocabulary(PIECES), pairs_at_once=at_once).collect()]
    expected = expected_rows([tuple(r) for r in rows.collect()], vocabulary(BYTES), vocabulary(PIECES))
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("at_once", [10 ** 6, 20])
def test_every_text_is_read_and_aligned_once(spark, vocabulary, at_once):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(i, f"text number {i} of some") for i in range(40)], "doc_id long, text string")
    found = align_tokenizers(rows.mapInArrow(counted, rows.schema), vocabulary(BYTES), vocabulary(PIECES), pairs_at_once=at_once)
    assert len(found.collect()) == read.value == 40


def test_alignment_of_no_documents(documents, vocabulary):
    assert align_tokenizers(documents.limit(0), vocabulary(BYTES), vocabulary(PIECES)).count() == 0


def test_pieces_are_those_of_the_library(vocabulary):
    random.seed(3)
    parts = ["a", "Word", " ", "  ", "\n", "é", "中", ".", "　", "😀", "'s", " the", "<s>"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 9))) for _ in range(300)]
    encoder = PieceEncoder(vocabulary(PIECES), max_known=50)
    for some in (texts[:100], texts[100:], texts):
        ids, offsets = encoder.encode(pa.array([None, *some]))
        assert [ids[i:j].tolist() for i, j in zip(offsets, offsets[1:])] == [[], *encoder.model.encode(some)]


def test_every_pair_has_its_own_place():
    draw = np.random.default_rng(1)
    pairs = np.unique(draw.integers(0, 2 ** 40, 30_000))
    table = PairTable(pairs)
    assert sorted(table.hash.numbers(pairs)) == list(range(len(pairs)))
    table.counts = table.dense(np.concatenate([pairs, pairs[:100]]), np.concatenate([pairs, pairs[:100]]))
    assert (table.lookup(pairs)[100:] == pairs[100:]).all() and (table.lookup(pairs)[:100] == 2 * pairs[:100]).all()
    assert not table.lookup(np.setdiff1d(draw.integers(0, 2 ** 40, 1000), pairs)).any()
    assert PairTable(pairs[:0]).lookup(pairs[:5]).tolist() == [0] * 5
