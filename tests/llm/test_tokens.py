"""Token ids, counts, files and packing against the tokenizer library itself."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from trailvec.llm.packing import Packer, pack_documents
from trailvec.llm.subwords import subword_encoder
from trailvec.llm.token_counts import count_tokens, safe_parts
from trailvec.llm.token_files import read_token_index, token_checksums, write_token_files

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PARTS = ["a", "Word", "'s", "é", "İ", "ß", " ", "  ", "\n", "\t", "\xa0", "\x1c", ".", "..", "!", "1", "23", "<|endoftext|>",
         "<|ENDOFTEXT|>", "\u0301", "क़", "中文", "'", "Ünï", "\u2003", "\x85", "\r\n", "|>", "=", "\u0338", "ΑΣ", "\u200b", "😀", "don't"]


@pytest.mark.parametrize("file", FILES)
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=20))
def test_ids_are_those_of_the_library(vocabulary, file, texts):
    encoder = subword_encoder(vocabulary(file))
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected
    assert encoder.lengths_of(pa.array(texts)).tolist() == [len(e) for e in expected]


def expected_ids(documents, path, end):
    tokenizer = Tokenizer.from_file(path)
    rows = documents.select("doc_id", "text").collect()
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + end) for r in rows]


def test_counts_of_odd_texts(spark, documents, vocabulary):
    path = vocabulary(FILES[0])
    expected = sorted((d is None, d or 0, len(ids)) for d, ids in expected_ids(documents, path, []))
    for slice_bytes in (8 << 20, 4000):  # the second cuts the long texts
        found = count_tokens(documents, path, slice_bytes=slice_bytes).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens) for r in found) == expected
    assert count_tokens(documents.limit(0), path).count() == 0


def test_long_texts_are_cut_before_white_space():
    text = "some words  of a\ntext " * 50
    parts = safe_parts(text, 37)
    assert "".join(parts) == text and all(p[0].isspace() and not q[-1].isspace() for q, p in zip(parts, parts[1:]))


def test_pieces_rebuild_every_document(documents, vocabulary):
    pieces = pack_documents(documents, vocabulary(FILES[0]), end_id=1, capacity=256).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, list(np.frombuffer(p.token_bytes, "<u4"))))
        sequences[p.sequence_id].append((p.offset, p.length))
    expected = defaultdict(int)
    for key, ids in expected_ids(documents, vocabulary(FILES[0]), [1]):
        expected[key] += len(ids)
        if key != 9:  # that document is there twice
            assert [i for _, part in sorted(found[key]) for i in part] == ids
    assert {k: sum(len(part) for _, part in v) for k, v in found.items()} == expected
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and (end >= 256 - 16 or end & (end - 1) == 0)
    assert pack_documents(documents.limit(0), vocabulary(FILES[0]), end_id=1).count() == 0


def test_packing_leaves_little_room():
    random.seed(3)
    packer = Packer(2048, 8, 16, 0)
    for key in range(3000):
        packer.add((key, 0), 0, b"\0\0\0\0" * int(random.lognormvariate(6, 1)))
    packer.finish()
    used, sizes = sum(len(r[2]) // 4 for r in packer.rows), defaultdict(int)
    for _, _, ids, sequence, _ in packer.rows:
        sizes[sequence] += len(ids) // 4
    room = sum(0 if n & (n - 1) == 0 else 2048 - n for n in sizes.values())
    assert room < 0.01 * used


def test_token_files_round_trip(spark, documents, vocabulary, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents, path, vocabulary(FILES[1]), end_id=0)
    expected, start = [], 0
    for key, ids in sorted(expected_ids(documents, vocabulary(FILES[1]), [0]), key=lambda r: (r[0] is not None, r[0])):
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = [tuple(r) for r in token_checksums(spark, path).orderBy("start").collect()]
    assert found == expected
    assert [r.start for r in read_token_index(spark, path).orderBy("start").collect()] == [r[1] for r in expected]


def test_packing_follows_the_written_order(spark, tmp_path):
    """Texts made up for the test, each longer than a sequence; later files are larger."""
    random.seed(3)
    rows = [(i, " ".join(str(random.randrange(10 ** 6)) for _ in range(2100 + 1500 * i))) for i in range(8)]
    written = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    written.write.parquet(f"{tmp_path}/documents")
    first = {}
    for r in pack_sequences(spark, spark.read.parquet(f"{tmp_path}/documents"), "").where("start = 0").collect():
        first[r.doc_id] = r.sequence_id
    assert sorted(first, key=first.get) == list(range(8))
