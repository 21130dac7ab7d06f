"""Aligns the tokens of two tokenizers in every text, and counts which ids stand for each other.

Both tokenizers cut the same bytes, so tokens are linked where their byte ranges
overlap.  Every text is encoded and aligned once, and its distinct pairs of linked
ids are kept in a checkpoint.  From there the texts that hold each pair are
counted: the distinct pairs get a minimal perfect hash, and vectors of counts
indexed by it are summed in a tree.  At last the kept pairs are looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.llm.pair_table import PairTable
from trailvec.llm.pieces import piece_encoder
from trailvec.llm.subwords import subword_encoder
from trailvec.llm.text_batches import ragged_sums, ragged_take, slices_by_bytes, strings, whole_texts

SLICE_BYTES = 4 << 20
#: Pairs in a table that is sent to every executor, about 17 bytes each.
PAIRS_AT_ONCE = 8_000_000
#: Pairs that a task of the first pass holds before it passes them on.
PAIRS_HELD = 2_000_000


def byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are the characters from U+0100 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Spelling:
    """The bytes of every id of a vocabulary."""

    def __init__(self, spellings: list[bytes]):
        self.lengths = np.array(list(map(len, spellings)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(spellings), np.uint8)

    def spelt(self, ids: np.ndarray) -> np.ndarray:
        return ragged_take(self.starts[ids], self.lengths[ids], self.data)[0]


class Tokenizers(NamedTuple):
    """A byte-level vocabulary (a ``.json`` file) and a SentencePiece model, by their paths."""

    bytes_path: str
    pieces_path: str

    @property
    def pieces_size(self) -> int:
        return len(spellings(self)[1].lengths)


@lru_cache(maxsize=2)
def spellings(tokenizers: Tokenizers) -> tuple[Spelling, Spelling]:
    tokenizer, letters = subword_encoder(tokenizers.bytes_path, True).tokenizer, byte_level_letters()
    added = {i: token.content.encode() for i, token in tokenizer.get_added_tokens_decoder().items()}
    tokens = [added.get(i) or bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
    return Spelling(tokens), Spelling(piece_encoder(tokenizers.pieces_path).spellings())


class Aligned:
    """The tokens of some texts under two vocabularies, and the links between them.

    ``a`` and ``b`` are the ids of all texts that both vocabularies spell
    exactly as a space and the text; other texts, and empty ones, have none.
    """

    def __init__(self, texts: pa.Array, tokenizers: Tokenizers):
        texts = whole_texts(texts)
        spaced = pc.binary_join_element_wise(" ", texts, "").cast(pa.large_binary())
        bounds = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        size = np.diff(bounds)
        found = [subword_encoder(tokenizers.bytes_path, True).encode(spaced.cast(pa.large_string()).cast(pa.string())),
                 piece_encoder(tokenizers.pieces_path).encode(texts)]
        sound = size > 1
        for (ids, offsets), vocabulary in zip(found, spellings(tokenizers)):
            sound &= ragged_sums(vocabulary.lengths[ids], offsets) == size
        for (ids, offsets), vocabulary in zip(found, spellings(tokenizers)):
            there = np.repeat(sound, size)
            differs = np.zeros(len(data), bool)
            differs[there] = data[there] != vocabulary.spelt(ids[np.repeat(sound, np.diff(offsets))])
            sound &= ragged_sums(differs, bounds) == 0
        self.sound = sound
        self.a, self.b = (ids[np.repeat(sound, np.diff(offsets))].astype(np.int64) for ids, offsets in found)
        self.n_a, self.n_b = (np.where(sound, np.diff(offsets), 0) for _, offsets in found)
        ends_a, ends_b = (np.cumsum(v.lengths[ids]) for v, ids in zip(spellings(tokenizers), (self.a, self.b)))
        marks = np.zeros(int(size[sound].sum()) + 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        #: Whether a token ends where one of the other vocabulary does.
        self.closes_a, self.closes_b = marks[ends_a] == 3, marks[ends_b] == 3
        # Between two neighbouring ends lies exactly one pair of overlapping tokens.
        ends = np.flatnonzero(marks)
        kinds = marks[ends]
        self.link_a = np.cumsum(kinds & 1) - (kinds & 1)
        self.link_b = np.cumsum(kinds >> 1) - (kinds >> 1)
        text_ends = np.cumsum(np.where(sound, size, 0))
        self.link_offsets = np.concatenate([[0], np.searchsorted(ends, text_ends, side="right")])
        self.n_links = np.diff(self.link_offsets)
        self.n_groups = ragged_sums(kinds == 3, self.link_offsets)

    def pairs(self, pieces_size: int) -> np.ndarray:
        """Every link as one number made of its two ids."""
        return self.a[self.link_a] * pieces_size + self.b[self.link_b]

    def digests(self) -> list[str]:
        """SHA-256 of the groups of every text, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        most = int(max(self.a.max(initial=0), self.b.max(initial=0))) + 1
        written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object)
        groups_a = np.cumsum(self.closes_a) - self.closes_a
        groups_b = np.cumsum(self.closes_b) - self.closes_b
        last_a, last_b = np.flatnonzero(self.closes_a), np.flatnonzero(self.closes_b)
        order = np.zeros(len(self.a) + len(self.b), np.int64)
        # Before a token stand those of its own vocabulary, and the other's up to its group.
        order[np.arange(len(self.a)) + np.concatenate([[0], last_b + 1])[groups_a]] = self.a + most * self.closes_a
        order[np.arange(len(self.b)) + (last_a + 1)[groups_b]] = self.b + 2 * most * self.closes_b
        parts = written[order].tolist()
        ends = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)]).tolist()
        return [hashlib.sha256("".join(parts[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


def summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair with the sum of its counts."""
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)


def packed_links(found: Aligned, tokenizers: Tokenizers) -> tuple[np.ndarray, pa.Array]:
    """How many distinct pairs each text has, and those pairs with their numbers of links, compressed."""
    pieces_size = tokenizers.pieces_size
    pairs = len(spellings(tokenizers)[0].lengths) * pieces_size
    text = np.repeat(np.arange(len(found.n_links)), found.n_links)
    distinct, times = np.unique(text * pairs + found.pairs(pieces_size), return_counts=True)
    ends = np.searchsorted(distinct, np.arange(len(found.n_links) + 1) * pairs)
    links = np.stack([distinct % pairs, times], axis=1).astype(np.int64)
    packed = [pa.compress(links[i:j].tobytes(), "zstd", asbytes=True) if j > i else b"" for i, j in zip(ends, ends[1:])]
    return np.diff(ends), pa.array(packed, pa.binary())


def unpacked_links(rows: pa.RecordBatch) -> np.ndarray:
    """The pairs of all texts behind each other, each beside its number of links in the text."""
    sizes = rows.column("n_pairs").to_pylist()
    parts = [pa.decompress(packed, 16 * n, "zstd", asbytes=True) for packed, n in zip(rows.column("links").to_pylist(), sizes) if n]
    return np.frombuffer(b"".join(parts), np.int64).reshape(-1, 2)


def aligned_texts(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """The alignment of every text beside its id, with its ``n_pairs`` distinct pairs packed in ``links``."""
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_by_bytes(batches, "text", SLICE_BYTES):
            found = Aligned(rows.column("text"), tokenizers)
            n_pairs, links = packed_links(found, tokenizers)
            numbers = [pa.array(n, pa.int64()) for n in (found.n_a, found.n_b, found.n_groups, found.n_links)]
            yield pa.record_batch([rows.column("id"), *numbers, pa.array(found.digests(), pa.string()), pa.array(n_pairs, pa.int64()), links], names)

    kinds = {"id": texts.schema["id"].dataType.simpleString(), "groups_sha256": "string", "links": "binary"}
    return texts.mapInArrow(aligned, ", ".join(f"{name} {kinds.get(name, 'long')}" for name in names))


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``texts``, the number of texts that hold it: partial counts, several for a pair."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def result() -> pa.RecordBatch:
            return pa.record_batch([pa.array(pairs), pa.array(counts)], ["pair", "texts"])

        for rows in slices_by_bytes(batches, "links", SLICE_BYTES):
            new, n = np.unique(unpacked_links(rows)[:, 0], return_counts=True)
            pairs, counts = summed(np.concatenate([pairs, new]), np.concatenate([counts, n]))
            if len(pairs) > PAIRS_HELD:
                yield result()
                pairs, counts = pairs[:0], counts[:0]
        yield result()

    return aligned.select("n_pairs", "links").mapInArrow(counted, "pair long, texts long")


def table_of_counts(partial: DataFrame, distinct: DataFrame, vectors: int) -> PairTable:
    """The summed counts of the ``distinct`` pairs, added up from that many dense vectors."""
    table = PairTable(distinct.toArrow().column("pair").to_numpy())
    if not len(table.pairs):
        return table

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(table.pairs), np.int64)
        for batch in batches:
            total += table.dense(batch.column("pair").to_numpy(), batch.column("texts").to_numpy())
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

    summed_up = partial.coalesce(vectors).mapInArrow(dense, "counts binary").rdd.map(lambda r: np.frombuffer(r.counts, np.int64))
    counts = summed_up.treeReduce(np.add)
    table.counts = counts
    return table


def looked_up(aligned: DataFrame, pieces_size: int, table: PairTable) -> DataFrame:
    """The aligned texts with their links looked up in one table; links that the table lacks add nothing."""
    best = np.zeros(int(table.pairs.max(initial=0)) // pieces_size + 1, np.int64)
    np.maximum.at(best, table.pairs // pieces_size, table.counts)
    shared = aligned.sparkSession.sparkContext.broadcast((table, best))
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, best = shared.value
        for rows in slices_by_bytes(batches, "links", SLICE_BYTES):
            pairs, times = unpacked_links(rows).T
            offsets = np.concatenate([[0], np.cumsum(rows.column("n_pairs").to_numpy())])
            counts = table.lookup(pairs)
            highest = (counts > 0) & (counts == best[np.minimum(pairs // pieces_size, len(best) - 1)])
            sums = {"n_best": ragged_sums(times * highest, offsets), "count_sum": ragged_sums(times * counts, offsets)}
            yield pa.record_batch([pa.array(sums[name], pa.int64()) if name in sums else rows.column(name) for name in names], names)

    kinds = {"id": aligned.schema["id"].dataType.simpleString(), "groups_sha256": "string"}
    return aligned.mapInArrow(counted, ", ".join(f"{name} {kinds.get(name, 'long')}" for name in names))


def align_tokenizers(documents: DataFrame, bytes_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text",
                     pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How the tokens of two vocabularies cover each document's whole text, beside its id.

    ``n_a``, ``n_b``: its tokens under the byte-level vocabulary and under the
    SentencePiece model, both with a space before the text.  ``n_groups``: the
    stretches between places where tokens of both end; ``groups_sha256`` is the
    digest of the ids in them.  ``n_links``: pairs of overlapping tokens.  A pair
    of ids counts as often as documents hold it linked; ``count_sum`` adds the
    counts of the document's links, and ``n_best`` is the number of links with
    the highest count of their first id.

    Null and empty texts, and texts that a vocabulary does not spell exactly,
    have zeros and an empty digest.  Repeated rows are counted each.  An empty
    table gives an empty one.  Where there are more than ``pairs_at_once`` pairs,
    they are looked up in several passes, so that no executor holds them all.
    """
    checkpoint_root(documents.sparkSession)
    tokenizers = Tokenizers(bytes_path, pieces_path)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    aligned = aligned_texts(texts, tokenizers).checkpoint()
    partial = linked_pairs(aligned).checkpoint()
    distinct = partial.select("pair").distinct().checkpoint()
    total = distinct.count()
    tables = max(-(-total // pairs_at_once), 1)
    # As many vectors as hold about the numbers that the partial counts have.
    vectors = partial.count() // max(total, 1) + 1
    if tables == 1:
        return looked_up(aligned, tokenizers.pieces_size, table_of_counts(partial, distinct, vectors)).withColumnRenamed("id", id_column)
    passes = None
    for number in range(tables):  # all pairs of one first id are in the same table
        own = F.pmod(F.floor(F.col("pair") / tokenizers.pieces_size), F.lit(tables)) == number
        table = table_of_counts(partial.where(own), distinct.where(own), vectors)
        found = looked_up(aligned, tokenizers.pieces_size, table).withColumn("table", F.lit(number)).checkpoint()
        passes = found if passes is None else passes.union(found)
    # Rows with the same groups have the same links, so they have equal numbers in every pass.
    same = [c for c in passes.columns if c not in ("n_best", "count_sum", "table")]
    copies = F.count_if(F.col("table") == 0)
    whole = passes.groupBy(*same).agg(copies.alias("copies"), *[F.expr(f"sum({c}) div count_if(table = 0)").alias(c) for c in ("n_best", "count_sum")])
    rows = whole.select("*", F.explode(F.expr("sequence(1, cast(copies as int))")))
    return rows.select([c for c in passes.columns if c != "table"]).withColumnRenamed("id", id_column)
