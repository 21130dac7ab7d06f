"""Groups words that differ by a single edit, and names each group's most frequent form.

Two words are one edit apart when the length of their common prefix and that of
their common suffix reach the longer word's length less one.  The longer word is
cut into segments; an edit lies in one of them, so the two words share all that
stands before and behind it.  Words are dealt out by that shared rest, and each
group is compared as dense tiles: matrices of code points, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEGMENTS = 3
#: Words of one side of a tile.  Larger groups are cut into such blocks; smaller groups share a tile.
BLOCK = 256


def letter_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document's id and ``word`` for every run of Latin letters in its whole text, A to Z lower-cased; null has none."""
    runs = F.regexp_extract_all(F.translate(F.col(text_column), UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return documents.select(id_column, F.explode(runs).alias("word"))


def shared_rests(segments: int) -> Column:
    """For both lengths that the longer word of a pair can have, and each segment: the length, the segment, a hash of the rest."""
    found = []
    for longer in (F.length("word"), F.length("word") + 1):
        for i in range(segments):
            start, behind = F.floor(longer * i / segments), longer - F.floor(longer * (i + 1) / segments)
            rest = F.xxhash64(longer, F.lit(i), F.substring("word", F.lit(1), start), F.right("word", behind))
            found.append(F.struct(longer.alias("longer"), F.lit(i).alias("segment"), rest.alias("rest")))
    return F.array(*found)


def tiles_of(words: DataFrame, segments: int, block: int) -> DataFrame:
    """``longer``, ``segment``, ``first``, ``crossed`` and ``members`` of every tile.

    A member has its ``word``, its number of occurrences ``n``, and ``low``:
    whether it stands on the first side of a tile that is ``crossed``, one that
    compares two blocks.  ``first`` is the number of the first side's block
    within its group.
    """
    keyed = words.select("word", "n", F.inline(shared_rests(segments)))
    groups = (keyed.groupBy("rest").agg(F.count("*").alias("size"), F.max(F.length("word") == F.col("longer")).alias("long"))
              .where("size > 1 and long").select("rest", F.ceil(F.col("size") / block).alias("blocks")))
    placed = keyed.join(groups, "rest").withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    first, second = F.least("own", "other"), F.greatest("own", "other")
    member = F.struct("word", "n", (F.col("own") == first).alias("low"))
    return (placed.groupBy("longer", "segment", "rest", first.alias("first"), second.alias("second"))
            .agg(F.collect_list(member).alias("members")).select("longer", "segment", "first", (F.col("first") != F.col("second")).alias("crossed"), "members"))


def code_points(words: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` code points for every word, filled up with zeros."""
    return np.ascontiguousarray(words.astype(f"U{width}")).view(np.uint32).reshape(len(words), width)


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of one matrix and every row of the other: how many columns agree before the first that does not."""
    alike = np.ones((len(a), len(b)), bool)
    length = np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T):
        alike &= x[:, None] == y[None, :]
        if not alike.any():
            break
        length += alike
    return length


def one_edit_apart(a: np.ndarray, b: np.ndarray, longer: int, segment: tuple[int, int]) -> np.ndarray:
    """Which words of two lists differ by one edit inside ``segment``, the longer one having ``longer`` code points.

    An edit that could stand in several places, as in a doubled letter, counts at
    the first place where the words differ, so every pair belongs to one segment.
    """
    before = common_lengths(code_points(a, longer), code_points(b, longer))
    backwards = [np.array([w[::-1] for w in words.tolist()], f"U{longer}") for words in (a, b)]
    behind = common_lengths(*(code_points(words, longer) for words in backwards))
    long = (np.char.str_len(a) == longer)[:, None] | (np.char.str_len(b) == longer)[None, :]
    return long & (before + behind >= longer - 1) & (before >= segment[0]) & (before < segment[1])


def best_partners(near: np.ndarray, words: np.ndarray, partners: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """For every word with a partner: how many it has, and the most frequent one (of equal ones the first by code points)."""
    order = np.lexsort((partners, -n))
    there = np.flatnonzero(near.any(axis=1))
    best = order[near[np.ix_(there, order)].argmax(axis=1)]
    return pa.record_batch([pa.array(words[there].tolist(), pa.string()), pa.array(near[there].sum(axis=1), pa.int64()),
                            pa.array(n[best]), pa.array(partners[best].tolist(), pa.string())], ["word", "n_near", "best_n", "best"])


def compared_tiles(segments: int, block: int):
    """Arrow function: from tiles, the partners of each word within the tile."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            ends = lists.offsets.to_numpy().astype(np.int64)
            members = lists.flatten()
            words, n, low = (members.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            starts, sizes = ends[:-1] - ends[0], np.diff(ends)
            longer, segment, first, crossed = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("longer", "segment", "first", "crossed"))

            def partners(rows: np.ndarray, cross: bool) -> Iterator[pa.RecordBatch]:
                length, i = int(longer[rows[0]]), int(segment[rows[0]])
                here = np.concatenate([np.arange(starts[r], starts[r] + sizes[r]) for r in rows])
                sides = [here[low[here]], here[~low[here]]] if cross else [here, here]
                a, b = (words[side].astype(f"U{length}") for side in sides)
                near = one_edit_apart(a, b, length, (i * length // segments, (i + 1) * length // segments))
                yield best_partners(near, a, b, n[sides[1]])
                if cross:
                    yield best_partners(near.T, b, a, n[sides[0]])

            for row in np.flatnonzero(crossed):
                yield from partners(np.array([row]), True)
            # Small groups of one length and segment share a tile: words of different groups never are one edit apart in it.
            # Blocks of one group do not share one, as their words meet in a crossed tile.
            plain = np.flatnonzero(~crossed)
            plain = plain[np.lexsort((first[plain], segment[plain], longer[plain]))]
            before = np.cumsum(sizes[plain]) - sizes[plain]
            tile = np.stack([longer[plain], segment[plain], first[plain], before // block])
            for rows in np.split(plain, np.flatnonzero((np.diff(tile) != 0).any(axis=0)) + 1) if len(plain) else []:
                yield from partners(rows, False)

    return compared


def near_words(words: DataFrame, segments: int = SEGMENTS, block: int = BLOCK) -> DataFrame:
    """``n_near``, ``best_n`` and ``best`` of every word that is one edit away from others.

    ``words`` has distinct rows ``word``, ``n``.  ``best`` is the near word of
    largest ``n``; of equal ones the first in the order of code points.
    """
    found = tiles_of(words, segments, block).mapInArrow(compared_tiles(segments, block), "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("first.less")).alias("best_n"), "first.best")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends; forms must not run in a circle.

    Each turn doubles the steps that every row has gone.
    """
    state = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        after = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = state.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved"))
        moved = moved.checkpoint()
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        state = moved.select("word", "root")


def group_spellings(occurrences: DataFrame, least_length: int = 5, least_count: int = 3, times_as_frequent: float = 2,
                    segments: int = SEGMENTS, block: int = BLOCK) -> DataFrame:
    """Every distinct word with its more frequent form one edit away, and the form at the end of that chain.

    ``occurrences`` has a row for each occurrence of a ``word``; other columns
    are ignored, and so are null words, those of fewer than ``least_length`` code
    points and those that occur fewer than ``least_count`` times.  Returns
    ``word``, ``form`` (the near word of largest count, if that is at least
    ``times_as_frequent`` times the word's; else null), ``root`` (the last form
    of the chain, the word itself without one), ``n``, ``n_near`` (its near words)
    and ``form_n``.  ``times_as_frequent`` is above 1, so that no chain is a circle.
    An empty table gives an empty one.
    """
    checkpoint_root(occurrences.sparkSession)
    words = occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = words.where(F.col("n") >= least_count).checkpoint()
    found = words.join(near_words(words, segments, block), "word", "left")
    better = F.col("best_n") >= times_as_frequent * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best")).alias("form"),
                         F.when(better, F.col("best_n")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
