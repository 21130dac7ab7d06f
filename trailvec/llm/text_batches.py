"""Arrow helpers shared by the operators that read whole texts.

Texts arrive as Arrow record batches.  They are worked on in slices of a
bounded number of bytes; words are dictionary-encoded, so per-word work in
Python happens once for each distinct word of a slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices_by_bytes(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of each batch whose texts start within the same ``limit`` bytes.

    A slice exceeds the limit by at most its last text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = byte_lengths(batch.column(column))
        block = (np.cumsum(sizes) - sizes) // limit
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [batch.num_rows]])
        for start, stop in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(int(start), int(stop - start))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of every text; 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def whole_texts(texts: pa.Array) -> pa.Array:
    """The texts with null as the empty text."""
    return pc.fill_null(texts, "")


def strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def ragged_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for every i; empty ranges give 0."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def ragged_take(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[i]:starts[i] + lengths[i]]`` behind each other, and the offsets of the runs."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    index = np.repeat((starts - offsets[:-1]).astype(np.int32), lengths)
    index += np.arange(offsets[-1], dtype=np.int32)
    return values[index], offsets


class Words:
    """The words of some texts: maximal runs of characters other than ASCII white space.

    ``distinct`` holds each distinct word once, ``codes`` the words of all texts
    in order as positions in ``distinct``, and ``offsets`` where each text begins
    in ``codes``.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(whole_texts(texts))
        ends = lists.offsets.to_numpy().astype(np.int64)
        flat = lists.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
        codes = flat.indices.to_numpy(zero_copy_only=False)
        self.distinct = flat.dictionary
        offsets = ends - ends[0]
        empty = np.flatnonzero(byte_lengths(self.distinct) == 0)
        if len(empty):  # white space at either end of a text leaves an empty string there
            there = codes != empty[0]
            offsets = np.concatenate([[0], np.cumsum(there)])[offsets]
            codes = codes[there]
        self.codes, self.offsets = codes, offsets

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        """For every word the position of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())
