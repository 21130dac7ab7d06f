"""MinHash fingerprints of whole texts, and their likeness."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailvec.llm.text_batches import Words, strings

SHINGLE_WORDS = 5
HASHES = 128
SEED = 11
EMPTY = np.uint16(0xFFFF)


def word_hashes(words: pa.Array) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter((xxh64_intdigest(w, SEED) for w in strings(words)), np.uint64, len(words))


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs of ``size`` words, ASCII letters lower-cased, and where each text begins in them.

    A text of fewer words is one shingle; one without a word has none.
    """
    words = Words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes, counts = word_hashes(words.distinct)[words.codes], words.counts()
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], shingles)
    length = np.repeat(np.minimum(counts, size), shingles)
    out = np.zeros(len(first), np.uint64)
    for i in range(size):
        there = length > i
        word = hashes[np.where(there, first + i, 0)] if len(hashes) else hashes
        out = np.where(there, out * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1), out)
    out ^= out >> np.uint64(32)
    return out * np.uint64(0xD6E8FEB86659FD93), offsets


def signatures(texts: pa.Array, size: int = SHINGLE_WORDS, hashes: int = HASHES) -> np.ndarray:
    """One row of ``hashes`` 16-bit numbers for every text.

    Each number marks the shingle that comes first under one universal hash; two
    texts agree in about the share of shingles they have in common.  Texts
    without a word have 65,535 everywhere.
    """
    draw = np.random.default_rng(SEED)
    factors = draw.integers(0, 2 ** 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
    terms = draw.integers(0, 2 ** 63, hashes, np.uint64)
    shingles, offsets = shingle_hashes(texts, size)
    out = np.full((len(texts), hashes), EMPTY)
    filled = np.flatnonzero(np.diff(offsets))
    # A few texts at a time, so that their shingles stay in the processor's cache.
    for rows in np.split(filled, np.flatnonzero(np.diff(offsets[filled] // 30_000)) + 1) if len(filled) else []:
        start = offsets[rows[0]]
        part, begins = shingles[start:offsets[rows[-1] + 1]], offsets[rows] - start
        for k in range(hashes):
            least = np.minimum.reduceat(part * factors[k] + terms[k], begins)
            out[rows, k] = (least >> np.uint64(20)).astype(np.uint16)
    return out


def hexadecimal(found: np.ndarray) -> list[str]:
    data, width = np.ascontiguousarray(found, ">u2").tobytes().hex(), 4 * found.shape[1]
    return [data[i:i + width] for i in range(0, len(data), width)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of numbers in which the signatures of two lists of texts agree, row by row."""
    return (a == b).mean(axis=1) if len(a) else np.zeros(0)
