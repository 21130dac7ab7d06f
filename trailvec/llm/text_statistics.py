"""Statistics of whole texts, computed for an Arrow array of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailvec.llm.text_batches import Words, ragged_sums, whole_texts

SYMBOLS = r"[#*$%&|<>]"


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """How often the pattern occurs in every text."""
    return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).astype(np.int64)


def per_text(words: Words, of_word: np.ndarray) -> np.ndarray:
    """Sum over the words of every text of a number given for each distinct word."""
    return ragged_sums(of_word[words.codes], words.offsets)


def word_chars(words: Words) -> np.ndarray:
    """Code points in the words of every text."""
    return per_text(words, pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64))


def distinct_per_text(text: np.ndarray, codes: np.ndarray, texts: int) -> np.ndarray:
    """Number of different codes of every text."""
    width = int(codes.max()) + 1 if len(codes) else 1
    return np.bincount(np.unique(text * width + codes) // width, minlength=texts)


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every text its lines that hold a word, and how many of them equal an earlier line."""
    lists = pc.split_pattern(whole_texts(texts), "\n")
    text = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    lines = lists.flatten().dictionary_encode()
    worded = pc.match_substring_regex(lines.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy(zero_copy_only=False)
    there = worded[codes] if len(codes) else np.zeros(0, bool)
    n = np.bincount(text[there], minlength=len(texts))
    return n, n - distinct_per_text(text[there], codes[there], len(texts))


def repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of every text that lie in a window of ``size`` words found twice or more in that text."""
    n, codes, text = len(words.codes), words.codes.astype(np.int64), words.text_of_word()
    out = np.zeros(len(words.offsets) - 1, np.int64)
    if n < size:
        return out
    window, width = codes[:n - size + 1], len(words.distinct)
    for i in range(1, size):
        if int(window.max()) + 1 > 2 ** 62 // width:
            window = np.unique(window, return_inverse=True)[1]
        window = window * width + codes[i:n - size + 1 + i]
    whole = np.flatnonzero(text[:n - size + 1] == text[size - 1:])  # windows within one text
    order = whole[np.argsort(window[whole], kind="stable")]  # equal windows of a text become neighbours
    same = (window[order[1:]] == window[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    twice = np.zeros(n + 1, bool)
    for side in (order[1:][same], order[:-1][same]):
        for i in range(size):
            twice[side + i] = True
    return ragged_sums(twice[:n].astype(np.int64), words.offsets)


#: Names of the columns of ``document_statistics``.
STATISTICS = ("log_words", "word_length", "symbols", "capitals", "digits", "punctuation", "exclamations",
              "distinct_words", "repeated_lines", "repeated_windows", "log_line_words", "unspoken")


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row for every text and one column for each of ``STATISTICS``; all 0 for texts without a word.

    Counts are shares: of characters, of words or of lines.
    """
    words = Words(texts)
    n = words.counts()
    chars = word_chars(words)
    of_words = lambda pattern: per_text(words, matches(words.distinct, pattern))
    lines, again = line_counts(texts)
    by_word, by_char, by_line = np.maximum(n, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    letters = of_words(r"\pL")
    return np.column_stack([
        np.log1p(n), chars / by_word, of_words(SYMBOLS) / by_char, of_words(r"\p{Lu}") / by_char,
        of_words(r"\pN") / by_char, of_words(r"[.,;:]") / by_word, of_words(r"[!?]") / by_word,
        distinct_per_text(words.text_of_word(), words.codes, len(n)) / by_word, again / by_line,
        repeated_window_words(words) / by_word, np.log1p(n / by_line), 1 - letters / by_char,
    ]) * (n > 0)[:, None]
