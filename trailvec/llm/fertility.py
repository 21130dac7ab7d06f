"""Quality rules from how a public vocabulary takes a text apart.

Three measures of a whole text: characters for each token, the share of tokens
that are single bytes of characters outside the vocabulary, and the entropy of
its tokens.  Ordinary prose of one language keeps them in narrow bands, which
change smoothly with its length; symbols between words, capitals, tables and
loops leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.llm.text_batches import Words, ragged_take, slices_by_bytes, strings
from trailvec.llm.text_statistics import SYMBOLS, line_counts, matches, per_text, repeated_window_words, word_chars

SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Katakana", "Hangul", "Thai")
#: Length classes are powers of two of the number of tokens.
CLASSES = 32


class Usual(NamedTuple):
    """What to expect of a measure before any text is seen; the first texts of a band outweigh it.

    Numbers are shares of the script's own middle if ``relative``.  ``spread``
    is that of a language's texts and at least ``least_spread``, ``apart`` that
    of the languages of a script.  The middle grows by ``slope`` for each length
    class, give or take ``step``.
    """

    relative: bool
    spread: float
    apart: float
    slope: float
    step: float
    least_spread: float


USUAL = {"chars_per_token": Usual(True, 0.05, 0.2, 0.0, 0.02, 0.01), "byte_share": Usual(False, 0.02, 0.1, 0.0, 0.01, 0.001),
         "token_entropy": Usual(True, 0.03, 0.05, 0.25, 0.03, 0.01)}
MEASURES = tuple(USUAL)

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SCHEMA = f"text_hash long, band string, script string, size_class int, {COUNTS}, n_tokens long, " + ", ".join(f"{m} double" for m in MEASURES)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    return vocabulary, np.array([vocabulary.is_byte(i) for i in range(vocabulary.vocab_size())])


def token_measures(words: Words, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte tokens and token entropy in bits of every text, each distinct word encoded once."""
    vocabulary, is_byte = piece_vocabulary(path)
    encoded = vocabulary.encode(strings(words.distinct), num_threads=1)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ids = np.fromiter((i for tokens in encoded for i in tokens), np.int32, int(lengths.sum()))
    ends = np.concatenate([[0], np.cumsum(lengths)])
    byte_tokens = np.concatenate([[0], np.cumsum(is_byte[ids])])
    byte_tokens = byte_tokens[ends[1:]] - byte_tokens[ends[:-1]]
    tokens, offsets = ragged_take(ends[:-1][words.codes], lengths[words.codes], ids)
    offsets = offsets[words.offsets]
    total = np.diff(offsets)
    text = np.repeat(np.arange(len(total)), total)
    key, count = np.unique(text * len(is_byte) + tokens, return_counts=True)
    share = count / total[key // len(is_byte)]
    entropy = np.bincount(key // len(is_byte), weights=-share * np.log2(share), minlength=len(total))
    return total, per_text(words, byte_tokens), entropy


def scripts(words: Words) -> np.ndarray:
    """The script with most letters of every text; ``none`` without letters of a known one."""
    counts = np.array([per_text(words, matches(words.distinct, rf"\p{{{script}}}")) for script in SCRIPTS])
    return np.where(counts.max(axis=0) > 0, np.array(SCRIPTS, object)[counts.argmax(axis=0)], "none")


def measure_texts(documents: DataFrame, vocabulary_path: str, id_column: str, text_column: str,
                  language_column: str | None) -> DataFrame:
    """Counts and measures of every whole text; ``band`` is its language, or the script where that is null."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_by_bytes(batches, "text", 8 << 20):
            texts = pc.fill_null(rows.column("text"), "")
            words = Words(texts)
            chars = word_chars(words)
            n_tokens, byte_tokens, entropy = token_measures(words, vocabulary_path)
            band = np.array(rows.column("language").to_pylist(), object)
            script = scripts(words)
            band = np.where(rows.column("language").is_null().to_numpy(zero_copy_only=False), script, band)
            by_token = np.maximum(n_tokens, 1)
            yield pa.record_batch([
                rows.column("id"), rows.column("text_hash"), pa.array(band.tolist(), pa.string()),
                pa.array(script.tolist(), pa.string()),
                pa.array(np.log2(by_token).astype(np.int32)), pa.array(words.counts()), pa.array(chars),
                pa.array(per_text(words, matches(words.distinct, SYMBOLS))), pa.array(line_counts(texts)[1]),
                pa.array(repeated_window_words(words)), pa.array(n_tokens),
                pa.array(chars / by_token), pa.array(byte_tokens / by_token), pa.array(entropy),
            ], names)

    language = F.col(language_column).cast("string") if language_column else F.lit(None).cast("string")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                            language.alias("language")).withColumn("text_hash", F.xxhash64("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}"
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInArrow(measured, schema)


def length_curve(seen: np.ndarray, precision: np.ndarray, expected: np.ndarray, level: float, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Most likely curve over the length classes, and its variance in each class.

    ``seen`` counts with ``precision`` (0 where nothing was seen).  The curve is
    ``expected`` to within ``level`` as a whole, and its distance from that
    changes by about ``step`` from class to class.
    """
    steps = np.diff(np.eye(len(seen)), axis=0) / step
    covariance = np.linalg.inv(np.diag(precision + 1 / (len(seen) * level ** 2)) + steps.T @ steps)
    return expected + covariance @ (precision * (seen - expected)), np.diag(covariance)


def script_bands(classes: pd.DataFrame) -> pd.DataFrame:
    """Middle and spread of every measure by length class, for each band of one script.

    ``classes`` has the number of texts and the quartiles of each band and
    length class.  A band's curves are drawn towards those of its script, the
    less the more texts it has; the script's stand for themselves.
    """
    bands, row = np.unique(classes["band"].to_numpy(str), return_inverse=True)
    texts = np.zeros((len(bands), CLASSES))
    at = row, classes["size_class"].to_numpy()
    texts[at] = classes["texts"]
    out = {"band": bands}
    for measure, usual in USUAL.items():
        low, middle, high = (np.zeros(texts.shape) for _ in range(3))
        low[at], middle[at], high[at] = np.stack(classes[measure].to_numpy()).T
        scale = np.average(middle, weights=texts) if usual.relative else 1.0
        scale = max(scale, 1e-9)
        # Spreads as logarithms: the quartiles of n texts tell them to within about 1.2 / sqrt(n).
        least = usual.least_spread * scale
        spread = np.log(np.maximum((high - low) / 1.349, least))
        known = np.maximum(texts - 1, 0) / 1.4
        pooled = np.average(spread, axis=0, weights=known + 1e-9)
        shared, _ = length_curve(pooled, known.sum(axis=0), np.full(CLASSES, np.log(usual.spread * scale)), 0.7, 0.3)
        spread = np.exp([length_curve(s, k, shared, 0.3, 0.1)[0] for s, k in zip(spread, known)])
        # Every band is one draw from its script, however many texts it has.
        apart = usual.apart * scale
        weight = np.where(texts > 0, 1 / (apart ** 2 + spread ** 2 / np.maximum(texts, 1)), 0)
        pooled = np.average(middle, axis=0, weights=weight + 1e-12)
        slope = usual.slope * np.arange(CLASSES)
        start = np.average(pooled - slope, weights=weight.sum(axis=0)) + slope
        shared, _ = length_curve(pooled, weight.sum(axis=0), start, 10 * scale, usual.step * scale)
        found = [length_curve(m, n / s ** 2, shared, apart, usual.step * scale / 2) for m, n, s in zip(middle, texts, spread)]
        # A text that helped to place the middle lies nearer to it than to the middle of the others.
        own = np.array([variance for _, variance in found]) / spread ** 2
        own = np.where(texts > 0, np.minimum(own, 1 - 1e-6), -own)
        out[f"{measure}_middle"] = [m for m, _ in found]
        out[f"{measure}_spread"] = list(spread * np.sqrt(1 - own))
    return pd.DataFrame(out)


def fertility_bands(measured: DataFrame) -> DataFrame:
    """One row for each ``band``, with middle and spread of every measure in each length class.

    Each distinct text counts once, so that copies of one text cannot narrow a
    band to it.  A band belongs to the script that most texts of its fullest
    length class are in.
    """
    texts = measured.select("band", "script", "size_class", "text_hash", *MEASURES).distinct()
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(m) for m in MEASURES]
    classes = texts.groupBy("band", "size_class").agg(F.count("*").alias("texts"), F.mode("script").alias("script"), *quartiles)
    classes = classes.withColumn("script", F.max_by("script", "texts").over(Window.partitionBy("band")))
    curves = ", ".join(f"{m}_middle array<double>, {m}_spread array<double>" for m in MEASURES)
    return classes.groupBy("script").applyInPandas(script_bands, f"band string, {curves}")


def at_length(curve: str) -> Column:
    """Value of a curve over the length classes at a text's own number of tokens, between the middles of two classes."""
    place = F.least(F.greatest(F.log2(F.greatest("n_tokens", F.lit(1))) - 0.5, F.lit(0.0)), F.lit(CLASSES - 1.001))
    first = F.floor(place).cast("int")
    return F.col(curve)[first] * (1 - place + first) + F.col(curve)[first + 1] * (place - first)


def judge_fertility(documents: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str | None = "lang", width: float = 4.5,
                    byte_floor: float = 0.05, min_words: int = 50,
                    max_repeated_percent: int = 50) -> DataFrame:
    """Counts, measures and verdict (``kept``) of every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in three-word windows that repeat.  Other
    texts are held against the texts of their language (script where it is null)
    at their length.  A text goes when its characters for each token and its
    token entropy lie together more than ``width`` spreads below the middle, or
    its byte tokens as far above it and over ``byte_floor``.  The rule is the same
    for any number of texts: few texts leave their language a wide band, around
    that of its script but never of another one.

    A null or empty text fails the base rule.  Repeated rows each get a row.
    """
    checkpoint_root(documents.sparkSession)
    measured = measure_texts(documents, vocabulary_path, id_column, text_column, language_column)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).checkpoint()
    # One row for each language or script.
    judged = measured.join(F.broadcast(fertility_bands(measured.where("not base_failed"))), "band", "left")

    def below(measure: str) -> Column:
        return F.greatest((at_length(f"{measure}_middle") - F.col(measure)) / at_length(f"{measure}_spread"), F.lit(0.0))

    prose = F.hypot(below("chars_per_token"), below("token_entropy")) <= width
    most_bytes = at_length("byte_share_middle") + width * at_length("byte_share_spread")
    known = F.col("byte_share") <= F.greatest(F.lit(byte_floor), most_bytes)
    verdict = ~F.col("base_failed") & F.coalesce(prose & known, F.lit(True))
    return judged.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", verdict.alias("kept"), "n_tokens", *MEASURES)
