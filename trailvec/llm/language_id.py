"""Language identification by averaged hashed subword embeddings and a linear softmax.

Every word gives the hashed runs of 2 to 4 bytes it contains, its two ends
marked by a space.  A text is the average of their embeddings; a linear softmax
turns it into languages.  Both are trained together by stochastic gradient
descent on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.text_batches import Words, ragged_sums, slices_by_bytes, strings, whole_texts

BUCKET_BITS = 15
RUNS = (2, 3, 4)
UNDETERMINED = "und"


def subword_runs(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length, the position of the word and the bucket of every run of bytes in the words."""
    data = np.frombuffer(f" {' '.join(strings(pc.utf8_lower(words)))} ".encode(), np.uint8)
    word = np.cumsum(data == 32)
    data = data.astype(np.uint32)
    for size in RUNS:
        n = len(data) - size + 1
        if n <= 0:
            continue
        value = np.full(n, size, np.uint32)
        for i in range(size):
            value = value * np.uint32(0x01000193) ^ data[i:i + n]
        value = value * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
        inside = np.flatnonzero(word[size - 2:size - 2 + n] == word[:n])  # no end of a word in the middle
        yield word[inside] - 1, value[inside]


@dataclass
class LanguageModel:
    """``table`` holds what each bucket adds to each language's logit: its embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        n = len(words.distinct)
        of_word, runs = np.zeros((n, len(self.languages))), np.zeros(n)
        if n:
            for word, bucket in subword_runs(words.distinct):
                runs += np.bincount(word, minlength=n)
                for k in range(len(self.languages)):
                    of_word[:, k] += np.bincount(word, weights=self.table[bucket, k], minlength=n)
        total = np.maximum(ragged_sums(runs[words.codes], words.offsets), 1)
        sums = [ragged_sums(of_word[words.codes, k], words.offsets) / total for k in range(len(self.languages))]
        return np.column_stack(sums) + self.bias

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability of every text; undetermined, with 0, without a letter."""
        texts = whole_texts(texts)
        spoken = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        shares = softmax(self.logits(texts) / self.temperature)
        best = shares.argmax(axis=1)
        return ([self.languages[k] if there else UNDETERMINED for k, there in zip(best, spoken)],
                np.where(spoken, shares.max(axis=1), 0.0))


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def labelled_sample(documents: DataFrame, each: int = 600, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang") -> DataFrame:
    """``text`` and ``language`` of about ``each`` texts of every language, chosen by a hash of their id.

    The number of texts of each language is broadcast, one row each; the model
    has a column for each language as well.
    """
    rows = documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    share = rows.groupBy(F.col(language_column).alias("language")).agg((F.lit(float(each)) / F.count("*")).alias("share"))
    # Without an id, the text tells rows apart.
    own = F.when(F.col(id_column).isNull(), F.xxhash64(text_column, F.lit("sample"))).otherwise(F.xxhash64(id_column, F.lit("sample")))
    place = F.pmod(own, F.lit(1_000_003)) / 1_000_003.0
    return (rows.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"), place.alias("place"))
            .join(F.broadcast(share), "language").where("place < share").select("text", "language"))


def fit_language_model(labelled: DataFrame, size: int = 16, rounds: int = 6, rate: float = 0.5, seed: int = 5,
                       rejected: float = 0.001) -> LanguageModel:
    """Fits on all rows ``text``, ``language``, a number that the caller bounds.

    A fifth of them is kept from training; it sets the temperature of the
    probabilities and the score below which a prediction counts as unsure: the
    one that a share ``rejected`` of these texts' right answers stays under.
    """
    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_by_bytes(batches, "text", 4 << 20):
            buckets, counts = [], []
            for text in rows.column("text"):
                words = Words(pa.array([text.as_py()], pa.string()))
                runs = [bucket for _, bucket in subword_runs(words.distinct.take(pa.array(words.codes)))]
                found = np.unique(np.concatenate(runs), return_counts=True) if len(words.codes) else ([], [])
                buckets.append(np.asarray(found[0], np.int32))
                counts.append(np.asarray(found[1], np.int32))
            yield pa.record_batch([rows.column("language"), pa.array(buckets, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int32()))], ["language", "buckets", "counts"])

    found = labelled.mapInArrow(bucketed, "language string, buckets array<int>, counts array<int>").where(
        F.size("buckets") > 0).toArrow()
    order = np.lexsort((pc.list_value_length(found["counts"]).to_numpy(), found["language"].to_numpy()))
    found = found.take(order)  # the same rows in any order give the same model
    languages = sorted(set(found["language"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros(0))
    labels = np.array([languages.index(x) for x in found["language"].to_pylist()])
    texts = []
    for buckets, counts in zip(found["buckets"], found["counts"]):
        counts = counts.values.to_numpy()
        texts.append((buckets.values.to_numpy(), (counts / counts.sum())[:, None]))
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(scale=0.1, size=(1 << BUCKET_BITS, size))
    weights, bias = draw.normal(scale=0.1, size=(size, len(languages))), np.zeros(len(languages))
    places = draw.permutation(len(texts))
    aside, training = places[:len(places) // 5], places[len(places) // 5:]
    for turn in range(rounds):
        step = rate * (1 - turn / rounds)
        for i in draw.permutation(training):
            buckets, shares = texts[i]
            middle = (embeddings[buckets] * shares).sum(axis=0)
            error = softmax((middle @ weights + bias)[None])[0]
            error[labels[i]] -= 1
            pull = weights @ error
            weights -= step * np.outer(middle, error)
            bias -= 0.1 * step * error
            embeddings[buckets] -= step * len(buckets) * shares * pull
    model = LanguageModel(languages, embeddings @ weights, bias)
    if len(aside):
        logits = np.array([(model.table[texts[i][0]] * texts[i][1]).sum(axis=0) + bias for i in aside])
        loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(aside)), labels[aside]], 1e-12)).mean()
        model.temperature = min(np.geomspace(1, 20, 40), key=loss)
        shares = softmax(logits / model.temperature)
        right = shares.argmax(axis=1) == labels[aside]
        model.least_score = float(np.quantile(shares.max(axis=1)[right], rejected)) if right.any() else 1.0
    return model


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``lang_pred``, ``score`` (its probability) and ``sure`` of every document's whole text, beside its id.

    Texts without a letter, null and empty ones are ``und`` with score 0, as is
    everything when nothing was learnt.  ``sure`` is false below the model's
    least score.
    """
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_by_bytes(batches, "text", 8 << 20):
            languages, scores = model.predict(rows.column("text"))
            yield pa.record_batch([rows.column("id"), pa.array(languages, pa.string()), pa.array(scores),
                                   pa.array((scores > 0) & (scores >= model.least_score))], ["id", "lang_pred", "score", "sure"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identified, f"id {kind}, lang_pred string, score double, sure boolean").withColumnRenamed("id", id_column)
