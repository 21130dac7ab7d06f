"""A quality score learnt from labelled documents.

Random Fourier features turn document statistics into a space where a linear
model acts like one with a Gaussian kernel.  Each partition sums its share of
the normal equations, their sum gives the ridge weights, and an isotonic curve
fitted on documents set apart turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.llm.text_batches import slices_by_bytes
from trailvec.llm.text_statistics import STATISTICS, document_statistics


@dataclass
class QualityModel:
    """``score`` maps document statistics to the probability of label 1."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray  # raw scores, ascending
    shares: np.ndarray  # share of label 1 at each knot, never falling

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.raw(statistics)
        # A hundredth of the score keeps the order of texts on the curve's level stretches.
        return np.clip(0.99 * np.interp(raw, self.knots, self.shares) + 0.01 * np.clip(raw, 0, 1), 0, 1)


def rising_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of labels on scores, by pooling neighbours that would fall: knots and their values."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # label sum, count, score sum
    for score, label in zip(scores[order].tolist(), labels[order].tolist()):
        blocks.append([label, 1, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums, counts, at = np.array(blocks, float).reshape(-1, 3).T
    # One pseudo-count on each side keeps certainty away from small blocks.
    return at / counts, np.maximum.accumulate((sums + 0.5) / (counts + 1))


def fit_quality_model(labelled: DataFrame, text_column: str = "text", label_column: str = "label", waves: int = 256,
                      width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """Fits the model on every row of ``labelled`` whose label is 0 or 1; None if there is none.

    A fifth of the rows, chosen by a hash of their text, serves only to
    calibrate.  The caller bounds the number of rows.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_by_bytes(batches, "text", 8 << 20):
            found = document_statistics(rows.column("text"))
            yield pa.record_batch([pa.array(list(found), pa.list_(pa.float64())), rows.column("label"), rows.column("aside")],
                                  ["statistics", "label", "aside"])

    checkpoint_root(labelled.sparkSession)
    text, label = F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.col(label_column).cast("double")
    rows = labelled.where(label.isin(0.0, 1.0)).select(
        text.alias("text"), label.alias("label"), (F.pmod(F.xxhash64(text), F.lit(5)) == 0).alias("aside"))
    described_rows = rows.mapInArrow(described, "statistics array<double>, label double, aside boolean").checkpoint()
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = described_rows.agg(F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not moments[0]:
        return None
    n, draw = len(STATISTICS), np.random.default_rng(seed)
    model = QualityModel(np.array(moments[1:1 + n]), np.maximum(np.array(moments[1 + n:]), 1e-6),
                         draw.normal(size=(n, waves)) / width, draw.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), np.array([0.0]), np.array([0.5]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(np.array(batch.column("statistics").to_pylist()))
                total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.record_batch([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    # Few partitions hold the bounded rows, so few matrices reach the driver.
    sums = described_rows.where("not aside").coalesce(8).mapInArrow(summed, "sums array<double>").collect()
    total = np.sum([row.sums for row in sums], axis=0).reshape(waves + 1, waves + 2)
    size = max(total[-1, -2], 1)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * size / waves * np.eye(waves + 1), total[:, -1])
    aside = described_rows.where("aside").select("statistics", "label").toPandas()
    if len(aside):
        model.knots, model.shares = rising_curve(model.raw(np.array(aside.statistics.tolist())), aside.label.to_numpy())
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, label_column: str, usable: Column, rows: int = 20_000,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, chosen by a hash of their id among the ``usable``."""
    chosen = (labels.where(usable & F.col(label_column).isNotNull()).select(id_column, F.col(label_column).alias("label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(rows))
    # At most ``rows`` ids and labels are broadcast.
    return documents.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column)


def score_quality(documents: DataFrame, model: QualityModel | None, text_column: str = "text") -> DataFrame:
    """All columns of ``documents`` and ``quality_score``, from 0 to 1.

    Texts without a word, and null, share one score.  Without a model every
    score is 0.5.  A column named ``quality_score`` is replaced.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_by_bytes(batches, text_column, 8 << 20):
            statistics = document_statistics(rows.column(text_column).cast(pa.string()))
            found = model.score(statistics) if model else np.full(rows.num_rows, 0.5)
            yield pa.record_batch([*rows.columns, pa.array(found)], [*rows.schema.names, "quality_score"])

    rows = documents.drop("quality_score")
    schema = rows.withColumn("quality_score", F.lit(0.5)).schema
    return rows.mapInArrow(scored, schema)
