"""Principal-axis projection of item vectors for a map."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_pca(vectors: DataFrame, k: int = 20) -> DataFrame:
    """Project each row's centred vector on the ``k`` leading principal axes.

    The mean is subtracted first (Spark's PCA does not centre when it
    transforms).  Each axis's sign is fixed so that its largest-magnitude
    component is positive.  Only the mean (dim values) and the axes
    (dim x k) reach the driver; rows stay on the executors.
    """
    vec = vectors.select("token", array_to_vector(F.col("vector")).alias("v"))
    mean = vec.select(Summarizer.mean(F.col("v")).alias("m")).first()["m"].toArray().tolist()
    mean_col = F.array(*[F.lit(float(x)) for x in mean])
    centred = vectors.select(
        "token", array_to_vector(F.zip_with(F.col("vector"), mean_col, lambda a, b: a - b)).alias("features")
    )
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(centred)
    axes = model.pc.toArray()
    signs = []
    for j in range(axes.shape[1]):
        col = axes[:, j]
        signs.append(1.0 if col[abs(col).argmax()] >= 0 else -1.0)
    sign_col = F.array(*[F.lit(s) for s in signs])
    coords = F.zip_with(vector_to_array(F.col("pc")), sign_col, lambda a, s: a * s)
    return model.transform(centred).select("token", coords.alias("coords"))
