"""Dense-vector expressions on ARRAY<DOUBLE> columns (JVM-side, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def l2_norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def unit(v: Column) -> Column:
    """Scale to Euclidean length 1; an all-zero vector stays zero.

    The vector and its length go through one-element arrays, since a lambda
    computes whatever expression it holds anew for every value.
    """
    def scaled(w: Column) -> Column:
        return F.transform(F.array(l2_norm(w)), lambda norm: F.when(norm > 0, F.transform(w, lambda x: x / norm))
                           .otherwise(F.transform(w, lambda x: x * 0.0)))[0]

    return F.transform(F.array(v), scaled)[0]


def as_doubles(v: Column) -> Column:
    return v.cast("array<double>")


def is_finite_vector(v: Column, dim: int) -> Column:
    """Not NULL, exactly ``dim`` values, none NULL or NaN or infinite."""
    return (
        v.isNotNull()
        & (F.size(v) == dim)
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
