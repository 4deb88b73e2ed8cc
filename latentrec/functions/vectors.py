"""Vector arithmetic on ``ARRAY<DOUBLE>`` factor columns, kept inside codegen.

The rank of a model is known when a plan is built, so dot products are
unrolled into a left-to-right sum of products: cheaper than a higher-order
``aggregate`` over ``zip_with`` and summed in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double_array(features: Column) -> Column:
    """Factors as ``ARRAY<DOUBLE>`` whatever their stored element type."""
    return features.cast("array<double>")


def dot(a: Column, b: Column, rank: int) -> Column:
    """Dot product of two rank-``rank`` factor arrays, summed left to right."""
    total = a[0] * b[0]
    for j in range(1, rank):
        total = total + a[j] * b[j]
    return total


def dot_upto(a: Column, b: Column, max_rank: int) -> Column:
    """Dot product of arrays of any length up to ``max_rank`` (missing elements count as 0).

    For models of different ranks in one column; terms past an array's end
    add exactly 0, so the sum equals ``dot`` for every rank.
    """
    total = F.coalesce(F.get(a, 0) * F.get(b, 0), F.lit(0.0))
    for j in range(1, max_rank):
        total = total + F.coalesce(F.get(a, j) * F.get(b, j), F.lit(0.0))
    return total


def norm(a: Column, rank: int) -> Column:
    """Euclidean length of a factor array."""
    return F.sqrt(dot(a, a, rank))


def has_non_finite(features: Column) -> Column:
    """True when an element of the array is null, NaN or infinite."""
    return F.exists(
        features,
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))),
    )
