"""Vector arithmetic on ``ARRAY<DOUBLE>`` columns.

These run as Catalyst higher-order functions.  They suit the small model
tables (k rows) and one-off comparisons; the per-record nearest-centre search
over k centres uses the vectorised kernel in :mod:`trafficscope.operators.nearest`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared coordinate differences; null when the lengths differ."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return F.when(F.size(a) == F.size(b), total)


def euclidean_distance(a: Column, b: Column) -> Column:
    """Square root of the summed squared differences of two equal-length vectors."""
    return F.sqrt(squared_distance(a, b))


def all_finite(vec: Column) -> Column:
    """True when every element is non-null, not NaN and not infinite."""
    return F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def vector_sum(vectors: Column, dim: int) -> list[Column]:
    """Per-coordinate ``sum`` aggregates of an array column, one per position."""
    return [F.sum(vectors[i]) for i in range(dim)]
