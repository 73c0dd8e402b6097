"""Nearest-centre assignment: the per-record kernel of scoring and training.

Every record is compared with all k centres (k x d work per row), so this is
the hot loop.  It runs as an Arrow-batched pandas UDF: the model has at most k
rows, its size is checked before it is shipped to the tasks, and each task
computes squared differences directly with NumPy (the dot-product shortcut
loses precision on large byte counts).  The operator is a narrow map: no
shuffle, no row key, no per-row Python.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trafficscope.schema import DEFAULT_DIM

# The kernel travels to the Python workers with its code, so executors need
# NumPy and pandas but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the number of centres shipped to tasks (k x d doubles each).
MAX_CENTERS = 100_000
MAX_MODEL_BYTES = 256 * 1024 * 1024

# Rows per block of the distance computation; bounds the k x d temporary.
_BLOCK_BYTES = 16 * 1024 * 1024

# Size of a block's table of rows x centres; it stays in a core's own cache.
_TABLE_BYTES = 512 * 1024


@dataclass(frozen=True)
class Centers:
    """Cluster ids in ascending order and their centres, one row each."""

    ids: np.ndarray
    matrix: np.ndarray

    @property
    def k(self) -> int:
        return int(self.ids.shape[0])

    @property
    def dim(self) -> int:
        return int(self.matrix.shape[1]) if self.matrix.ndim == 2 else 0


def _row_limit(dim: int) -> int:
    if MAX_CENTERS * dim * 8 > MAX_MODEL_BYTES:
        return MAX_MODEL_BYTES // (8 * max(dim, 1))
    return MAX_CENTERS


def collect_model_rows(model: DataFrame, dim: int = DEFAULT_DIM, extra: tuple[str, ...] = ()) -> list:
    """Fetch a model table's rows, refusing one larger than :data:`MAX_CENTERS` rows.

    The model is the one input every task needs whole; it has one row per
    cluster, and its row count and byte size are checked before it leaves the
    cluster.
    """
    limit = _row_limit(dim)
    rows = (model.select(F.col("cluster").cast("int").alias("cluster"),
                         F.col("center").cast("array<double>").alias("center"), *extra)
            .limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(f"model has more than {limit} centres; refusing to ship it to tasks")
    return rows


def centers_from_rows(rows: list, dim: int = DEFAULT_DIM) -> Centers:
    """Validated :class:`Centers` from collected ``cluster, center`` rows."""
    rows = sorted(rows, key=lambda r: r["cluster"])
    ids = np.array([r["cluster"] for r in rows], dtype=np.int64)
    if len(set(ids.tolist())) != len(ids):
        raise ValueError("model lists a cluster id more than once")
    centers = [r["center"] for r in rows]
    if any(c is None or len(c) != dim for c in centers):
        raise ValueError(f"every centre must have {dim} values")
    matrix = np.array(centers, dtype=np.float64).reshape(len(rows), dim)
    if not np.isfinite(matrix).all():
        raise ValueError("model has non-finite centre values")
    return Centers(ids=ids, matrix=matrix)


def collect_centers(model: DataFrame, dim: int = DEFAULT_DIM, cluster_col: str = "cluster",
                    center_col: str = "center") -> Centers:
    """Fetch a model table of at most :data:`MAX_CENTERS` rows, sorted by cluster id."""
    renamed = model.select(F.col(cluster_col).alias("cluster"), F.col(center_col).alias("center"))
    return centers_from_rows(collect_model_rows(renamed, dim), dim)


def _first_nearest(X: np.ndarray, C: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """Nearest row of ``C`` by exact squared differences, among those marked in ``possible``; first minimum wins."""
    best = np.empty(len(X), dtype=np.int64)
    block = max(1, _BLOCK_BYTES // (8 * C.size))
    for start in range(0, len(X), block):
        row, center = np.nonzero(possible[start:start + block])
        diff = X[start + row] - C[center]
        sq = np.einsum("ij,ij->i", diff, diff)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.flatnonzero(sq == np.minimum.reduceat(sq, first)[row])
        best[start:start + block] = center[least[np.flatnonzero(np.diff(row[least], prepend=-1))]]
    return best


# Relative bound on the rounding error of |x|^2 - 2 x.c + |c|^2 (about 100 times
# the worst case for 38 terms), used only to decide which centres may be nearest.
_EXPANSION_TOLERANCE = 1e-12


def nearest(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``C`` for each row of ``X`` and the squared distance.

    Ties go to the lowest index.  Rows with a NaN get index -1 and NaN.  A
    matrix product ranks the centres first; wherever two centres come within
    the product's rounding error of each other the row is decided by exact
    squared differences, and the reported distance is always the exact one, so
    the result equals a direct comparison of every centre.
    """
    n, k = X.shape[0], C.shape[0]
    best = np.full(n, -1, dtype=np.int64)
    best_sq = np.full(n, np.nan)
    if n == 0 or k == 0:
        return best, best_sq
    xx = np.einsum("ij,ij->i", X, X)
    ok = ~np.isnan(xx)
    if not ok.all():
        best[ok], best_sq[ok] = nearest(X[ok], C)
        return best, best_sq
    cc = np.einsum("ij,ij->i", C, C)
    minus_twice = np.ascontiguousarray(-2.0 * C.T)
    tol = _EXPANSION_TOLERANCE * (xx + cc.max()) + 1e-300
    block = max(1, _TABLE_BYTES // (8 * k))
    rows = np.arange(min(block, n))
    table = np.empty((len(rows), k))
    for start in range(0, n, block):
        part = slice(start, start + block)
        x = X[part]
        # |x|^2 is the same for all centres of a row, so it is left out of the ranking
        approx = np.matmul(x, minus_twice, out=table[:len(x)])
        approx += cc
        j = approx.argmin(axis=1)
        at = rows[:len(x)]
        least = approx[at, j]
        approx[at, j] = np.inf
        most = least + 2.0 * tol[part]
        unsure = np.flatnonzero(~(approx.min(axis=1) > most))
        if len(unsure):
            approx[unsure, j[unsure]] = least[unsure]
            j[unsure] = _first_nearest(x[unsure], C, ~(approx[unsure] > most[unsure, None]))
        diff = C[j]
        np.subtract(x, diff, out=diff)
        best[part] = j
        np.einsum("ij,ij->i", diff, diff, out=best_sq[part])
    return best, best_sq


def _features_matrix(cols: tuple[pd.Series, ...]) -> np.ndarray:
    if not cols:
        return np.empty((0, 0))
    return np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])


def nearest_center(feature_cols: list[Column], centers: Centers) -> Column:
    """Struct column ``(cluster INT, distance DOUBLE)`` of the nearest centre.

    ``feature_cols`` are the d coordinates as separate double columns, which
    Arrow ships as contiguous buffers.  Null coordinates give a null cluster.

    The kernel is marked as non-deterministic, although it isn't: otherwise Catalyst
    runs it a second time, in a second Python process per task, for every later filter
    on its result, such as the one that a join on the cluster implies.
    """
    ids = centers.ids.copy()
    C = centers.matrix.copy()

    @pandas_udf("cluster int, distance double")
    def nearest_kernel(*cols: pd.Series) -> pd.DataFrame:
        X = _features_matrix(cols)
        j, sq = nearest(X, C)
        cluster = pd.array(np.where(j >= 0, ids[np.maximum(j, 0)] if len(ids) else 0, 0),
                           dtype="Int32")
        cluster[j < 0] = pd.NA
        return pd.DataFrame({"cluster": cluster, "distance": np.sqrt(sq)})

    return nearest_kernel.asNondeterministic()(*feature_cols)


def feature_columns(features: str | Column, dim: int) -> list[Column]:
    """The d coordinates of an ``ARRAY<DOUBLE>`` column as separate columns."""
    vec = F.col(features) if isinstance(features, str) else features
    return [F.get(vec, i).cast("double") for i in range(dim)]


def assign_clusters(df: DataFrame, centers: Centers, features: str = "features",
                    cluster_col: str = "cluster", distance_col: str | None = "distance") -> DataFrame:
    """Add the nearest cluster id (and its distance) to every row of ``df``.

    Rows whose feature array is shorter than the model's dimension, or holds a
    null, get null results.
    """
    vec = F.col(features)
    hit = nearest_center(feature_columns(vec, centers.dim), centers)
    ok = F.size(vec) == F.lit(centers.dim)
    tmp = "__nearest"
    out = df.withColumn(tmp, F.when(ok, hit))
    cols = {cluster_col: F.col(f"{tmp}.cluster")}
    if distance_col:
        cols[distance_col] = F.col(f"{tmp}.distance")
    return out.withColumns(cols).drop(tmp)


def distance_to_centroid(df: DataFrame, centers: Centers, features: str = "features") -> DataFrame:
    """Nearest cluster and the Euclidean distance to its centre, in one pass."""
    return assign_clusters(df, centers, features, "cluster", "distance")
