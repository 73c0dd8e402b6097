"""Scoring records with the model version that was in force at their time."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from trafficscope.operators.nearest import MAX_MODEL_BYTES, nearest

# The kernel travels to the Python workers with its code, so executors need
# NumPy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ModelHistory(NamedTuple):
    """Consecutive model versions; each is in force from ``since`` until the next one."""

    first: int  # number of the first version
    since: np.ndarray  # microseconds, ascending
    centers: np.ndarray  # versions x k x features
    thresholds: np.ndarray  # versions x k, NaN where a cluster has none


def versions_per_pass(k: int, dim: int) -> int:
    """How many versions may be shipped to the tasks at once."""
    return max(1, MAX_MODEL_BYTES // (8 * k * (dim + 1)))


def score_in_force(records: DataFrame, history: ModelHistory, at: str = "at", features: str = "features") -> DataFrame:
    """``records`` with ``version, distance, threshold`` from the version in force at ``at`` (microseconds).

    Records are put in order of time within each task, so that a batch of them meets few
    versions.  ``at`` and ``features`` are left out.
    """
    kept = [f for f in records.schema.fields if f.name not in (at, features)]
    dim = history.centers.shape[2]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            X = np.asarray(batch.column(len(kept) + 1).flatten(), dtype=np.float64).reshape(-1, dim)
            version = np.searchsorted(history.since, np.asarray(batch.column(len(kept))), side="right") - 1
            distance, threshold = np.empty(len(X)), np.empty(len(X))
            for v in np.unique(version):
                rows = version == v
                cluster, squared = nearest(X[rows], history.centers[v])
                distance[rows], threshold[rows] = np.sqrt(squared), history.thresholds[v, cluster]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(version + history.first, pa.int64()), pa.array(distance),
                 pa.array(threshold, mask=np.isnan(threshold))],
                [*(f.name for f in kept), "version", "distance", "threshold"])

    schema = StructType([*kept, StructField("version", LongType()), StructField("distance", DoubleType()),
                         StructField("threshold", DoubleType())])
    return records.select(*(f.name for f in kept), at, features).sortWithinPartitions(at).mapInArrow(score, schema)
