"""Feature vectors of parsed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.schema import FEATURE_FIELDS


def extract_features(df: DataFrame, cols: list[str] | None = None, out: str = "features") -> DataFrame:
    """Add ``features``: the numeric fields (default the 38 record features) as doubles, in order."""
    names = cols or FEATURE_FIELDS
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in names]))
