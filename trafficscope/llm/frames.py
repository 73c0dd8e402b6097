"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trafficscope.session import new_run_dir


def free_name(df: DataFrame, wish: str) -> str:
    """A column name that ``df`` doesn't use yet, ignoring case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps neither repeat the work behind it nor depend on the executors
    that did it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column, modulus: int):
    """crc32 of the id as text, modulo ``modulus``: a split that every run repeats."""
    return F.crc32(id_column.cast("string").cast("binary")) % modulus


def sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose doc_id has the lowest hash; the same ones in every run.

    A bound on the hash that about twice as many rows stay below comes first, so that
    what has to be put in order doesn't grow with the table.
    """
    n, hashed = rows.count(), F.xxhash64("doc_id")
    likely = 2 * limit + 1_000
    if n > likely:
        rows = rows.where(hashed < -(2**63) + 2**64 * likely // n)
    return rows.orderBy(hashed, "doc_id").limit(limit)
