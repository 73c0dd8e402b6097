"""Reproducible random draws that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so augmentation draws its
perturbation from a hash of the seed, the record key, the copy number and the
field index instead.  The same text hashed by any engine gives the same draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_key(seed: Column | int, *parts: Column | str | int) -> Column:
    """The text ``seed:part1:part2:...`` that a draw is hashed from."""
    cols = [F.lit(seed).cast("string") if not isinstance(seed, Column) else seed.cast("string")]
    for p in parts:
        cols.append(p.cast("string") if isinstance(p, Column) else F.lit(str(p)))
    return F.concat_ws(":", *cols)


def unit_step(key_text: Column) -> Column:
    """-1, 0 or 1: the first 8 hex digits of md5(key) read unsigned, mod 3, minus 1."""
    head = F.substring(F.md5(key_text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 3 - 1).cast("int")
