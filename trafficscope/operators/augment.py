"""Enlarge a record set by reproducible copying and jittering.

Every copy starts from the original record.  Counts move by at most a tenth
(``max(0, x + floor(r*x/10))``), rates by one hundredth (``min(1, max(0, x +
0.01*r))``), with ``r`` in {-1, 0, 1} drawn from a hash of
``seed:file_name:line_no:copy:field`` so that the result does not depend on
partitioning.  Text fields, the label and the four flags stay as they are.
Everything is a narrow map over the records: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.functions.draws import draw_key, unit_step
from trafficscope.schema import (
    COUNT_FIELDS, FIELD_INDEX, LABEL_FIELD, RATE_FIELDS, RECORD_FIELDS, TEXT_FIELDS,
)

RATE_TYPE = "decimal(3,2)"
EXACT_TYPE = "decimal(38,18)"


def field_text(name: str, line_col: str = "line") -> Column:
    """The text of one record field, read back from the original line."""
    return F.get(F.split(F.col(line_col), ",", -1), FIELD_INDEX[name])


def exact_rate(name: str, line_col: str | None = "line") -> Column:
    """A rate field as an exact decimal: from its text when the line is at hand.

    A rate too large for the type keeps its sign and becomes plus or minus 10**19.
    """
    rate = field_text(name, line_col) if line_col else F.col(name)
    most = F.lit(1e19)
    return F.coalesce(rate.try_cast(EXACT_TYPE), F.least(F.greatest(rate.try_cast("double"), -most), most).cast(EXACT_TYPE))


def replicate(df: DataFrame, factor: int, copy_col: str = "copy") -> DataFrame:
    """``factor`` numbered copies (0..factor-1) of every row; 0 gives none."""
    if factor <= 0:
        return df.withColumn(copy_col, F.lit(0)).filter(F.lit(False))
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(0), F.lit(int(factor) - 1))))


def _step(seed: int, key_cols: list[str], field: str) -> Column:
    return unit_step(draw_key(seed, *[F.col(c) for c in key_cols], FIELD_INDEX[field]))


def jitter_count(x: Column, r: Column) -> Column:
    """``max(0, x + floor(r*x/10))`` with floor division rounding toward minus infinity."""
    n = r.cast("bigint") * x
    floored = F.call_function("div", n - F.pmod(n, F.lit(10)), F.lit(10))
    return F.greatest(F.lit(0), x + floored).cast("bigint")


def jitter_rate(x: Column, r: Column) -> Column:
    """``min(1, max(0, x + 0.01*r))`` on an exact decimal, as a two-decimal value."""
    moved = x.cast(EXACT_TYPE) + r.cast("decimal(3,2)") * F.lit(0.01).cast("decimal(3,2)")
    clamped = F.least(F.lit(1).cast(EXACT_TYPE), F.greatest(F.lit(0).cast(EXACT_TYPE), moved))
    return clamped.cast(RATE_TYPE)


def jitter_counts(df: DataFrame, seed: int = 42, key_cols: list[str] | None = None,
                  cols: list[str] | None = None) -> DataFrame:
    """Jitter the count fields in place."""
    keys = key_cols or ["file_name", "line_no", "copy"]
    return df.withColumns({c: jitter_count(F.col(c), _step(seed, keys, c)) for c in (cols or COUNT_FIELDS)})


def jitter_rates(df: DataFrame, seed: int = 42, key_cols: list[str] | None = None,
                 cols: list[str] | None = None, line_col: str | None = "line") -> DataFrame:
    """Jitter the rate fields in place, as two-decimal values read exactly from the line."""
    keys = key_cols or ["file_name", "line_no", "copy"]
    return df.withColumns({c: jitter_rate(exact_rate(c, line_col), _step(seed, keys, c))
                           for c in (cols or RATE_FIELDS)})


def format_records(df: DataFrame, out: str = "line", line_col: str | None = None) -> DataFrame:
    """Canonical CSV line: whole numbers plain, rates with two decimals, label if present.

    Rates already typed DECIMAL are printed as they are; otherwise they are
    read exactly (from ``line_col`` when given) and rounded to two decimals.
    """
    types = dict(df.dtypes)
    parts = []
    for name in RECORD_FIELDS:
        c = F.col(name)
        if name in TEXT_FIELDS:
            parts.append(c)
        elif name in RATE_FIELDS:
            exact = c if types.get(name, "").startswith("decimal") else exact_rate(name, line_col)
            text = exact.cast("decimal(38,2)").cast("string")
            if not types.get(name, "").startswith("decimal"):  # a rate beyond the exact type
                rate = field_text(name, line_col) if line_col else c
                text = F.when(F.abs(rate.try_cast("double")) < 1e19, text).otherwise(
                    F.coalesce(rate.try_cast("decimal(38,2)").cast("string"), rate.cast("string")))
            parts.append(text)
        else:
            parts.append(c.cast("bigint").cast("string"))
    body = F.concat_ws(",", *parts)
    label = F.col(LABEL_FIELD)
    return df.withColumn(out, F.when(label.isNotNull(), F.concat(body, F.lit(","), label)).otherwise(body))
