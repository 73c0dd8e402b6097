"""Parse connection-record lines into typed fields and reject malformed ones.

Every check is a Catalyst expression, so parsing is a narrow map with no
shuffle and no Python.  A line is split once; its 38 feature texts are cast to
doubles as one array; a single anchored regular expression recognises the
common line, whose numbers are short and plain, and only the few other lines go
through the remaining checks.

Two entry points share the work: :func:`parse_lines` returns the staging
columns (``__line_values`` holds the feature doubles) for callers that only
need valid rows, and :func:`parse_records` returns named, typed fields for
every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.functions.numeric import DECIMAL_TEXT, strip_line_end
from trafficscope.schema import (
    FEATURE_FIELDS, FIELD_INDEX, LABEL_FIELD, N_FIELDS, RATE_FIELDS, RECORD_FIELDS, TEXT_FIELDS,
    WHOLE_FIELDS,
)

# Error codes, in the order the checks are applied; the first failing one wins.
ERROR_CODES = [
    "encoding",      # the bytes are not UTF-8
    "empty",         # nothing left after removing the line ending
    "field_count",   # not 41 or 42 comma-separated fields
    "empty_tag",     # protocol_type or service is empty
    "empty_label",   # a 42nd field that is empty
    "not_a_number",  # a feature is not a finite decimal
    "not_whole",     # a count or flag field has a nonzero fraction
]

# A line that passes the structural and number checks in one match: a number,
# two non-empty tags, any flag, 37 more numbers and an optional non-empty label.
_WELL_FORMED = (
    rf"^{DECIMAL_TEXT},[^,]+,[^,]+,[^,]*(?:,{DECIMAL_TEXT}){{{N_FIELDS - 4}}}(?:,[^,]+)?\z"
)

# Nearly every line: its numbers are so short and plain that they are certainly
# finite, and whole where they must be.  No part of the text is tried twice.
_DIGITS = "[0-9]{1,15}+"
_PLAIN = "^" + ",".join(
    "[^,]++" if f in TEXT_FIELDS[:2] else "[^,]*+" if f in TEXT_FIELDS
    else _DIGITS if f in WHOLE_FIELDS else rf"{_DIGITS}(?:\.{_DIGITS})?+"
    for f in RECORD_FIELDS) + r"(?:,[^,]++)?+\z"

# A double tells a whole number from its neighbours when its text has at most
# this many characters; longer texts are judged digit by digit.
_SHORT_NUMBER = 16
_EXACT_DOUBLE = 9e15

LINE = "__line_text"
FIELDS = "__line_fields"
VALUES = "__line_values"
_UTF8 = "__line_utf8"
STAGING = [LINE, FIELDS, VALUES, _UTF8]

# Positions, within the 38 feature values, of the whole-number fields.
_WHOLE_POS = [FEATURE_FIELDS.index(f) for f in WHOLE_FIELDS]


def _feature_texts(fields: Column) -> Column:
    # Field 0, then fields 4..40: the record minus the three text fields.
    return F.concat(F.slice(fields, 1, 1), F.slice(fields, 5, N_FIELDS - 4))


def _field_position(feature: Column) -> Column:
    """Position in the split line of a feature, given its position among the features."""
    return F.when(feature == 0, 0).otherwise(feature + (N_FIELDS - len(FEATURE_FIELDS)))


def whole_number(text: Column) -> Column:
    """The BIGINT that a decimal text stands for exactly; null if it has a fraction or is out of range."""
    exact = text.try_cast("decimal(38,18)")
    plain = F.when(text.rlike(r"\.[0-9]*[1-9]"), None).otherwise(F.substring_index(text, ".", 1).try_cast("bigint"))
    return F.when(text.rlike("[eE]"), F.when(exact == F.floor(exact), exact.try_cast("bigint"))).otherwise(plain)


def _is_whole(value: Column, text: Column) -> Column:
    short = (F.length(text) <= _SHORT_NUMBER) & (F.abs(value) < _EXACT_DOUBLE)
    return F.when(short, F.rint(value) == value).otherwise(whole_number(text).isNotNull())


def parse_lines(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``error`` and the staging columns for the line in ``text_col``.

    ``text_col`` may be STRING or BINARY (decoded as UTF-8).  Trailing spaces,
    tabs, CR and LF are removed and the line is split at every comma, without
    quoting.  ``error`` is null for a valid line, otherwise the first failing
    check of :data:`ERROR_CODES`.
    """
    text = F.col(text_col).cast("string")
    staged = df.withColumns({_UTF8: F.is_valid_utf8(text), LINE: strip_line_end(text)})
    staged = staged.withColumn(FIELDS, F.split(F.col(LINE), ",", -1))
    fields = F.col(FIELDS)
    # The guard on spark_partition_id() is always true but non-deterministic, so
    # Catalyst neither pushes a later filter on ``error`` below this projection
    # nor inlines the array into its consumers; without it the 38 casts would be
    # re-evaluated once per reference to the array.
    values_expr = _feature_texts(fields).try_cast("array<double>")
    staged = staged.withColumn(VALUES, F.when(F.spark_partition_id() >= 0, values_expr))
    values = F.col(VALUES)

    # Higher-order checks keep the generated method small enough for the JIT;
    # the same checks unrolled into 61 conjunctions run about twice as slowly.
    finite = F.forall(values, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.forall(F.array(*[F.lit(p) for p in _WHOLE_POS]),
                     lambda p: _is_whole(F.get(values, p), F.get(fields, _field_position(p))))
    n = F.size(fields)
    ok = F.col(LINE).rlike(_WELL_FORMED)
    error = (
        F.when(~F.col(_UTF8), F.lit("encoding"))
        .when(F.col(LINE).rlike(_PLAIN), F.lit(None).cast("string"))
        .when(ok & ~finite, F.lit("not_a_number"))
        .when(ok & ~whole, F.lit("not_whole"))
        .when(ok, F.lit(None).cast("string"))
        .when(F.col(LINE) == "", F.lit("empty"))
        .when(~n.isin(N_FIELDS, N_FIELDS + 1), F.lit("field_count"))
        .when((F.get(fields, 1) == "") | (F.get(fields, 2) == ""), F.lit("empty_tag"))
        .when((n == N_FIELDS + 1) & (F.get(fields, N_FIELDS) == ""), F.lit("empty_label"))
        .otherwise(F.lit("not_a_number"))
    )
    return staged.withColumn("error", error)


def record_value(name: str) -> Column:
    """Typed value of one record field from the staging columns (valid rows only)."""
    fields, values = F.col(FIELDS), F.col(VALUES)
    i = FIELD_INDEX[name]
    if name in TEXT_FIELDS:
        return F.get(fields, i)
    v = F.get(values, FEATURE_FIELDS.index(name))
    if name in RATE_FIELDS:
        return v
    text = F.get(fields, i)
    return F.coalesce(F.when(F.abs(v) < _EXACT_DOUBLE, v.try_cast("bigint")), whole_number(text))


def label_value() -> Column:
    fields = F.col(FIELDS)
    return F.when(F.size(fields) == N_FIELDS + 1, F.get(fields, N_FIELDS))


def drop_staging(df: DataFrame) -> DataFrame:
    return df.drop(*STAGING)


def parse_records(df: DataFrame, text_col: str = "value", keep_text: bool = True) -> DataFrame:
    """Add the 41 record fields, ``label`` and ``error`` to ``df``.

    Valid rows carry the fields under their record names, text exactly as
    written; invalid rows carry null fields.  Other columns of ``df`` are kept.
    """
    staged = parse_lines(df, text_col)
    record = F.when(F.col("error").isNull(), F.struct(
        *[record_value(f).alias(f) for f in RECORD_FIELDS], label_value().alias(LABEL_FIELD)))
    out = drop_staging(staged.withColumn("__record", record))
    others = [c for c in out.columns if c not in ("__record", "error")]
    if not keep_text:
        others = [c for c in others if c != text_col]
    return out.select(*others, *[F.col("__record")[f].alias(f) for f in record_columns()], "error")


def valid_records(df: DataFrame, text_col: str = "value", with_fields: tuple[str, ...] = TEXT_FIELDS[:2],
                  features: str = "features", with_label: bool = False) -> DataFrame:
    """Only the valid lines, with ``features`` (38 doubles) and the requested fields.

    This is the scoring path: it filters before any field is materialised, so
    invalid lines cost only their validation.
    """
    staged = parse_lines(df, text_col).filter(F.col("error").isNull())
    cols = {f: record_value(f) for f in with_fields}
    if with_label:
        cols[LABEL_FIELD] = label_value()
    cols[features] = F.col(VALUES)
    return drop_staging(staged.withColumns(cols)).drop("error", text_col)


def parse_features(df: DataFrame, text_col: str = "value", features: str = "features") -> DataFrame:
    """Every line with ``error``, its two tags and its feature vector; tags and vector are null if it is invalid.

    For callers that need valid and rejected lines from one parse.
    """
    ok = F.col("error").isNull()
    cols = {f: F.when(ok, record_value(f)) for f in TEXT_FIELDS[:2]} | {features: F.when(ok, F.col(VALUES))}
    return drop_staging(parse_lines(df, text_col).withColumns(cols))


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into (valid, rejected) on the ``error`` column."""
    return parsed.filter(F.col("error").isNull()), parsed.filter(F.col("error").isNotNull())


def record_columns(with_label: bool = True) -> list[str]:
    """The parsed record columns in output order."""
    return RECORD_FIELDS + ([LABEL_FIELD] if with_label else [])
