"""Lenient conversion of landed text to staging types, as JVM-side Column expressions.

Every rule is a built-in expression (regex match plus ``try_cast``), so conversion
stays inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S

# Accepted shapes of trimmed landed text.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


WHITE_SPACE = " \t\n\x0b\f\r"


def stripped(c: Column) -> Column:
    """Text without white space at either end, tabs and line ends included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return c.isNull() | (stripped(c) == F.lit(""))


def parse_bigint(c: Column) -> Column:
    """Signed digits, optionally followed by a point and zeros, within bigint range."""
    t = stripped(c)
    return F.when(t.rlike(INTEGER_PATTERN), F.substring_index(t, ".", 1).try_cast("bigint"))


def parse_double(c: Column) -> Column:
    """A decimal number with optional sign and exponent."""
    t = stripped(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_timestamp(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with an optional 1-6 digit fraction, no zone."""
    t = stripped(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_as(name: str, c: Column) -> Column:
    """Convert one landed text column to the staging type of ``name``."""
    if name in S.BIGINT_COLUMNS:
        return parse_bigint(c)
    if name in S.DOUBLE_COLUMNS:
        return parse_double(c)
    if name in S.TIMESTAMP_COLUMNS:
        return parse_timestamp(c)
    return c


def rename_landing(landing: DataFrame, keep_batch: bool = False) -> DataFrame:
    """Select the 33 landed columns under their staging names; values untouched."""
    cols = [F.col(f"`{landed}`").alias(staged) for landed, staged in S.LANDING_TO_STAGING]
    if keep_batch:
        cols.append(F.col(S.BATCH_ID))
    return landing.select(*cols)


def _typed(name: str) -> bool:
    return name in S.BIGINT_COLUMNS or name in S.DOUBLE_COLUMNS or name in S.TIMESTAMP_COLUMNS


def conform(landing: DataFrame, keep_batch: bool = True, keep_stamp: bool = False) -> DataFrame:
    """Rename and convert landed rows; ``invalid_columns`` names unconvertible values.

    Text columns keep the landed text exactly. In typed columns, null or blank text
    becomes null and is valid; any other text that does not convert becomes null and
    is reported, in staging order. ``keep_stamp`` adds the stamp as landed.
    """
    # Values are converted in a step of their own, which both they and the report then use.
    # In one step each is converted twice, by generated code too long for the JVM to compile.
    typed = [name for name in S.STAGING_COLUMNS if _typed(name)]
    parsed = rename_landing(landing, keep_batch=keep_batch).select(
        "*", *[parse_as(name, F.col(name)).alias(f"_as_{name}") for name in typed])
    problems = [F.when(F.col(f"_as_{name}").isNull() & ~is_blank(F.col(name)), F.lit(name)) for name in typed]
    out = [F.col(f"_as_{name}").alias(name) if name in typed else F.col(name) for name in S.STAGING_COLUMNS]
    if keep_batch:
        out.append(F.col(S.BATCH_ID))
    if keep_stamp:
        out.append(F.col(S.STAMP).alias(S.LANDED_STAMP))
    out.append(F.array_compact(F.array(*problems)).alias("invalid_columns"))
    return parsed.select(*out)


def landed_stamp() -> Column:
    """The landed stamp converted by the staging rule (null when blank or invalid)."""
    return parse_timestamp(F.col(S.STAMP))


def to_int_or_null(c: Column) -> Column:
    """Narrow a bigint to int; values outside the int range become null."""
    return F.when(c.between(S.INT_MIN, S.INT_MAX), c.cast("int"))
