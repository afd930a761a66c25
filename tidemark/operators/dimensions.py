"""Append-only dimensions (locations, service bundles) with surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.nullsafe import all_equal
from tidemark.operators.keys import assign_keys, max_key


def joined_texts(cols: list[str]) -> Column:
    """Text columns as one text, from which :func:`split_text` gets each value back."""
    def escaped(c: str) -> Column:
        return F.replace(F.replace(F.col(c), F.lit("\x01"), F.lit("\x01a")), F.lit("\x00"), F.lit("\x01b"))
    return F.concat_ws("\x00", *[F.coalesce(escaped(c), F.lit("\x01n")) for c in cols])


def split_text(joined: str, position: int) -> Column:
    """The text at one position of :func:`joined_texts`, null if it was."""
    part = F.get(F.split(F.col(joined), "\x00"), F.lit(position))
    text = F.replace(F.replace(part, F.lit("\x01b"), F.lit("\x00")), F.lit("\x01a"), F.lit("\x01"))
    return F.when(part != "\x01n", text)


def distinct_members(rows: DataFrame, cols: list[str], unit: str = S.BATCH_ID) -> DataFrame:
    """Distinct member tuples (nulls equal) with the first unit that offers each."""
    return rows.groupBy(*cols).agg(F.min(unit).alias(unit))


def missing_members(rows: DataFrame, existing: DataFrame, cols: list[str], unit: str = S.BATCH_ID,
                    units: list[str] | None = None) -> DataFrame:
    """Distinct member tuples of ``rows`` that ``existing`` lacks, with the first unit of each.

    Known members take part in the grouping that makes the offered ones distinct. Units are
    numbered and texts joined, so that rows are short and are grouped without sorting them.
    """
    units = sorted(units if units is not None else [r[0] for r in rows.select(unit).distinct().collect()])
    numbers = F.broadcast(rows.sparkSession.createDataFrame(list(enumerate(units, 1)), f"_no int, {unit} string"))
    texts = [f.name for f in rows.select(*cols).schema if f.dataType.simpleString() == "string"]
    others = [c for c in cols if c not in texts]
    keys = [*others, joined_texts(texts).alias("_texts")]
    both = (rows.join(numbers, unit).select(*keys, "_no")
                .unionByName(existing.select(*keys, F.lit(0).alias("_no"))))
    first = both.groupBy(*others, "_texts").agg(F.min("_no").alias("_no")).where("_no > 0")
    return first.join(numbers, "_no").select(
        *[split_text("_texts", texts.index(c)).alias(c) if c in texts else F.col(c) for c in cols], unit)


def new_members(rows: DataFrame, existing: DataFrame, cols: list[str], key: str,
                unit: str = S.BATCH_ID, dedupe: str = "table", start: int | None = None,
                units: list[str] | None = None) -> DataFrame:
    """Members of ``rows`` that the dimension lacks, keyed above its maximum.

    ``dedupe='table'`` compares against every existing member, null-safely on all
    columns; ``'batch'`` only removes repeats within the offered rows. Keys follow
    (first unit, member values), so a rerun gives every member the same key; they
    start above ``start``, or above the existing maximum when it is not given. ``units``
    names the units of ``rows``, if known.
    """
    if dedupe == "table":
        members = missing_members(rows, existing, cols, unit, units)
    else:
        members = distinct_members(rows, cols, unit)
    if start is None:
        start = max_key(existing, key)
    return assign_keys(members, key, [unit, *cols], start=start)


def member_key_lookup(existing: DataFrame, added: DataFrame, cols: list[str], key: str,
                      unit: str = S.BATCH_ID) -> DataFrame:
    """One row per member tuple: its smallest existing key, or the key added for it.

    ``unit`` is null for existing members and the adding unit for new ones, so a fact
    of an earlier unit does not see a member added later.
    """
    old = existing.groupBy(*cols).agg(F.min(key).alias(key)).withColumn(unit, F.lit(None).cast("string"))
    return old.unionByName(added.select(*cols, key, unit))


def resolve_member_key(rows: DataFrame, lookup: DataFrame, cols: list[str], key: str,
                       unit: str = S.BATCH_ID, row_cols: list[str] | None = None) -> DataFrame:
    """Left-join rows to their member's key (null-safe on every column); never multiplies.

    ``lookup`` holds one row per tuple, so each row finds at most one key.
    """
    row_cols = row_cols or cols
    lk = lookup.select(*[F.col(c).alias(f"_lk_{c}") for c in cols],
                       F.col(key).alias("_lk_key"), F.col(unit).alias("_lk_unit"))
    cond = all_equal(rows, lk, row_cols, [f"_lk_{c}" for c in cols])
    joined = rows.join(lk, cond, "left")
    visible = F.col("_lk_unit").isNull() | (F.col("_lk_unit") <= F.col(unit))
    return (joined.withColumn(key, F.when(visible, F.col("_lk_key")))
                  .drop(*[f"_lk_{c}" for c in cols], "_lk_key", "_lk_unit"))
