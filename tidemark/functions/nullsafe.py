"""Null-safe comparisons over column lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_equal(left: DataFrame, right: DataFrame, cols: list[str],
              right_cols: list[str] | None = None) -> Column:
    """Join condition: every column pair equal, nulls equal.

    Spark plans ``<=>`` conditions as hashable equi-join keys, so the join can
    shuffle or broadcast like any equi-join.
    """
    right_cols = right_cols or cols
    return reduce(lambda a, b: a & b,
                  [left[lc].eqNullSafe(right[rc]) for lc, rc in zip(cols, right_cols)])


def any_differs(pairs: list[tuple[Column, Column]], null_safe: bool = True) -> Column:
    """True when any pair differs; with ``null_safe`` a change to or from null counts."""
    if null_safe:
        terms = [~a.eqNullSafe(b) for a, b in pairs]
    else:
        terms = [F.coalesce(a != b, F.lit(False)) for a, b in pairs]
    return reduce(lambda x, y: x | y, terms)
