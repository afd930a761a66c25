"""Staging: conform landed text, quarantine bad rows, drop repeats and old stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import ntz_literal
from tidemark.functions.conform import conform
from tidemark.operators.repeats import distinct_rows, possible_matches, row_prints, rows_with
from tidemark.operators.units import select_newer, unit_maxima, watermarks_before
from tidemark.sources.tables import spread


# Few rows of a feed that are not repeats agree in all of these.
TELLING_COLUMNS = ["customerid", S.STAMP, "totalcharges"]


def valid_rows(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.size("invalid_columns") == 0).drop("invalid_columns")


def emptied_rows(conformed: DataFrame) -> DataFrame:
    """Rows with unconvertible values, which are null here; the others are as converted."""
    return conformed.where(F.size("invalid_columns") > 0).drop("invalid_columns")


def quarantined(conformed: DataFrame) -> DataFrame:
    """Rows with at least one unconvertible value, identified by landed text.

    ``conformed`` must hold the landed stamp.
    """
    return (conformed.where(F.size("invalid_columns") > 0)
                     .select(S.BATCH_ID, "customerid", F.col(S.LANDED_STAMP).alias(S.STAMP), "invalid_columns"))


def staged_rows(landing: DataFrame, watermark: dt.datetime,
                batch_ids: list[str] | None = None) -> DataFrame:
    """Distinct valid conformed rows stamped after the staging watermark, with batch_id."""
    return newer_rows(valid_rows(conform(spread(landing))), watermark, batch_ids)


def newer_rows(valid: DataFrame, watermark: dt.datetime, batch_ids: list[str] | None = None) -> DataFrame:
    """Distinct rows stamped after the staging watermark.

    The batches are staged in ascending order as separate loads: each sees the
    watermark left by the batches before it.
    """
    if batch_ids is None:
        batch_ids = [r[0] for r in valid.select(S.BATCH_ID).distinct().collect()]
    if not batch_ids:
        return valid.limit(0)
    maxima = unit_maxima(valid)
    before, _ = watermarks_before(batch_ids, maxima, watermark)
    return distinct_rows(select_newer(valid, before), *TELLING_COLUMNS)


def missing_rows(valid: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct stamped rows of ``valid`` that equal no staged row; nulls are equal.

    Only staged rows within the span of stamps of ``valid`` are read. Rows are compared by
    their fingerprints, so that whole rows are moved only if they are missing. Fingerprints of
    staged rows are moved only if a row of ``valid`` can equal them, unless those are many.
    """
    first, last = valid.agg(F.min(S.STAMP), F.max(S.STAMP)).first()
    if last is None:
        return valid.limit(0)
    offered = valid.where(F.col(S.STAMP) > ntz_literal(S.WATERMARK_FLOOR)).select(*S.STAGING_COLUMNS)
    known = staged.where(F.col(S.STAMP).between(ntz_literal(first), ntz_literal(last))).select(*S.STAGING_COLUMNS)
    known = possible_matches(known, offered, ["customerid", S.STAMP])
    prints = row_prints(S.STAGING_COLUMNS)
    sides = (offered.select(*prints, F.lit(False).alias("_known"))
                    .unionByName(known.select(*prints, F.lit(True).alias("_known"))))
    missing = sides.groupBy("_print_a", "_print_b").agg(F.max("_known").alias("_known")).where("not _known").drop("_known")
    return rows_with(offered.select("*", *prints), missing, ["_print_a", "_print_b"]).distinct()
