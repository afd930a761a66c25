"""Run clock: batch ids and run dates.

The clock is read once per run and passed in, so a run is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_ID_FORMAT = "%Y%m%d%H%M%S"


def batch_id_for(run_ts: dt.datetime) -> str:
    """The 14-digit batch id (yyyyMMddHHmmss) of a run time."""
    return run_ts.strftime(BATCH_ID_FORMAT)


def ntz_literal(value: dt.datetime) -> Column:
    """A stamp without zone as a literal.

    ``F.lit`` of a datetime would read it in the zone of the driver's clock.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def run_date_column(batch_id: Column) -> Column:
    """Run date of a batch-id column, computed on the executors."""
    return F.to_date(F.substring(batch_id, 1, 8), "yyyyMMdd")


def run_date_expr(unit_col: str, fixed: dt.date | None = None) -> Column:
    """Run date of the unit in ``unit_col``: ``fixed`` if given, else from its batch id."""
    if fixed is not None:
        return F.lit(fixed)
    return run_date_column(F.col(unit_col))


def stamp_batch(stamp: Column) -> Column:
    """A batch id for all rows stamped on one date."""
    return F.date_format(stamp, "yyyyMMdd000000")
