"""Apply a Python function to whole document texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256      # texts held as Python strings at a time


def _column(values: list | np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def map_texts(docs: DataFrame, read: Callable[[list[str]], dict[str, list]], columns: str,
              nulls: bool = False) -> DataFrame:
    """(doc_id, ``columns``) with what ``read`` returns for lists of texts, by column name.

    ``columns`` is a DDL string. Only doc_id and text of ``docs`` are read. Null texts are
    passed as empty strings, or as None if ``nulls`` is set.
    """
    schema = StructType.fromDDL(f"doc_id long, {columns}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = part.column(1).to_pylist()
                found = read(texts if nulls else [t or "" for t in texts])
                arrays = [part.column(0), *(_column(found[f.name], f.type) for f in list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
