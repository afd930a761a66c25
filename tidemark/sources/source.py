"""The operational source table: full and incremental extracts, appends.

In production the source is a database read over JDBC in parallel ranges; the same
functions accept any DataFrame with the source columns, such as a Parquet copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.functions.clock import ntz_literal


def read_jdbc_source(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                     cursor: dt.datetime | None = None, upper: dt.datetime | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read the source over JDBC; with a cursor, only rows modified after it.

    The upper bound should be fixed before reading: parallel range reads share no
    snapshot, so rows arriving during the read wait for the next run. The stamp
    predicates are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                        .option("numPartitions", num_partitions))
    return extract_changed(reader.load(), cursor, upper)


def extract_full(source: DataFrame) -> DataFrame:
    """Every stored row and column, repeats kept, values exactly as stored."""
    return source


def extract_changed(source: DataFrame, cursor: dt.datetime | None,
                    upper: dt.datetime | None = None) -> DataFrame:
    """Rows modified strictly after the cursor (and at or before ``upper``).

    Without a cursor this is the full extract, rows without a stamp included; otherwise
    those never qualify. Deletes in the source are not visible.
    """
    out = source
    if cursor is not None:
        out = out.where(F.col(S.STAMP) > ntz_literal(cursor))
    if upper is not None:
        unstamped = F.lit(cursor is None) & F.col(S.STAMP).isNull()
        out = out.where((F.col(S.STAMP) <= ntz_literal(upper)) | unstamped)
    return out


def stamp_rows(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Give every row of a batch the same modification stamp."""
    return df.withColumn(S.STAMP, ntz_literal(run_ts))


class SourceTable:
    """A source table stored as Parquet: base rows read in place plus appended files."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    def append(self, rows: DataFrame) -> None:
        """Append rows matched by column name, creating the table if absent."""
        ordered = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in S.SOURCE_SCHEMA.fields])
        ordered.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        fs_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = fs_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*[f.name for f in S.SOURCE_SCHEMA.fields]))
        if fs.exists(fs_path):
            parts.append(self.spark.read.schema(S.SOURCE_SCHEMA).parquet(self.path))
        if not parts:
            return self.spark.createDataFrame([], S.SOURCE_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
