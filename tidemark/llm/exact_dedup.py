"""Exact de-duplication by content sort, in DataFrame functions only.

Texts are normalised (each run of white space becomes one space) and range-partitioned
by their opening characters and digest; the splitters come from Spark's sample of
those short keys. Spark's external sort then puts equal texts next to each other, and
each row is compared in full with its neighbour.

A text with very many copies would fill one range, so the last part of the range key is
a lane derived from the document id. Every lane yields one row per text (smallest id
and number of copies), and the few lanes of a text are combined by its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

OPENING_CHARS = 48
LANES = 256


def normalised_text(text: Column) -> Column:
    """Text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the group of equal texts it belongs to.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size, kept and
    text_sha256 (of the normalised text). Null texts count as empty. Rows with a null
    doc_id join their group but are kept only if the group has no other ids; of rows
    that repeat both id and text, one is kept. Only doc_id and text are read, so other
    columns may have any name. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = (docs.select(F.col("doc_id"), normalised_text(F.col("text")).alias("body"))
                .withColumn("text_sha256", F.sha2("body", 256))
                .withColumn("opening", F.substring("body", 1, OPENING_CHARS))
                .withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int")))
    key = ["opening", "text_sha256", "lane"]
    neighbours = Window.partitionBy(*key).orderBy("body", "doc_id")
    same_text = F.col("body").eqNullSafe(F.lag("body").over(neighbours))
    same_id = F.col("doc_id").eqNullSafe(F.lag("doc_id").over(neighbours))
    compared = (body.repartitionByRange(*key)
                    .withColumn("repeats", same_text & same_id)
                    .withColumn("differs", (~same_text).cast("int"))
                    .withColumn("text_no", F.sum("differs").over(neighbours))
                    .select("doc_id", "text_sha256", "text_no", "lane", "repeats")
                    .checkpoint(eager=True))

    group = ["text_sha256", "text_no"]
    lanes = (compared.groupBy(*group, "lane")
                     .agg(F.min("doc_id").alias("lane_id"), F.count(F.lit(1)).alias("lane_size")))
    of_text = Window.partitionBy(*group)
    totals = lanes.select(*group, "lane",
                          F.min("lane_id").over(of_text).alias("keep_id"),
                          F.sum("lane_size").over(of_text).alias("group_size"))
    return (compared.join(totals, [*group, "lane"])
                    .select("doc_id", "keep_id", "group_size",
                            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & ~F.col("repeats")).alias("kept"),
                            "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`exact_duplicates` keeps."""
    def row_key(text_sha256: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("string"), text_sha256)

    kept = exact_duplicates(docs).where("kept").select(row_key(F.col("text_sha256")).alias("_row_key"))
    keyed = docs.withColumn("_row_key", row_key(F.sha2(normalised_text(F.col("text")), 256)))
    repeated = Window.partitionBy("_row_key").orderBy("_row_key")
    return (keyed.join(kept, "_row_key", "left_semi")
                 .withColumn("_copy", F.row_number().over(repeated))
                 .where("_copy = 1")
                 .drop("_row_key", "_copy"))
