"""Ranked lexical search by term partitioning: items carry accumulators past the owners of terms.

Terms are owned by a few stages, rare ones first. Documents are dealt into slices of bounded
size. An item starts with no scores and visits every slice; there it passes one stage after
the other, takes up what that stage's terms add to the slice's documents, and carries the
sums on. After the last stage its best documents are chosen, per slice and then overall.

Terms met later can add only so much to a document. A sum that could not reach the item's
k-th best of the slice even so is not carried on; this changes no result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import map_texts
from tidemark.session import new_workspace

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"      # letters, digits and all beyond ASCII
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLICE_DOCUMENTS = 8192
BUNDLE_ITEMS = 256
STAGE_SHARES = (0.001, 0.02, 0.2)       # a stage ends where terms occur in more of the documents
KNOWN_TERMS = 500_000                   # as many terms are looked up while texts are read
MOST_FREQUENCY = 1_000_000              # what the frequency part of a score stays below


def _terms_of_items(items: DataFrame) -> DataFrame:
    """(item, term), each term once."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return (items.select("item", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(f"({TERM})")))).alias("term")))


def _counted(docs: DataFrame, known: set[str] | None) -> DataFrame:
    """(doc_id, n, terms, counts): each text's length in terms, and the known ones among them."""
    find, lower = re.compile(TERM).findall, str.maketrans(UPPER, LOWER)

    def read(texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {"n": [], "terms": [], "counts": []}
        for text in texts:
            found = Counter(find(text.translate(lower)))
            wanted = list(found if known is None else found.keys() & known)
            out["n"].append(found.total())
            out["terms"].append(wanted)
            out["counts"].append([found[t] for t in wanted])
        return out

    return map_texts(docs, read, "n long, terms array<string>, counts array<long>")


def _add_stage(items: pd.DataFrame, postings: pd.DataFrame, k: int, stage: int) -> pd.DataFrame:
    """The items of one bundle after they have met one stage's postings of one slice."""
    size = 1 + int(max([p.max(initial=0) for p in items["places"]] + [postings["place"].to_numpy().max(initial=0)]))
    sums = np.zeros((len(items), size), np.int64)
    for row, places, scores in zip(sums, items["places"], items["scores"]):
        row[places] = scores
    if len(postings):
        holders: dict[str, list[int]] = {}
        for i, terms in enumerate(items["terms"]):
            for term in terms:
                holders.setdefault(term, []).append(i)
        postings = postings.sort_values("term", kind="stable")
        names, starts = np.unique(postings["term"].to_numpy(), return_index=True)
        places, gains = postings["place"].to_numpy(), postings["gain"].to_numpy()
        for term, a, b in zip(names, starts, [*starts[1:], len(postings)]):
            for i in holders.get(term, ()):
                sums[i, places[a:b]] += gains[a:b]
    left = []
    for row, rest in zip(sums, items["rest"]):
        least = np.partition(row, -k)[-k] if len(row) > k else 0
        place = np.flatnonzero((row > 0) & (row + rest[stage] >= least))
        if rest[stage] == 0:
            place = place[np.lexsort((place, -row[place]))[:k]]
        left.append((place.astype(np.int32), row[place]))
    return items.assign(places=[p for p, _ in left], scores=[s for _, s in left])


def _owner(k: int, stage: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda items, postings: _add_stage(items, postings, k, stage) if len(items) else items


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. A term is a run of letters, digits and
    characters beyond ASCII; only A to Z are lower-cased. With N documents that hold a term,
    L terms in all of them, n in one document, df documents that hold the term and tf
    occurrences in the document, a term adds w * (10**9 * tf div (1000 * tf + 8 * m)) to
    the document's score, where w = floor(1000 * ln((2N + 2) / (2df + 1))) and
    m = 10 + 90 * n * N div L.

    Equal scores go to the smaller doc_id, a null one last. Documents without any of the
    item's terms are not returned. Null and empty texts have no terms. Every row of ``docs``
    is a document of its own, and every row of ``items`` an item, repeated or not. Extra
    columns are ignored, and an empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "search")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    numbered = stored(items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "items")
    wanted = _terms_of_items(numbered)
    terms = wanted.select("term").distinct()
    known = [r["term"] for r in terms.limit(KNOWN_TERMS + 1).collect()]
    counted = _counted(docs, set(known) if len(known) <= KNOWN_TERMS else None)

    slices = max(1, -(-docs.count() // SLICE_DOCUMENTS))
    in_slice = Window.partitionBy("slice").orderBy(F.col("doc_id").asc_nulls_last(), "n", F.xxhash64("terms", "counts"))
    placed = stored(counted.withColumn("slice", F.pmod(F.monotonically_increasing_id(), F.lit(slices)).cast("int"))
                           .withColumn("place", F.row_number().over(in_slice) - 1), "documents")
    held, total = placed.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    share = F.col("df") / F.lit(max(1, held))
    stage: Column = sum([(share > s).cast("int") for s in STAGE_SHARES], F.lit(0))
    weight = F.floor(1000 * F.log((2.0 * held + 2) / (2.0 * F.col("df") + 1)))
    weights = stored(placed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
                           .join(terms, "term").select("term", stage.alias("stage"), weight.alias("w")), "terms")

    stages = range(len(STAGE_SHARES) + 1)
    bundles = max(1, -(-numbered.count() // BUNDLE_ITEMS))
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int").alias("bundle")
    most_left = [F.sum(F.when(F.col("stage") > s, F.col("w")).otherwise(0)) * MOST_FREQUENCY for s in stages]
    carried = (wanted.join(weights, "term").groupBy("item")
                     .agg(F.collect_list("term").alias("terms"), F.array(*most_left).alias("rest"))
                     .select(bundle, "item", "terms", "rest", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
                             F.array().cast("array<int>").alias("places"), F.array().cast("array<long>").alias("scores")))
    owners = wanted.select("term", bundle).distinct().join(weights, "term")
    m = f"10 + (90 * n * {held}L) div {max(1, total)}L"
    postings = (placed.select("slice", "place", "n", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                      .select("slice", "place", F.expr(m).alias("m"), "t.terms", F.col("t.counts").alias("tf")))
    for s in stages:
        gains = (postings.join(owners.where(F.col("stage") == s), F.col("terms") == F.col("term"))
                         .select("slice", "bundle", "place", "term",
                                 F.expr("w * ((1000000000L * tf) div (1000 * tf + 8 * m))").alias("gain")))
        carried = (carried.groupBy("slice", "bundle").cogroup(gains.groupBy("slice", "bundle"))
                          .applyInPandas(_owner(k, s), carried.schema))

    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last(), "slice", "place")
    found = (carried.select("item", "slice", F.explode(F.arrays_zip("places", "scores")).alias("f"))
                    .select("item", "slice", F.col("f.places").alias("place"), F.col("f.scores").alias("score")))
    return (found.join(placed.select("slice", "place", "doc_id"), ["slice", "place"])
                 .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))
