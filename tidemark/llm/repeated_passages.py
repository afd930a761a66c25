"""Remove passages that occur more than once, by sorting the text around shared anchors.

A 400-byte string counts as repeated if it also starts anywhere else. Sorting every
suffix of the corpus would find these strings, but most positions need no look:

* A rolling hash over ``phrase`` bytes triggers a phrase wherever it is the smallest
  within reach, so every 400-byte string holds at least one whole trigger, and equal
  strings hold it at the same place.
* Only triggers that occur again can lie in a repeated string. Occurrences whose
  surroundings are equal as well are one dictionary entry with a count.
* The entries of one trigger are sorted by what follows it and, backwards, by what
  precedes it. Both orders together give the corpus order of every string that holds
  the trigger, and neighbours in that order show which strings are repeated.

Whole texts move between tasks twice, compressed: to read the surroundings of entries,
and to cut the passages out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import deal_groups, join_groups, whole_tasks
from tidemark.session import ensure_checkpoint_dir

FACTOR = 0x9E3779B97F4A7C15         # odd, so it has an inverse modulo 2**64
SEGMENT = 1 << 18                   # start positions hashed at once
BLOCK_ROWS = 16_384                 # entries of one trigger that a task takes at once, times two
PLACE_BITS = np.uint64(0xFFFFFFFF)


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, and a random number per byte value."""
    def powers(factor: int) -> np.ndarray:
        steps = np.full(count, factor, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    return powers(FACTOR), powers(pow(FACTOR, -1, 1 << 64)), values


def trigger_places(data: np.ndarray, phrase: int, length: int) -> np.ndarray:
    """Where phrases start: at least one lies whole in every ``length`` bytes."""
    found = [_segment_places(data[at:at + SEGMENT + length - 1], phrase, length) + at
             for at in range(0, len(data) - length + 1, SEGMENT)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def _segment_places(data: np.ndarray, phrase: int, length: int) -> np.ndarray:
    up, down, values = _powers(SEGMENT + length)
    count, reach = len(data) - phrase + 1, length - phrase + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=total[1:])
    rolled = (total[phrase:] - total[:count]) * down[:count]
    rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(FACTOR)
    # The place in the low bits makes values distinct; of equal hashes the last one wins.
    rolled = (rolled & ~PLACE_BITS) | np.arange(count, 0, -1, dtype=np.uint64)
    low, span = rolled, 1
    while span < reach:
        step = min(span, reach - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    chosen = low[np.r_[True, low[1:] != low[:-1]]]
    return count - (chosen & PLACE_BITS).astype(np.int64)


def repeated_reach(group: np.ndarray, before: np.ndarray, after: np.ndarray, n_before: np.ndarray,
                   n_after: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach before and after the trigger of each entry, or -1.

    ``before`` (nearest byte first) and ``after`` are matrices of the surroundings, one
    byte per column and padded; ``n_before`` and ``n_after`` say how many bytes count.
    A string takes ``s`` bytes before and all other columns' worth after.
    """
    rows, width = after.shape

    def order(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each entry's place in sorted order, and the prefix shared with the previous entry."""
        text = np.ascontiguousarray(side).view(f"V{width}").ravel()
        ranked = np.lexsort((np.unique(text, return_inverse=True)[1], group))
        differ = side[ranked][1:] != side[ranked][:-1]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        shared[group[ranked][1:] != group[ranked][:-1]] = -1
        place = np.empty(rows, np.int64)
        place[ranked] = np.arange(rows)
        return place, np.r_[-1, shared]

    (place_b, shared_b), (place_a, shared_a) = order(before), order(after)
    back, ahead = np.full(rows, -1), np.full(rows, -1)
    for s in range(width + 1):
        valid = np.flatnonzero((n_before >= s) & (n_after >= width - s))
        if not len(valid):
            continue
        same_before = np.cumsum(shared_b < s)[place_b[valid]]
        same_after = np.cumsum(shared_a < width - s)[place_a[valid]]
        _, text = np.unique(same_before * (rows + 1) + same_after, return_inverse=True)
        again = valid[np.bincount(text, copies[valid])[text] > 1]
        back[again] = s
        ahead[again] = np.maximum(ahead[again], width - s)
    return back, ahead


def _stored(docs: DataFrame) -> DataFrame:
    """(row, id, doc_id, body): texts as compressed bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            body = pa.array([pack((t.as_py() or "").encode("utf-8", "replace")) for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), body], ["row", "doc_id", "body"])

    return _keyed(docs).mapInArrow(run, "row long, doc_id long, body binary").withColumn("id", _id())


def _id() -> Column:
    """With ``row``, a hash of id and text, the key of a document. -1 stands for no id."""
    return F.coalesce("doc_id", F.lit(-1))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.xxhash64("doc_id", text).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       text.alias("text"))


def _triggers(docs: DataFrame, phrase: int, length: int) -> DataFrame:
    """Every trigger: its document and place, its hash, that of its surroundings, and their size."""
    width = length - phrase

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            rows, ids, places, grams, entries, sizes = [], [], [], [], [], []
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = (text.as_py() or "").encode("utf-8", "replace")
                found = trigger_places(np.frombuffer(data, np.uint8), phrase, length).tolist()
                rows += [row] * len(found)
                ids += [doc_id] * len(found)
                places += found
                for p in found:
                    start, end = max(0, p - width), min(len(data), p + phrase + width)
                    grams.append(digest(data[p:p + phrase]))
                    entries.append(digest(data[start:end], p - start))
                    sizes.append((p - start) * (width + 1) + end - p - phrase)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int64()),
                 pa.array(np.array(grams, np.uint64).view(np.int64)), pa.array(np.array(entries, np.uint64).view(np.int64)),
                 pa.array(sizes, pa.int32())], ["row", "doc_id", "place", "gram", "entry", "size"])

    found = _keyed(docs).mapInArrow(run, "row long, doc_id long, place long, gram long, entry long, size int")
    return found.withColumn("id", _id()).drop("doc_id")


def _surroundings(docs: DataFrame, entries: DataFrame, phrase: int, width: int) -> DataFrame:
    """The bytes before (nearest first) and after one occurrence of each entry."""
    wanted = entries.groupBy("at.row", "at.id").agg(F.collect_list(F.struct("at.place", "gram", "entry", "copies")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out: dict[str, list] = {"gram": [], "entry": [], "copies": [], "before": [], "after": []}
            for body, places in zip(batch.column(0), batch.column(1)):
                data = unpack(body.as_py())
                for w in places.as_py():
                    p = w["place"]
                    for name in ("gram", "entry", "copies"):
                        out[name].append(w[name])
                    out["before"].append(data[max(0, p - width):p][::-1])
                    out["after"].append(data[p + phrase:p + phrase + width])
            kinds = [pa.int64()] * 3 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))

    return (_stored(docs).join(wanted, ["row", "id"]).select("body", "wanted")
                .mapInArrow(run, "gram long, entry long, copies long, before binary, after binary"))


def _compared(surroundings: DataFrame, width: int) -> DataFrame:
    """(gram, entry, back, ahead, copies): how far repeated strings reach around each entry."""
    def matrix(texts: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join([t.ljust(width, b"\0") for t in texts]), np.uint8).reshape(-1, width)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches, 2 * BLOCK_ROWS):
            back, ahead = repeated_reach(
                rows["task"].to_numpy(), matrix(rows["before"]), matrix(rows["after"]),
                rows["before"].map(len).to_numpy(), rows["after"].map(len).to_numpy(), rows["copies"].to_numpy())
            found = back >= 0
            yield pd.DataFrame({"gram": rows["gram"][found], "entry": rows["entry"][found],
                                "back": back[found], "ahead": ahead[found], "copies": rows["copies"][found]})

    return (deal_groups(surroundings, ["gram"], F.col("entry"), BLOCK_ROWS)
            .select("task", "gram", "entry", "copies", "before", "after")
            .mapInPandas(run, "gram long, entry long, back long, ahead long, copies long")
            .groupBy("gram", "entry").agg(*[F.max(c).alias(c) for c in ("back", "ahead", "copies")]))


def remove_repeated_passages(docs: DataFrame, length: int = 400, phrase: int = 200) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept (the bytes left).

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same document or another. Texts are read as UTF-8; null is empty.
    Repeated rows are copies of each other, a null doc_id is kept, extra columns are
    ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    width = length - phrase
    triggers = _triggers(docs, phrase, length)
    again = (triggers.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("entry").alias("a"), F.max("entry").alias("b"))
                     .where("n > 1").select("gram", "n", (F.col("a") != F.col("b")).alias("mixed")).checkpoint(eager=True))
    total = again.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    seen = join_groups(triggers, again, ["gram"], "n", total, ["row", "place"]).drop("n").checkpoint(eager=True)

    entries = (seen.where("mixed").groupBy("gram", "entry")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "id", "place")).alias("at")))
    reach = _compared(_surroundings(docs, entries, phrase, width), width).checkpoint(eager=True)
    in_full = seen.where("not mixed").select(
        "row", "id", "place", F.floor(F.col("size") / (width + 1)).alias("back"), F.pmod("size", F.lit(width + 1)).alias("ahead"))
    spans = (join_groups(seen.where("mixed"), reach, ["gram", "entry"], "copies", total, ["row", "place"])
                 .select("row", "id", "place", "back", "ahead")
                 .union(in_full.where(F.col("back") + F.col("ahead") >= width))
                 .select("row", "id", (F.col("place") - F.col("back")).alias("start"),
                         (F.col("place") + phrase + F.col("ahead")).alias("end"))
                 .groupBy("row", "id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out: list[tuple] = []
            for body, found in zip(batch.column(1), batch.column(2)):
                data, kept, at, runs = unpack(body.as_py()), [], 0, 0
                for span in found.as_py() or ():
                    if span["start"] > at or not runs:
                        kept.append(data[at:span["start"]])
                        runs += 1
                    at = max(at, span["end"])
                rest = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(rest), runs, rest))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            columns = [pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (_stored(docs).join(spans, ["row", "id"], "left").select("doc_id", "body", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
