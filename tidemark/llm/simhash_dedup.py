"""Near-duplicate documents by SimHash and a hierarchical index in Gray order.

A fingerprint's bit is 1 if it is set in over half of the document's shingle hashes.
Documents are linked if their fingerprints differ in at most ``max_bits`` bits.

Finding the links, all of them:

* Equal fingerprints are first reduced to one row, named by their smallest doc_id.
* Fingerprints are cut into a few more segments than bits may differ, so two linked
  ones agree on several whole segments. Each fingerprint is sent once per such choice of
  segments to the task that holds its bits there. The number of segments grows with the
  number of fingerprints, which keeps these groups small.
* A task sorts its fingerprints by Gray rank within each group. Neighbours then share
  long bit patterns, which are factored into the nodes of a tree. Pairs of nodes are
  compared from the top: the bits that two nodes fix and differ in can only grow on the
  way down, so a pair beyond ``max_bits`` rules out all pairs below it. A pair whose
  members are already connected is skipped too.
* A task returns links that connect its groups, not all pairs, and a group too large for
  one task is dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import deal_groups, whole_tasks
from tidemark.llm.components import connected_components
from tidemark.llm.texts import map_texts
from tidemark.session import ensure_checkpoint_dir

HASH_SEED = 42
BLOCK_ROWS = 16384      # fingerprints of one group that a task takes at once, times two
TASK_ROWS = 1 << 17     # fingerprints of small groups taken together
GROUP_ROWS = 512        # average group size up to which no further segment is added
FANOUT = 4
FRONTIER = 1 << 16      # node pairs expanded at once
ONE = np.uint64(1)


def simhash(text: str, words_per_shingle: int) -> int:
    """64-bit SimHash of a text's lower-cased words, as an unsigned integer."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = [0, *(ends[:-words_per_shingle] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[words_per_shingle - 1:].tolist())])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(rows), 255):     # byte-wide sums of at most 255 rows
        counts += np.add.reduce(np.unpackbits(rows[at:at + 255], axis=1), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(counts * 2 > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, bits): each document's SimHash as a signed long."""
    def read(texts: list[str]) -> dict[str, list]:
        return {"bits": np.array([simhash(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, read, "bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes over consecutive rows: the bits all rows share, and their values."""

    def __init__(self, first: np.ndarray, last: np.ndarray, every: np.ndarray, some: np.ndarray):
        self.first, self.last, self.every, self.some = first, last, every, some
        self.shared = ~(every ^ some)


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[_Level]:
    """The tree from its leaves (single fingerprints) up to one root per group."""
    n = len(codes)
    at = np.arange(n)
    levels = [_Level(at, at + 1, codes, codes)]
    owner = groups
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        opens = np.r_[True, owner[1:] != owner[:-1]]
        place = np.arange(len(owner)) - np.maximum.accumulate(np.where(opens, np.arange(len(owner)), 0))
        cut = np.flatnonzero(place % FANOUT == 0)
        low = levels[-1]
        levels.append(_Level(cut, np.r_[cut[1:], len(owner)],
                             np.bitwise_and.reduceat(low.every, cut), np.bitwise_or.reduceat(low.some, cut)))
        owner = owner[cut]
    return levels


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of linked rows; labels end as each component's smallest row."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label[:] = label[label]


def linked_rows(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by group and Gray rank: the smallest row each is connected to,
    through links of at most ``max_bits`` within its group."""
    label = np.arange(len(codes))
    levels = _levels(codes, groups)
    top = len(levels) - 1
    roots = np.arange(len(levels[top].first))
    work = [(top, roots[i:i + FRONTIER], roots[i:i + FRONTIER]) for i in range(0, len(roots), FRONTIER)]
    while work:
        depth, a, b = work.pop()
        node = levels[depth]
        fixed = node.shared[a] & node.shared[b]
        near = np.bitwise_count((node.every[a] ^ node.every[b]) & fixed) <= max_bits
        a, b = a[near], b[near]
        if depth == 0:
            _join_labels(label, a, b)
            continue
        low, high = label, label
        for level in levels[1:depth + 1]:
            low, high = np.minimum.reduceat(low, level.first), np.maximum.reduceat(high, level.first)
        open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[open_], b[open_]
        if not len(a):
            continue
        # Children of both nodes, each unordered pair once.
        left, right = node.last[a] - node.first[a], node.last[b] - node.first[b]
        pairs = left * right
        of = np.repeat(np.arange(len(a)), pairs)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        ca, cb = node.first[a][of] + nth // right[of], node.first[b][of] + nth % right[of]
        once = (ca < cb) | ((ca == cb) if depth > 1 else False)
        ca, cb = ca[once], cb[once]
        # Pairs close in Gray order come last and so are taken first: they connect most.
        order = np.argsort(ca - cb, kind="stable")
        ca, cb = ca[order], cb[order]
        work += [(depth - 1, ca[i:i + FRONTIER], cb[i:i + FRONTIER]) for i in range(0, len(ca), FRONTIER)]
    return label


def _segments(count: int, max_bits: int) -> list[int]:
    """Bit masks such that two codes within ``max_bits`` agree under at least one."""
    for spare in range(1, 5):
        parts = max_bits + spare
        edges = [64 * i // parts for i in range(parts + 1)]
        masks = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(parts)]
        chosen = [sum(c) for c in combinations(masks, spare)]
        if count <= GROUP_ROWS << min(m.bit_count() for m in chosen):
            break
    return chosen


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (node, bits) within ``max_bits`` bits."""
    masks = _segments(nodes.count(), max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = nodes.select("node", "bits", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("mask_no", "mask"))
    keyed = keyed.select("node", "bits", "mask_no", F.col("bits").bitwiseAND(F.col("mask")).alias("pattern"))
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches, TASK_ROWS):
            codes = rows["bits"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(codes), rows["task"].to_numpy()))
            node = rows["node"].to_numpy()[order]
            label = linked_rows(codes[order], rows["task"].to_numpy()[order], max_bits)
            joined = label != np.arange(len(label))
            yield pd.DataFrame({"a": node[joined], "b": node[label[joined]]})

    dealt = deal_groups(keyed, ["mask_no", "pattern"], F.col("node"), BLOCK_ROWS)
    return dealt.select("task", "node", "bits").mapInPandas(run, "a long, b long").distinct()


def simhash_components(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits, the document itself included. Texts with fewer words than a shingle
    are one shingle; null texts and texts without words have fingerprint zero, which is
    linked like any other. Rows without a doc_id get the component of their fingerprint,
    or null if no other row has it. Extra columns are ignored, repeated rows are returned
    as often as they come, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, words_per_shingle).checkpoint(eager=True)
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    components = connected_components(near_links(nodes.where("node is not null"), max_bits))
    labels = (nodes.join(components, "node", "left")
                   .select("bits", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(labels, "bits")
                  .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns, whose doc_id names their component.

    One document of each group stays, the one with the smallest doc_id. Rows that share a
    doc_id are one document; rows without a doc_id cannot be named and stay.
    """
    dropped = (simhash_components(docs, words_per_shingle, max_bits)
               .where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
