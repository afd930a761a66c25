"""Ranked search against a plain scorer over all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from tidemark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    held = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            score = 0
            for t in set(terms(text)) & c.keys():
                w = math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1)))
                m = 10 + 90 * c.total() * held // total
                score += w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1)]
    return out


def frame(spark, rows, name):
    return spark.createDataFrame([(*r, "x") for r in rows], f"{name} long, text string, term string")


@pytest.mark.parametrize("slice_documents, bundle_items, known_terms", [(8192, 256, 500_000), (40, 3, 500_000), (40, 3, 5)])
def test_ranking_equals_plain_scorer(spark, monkeypatch, slice_documents, bundle_items, known_terms):
    monkeypatch.setattr(ranked_search, "SLICE_DOCUMENTS", slice_documents)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", bundle_items)
    monkeypatch.setattr(ranked_search, "KNOWN_TERMS", known_terms)
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(300)] + ["The", "ÉTÉ", "été", "x_y", "don't"])
    odds = 1 / np.arange(1, len(words) + 1)

    def prose(n):
        return " ".join(rng.choice(words, n, p=odds / odds.sum()))

    docs = [(i, prose(rng.integers(1, 60))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(15)] + [(500, None), (501, ""), (502, " -- "), (None, docs[7][1]),
                                                           (3, docs[3][1]), (3, docs[4][1]), (503, "w5 " * 30_000)]
    items = [(i, prose(12)) for i in range(9)] + [(20, docs[7][1]), (21, None), (22, "unheard"), (23, docs[7][1]), (23, docs[9][1])]
    got = ranked_search.search(frame(spark, docs, "doc_id"), frame(spark, items, "item_id"), 5).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_ranking(docs, items, 5), key=str)


def test_empty_tables(spark):
    some, none = [(1, "one two")], []
    for docs, items in ((some, none), (none, some), ([(1, None)], some)):
        assert ranked_search.search(frame(spark, docs, "doc_id"), frame(spark, items, "item_id")).count() == 0


def test_tables(spark):
    docs, items = (spark.read.parquet(f"{data_dir('sf0.01')}/{n}.parquet") for n in ("documents", "benchmark"))
    got = ranked_search.search(docs, items).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(
        [(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], 10))
