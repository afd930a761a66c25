"""Exact, near and passage-level duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tidemark.llm.blocks import join_groups
from tidemark.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.simhash_dedup import drop_near_duplicates, gray_rank, linked_rows, simhash_components

WORDS = "river stone bright window carry seven under cloud paper silent garden engine".split()


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def frame(spark, rows):
    """Documents with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, task string")


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 300)
    return [(1, long), (2, long.replace(" ", "\n", 3)), (3, long + " tail"), (4, None), (5, ""), (6, " "),
            (7, "one two"), (8, "One Two"), (9, prose(2, 80)), (10, prose(3, 90) + " " + long[100:700]),
            (11, prose(4, 400)), (12, "é" * 500), (13, "é" * 500), (13, "é" * 500), (None, long), (14, "a" * 450)]


def test_exact_groups(spark, rows):
    got = sorted(map(tuple, exact_duplicates(frame(spark, rows)).collect()), key=str)
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    expected, seen = [], set()
    for (doc_id, _), text in zip(rows, texts):
        ids = [i for (i, _), t in zip(rows, texts) if t == text and i is not None]
        first = doc_id == min(ids) and (doc_id, text) not in seen
        seen.add((doc_id, text))
        expected.append((doc_id, min(ids), texts.count(text), first, hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(expected, key=str)


def test_one_copy_stays_with_all_columns(spark, rows):
    docs = frame(spark, rows)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 6, 7, 8, 9, 10, 11, 12, 14]


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_components(spark, rows):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_components(frame(spark, rows)).collect()}
    ids = [i for i, _ in rows if i is not None]
    bits = {i: brute_fingerprint(t) for i, t in rows if i is not None}
    component = {i: i for i in ids}
    for _ in ids:
        component = {i: min(component[j] for j in ids if (bits[i] ^ bits[j]).bit_count() <= 4) for i in ids}
    assert {i: got[i] for i in ids} == {i: (f"{bits[i]:016x}", component[i]) for i in ids}
    assert got[None][1] == component[1]


def test_one_near_duplicate_stays(spark, rows):
    docs = frame(spark, [r for r in rows if r[0] is not None])
    left = {r["doc_id"] for r in drop_near_duplicates(docs).collect()}
    assert left == {r["component_id"] for r in simhash_components(docs).collect()}


def test_index_finds_all_links_within_groups():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = rng.choice(centres, 600)
    for _ in range(3):
        codes ^= np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)
    groups = rng.integers(0, 3, 600)
    order = np.lexsort((gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    near = (np.bitwise_count(codes[:, None] ^ codes[None]) <= 4) & (groups[:, None] == groups[None])
    expected = np.arange(600)
    for _ in range(600):
        expected = np.where(near, expected[None], 600).min(axis=1)
    assert (linked_rows(codes, groups, 4) == expected).all()


def test_repeated_passages(spark, rows):
    rows = rows + [(20, "b" + "xy" * 900), (21, prose(9, 500))]
    texts, counts = [(t or "").encode() for _, t in rows], Counter()
    for t in texts:
        counts.update(t[i:i + 400] for i in range(len(t) - 399))
    expected = []
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - 399):
            if counts[t[i:i + 400]] > 1:
                gone[i + 1:i + 401] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        expected.append((doc_id, len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    got = [(*r[:4], bytes(r[4])) for r in remove_repeated_passages(frame(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    empty = frame(spark, [])
    for operator in (exact_duplicates, drop_exact_duplicates, simhash_components, remove_repeated_passages):
        assert operator(empty).count() == 0


def test_large_groups_are_joined_in_parts(spark):
    rows = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, null, if(id % 3 = 1, 7, id)) as key")
    facts = rows.groupBy("key").count().selectExpr("key", "count as n", "key * 2 as twice")
    joined = join_groups(rows, facts, ["key"], "n", 30_000, ["id"])
    assert joined.where("twice = key * 2 and n = if(key = 7, 10000, 1)").count() == joined.count() == 20_000
