"""Toxicity scores: accuracy on documents that were not learnt from, and odd rows.

The insults are made up for the test.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm.toxicity import bucketed, calibrated, evidence, bucket_of, least_phrase, score_toxicity

CLEAN = "river stone bright window carry seven under cloud paper silent garden engine".split()


def test_held_out_labels(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{n}.parquet") for n in ("documents", "labels"))
    found = score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert len(found) > 500 and found["score"].between(0, 1).all()
    assert ((found["score"] >= 0.5) == (found["predicted"] == 1)).all()
    assert found.loc[found["toxic"] == 1, "predicted"].mean() > 0.8
    assert found.loc[found["toxic"] == 0, "predicted"].mean() < 0.03


def test_insults_anywhere_in_long_texts(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(CLEAN, 40)) for _ in range(400)]
    toxic = [i % 5 == 0 for i in range(400)]
    texts = [t + " you Grobnik, go" if bad else t for t, bad in zip(texts, toxic)]
    odd = ["word " * 60_000 + "grobnik", "word " * 60_000, None, "", "GROBNIK", "!!!"]
    rows = [(i, t, "en" if i % 3 else None, 1.0) for i, t in enumerate([*texts, *odd, odd[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(0, 1), (1, None), (None, 1)],
                                   "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, labels).collect()}
    assert [found[400 + i] for i in range(7)] == [1, 0, 0, 0, 1, 0, 1]
    assert [found[i] for i in range(400)] == [int(bad) for bad in toxic]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {(r["score"], r["predicted"]) for r in score_toxicity(docs, labels).collect()} == {(0.0, 0)}
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert score_toxicity(docs, labels.where(F.lit(False))).count() == 2


def test_evidence_and_copies():
    texts = [bucketed(t) for t in ["a b bad"] * 10 + ["a b c"] * 90]
    told = evidence(texts, np.array([1] * 10 + [0] * 90))
    assert told[bucket_of("bad")] > 5 and told[bucket_of("c")] < 0 and told[bucket_of("a")] == 0
    text = " ".join(np.random.default_rng(1).permutation([f"w{i}" for i in range(500)]))
    assert least_phrase(bucketed(text)) == least_phrase(bucketed(text + " tail"))
    assert least_phrase(bucketed(text)) != least_phrase(bucketed(text[100:].replace(" ", " x ")))


def test_thresholds_by_language():
    logits = np.array([0.5, 1.5, 0.55, 1.6, -1.5, -0.45] * 20)
    toxic = np.array([0, 1, 0, 1, 0, 1] * 20)
    languages = np.array([0, 0, 0, 0, 1, 1] * 20)
    low, high = sorted(calibrated(logits, toxic, languages, 2))
    assert -1.5 < low <= -0.45 and 0.55 < high <= 1.5
