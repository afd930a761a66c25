"""The corpus pipeline from documents to packed sequences. All texts are made up for the test."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tidemark.llm.jobs import tokenizer_file

WORDS = "river stone bright window carry seven under cloud paper silent garden engine".split()


def decoded(packed) -> dict[int, int]:
    """Tokens of each document in the packed sequences."""
    return packed.groupby("doc_id")["length"].sum().to_dict()


def test_each_stage_takes_effect(spark, tmp_path):
    text = " ".join(np.random.default_rng(1).choice(WORDS, 200))
    others = [" ".join(np.random.default_rng(i).choice(WORDS, 60)) for i in range(10, 16)]
    rows = [(1, text), (2, text.replace(" ", "  ")), (3, text + " tail"), (4, None), (5, "123 -- 456"),
            (6, "write to jo@made-up.org about " + others[0]), *[(10 + i, t) for i, t in enumerate(others[1:])]]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = {1: text, 6: "write to <email> about " + others[0], **{10 + i: t for i, t in enumerate(others[1:])}}
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    assert decoded(packed) == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in kept.items()}


def test_tables_pass_through(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    packed = corpus_pipeline.run(spark, data_dir("sf0.001")).toPandas()
    assert 0 < packed["doc_id"].nunique() < docs.count()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["length"].sum() <= 4096 and list(rows["offset"]) == list(rows["length"].cumsum() - rows["length"])
