"""Tokens, packing, perspectives and vector search. All dialogues are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.packing import Capacity, best_fit, pack_documents
from tidemark.llm.perspectives import rotate_perspectives
from tidemark.llm.piece_tokenizer import decode_documents, encode_documents
from tidemark.llm.vector_search import nearest_vectors

TEXTS = ["The river's 3 stones, BRIGHT windows!", None, "", "straße ÉTÉ naïve... ok?!", "é <|endoftext|> ΟΔΟΣ", "a  b\n\tc",
         "word " * 5000, "日本語 text", "x" * 3000, "a" + " " * 20_000 + "b",
         "page\x1ctwo \x1d three\x1e\x1f\x85four\u2028five\xa0six \x1f"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int")


def test_packing(spark, docs):
    file = tokenizer_file("word_bpe_49k.json")
    tokenizer, expected = Tokenizer.from_str(file), []
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for n, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at:at + 4096]
            expected.append((i, n, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    got = pack_documents(docs, file).toPandas().sort_values(["doc_id", "piece"])
    assert list(got.iloc[:, :5].itertuples(index=False, name=None)) == expected
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == list(rows["length"].cumsum() - rows["length"])
        assert rows["length"].sum() <= 4096
    assert got["sequence_id"].nunique() == -(-got["length"].sum() // 4096)
    assert pack_documents(docs.limit(0), file).count() == 0


@pytest.mark.parametrize("choose", ["norm", "dot"])
def test_every_capacity_holds(choose):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    capacity = Capacity(tokens=100, documents=4, attention=6000, choose=choose, weights=(1, 1, 1))
    lengths = lengths[lengths ** 2 <= capacity.attention]
    place = best_fit(lengths, capacity)
    assert np.bincount(place, lengths).max() <= 100
    assert np.bincount(place).max() <= 4
    assert np.bincount(place, lengths ** 2).max() <= 6000


def test_piece_ids_equal_the_library_and_decode(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = {r["doc_id"]: r for r in decode_documents(encode_documents(docs, model), model).collect()}
    assert [rows[i]["ids"] for i in range(len(TEXTS))] == [library.encode(t or "") for t in TEXTS]
    assert [rows[i]["text"] for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    assert encode_documents(docs.limit(0), model).count() == 0


def plain_perspectives(turns):
    """(dialogue, speaker) to the rendered text and its trained pieces, turn by turn."""
    out = {}
    said = sorted({(c, t, r or "unknown", w or "") for c, t, r, w in turns}, key=lambda s: (str(s[0]), s[1], s[2], s[3]))
    for dialogue, me in {(s[0], s[2]) for s in said if s[2] != "system"}:
        text, trained = "", []
        for _, _, speaker, words in (s for s in said if s[0] == dialogue):
            named = "user name=" + re.sub(r"[^\w-]+", "_", speaker)
            text += f"<|im_start|>{speaker if speaker == 'system' else 'assistant' if speaker == me else named}\n"
            text += words + "<|im_end|>\n"
            trained += [words + "<|im_end|>\n"] if speaker == me else []
        out[dialogue, me] = text, trained
    return out


def test_perspectives_equal_plain_rendering(spark):
    rng = np.random.default_rng(8)
    names = ["Ann", "Bo B", "system", None, "Zoë-2", "a/b"]
    turns = [(int(rng.integers(0, 12)), int(rng.integers(0, 700)), names[rng.integers(0, 6)],
              None if rng.random() < 0.1 else f"words {rng.integers(0, 50)}") for _ in range(900)]
    turns += turns[:50]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, part string")
    got = {}
    for r in sorted(rotate_perspectives(frame).collect(), key=lambda r: r["part"]):
        text, trained = got.setdefault((r["conv_id"], r["perspective"]), ("", []))
        at = 0
        for run in r["mask"]:
            if run["train"]:
                trained.append(r["text"][at:at + run["chars"]])
            at += run["chars"]
        got[r["conv_id"], r["perspective"]] = text + r["text"], trained
    assert got == plain_perspectives(turns)


def test_perspectives(spark):
    turns = spark.createDataFrame([
        (1, 1, "Ann", "Hi"), (1, 0, "system", "Be kind."), (1, 2, "Bo B", None), (1, 1, "Ann", "Hi"),
        (1, 300, "Ann", "Bye"), (2, 0, "system", "Alone"), (None, None, None, "Who?")],
        "conv_id long, turn long, role string, text string")
    rows = {(r["conv_id"], r["perspective"], r["part"]): r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "Ann", 0), (1, "Ann", 1), (1, "Bo B", 0), (1, "Bo B", 1), (None, "unknown", 0)}
    ann = rows[1, "Ann", 0]
    assert ann["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                           "<|im_start|>user name=Bo_B\n<|im_end|>\n")
    at, trained = 0, []
    for run in ann["mask"]:
        trained += [ann["text"][at:at + run["chars"]]] if run["train"] else []
        at += run["chars"]
    assert at == len(ann["text"]) and trained == ["Hi<|im_end|>\n"]
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 0.2, (400, 16)), 1).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 16), (951, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(float) * 256).astype(np.int64)
    expected = []
    for q in range(0, 400, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        expected += [(q, n + 1, i, score[i]) for n, i in enumerate(best)]
    got = nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == expected
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
    repeated = frame.union(frame.where("vec_id = 50")).union(frame.where("vec_id = 50"))
    got = nearest_vectors(repeated, F.col("vec_id") == 50).collect()
    assert sorted(map(tuple, got)) == [e for e in expected if e[0] == 50]
    second = frame.where("vec_id = 100").withColumn("vec_id", F.lit(50).cast("long"))
    got = nearest_vectors(frame.union(second), F.col("vec_id") == 50).collect()
    score = np.maximum(whole @ whole[50], whole @ whole[100])
    best = [i for i in np.lexsort((np.arange(400), -score)) if i != 50][:5]
    assert sorted(map(tuple, got)) == [(50, n + 1, i, score[i]) for n, i in enumerate(best)]
