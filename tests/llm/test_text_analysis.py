"""Language, personal data and secrets. All names, numbers and keys are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import pii, secrets
from tidemark.llm.language_id import identify_languages, keep_identified


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    both = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(both) > 200 and (both["lang"] == both["lang_pred"]).mean() > 0.97
    assert both["score"].between(0, 1).all()


def test_texts_without_language(spark):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(
        ["the cat sat on the mat", None, "", "123 ½ --", "le chat", "x" * 70000])], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["en", "und", "und", "und", "en", "en"]
    assert found[1]["score"] == 0
    assert sorted(r["doc_id"] for r in keep_identified(docs).collect()) == [0, 4, 5]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in identify_languages(unlabelled).collect()} == {"und"}
    assert sorted(r["doc_id"] for r in keep_identified(unlabelled).collect()) == [0, 4, 5]
    assert identify_languages(docs.limit(0)).count() == 0


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_personal(text):
    spans = []
    for kind, pattern in PERSONAL.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) <= 255,
                    "card": 13 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((kind, *m.span()))
    return spans


def test_personal_rules_equal_plain_patterns():
    rng = np.random.default_rng(4)
    for _ in range(5000):
        text = "".join(rng.choice(list("0123456789.+- ()@ab%_"), rng.integers(0, 80)))
        assert pii.rule_spans(text) == brute_personal(text)


def test_personal_data_and_redaction(spark):
    docs = frame(spark, ["é mail a.b@c.org, card 4111 1111 1111 1111", "tel: (555) 010-1234 today", None, "",
                         "order 2024-05-12, page 120-134, total 1299.99", "9" * 60000])
    found = {r["doc_id"]: r for r in pii.personal_data_digest(pii.find_personal_data(docs)).collect()}
    assert found[0]["spans"] == "email:7:16,card:23:42" and found[0]["n_card"] == 1
    assert found[1]["spans"] == "local_phone:5:19" and found[1]["n_phone"] == 0
    assert [found[i]["spans"] for i in (2, 3, 4, 5)] == [""] * 4
    clean = {r["doc_id"]: r["text"] for r in pii.redact_personal_data(docs).collect()}
    assert clean[0] == "é mail <email>, card <card>" and clean[2] is None and clean[5] == "9" * 60000
    assert pii.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("before, number, after", [
    ("Mon tél: ", "06 12 34 56 78", " merci"), ("téléphone ", "01.23.45.67.89", ""), ("mi móvil es ", "612 34 56 78", "."),
    ("teléfono: ", "912 345 678", " hoy"), ("call ", "1-800-555-0199", " today"), ("phone: ", "(555) 010-1234", ""),
])
def test_national_phones_are_found_whole(before, number, after):
    text = before + number + after
    assert ("local_phone", len(before), len(before) + len(number)) in pii.proposals(text)
    assert pii.model_spans(text, pii.rule_spans(text), *pii.span_model()) == [("local_phone", len(before), len(before) + len(number))]


def brute_secrets(text):
    """The fixed rules tried at every place, one kind after the other."""
    name = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = []
    for order, (kind, pattern, least) in enumerate([("assign", name, 12), ("access", re.compile(r"AKIA[A-Z0-9]+"), 18),
                                                    ("hex", re.compile(r"[0-9a-f]+"), 16)]):
        at = 0
        while at < len(text):
            match = pattern.match(text, at)
            if match and len(match[1] if kind == "assign" else match[0]) >= least:
                spans.append((at, order, (kind, *match.span())))
            at = match.end() if match else at + 1
    return [span for *_, span in sorted(spans)]


def test_secret_rules_equal_plain_search():
    rng = np.random.default_rng(6)
    parts = ["token", "Secret", "api_key", "APIKEY", "passwd", "AKIA", "=", ":", " ", '"', "'", "é", "0123456789abcdef", "ABCDEFGH12345678",
             "deadbeef", "x", "_", "K", "\n", "."]
    for _ in range(5000):
        text = "".join(rng.choice(parts, rng.integers(0, 25)))
        assert secrets.rule_spans(text) == brute_secrets(text)


@pytest.mark.parametrize("text, literals", [
    ('BASE = "Zx9$kQ2!mmPl04"\nconn.password = BASE', ["Zx9$kQ2!mmPl04"]),
    ('db_pwd: "hunter2A9x!Qz"', ["hunter2A9x!Qz"]),
    ('title = "Zx9$kQ2!mmPl04"', []),
    ('client_secret = "${FROM_ENVIRONMENT}"', []),
    ("plain prose: nothing here", []),
    ("# .env\nexport AWS_SECRET_ACCESS_KEY=/Zx9+kQ2mmPl04/Ab=\nMODE=production", ["/Zx9+kQ2mmPl04/Ab="]),
    ("[db]\r\ndb_pwd = hunter2A9x!Qz ; made up\r\nport = 5432\r\n", ["hunter2A9x!Qz"]),
    ("db.passphrase=hunter2A9x!Qz", ["hunter2A9x!Qz"]),
    ("app:\n  client_credentials: Zx9$kQ2!mmPl04  # made up\n  auth: required", ["Zx9$kQ2!mmPl04"]),
    ("BASE=Zx9$kQ2!mmPl04\nauth_key = BASE", ["Zx9$kQ2!mmPl04"]),
    ("self.auth_key = auth_key\ncredentials = load_credentials(path)\nauth_key = settings.service_auth_key;", []),
    ('salt: str = "Ab3$kQ2!mmPl77"\napi_key: str = "Zx9$kQ2!mmPl04"\ndb_pwd: str | None = "hunter2A9x!Qz"\ntoken: str',
     ["Zx9$kQ2!mmPl04", "hunter2A9x!Qz"]),
    ("private apiKey?: string = 'Zx9$kQ2!mmPl04';\nval dbPwd: String = \"hunter2A9x!Qz\"", ["Zx9$kQ2!mmPl04", "hunter2A9x!Qz"]),
    ('const AUTH_KEY: &\'static str = "Zx9$kQ2!mmPl04";\nlet title: Option<&str> = "hunter2A9x!Qz";', ["Zx9$kQ2!mmPl04"]),
    ("env: DB_PWD=hunter2A9x!Qz\nclient_credentials: Zx9+kQ2mmPl04/Ab=", ["hunter2A9x!Qz", "Zx9+kQ2mmPl04/Ab="]),
])
def test_literals_by_name(text, literals):
    assert [text[a:b] for _, a, b in secrets.named_spans(text, [])] == literals


def test_secret_digest(spark):
    docs = frame(spark, ["token = 'abcdefabcdef1234'", "AKIA" + "Q" * 14, "AKIA" + "Q" * 13, None, "secret: short"])
    found = {r["doc_id"]: r for r in secrets.secrets_digest(secrets.find_secrets(docs)).collect()}
    assert found[0]["spans"] == "assign:0:25,hex:9:25"
    assert found[1]["spans"] == "access:0:18"
    assert [found[i]["spans"] for i in (2, 3, 4)] == [""] * 3
    assert secrets.find_secrets(docs.limit(0)).count() == 0
