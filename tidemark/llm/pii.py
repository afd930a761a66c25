"""Personal data: rules for the sure cases, candidate gradient boosting for the rest.

E-mail addresses, IP addresses, card numbers and international phone numbers follow
fixed rules and are always reported. Broad generators then propose further spans, which
may overlap: national phone numbers, identity numbers, bank accounts and device
addresses. Boosted trees score each proposal by its form and the words before it, and a
threshold per kind, set on held-out examples, selects those to report. Of overlapping
spans the most probable one stays.

The trees learn from examples made up here by :func:`example_candidates`: personal
formats, and look-alikes such as dates, prices, versions and order numbers.
"""

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.boosting import BoostedTrees, boost
from tidemark.llm.texts import map_texts

Span = tuple[str, int, int]

RULE_KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Digits that start no address are consumed whole, so long runs of digits take linear time.
ADDRESS = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

MODEL_KINDS = ("local_phone", "id_number", "bank_account", "device")
GENERATORS = {
    "id_number": re.compile(r"(?<![\w.-])[0-9]{2,4}[\x20-][0-9]{2}[\x20-][0-9]{3,6}(?![\w-]|\.[0-9])"),
    "bank_account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
    "device": re.compile(r"\b[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}\b"),
}
GROUP = re.compile(r"[0-9]++")
BETWEEN_GROUPS = re.compile(r"\)?[\x20./-]?\(?")
NO_PHONE_BEFORE, NO_PHONE_AFTER = re.compile(r"[\w.+-]"), re.compile(r"[\w-]|\.[0-9]")
PHONE_DIGITS = 7, 15
SCORED_AT_ONCE = 4096       # proposals of one text
# Words that announce personal data, and words that announce other numbers.
CUES = {
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "cell", "tél", "appel", "móvil", "llam"),
    "id_number": ("ssn", "social", "passport", "identity", "tax id"),
    "bank_account": ("iban", "account", "bank"),
    "device": ("mac", "device", "hardware"),
}
OTHER_CUES = ("order", "invoice", "version", "isbn", "page", "date", "price", "total", "chapter", " on ", "code")
CONTEXT_CHARS = 24


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> list[Span]:
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            spans.append(("email", start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    return spans


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed rules, by kind and place; a match that fails its check is dropped."""
    spans = _emails(text)
    if not DIGIT.search(text):
        return spans
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Form of a proposed span and the words before it, as numbers."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start].lower()
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    return [MODEL_KINDS.index(kind), sum(groups), len(groups), groups[0] if groups else 0, groups[-1] if groups else 0,
            span.count("-"), span.count("."), span.count(" "), span.count("/"), span[0] == "(", span.count(":"),
            any(c in before for c in CUES[kind]), any(c in before for c in OTHER_CUES),
            bool(groups) and len(groups) > 1 and (1900 <= int(re.findall(r"[0-9]+", span)[0][:4]) <= 2099),
            text[end:end + 1] in ("%", "$", "€"), text[start - 1:start] in ("$", "€", "#", "§"),
            span.lstrip("(")[:1] == "0", any(map(str.isdigit, text[max(0, start - 2):start])),
            any(map(str.isdigit, text[end:end + 2]))]


def national_phones(text: str) -> Iterator[Span]:
    """Every row of neighbouring digit groups, however many, with 7 to 15 digits in all."""
    groups = [m.span() for m in GROUP.finditer(text)]
    for first, (start, _) in enumerate(groups):
        digits, last = 0, start
        for n in range(first, len(groups)):
            a, b = groups[n]
            digits += b - a
            if digits > PHONE_DIGITS[1] or not BETWEEN_GROUPS.fullmatch(text, last, a):
                break
            last = b
            begin = start - (text[start - 1:start] == "(" and ")" in text[start:b])
            if (digits >= PHONE_DIGITS[0] and not NO_PHONE_AFTER.match(text, b)
                    and not NO_PHONE_BEFORE.match(text[max(0, begin - 1):begin])):
                yield "local_phone", begin, b


def proposals(text: str) -> Iterator[Span]:
    yield from national_phones(text)
    for kind, pattern in GENERATORS.items():
        for m in pattern.finditer(text):
            yield kind, *m.span()


def example_candidates(count: int, seed: int = 3) -> list[tuple[str, Span, bool]]:
    """Made-up sentences with one proposed span each, and whether it is personal."""
    draw = random.Random(seed)
    forms = {
        "local_phone": ["(###) ###-####", "###-###-####", "0### ######", "0## #### ####", "###.###.####",
                        "0# ## ## ## ##", "0#.##.##.##.##", "6## ## ## ##", "9## ### ###", "6########", "1-8##-###-####", "1 ### ### ####"],
        "id_number": ["###-##-####"],
        "bank_account": ["DE## #### #### #### #### ##", "FR###################", "ES## #### #### #### ####"],
        "device": ["##:##:##:##:##:##", "##-##-##-##-##-##"],
    }
    others = ["20##-##-####", "##.##.20##", "20##/##/##", "####.##", "###-###", "## ### ###", "####-####", "## ## ####",
              "#### #### ####", "########", "20## - 20##", "20##-##-##", "### ####", "20##-##-## ##", "#### #### #### ####",
              "1# 2# 3# 4# 5#", "# # # # # # # #", "1## 2## 3##", "# ### ###", "#.#.#.#.#.#.#",
              "978-#-##-######-#", "0.## 0.## 0.##", "#.## #.## #.## #.##", "1# 1# 2# 3# 4# #"]
    made = []
    while len(made) < count:
        kind, personal = draw.choice(MODEL_KINDS), draw.random() < 0.5
        form = draw.choice(forms[kind] if personal else others)
        cue = draw.choice(CUES[kind] if personal else OTHER_CUES) if draw.random() < 0.8 else draw.choice(["the", "at", "see"])
        body = re.sub("#", lambda _: str(draw.randrange(10)), form)
        ends = ["today.", "and so on", ""] + ["## times", "0# ## ##"] * (kind == "local_phone")
        end = re.sub("#", lambda _: str(draw.randrange(10)), draw.choice(ends))
        text = f"{draw.choice(['Please note', 'My', 'And', 'In'])} {cue.strip()}{draw.choice([' ', ': ', ' is '])}{body} {end}"
        made += [(text, s, personal and s[0] == kind and text[s[1]:s[2]] == body) for s in proposals(text)
                 if not personal or s[0] == kind or text[s[1]:s[2]] != body]
    return made


@lru_cache(maxsize=1)
def span_model(examples: int = 8000, precision: float = 0.98) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees, and for each kind the lowest threshold that reaches ``precision`` on
    the third of the examples that was not learnt from."""
    made = example_candidates(examples)
    x = np.array([features(s[0], t, s[1], s[2]) for t, s, _ in made], float)
    y = np.array([truth for *_, truth in made], float)
    held = np.arange(len(y)) % 3 == 0
    model = boost(x[~held], y[~held])
    chance = model.probability(x[held])
    limits = {}
    for n, kind in enumerate(MODEL_KINDS):
        own = x[held][:, 0] == n
        ranked = np.argsort(-chance[own], kind="stable")
        right = np.cumsum(y[held][own][ranked]) / np.arange(1, len(ranked) + 1)
        good = np.flatnonzero(right >= precision)
        limits[kind] = max(0.5, float(chance[own][ranked][good[-1]])) if len(good) else 1.1
    return model, limits


def model_spans(text: str, taken: list[Span], model: BoostedTrees, limits: dict[str, float]) -> list[Span]:
    """Proposals that the trees select, clear of each other and of ``taken``.

    A proposal may hold a taken span whole and go beyond it, as the phone number
    01.23.45.67.89 does, which begins like an address.
    """
    if not DIGIT.search(text):
        return []
    proposed, likely = proposals(text), []
    while found := list(islice(proposed, SCORED_AT_ONCE)):
        chance = model.probability(np.array([features(k, text, a, b) for k, a, b in found], float))
        likely += [(-p, s[1], s) for p, s in zip(chance, found) if p >= limits[s[0]]]
    if not likely:
        return []
    chosen: list[Span] = []
    covered, sure = np.zeros(len(text), bool), np.zeros(len(text) + 2, bool)    # sure: from place 1
    for _, a, b in taken:
        sure[a + 1:b + 1] = True
    for *_, span in sorted(likely):
        a, b = span[1:]
        cuts = sure[a:a + 2].all() or sure[b:b + 2].all() or sure[a + 1:b + 1].all()
        if not cuts and not covered[a:b].any():
            covered[a:b] = True
            chosen.append(span)
    order = {k: i for i, k in enumerate(MODEL_KINDS)}
    return sorted(chosen, key=lambda s: (order[s[0]], s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its spans, an array of (kind, start, end, rule).

    Places are code points, the end exclusive; ``rule`` marks spans of the fixed rules.
    Spans come by kind and then by place. Null and empty texts have none. Repeated rows
    are searched alike, extra columns are ignored, and an empty table gives an empty result.
    """
    model, limits = span_model()

    def read(texts: list[str]) -> dict[str, list]:
        out = []
        for text in texts:
            sure = rule_spans(text)
            out.append([(*s, True) for s in sure] + [(*s, False) for s in model_spans(text, sure, model, limits)])
        return {"spans": out}

    return map_texts(docs, read, "spans array<struct<kind: string, start: int, end: int, rule: boolean>>")


def personal_data_digest(spans: DataFrame) -> DataFrame:
    """Counts of the rule kinds and the spans as text (kind:start:end, comma-joined)."""
    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    sure = F.filter("spans", lambda s: s["rule"])
    def count(kind: str):
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, RULE_KINDS), F.sha2(joined(sure), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind that starts first.
    """
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in text replaced; null texts stay null."""
    model, limits = span_model()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            sure = rule_spans(text)
            found = sure + model_spans(text, sure, model, limits)
            return redact(text, found) if found else text
        return texts.map(one, na_action="ignore")

    return docs.withColumn("text", clean(F.col("text").cast("string")))
