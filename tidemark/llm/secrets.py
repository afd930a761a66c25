"""Secrets in source code, configuration and prose, by assignment-aware lexing.

Fixed rules find the sure cases: values assigned to names like ``password``, access key
ids and long hexadecimal strings. Beyond them, every ``name = value`` or ``name: value``
is read as a pair of a name and literals. Names used as values are followed to the
literals they stand for, so ``KEY = "..."`` counts as sensitive once ``token = KEY``
appears. Settings files leave most values unquoted: what fills the rest of a line is a
literal too, unless it is a name assigned before or an expression. A literal is reported
if a name it reaches is sensitive enough for how random the literal looks.
"""

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_texts

Span = tuple[str, int, int]

RULE_KINDS = ("assign", "access", "hex")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

NAMED = "named"
SIGN = re.compile(r"=>|:=|=(?![=:])|:(?![=:/])")
NAME_BEFORE = re.compile(r"""([A-Za-z_$][\w$.-]*)["']?\]?[?!]?[\x20\t]*\Z""", re.ASCII)
# The type in "name: type = value", such as str | None, Map<String, String> or &'static str.
TYPE = r"""(?>&?(?:'\w{1,40}\x20)?(?:["']?[A-Za-z_$][\w$.:]{0,80}["']?)?(?:[<\[(][^\n=]{0,80}[>\])])?[?!]?)"""
TYPED = re.compile(rf"[\x20\t]*+{TYPE}(?:[\x20\t]*+[|&][\x20\t]*+{TYPE})*+[\x20\t]*+(?==(?![=>:])[\x20\t]*+[^\s#;])", re.ASCII)
QUOTED = re.compile(r'''[\x20\t]*(?:"([^"\n]*)"|'([^'\n]*)')''')
NAME_AFTER = re.compile(r"[\x20\t]*([A-Za-z_$][\w$.]*)", re.ASCII)
PLUS = re.compile(r"[\x20\t]*\+")
BLANKS = re.compile(r"[\x20\t]*")
SPACE = re.compile(r"\s|\Z")
LINE_DONE = re.compile(r"[\x20\t\r]*(?:\n|\Z|[#;]|//)")      # the end of a line or a comment
CALL = re.compile(r"[A-Za-z_$][\w$.]*[(\[{]", re.ASCII)
MEMBER = re.compile(r"[A-Za-z_$]+(?:\.[A-Za-z_$]+)+")
NAME_CHARS = 100

# How surely a word in a name marks its value as secret.
SENSITIVE_WORDS = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9, "credential": 0.9,
                   "credentials": 0.9, "passphrase": 1.0, "apikey": 1.0, "auth": 0.7, "private": 0.7, "key": 0.6,
                   "signature": 0.5, "cert": 0.5, "dsn": 0.6}
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|dummy|xxxx|\*\*\*|\$\{|%\(|<.*>|localhost|^https?://[^@]*$")
LEAST_CHARS = 8
THRESHOLD = 0.5


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed rules, by place; a match that fails its length check is dropped."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], RULE_KINDS.index(s[0])))


def assignments(text: str) -> list[tuple[str, list[tuple[int, int] | str]]]:
    """(name, values) in order of appearance; a value is a literal's place or a name.

    The value of ``name: type = value`` belongs to the name. If the word in the type's
    place marks a secret, as in ``env: API_KEY=...``, it belongs to that word too.
    """
    found, known = [], set()
    declared, declared_at = "", -1          # the last typed name, and the place of its sign
    word_end, fills_line = -1, False        # of the word at hand, which may hold many signs
    for sign in SIGN.finditer(text):
        name = NAME_BEFORE.search(text[max(0, sign.start() - NAME_CHARS):sign.start()])
        names = [name[1]] if name else []
        if sign.start() == declared_at:
            names = [declared, *(n for n in names if name_weight(n))]
        if not names:
            continue
        typed = TYPED.match(text, sign.end()) if sign[0] == ":" else None
        if typed:
            declared, declared_at = names[0], typed.end()
            continue
        values, at = _quoted_and_names(text, sign.end())
        if all(isinstance(v, str) for v in values):
            start = BLANKS.match(text, sign.end()).end()
            if start > word_end:
                word_end = SPACE.search(text, start).start()
                fills_line = bool(LINE_DONE.match(text, word_end))
            end = word_end - (text[word_end - 1] in ",;")
            own = {n.rpartition(".")[2] for n in names}
            named = at == end and any(v in known or v in own for v in values)
            # A value with spaces is never random enough, so only single words are read.
            if fills_line and start < end and not named and not _is_expression(text, start, end):
                values = [(start, end)]
        if values:
            found += [(n, values) for n in names]
            known.update(names)
    return found


def _is_expression(text: str, start: int, end: int) -> bool:
    """Whether a word is a call, a lookup or a member of an object."""
    return bool(text[end - 1] in ")]}" and CALL.match(text, start, end) or MEMBER.fullmatch(text, start, end))


def _quoted_and_names(text: str, at: int) -> tuple[list[tuple[int, int] | str], int]:
    """Quoted literals and names from ``at`` on, joined by plus signs, and where they end."""
    values: list[tuple[int, int] | str] = []
    while True:
        literal = QUOTED.match(text, at)
        other = None if literal else NAME_AFTER.match(text, at)
        if literal:
            values.append(literal.span(1 if literal[1] is not None else 2))
        elif other:
            values.append(other[1])
        else:
            return values, at
        at = (literal or other).end()
        more = PLUS.match(text, at)
        if not more:
            return values, at
        at = more.end()


def name_weight(name: str) -> float:
    """How surely a name in snake, kebab, dotted or camel case marks a secret."""
    words = re.findall(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+", name)
    return max((SENSITIVE_WORDS.get(w.lower(), 0.0) for w in words), default=0.0)


def randomness(literal: str) -> float:
    """0 for words and placeholders, towards 1 for long strings of mixed characters."""
    if len(literal) < LEAST_CHARS or " " in literal.strip() or PLACEHOLDER.search(literal):
        return 0.0
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    classes = sum(any(f(c) for c in counts) for f in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    return min(1.0, bits / 4) * (0.4 + 0.2 * min(classes, 3))


def named_spans(text: str, taken: list[Span]) -> list[Span]:
    """Literals that reach a sensitive name, clear of ``taken``."""
    if "=" not in text and ":" not in text:
        return []
    stands_for: dict[str, set[tuple[int, int]]] = {}
    weights: dict[tuple[int, int], float] = {}
    for name, values in assignments(text):
        places = {p for v in values for p in (stands_for.get(v, ()) if isinstance(v, str) else (v,))}
        stands_for[name] = places
        weight = name_weight(name)
        if weight:
            for place in places:
                weights[place] = max(weight, weights.get(place, 0.0))
    out, free = [], 0
    for (start, end), weight in sorted(weights.items()):
        if (start >= free and weight * randomness(text[start:end]) >= THRESHOLD
                and not any(a < end and start < b for _, a, b in taken)):
            out.append((NAMED, start, end))
            free = end
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its spans, an array of (kind, start, end).

    Places are code points, the end exclusive. Spans of the fixed rules may overlap each
    other; those found by name do not overlap them. Null and empty texts have none.
    Repeated rows are searched alike, extra columns are ignored, and an empty table gives
    an empty result.
    """
    def read(texts: list[str]) -> dict[str, list]:
        out = []
        for text in texts:
            sure = rule_spans(text)
            out.append(sorted(sure + named_spans(text, sure), key=lambda s: (s[1], (*RULE_KINDS, NAMED).index(s[0]))))
        return {"spans": out}

    return map_texts(docs, read, "spans array<struct<kind: string, start: int, end: int>>")


def secrets_digest(spans: DataFrame) -> DataFrame:
    """Counts of the rule kinds and the spans as text (kind:start:end, comma-joined)."""
    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, RULE_KINDS),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != NAMED)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
