"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has several capacities: tokens, documents and attention cost (the sum of
squared lengths). Pieces are placed from the largest down; each goes to the open sequence
that has room in every respect and whose remaining capacities, as a vector, then are
smallest by weighted norm, or fit the piece best by weighted dot product.

Pieces are dealt evenly over packing tasks of about ``TASK_TOKENS`` tokens, enough for
nearly full sequences, so the work of a task stays the same as the input grows. The few
sequences that stay part empty are packed again in a second, much smaller pass.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.texts import map_texts
from tidemark.session import ensure_checkpoint_dir

TASK_TOKENS = 8_000_000
TASK_PIECES = 100_000
REPACK_BELOW = 0.95        # share of its tokens below which a sequence is packed again
CACHED_WORDS = 1_200_000
# Python counts these as white space, tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = regex.compile(rf"[\S{SEPARATORS}]+")


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and the weight of each capacity in the choice."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    choose: str = "norm"        # or "dot"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence number of each piece; every piece must fit an empty sequence."""
    sizes = np.stack([lengths / capacity.tokens, np.full(len(lengths), 1 / capacity.documents),
                      lengths.astype(float) ** 2 / capacity.attention])
    weights, edge = capacity.weights, 1e-9
    least = sizes.min(axis=1) if len(lengths) else None
    free, names = np.empty((3, 1024)), np.empty(1024, np.int64)     # of the open sequences
    place, used, made = np.empty(len(lengths), np.int64), 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        size = sizes[:, i]
        t, d, a = free[0, :used] - size[0], free[1, :used] - size[1], free[2, :used] - size[2]
        fits = np.flatnonzero((t >= -edge) & (d >= -edge) & (a >= -edge))
        if len(fits):
            if capacity.choose == "norm":
                cost = weights[0] * t[fits] ** 2 + weights[1] * d[fits] ** 2 + weights[2] * a[fits] ** 2
            else:
                cost = -((free[:, fits] * (size * weights)[:, None]).sum(axis=0))
            at = fits[np.argmin(cost)]
        else:
            if used == len(names):
                free, names = np.concatenate([free, free], axis=1), np.concatenate([names, names])
            at, used = used, used + 1
            free[:, at], names[at] = 1.0, made
            made += 1
        free[:, at] -= size
        place[i] = names[at]
        if (free[:, at] < least - edge).any():      # no later piece fits
            used -= 1
            free[:, at], names[at] = free[:, used], names[used]
    return place


class WordIds(dict):
    """Token ids of white-space-separated words, as little-endian 32-bit bytes.

    For tokenizers that drop white space and never join tokens across it. Words of
    letters with closing punctuation skip the slow text rules: they are lower-cased and
    go to the model directly, if the tokenizer treats the probe words so.
    """

    LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    PLAIN = regex.compile(rf"([{LETTERS}{LETTERS.upper()}]+)([.,;:!?]*)")
    PROBES = ["Thé", "erhand,", "ÉTAT!?", "straße", "x", "Ñandú..."]

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        to_bytes = getattr(tokenizer.pre_tokenizer, "pre_tokenize_str", None)
        chars = self.LETTERS + ".,;:!?"
        self.spelled = {ord(c): to_bytes(c)[0][0] for c in chars} if to_bytes else {}
        self.apart = self._full("a  b\nc") == self._full("a") + self._full("b") + self._full("c")
        self.direct = bool(to_bytes) and all(self._plain(w) == self._full(w) for w in self.PROBES)

    def _full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self.model.tokenize(piece.translate(self.spelled))
        return b"".join([t.id.to_bytes(4, "little") for t in ids])

    def _plain(self, word: str) -> bytes | None:
        found = self.PLAIN.fullmatch(word)
        if not found:
            return None
        letters = found[1].lower()
        if letters == word:
            return self._piece(letters)
        return self[letters] + (self[found[2]] if found[2] else b"")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word and word[0] in ".,;:!?" and self.PLAIN.fullmatch("a" + word):
            ids = self._piece(word)
        else:
            ids = self._plain(word) if getattr(self, "direct", True) else None
        self[word] = ids = self._full(word) if ids is None else ids
        return ids

    def of_text(self, text: str) -> bytes:
        if not self.apart:
            return self._full(text)
        words = WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join([self[word] for word in words])


@lru_cache(maxsize=1)
def _word_ids(name: str, tokenizer_json: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(Tokenizer.from_str(tokenizer_json))


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and ``end_id``.

    Only documents over ``max_tokens`` are cut; their last piece may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    name, end = f"{zlib.crc32(tokenizer_json.encode()):08x}", end_id.to_bytes(4, "little")
    width = 4 * max_tokens

    def read(texts: list[str]) -> dict[str, list]:
        words = _word_ids(name, shared.value)
        pieces = []
        for text in texts:
            ids = words.of_text(text) + end
            pieces.append([(i, at // 4, (min(at + width, len(ids)) - at) // 4, zlib.crc32(ids[at:at + width]))
                           for i, at in enumerate(range(0, len(ids), width))])
        return {"pieces": pieces}

    columns = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    return map_texts(docs, read, columns).select("doc_id", F.inline("pieces"))


def _pack(pieces: DataFrame, capacity: Capacity, pass_no: int) -> DataFrame:
    """Deal ``pieces`` evenly over tasks and pack each task's share."""
    total, count = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
    tasks = max(1, -(-total // TASK_TOKENS), -(-count // TASK_PIECES))
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(tasks)))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        length = rows["length"].to_numpy()
        rows["sequence_id"] = best_fit(length, capacity)
        rows = rows.sort_values(["sequence_id", "length", "ids_crc32"], kind="stable")
        by_sequence = rows.groupby("sequence_id")["length"]
        rows["offset"] = by_sequence.cumsum() - rows["length"]
        rows["filled"] = by_sequence.transform("sum")
        rows["sequence_id"] += (pass_no << 60) + (int(rows["task"].iat[0]) << 28)
        return rows.drop(columns="task")

    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long, filled long")
    return dealt.groupBy("task").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1,
                   capacity: Capacity = Capacity()) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. Returns doc_id, piece,
    start (ids of the document before the piece), length, ids_crc32 (of the ids as
    little-endian 32-bit words), sequence_id and offset. Sequences have no gaps.

    Null and empty texts are one piece holding only ``end_id``. Repeated rows are packed
    as often as they come, a null doc_id is kept, extra columns are ignored, and an empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    most = min(capacity.tokens, int(capacity.attention ** 0.5))
    pieces = token_pieces(docs, tokenizer_json, end_id, most).checkpoint(eager=True)
    first = _pack(pieces, capacity, 0).checkpoint(eager=True)
    part_empty = F.col("filled") < int(capacity.tokens * REPACK_BELOW)
    again = first.where(part_empty).select(*pieces.columns)
    return first.where(~part_empty).union(_pack(again, capacity, 1)).drop("filled")
