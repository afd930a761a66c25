"""Language identification by a byte convolutional network, in numpy.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window; the
largest response of each filter feeds a softmax over the languages. A document is cut
into windows that cover all of it, and their probabilities are averaged by length.

The network is trained on excerpts of labelled documents: at most ``per_language`` of
each language, chosen by a hash of the id. Everything else reads all of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8             # of each width
CHUNK = 256             # windows scored at once
EXCERPT_CHARS = 480
UNDETERMINED = "und"


def windows_of(text: bytes) -> np.ndarray:
    """The bytes of a text as rows of ``WINDOW``, the last one padded with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[:len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Filter weights by byte value and place, and the softmax layer on top."""

    languages: list[str]
    filters: list[np.ndarray]       # per width: (width, 256, FILTERS)
    dense: np.ndarray               # (filters of all widths, languages)
    bias: np.ndarray

    def paired(self) -> list[list[tuple[int, bool, np.ndarray]]]:
        """Filter weights of two neighbouring bytes summed, for half as many lookups."""
        out = []
        for taps in self.filters:
            steps = [(j, True, (taps[j][:, None] + taps[j + 1][None]).reshape(-1, taps.shape[2]))
                     for j in range(0, len(taps) - 1, 2)]
            out.append(steps + [(len(taps) - 1, False, taps[-1])] * (len(taps) % 2))
        return out

    def probabilities(self, windows: np.ndarray, paired: list | None = None) -> np.ndarray:
        """(windows, languages)"""
        paired, out = paired or self.paired(), []
        for at in range(0, len(windows), CHUNK):
            rows = windows[at:at + CHUNK]
            pairs = rows[:, :-1].astype(np.uint16) * 256 + rows[:, 1:]
            pooled = []
            for steps, taps in zip(paired, self.filters):
                places = WINDOW - len(taps) + 1
                response = None
                for j, two, table in steps:
                    part = table.take((pairs if two else rows)[:, j:j + places], axis=0)
                    response = part if response is None else np.add(response, part, out=response)
                pooled.append(response.max(axis=1))
            scores = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense + self.bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            out.append(scores / scores.sum(axis=1, keepdims=True))
        return np.concatenate(out)


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on the windows of labelled texts."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    cut = [windows_of(t.encode("utf-8", "replace")) for t in texts]
    x = np.concatenate(cut)
    y = np.repeat([languages.index(v) for v in labels], [len(c) for c in cut])
    weights = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                np.zeros(len(languages), np.float32)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows, truth = x[order[at:at + batch]], y[order[at:at + batch]]
            best, peaks = [], []
            for taps in weights[:-2]:
                places = WINDOW - len(taps) + 1
                response = sum(taps[j].take(rows[:, j:j + places], axis=0) for j in range(len(taps)))
                peaks.append(response.argmax(axis=1))
                best.append(response.max(axis=1))
            pooled = np.concatenate(best, axis=1)
            hidden = np.maximum(pooled, 0)
            scores = hidden @ weights[-2] + weights[-1]
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), truth] -= 1
            error /= len(rows)
            back = (error @ weights[-2].T) * (pooled > 0)
            slopes = []
            for n, taps in enumerate(weights[:-2]):
                slope = np.zeros_like(taps)
                share = back[:, n * FILTERS:(n + 1) * FILTERS]
                for j in range(len(taps)):
                    seen = np.take_along_axis(rows, peaks[n] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None]), share)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, s, m, v in zip(weights, slopes, mean, square):
                m += 0.1 * (s - m)
                v += 0.001 * (s * s - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(languages, weights[:-2], weights[-2], weights[-1])


def _fold(docs: DataFrame):
    """A document's fold from 0 to 3, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))


def fit(docs: DataFrame, held_out_fold: int = 2, per_language: int = 500) -> ByteNetwork | None:
    """Train on labelled documents outside the held-out fold; None if there are none.

    Two passes: one counts the documents of each language, the other reads one excerpt
    of about ``per_language`` documents of each.
    """
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where(
        (_fold(docs) != held_out_fold) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1) + 1
    rows = (labelled.where(drawn <= share[F.col("lang")])
                    .select("lang", F.col("text").substr(start.cast("int"), F.lit(EXCERPT_CHARS)).alias("text"))
                    .orderBy("lang", "text").collect())
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, held_out_fold: int = 2, per_language: int = 500) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score.

    ``held_out`` marks documents that were not learnt from. ``score`` is the mean
    probability of the predicted language. Null texts and texts without a letter are
    ``und`` with score 0, as is everything if no document is labelled. Repeated rows are
    scored alike, extra columns are ignored, and an empty table gives an empty result.
    """
    return _identify(docs, fit(docs, held_out_fold, per_language), held_out_fold)


def _identify(docs: DataFrame, network: ByteNetwork | None, held_out_fold: int = 2) -> DataFrame:
    def read(texts: list[str | None]) -> dict[str, list]:
        named = [i for i, t in enumerate(texts) if t and network and any(map(str.isalpha, t))]
        label, score = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if named:
            encoded = [texts[i].encode("utf-8", "replace") for i in named]
            paired = network.paired() if not tables else tables[0]
            tables[:] = [paired]
            cut = [windows_of(b) for b in encoded]
            sizes = np.array([len(c) for c in cut])
            starts = np.cumsum(sizes) - sizes
            each = network.probabilities(np.concatenate(cut), paired)
            weight = np.full(len(each), WINDOW, float)
            weight[starts + sizes - 1] -= sizes * WINDOW - np.array([len(b) for b in encoded])
            mean = np.add.reduceat(each * weight[:, None], starts) / np.add.reduceat(weight, starts)[:, None]
            for i, row in zip(named, mean):
                label[i], score[i] = network.languages[int(row.argmax())], min(1.0, float(row.max()))
        return {"lang_pred": label, "score": score}

    tables: list = []
    found = map_texts(docs, read, "lang_pred string, score double", nulls=True)
    return found.select("doc_id", F.coalesce(_fold(docs) == held_out_fold, F.lit(False)).alias("held_out"),
                        "lang_pred", "score")


def keep_identified(docs: DataFrame, min_score: float = 0.0) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a language of at least ``min_score``.

    Texts without a letter have none. If no document is labelled there is nothing to learn
    scores from, and only null texts and those without a letter are dropped. Rows without a
    doc_id cannot be named and stay.
    """
    network = fit(docs)
    if network:
        rejected = _identify(docs, network).where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score))
    else:
        rejected = docs.where(~F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)))
    rejected = rejected.select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
