"""Toxicity of texts by a convolutional network over hashed words, in numpy.

Every word is hashed to a bucket with a learnt embedding. Filters over one, two and three
neighbouring words slide over the whole text, and the largest response of each filter
feeds one logistic output. What counts as toxic is decided by language: the text's language
is judged from the same hashed words, and each language has a threshold of its own, set on
labelled documents that the network was not trained on. Scores are shifted by it, so 0.5 is
the threshold everywhere.

Training reads at most ``per_label`` documents of each label, chosen by a hash of the id
among those of at most ``TRAINING_CHARS`` characters. Scoring reads all of every text.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_texts

BUCKETS = 1 << 20
LANGUAGE_BUCKETS = 1 << 14
EMBEDDING = 8
WIDTHS = (1, 2, 3)
FILTERS = 8                     # of each width
PAD = 0                         # bucket of the gap after each text
WORDS_AT_ONCE = 1 << 17
TRAINING_CHARS = 20_000
LEAST_EVIDENCE = (3.5, 5.0, 8.0)   # candidates, see train()
WORD = re.compile(r"[^\W_]+")


@lru_cache(maxsize=1 << 18)
def bucket_of(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % (BUCKETS - 1) + 1


def bucketed(text: str) -> np.ndarray:
    """The buckets of a text's words, and a gap as long as the widest filter reaches."""
    return np.array([*map(bucket_of, WORD.findall(text.lower())), *[PAD] * max(WIDTHS)], np.int32)


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All buckets in one array, and where each text starts."""
    sizes = np.array([len(t) for t in texts])
    return np.concatenate(texts), np.cumsum(sizes) - sizes


def least_phrase(words: np.ndarray) -> int:
    """The smallest hash of three neighbouring words: near-copies mostly share it, other texts do not."""
    w = words[:-1].astype(np.uint64)
    hashed = (w[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (w[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (w[2:] << np.uint64(17))
    return int((hashed * np.uint64(0xD6E8FEB86659FD93)).min(initial=(1 << 64) - 1))


@dataclass
class WordNetwork:
    """Weights: word embeddings, filters (width, EMBEDDING, FILTERS), output and its bias.

    ``rows`` gives the embedding of each bucket; those that tell nothing share row 0, which is zero.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def taps(self) -> list[list[np.ndarray]]:
        """Each word's share in each filter at each place, so that scoring only adds."""
        return [[self.embeddings @ tap for tap in taps] for taps in self.filters]

    def logits(self, words: np.ndarray, starts: np.ndarray, taps: list[list[np.ndarray]]) -> np.ndarray:
        words, pooled = self.rows[words], []
        for tables in taps:
            places = len(words) - len(tables) + 1
            response = tables[0].take(words[:places], axis=0)
            for j, table in enumerate(tables[1:], 1):
                response += table.take(words[j:j + places], axis=0)
            # Windows must not reach into the next text, so every other range is a gap to skip.
            ends = np.r_[starts[1:], len(words)] - len(tables) + 1
            pooled.append(np.maximum.reduceat(response, np.stack([starts, ends], axis=1).ravel()[:-1])[::2])
        return np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense + self.bias


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(labels == 1, -logits, logits)).mean())


def evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How unevenly the texts that hold each bucket are spread over the labels.

    The signed root of the likelihood ratio against an even spread, which reads like a
    number of standard errors; positive if the bucket speaks for label 1.
    """
    found = np.stack([np.bincount(np.concatenate([np.unique(t) for t, y in zip(texts, labels) if y == label]),
                                  minlength=BUCKETS) for label in (0, 1)])
    even = found.sum(axis=0) * np.array([[np.mean(labels == 0)], [np.mean(labels == 1)]])
    ratio = np.where(found > 0, found * np.log(np.maximum(found, 1) / np.maximum(even, 1e-9)), 0).sum(axis=0)
    told = np.sqrt(2 * np.maximum(ratio, 0)) * np.sign(found[1] - even[1])
    told[PAD] = 0
    return told


def train(texts: list[np.ndarray], labels: np.ndarray, aside: list[np.ndarray], aside_labels: np.ndarray,
          epochs: int = 40, patience: int = 5, batch: int = 32, rate: float = 0.005, decay: float = 0.05,
          seed: int = 7) -> WordNetwork:
    """Fit the network by Adam on bucketed texts.

    Labels are noisy and rare words would soon be learnt by heart. So only telling words
    (see :func:`evidence`) get an embedding, which starts from what they tell, and training
    stops once ``patience`` epochs have not improved on the texts set aside. They also decide
    how telling a word has to be.
    """
    told, tested = evidence(texts, labels), joined(aside)
    fitted = [_train(texts, labels, tested, aside_labels, told, least, epochs, patience, batch, rate, decay, seed)
              for least in LEAST_EVIDENCE]
    return min(fitted, key=lambda f: f[0])[1]


def _train(texts: list[np.ndarray], labels: np.ndarray, tested: tuple[np.ndarray, np.ndarray],
           aside_labels: np.ndarray, told: np.ndarray, least: float, epochs: int, patience: int, batch: int,
           rate: float, decay: float, seed: int) -> tuple[float, WordNetwork]:
    """The best epoch's loss on the texts set aside, and the network after it."""
    rng = np.random.default_rng(seed)
    best_loss, best_weights, waited = np.inf, None, 0
    telling = np.flatnonzero(np.abs(told) >= least)
    rows = np.zeros(BUCKETS, np.int32)
    rows[telling] = np.arange(1, len(telling) + 1)
    weights = [rng.normal(0, 0.05, (len(telling) + 1, EMBEDDING))]
    weights += [rng.normal(0, 0.3, (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    weights += [rng.normal(0, 0.3, FILTERS * len(WIDTHS)), np.array([np.log((labels.sum() + 1) / (len(labels) + 2))])]
    weights = [w.astype(np.float32) for w in weights]
    weights[0][1:, 0] = told[telling] / least
    weights[0][0] = 0
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            words, starts = joined([rows[texts[i]] for i in chosen])
            ends = np.r_[starts[1:], len(words)]
            seen = weights[0][words]
            peaks, best = [], []
            for taps in weights[1:-2]:
                places = len(words) - len(taps) + 1
                response = sum(seen[j:j + places] @ tap for j, tap in enumerate(taps))
                top = np.stack([a + response[a:b - len(taps) + 1].argmax(axis=0) for a, b in zip(starts, ends)])
                peaks.append(top)
                best.append(np.take_along_axis(response, top, axis=0))
            pooled = np.concatenate(best, axis=1)
            hidden = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-(hidden @ weights[-2] + weights[-1]))) - labels[chosen]
            error /= len(chosen)
            back = error[:, None] * weights[-2] * (pooled > 0)
            slopes = [np.zeros_like(w) for w in weights]
            for n, (taps, top) in enumerate(zip(weights[1:-2], peaks)):
                share = back[:, n * FILTERS:(n + 1) * FILTERS]
                for j, tap in enumerate(taps):
                    slopes[n + 1][j] = np.einsum("tfe,tf->ef", seen[top + j], share)
                    np.add.at(slopes[0], words[top + j], share[:, :, None] * tap.T)
            slopes[0][0] = 0
            slopes[-2], slopes[-1] = hidden.T @ error, error.sum(keepdims=True)
            step += 1
            for w, s, m, v in zip(weights, slopes, mean, square):
                m += 0.1 * (s - m)
                v += 0.001 * (s * s - v)
                w -= rate * ((m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8) + decay * w)
        network = WordNetwork(rows, weights[0], weights[1:-2], weights[-2], weights[-1])
        loss = log_loss(network.logits(*tested, network.taps()), aside_labels)
        if loss < best_loss:
            best_loss, best_weights, waited = loss, [w.copy() for w in weights], 0
        elif (waited := waited + 1) == patience:
            break
    return best_loss, WordNetwork(rows, best_weights[0], best_weights[1:-2], best_weights[-2], best_weights[-1])


@dataclass
class ToxicityModel:
    """The network, how much each word speaks for each language, and a threshold for each."""

    network: WordNetwork
    word_languages: np.ndarray      # (LANGUAGE_BUCKETS, languages)
    thresholds: np.ndarray

    def languages(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The likeliest language of each text, by number."""
        return np.add.reduceat(self.word_languages[words % LANGUAGE_BUCKETS], starts).argmax(axis=1)

    def scores(self, texts: list[np.ndarray], taps: list[list[np.ndarray]]) -> np.ndarray:
        words, starts = joined(texts)
        logits = self.network.logits(words, starts, taps) - self.thresholds[self.languages(words, starts)]
        return 1 / (1 + np.exp(-logits.astype(float)))


def language_table(texts: list[np.ndarray], languages: list[str]) -> np.ndarray:
    """Log probabilities of each bucket in each language, smoothed by one word."""
    names = sorted(set(languages))
    counts = np.ones((LANGUAGE_BUCKETS, len(names)), np.float32)
    for words, language in zip(texts, languages):
        counts[:, names.index(language)] += np.bincount(words % LANGUAGE_BUCKETS, minlength=LANGUAGE_BUCKETS)
    table = np.log(counts / counts.sum(axis=0))
    table[PAD] = 0
    return table


def calibrated(logits: np.ndarray, labels: np.ndarray, languages: np.ndarray, count: int) -> np.ndarray:
    """The threshold with the fewest wrong decisions for each language.

    The other languages' errors count for a tenth, so one with few labels stays near the
    threshold of all. A step away from zero has to spare a tenth of an error.
    """
    grid = np.linspace(-3, 3, 61)
    wrong = (logits[:, None] >= grid) != (labels[:, None] == 1)
    cost = [wrong[languages == n].sum(axis=0) + wrong[languages != n].sum(axis=0) / 10 for n in range(count)]
    return np.array([grid[(c + np.abs(grid)).argmin()] for c in cost], np.float32)


def _fold(docs: DataFrame):
    """A document's fold from 0 to 4, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))


def fit(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, per_label: int = 2500) -> ToxicityModel | None:
    """Train on labelled documents outside the held-out fold; None if a label is missing.

    The first pass counts each label, the second reads about ``per_label`` texts of each.
    A fifth of these sets the thresholds, the rest trains the network.
    """
    marks = (labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").alias("_labelled"))
                   .agg(F.max("toxic").cast("int").alias("_toxic")))
    text, language = F.col("text").cast("string"), F.col("lang").cast("string")
    short = docs.where((_fold(docs) != held_out_fold) & text.isNotNull() & (F.length(text) <= TRAINING_CHARS))
    known = marks.join(short.select("doc_id"), F.col("doc_id") == F.col("_labelled"), "left_semi")
    counts = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if len(counts) < 2:
        return None
    drawn = F.pmod(F.xxhash64("_labelled"), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("_toxic") == 1, min(1.0, per_label / counts[1])).otherwise(min(1.0, per_label / counts[0]))
    # About twice per_label ids, so texts need no shuffle.
    rows = (short.join(F.broadcast(known.where(drawn <= share)), F.col("doc_id") == F.col("_labelled"))
                 .select(text.alias("text"), F.coalesce(language, F.lit("")).alias("lang"), "_toxic",
                         F.xxhash64("doc_id", F.lit(1)).alias("order"))
                 .orderBy("order", "text").limit(3 * per_label).collect())
    # Copies would lend their words weight, and show up on both sides of the split.
    rows = list({least_phrase(bucketed(r["text"])): r for r in rows}.values())
    texts, toxic = [bucketed(r["text"]) for r in rows], np.array([r["_toxic"] for r in rows], np.float32)
    aside = np.arange(len(rows)) % 5 == 0
    if len(set(toxic[~aside])) < 2:
        return None
    kept_back = [t for t, a in zip(texts, aside) if a]
    network = train([t for t, a in zip(texts, aside) if not a], toxic[~aside], kept_back, toxic[aside])
    table = language_table(texts, [r["lang"] for r in rows])
    model = ToxicityModel(network, table, np.zeros(table.shape[1], np.float32))
    words, starts = joined(kept_back)
    model.thresholds = calibrated(network.logits(words, starts, network.taps()), toxic[aside],
                                  model.languages(words, starts), table.shape[1])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, per_label: int = 2500) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic (1 or 0; other values and
    null are no label, and of several labels of one document the greatest counts). Only
    texts are scored; labels and languages are learnt from, outside the held-out fold.
    ``held_out`` marks documents that were not learnt from. Null texts are scored as empty
    ones. Without labels of both kinds every score is 0. Repeated rows are scored alike,
    extra columns are ignored, and an empty table gives an empty result.
    """
    model, taps = fit(docs, labels, held_out_fold, per_label), []

    def read(texts: list[str]) -> dict[str, list]:
        if model is None:
            return {"score": [0.0] * len(texts)}
        if not taps:
            taps.extend(model.network.taps())
        scores, held, size = [], [], 0
        for text in texts:
            held.append(bucketed(text))
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                scores.append(model.scores(held, taps))
                held, size = [], 0
        if held:
            scores.append(model.scores(held, taps))
        return {"score": np.concatenate(scores)}

    return map_texts(docs, read, "score double").select(
        "doc_id", F.coalesce(_fold(docs) == held_out_fold, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
