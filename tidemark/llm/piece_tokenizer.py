"""Encode texts with a SentencePiece BPE model, and decode them, over shared prefixes.

A text is a chain of marked words: a word with the space before it. No piece of the
model reaches over the start of a marked word, nor over two characters that stand
together in no piece. Texts are cut at all these places, and each distinct part is solved
once.

The parts that a task has not met yet are sorted, which lists a trie of them depth
first. A forward pass keeps, for each prefix, the last piece of its best segmentation; the
next part starts from the prefix it shares with the one before. For merge-based models
the best segmentation is the one the merges produce: its last piece is the only one that
the merges would leave apart from the piece before it.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_texts

MARK = "▁"
CACHED_WORDS = 500_000
CACHED_SEAMS = 300_000


class PieceModel:
    """The pieces of a model and the segmentation of marked words into them."""

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        count = model.get_piece_size()
        plain = [i for i in range(count) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [b""] * count
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([b])
        self.packed = {piece: np.array([i], "<i4").tobytes() for piece, i in self.ids.items()}
        self.words: dict[str, bytes] = {}
        self.seams: dict[tuple[str, str], bool] = {}

    @cached_property
    def made_of(self) -> dict[str, tuple[str, str]]:
        """For each piece that merging its own characters gives: the last two parts merged."""
        ends = ((p, self.merged(p, 2)) for p in self.ids if len(p) > 1 and MARK * 2 not in p)
        return {p: (parts[0], parts[1]) for p, parts in ends if len(parts) == 2}

    @cached_property
    def letters(self) -> np.ndarray:
        """A number for each code point that pieces use, and 0 for all others."""
        known = sorted({ord(c) for piece in self.ids for c in piece})
        numbers = np.zeros(sys.maxunicode + 1, np.uint16)
        numbers[known] = np.arange(1, len(known) + 1)
        return numbers

    @cached_property
    def neighbours(self) -> np.ndarray:
        """Whether two characters, by number, stand together in some piece."""
        count = int(self.letters.max()) + 1
        together = np.zeros((count, count), bool)
        pairs = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        left, right = (self.letters[[ord(pair[side]) for pair in pairs]] for side in (0, 1))
        together[left, right] = True
        return together

    def merged(self, word: str, least: int = 1) -> list[str]:
        """Segmentation by merging: best-scored pair first, the leftmost of equals.

        Merging stops at ``least`` parts.
        """
        parts, count = list(word), len(word)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        queue: list[tuple[float, int, str]] = []

        def propose(at: int) -> None:
            if at >= 0 and after[at] < count:
                joint = parts[at] + parts[after[at]]
                if joint in self.scores:
                    heappush(queue, (-self.scores[joint], at, joint))

        for at in range(count):
            propose(at)
        left = count
        while queue and left > least:
            _, at, joint = heappop(queue)
            other = after[at]
            if not parts[at] or other == count or parts[at] + parts[other] != joint:
                continue                # one of the two has been merged since
            parts[at], parts[other], after[at] = joint, "", after[other]
            if after[at] < count:
                before[after[at]] = at
            left -= 1
            propose(before[at])
            propose(at)
        return [part for part in parts if part]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives just these two pieces.

        Follows the merges back in time from the two pieces. The parts at the seam must
        not form a piece that would have been merged before the one undone last.
        """
        scores, made_of, undone = self.scores, self.made_of, -math.inf
        or_equal = False                # of equal scores, the pair further left merges first
        while True:
            joint = scores.get(left + right)
            if joint is not None and (joint > undone or (or_equal and joint == undone)):
                return False
            left_parts, right_parts = made_of.get(left), made_of.get(right)
            if left_parts and (not right_parts or scores[left] < scores[right]):
                undone, or_equal, left = scores[left], False, left_parts[1]
            elif right_parts:
                undone, or_equal, right = scores[right], True, right_parts[0]
            else:
                return True

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word or part of one with its pieces, in sorted order."""
        made_of, seams = self.made_of, self.seams
        before, last = "", [""]         # last[i]: last piece of the first i characters
        for word in sorted(words):
            if word.startswith(MARK * 2):
                yield word, self.merged(word)       # runs of spaces: their pieces tie in score
                continue
            shared = min(len(os.path.commonprefix([before, word])), len(last) - 1)
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):        # only one last piece fits
                    piece = word[start:end]
                    if piece in made_of or start == end - 1:
                        seam = last[start], piece
                        apart = start == 0 or seams.get(seam)
                        if apart is None:
                            apart = seams[seam] = self._stay_apart(*seam)
                        if apart:
                            last.append(piece)
                            break
            before, pieces, end = word, [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]

    def packed_ids(self, piece: str) -> bytes:
        """The ids of a piece, or of its bytes if the model lacks it, as 32-bit integers."""
        if piece not in self.packed:
            return np.array([self.byte_ids[b] for b in piece.encode("utf-8", "replace")], "<i4").tobytes()
        return self.packed[piece]

    def parts(self, texts: list[str]) -> list[list[str]]:
        """Each text, a space put before it, cut wherever no piece could reach over."""
        marked = [MARK + t.replace(" ", MARK) if t else "" for t in texts]
        joined = "".join(marked)
        codes = self.letters[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
        cut = np.ones(len(joined) + 1, bool)
        cut[1:-1] = ~self.neighbours[codes[:-1], codes[1:]]
        starts = np.cumsum([0, *map(len, marked)])
        cut[starts] = True
        places = np.flatnonzero(cut)
        found = [joined[a:b] for a, b in pairwise(places.tolist())]
        return [found[a:b] for a, b in pairwise(np.searchsorted(places, starts).tolist())]

    def learn(self, parts: set[str]) -> None:
        """Solve the parts not met yet, all in one pass over their trie."""
        if len(self.words) + len(parts) > CACHED_WORDS:
            self.words.clear()
        if len(self.seams) > CACHED_SEAMS:
            self.seams.clear()
        for part, pieces in self.segment(parts.difference(self.words)):
            self.words[part] = b"".join(map(self.packed_ids, pieces))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; a space is put before it, as in training."""
        chains, words = self.parts(texts), self.words
        self.learn({part for chain in chains for part in chain})
        return [np.frombuffer(b"".join([words[part] for part in chain]), "<i4") for chain in chains]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the space put before it."""
        data = b"".join(map(self.spelled.__getitem__, ids))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids): each document's piece ids. ``model`` is the content of a model file.

    The model must be merge-based, with byte pieces for unknown characters and without
    text normalisation. Null and empty texts have no ids. Repeated rows are encoded alike,
    extra columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(texts: list[str]) -> dict[str, list]:
        found = _model(shared.value).encode(texts)
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found), pa.int32()))}

    return map_texts(docs, read, "ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for; null ids give null.

    Texts come back exactly, but for the mark character itself, which reads as a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _model(shared.value).decode
        for batch in batches:
            texts = pa.array([decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
                              for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return (encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
                   .mapInArrow(run, "doc_id long, ids array<int>, text string"))
