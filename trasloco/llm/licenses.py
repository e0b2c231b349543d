"""Finds license notices in texts, also when some words were changed.

The notices' word shingles are winnowed: of each few neighbours only the one
with the smallest hash is kept, in an index from hash to notice and place.  A
text is winnowed in the same way, so every run of ``SHINGLE + NEIGHBOURS - 1``
words that it shares with a notice hits the index.  Around each hit the notice
is aligned with the text in a narrow band, which gives the matched part of the
notice and its place in the text.  Names of licenses often differ in one word,
so that part also has to agree in the words and numbers that tell them apart.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.license_texts import NOTICES, TELLING
from trasloco.llm.texts import in_small_batches, table

WORD = re.compile(r"[^\W_]+")
SHINGLE, NEIGHBOURS = 3, 2
#: How many words may be missing or added before the alignment loses the notice.
BAND = 6
GAP = 0.25
FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NoticeIndex:
    """Winnowed fingerprints of the notices, and alignment with a text."""

    def __init__(self, notices: dict[str, str | tuple[str, ...]]):
        worded = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.names = [name for name, _ in worded]
        spelled = [WORD.findall(text.lower()) for _, text in worded]
        self.number = {word: i for i, word in enumerate(sorted(TELLING.union(*spelled)), 1)}
        self.telling = {self.number[word] for word in TELLING}
        self.needed = [{self.number[word] for word in words if word in TELLING or word.isdigit()} for words in spelled]
        self.notices = [np.array([self.number[word] for word in words]) for words in spelled]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for notice, words in enumerate(self.notices):
            for place, mark in self._fingerprints(words):
                self.places.setdefault(mark, []).append((notice, place))
        self.marks = np.array(sorted(self.places), np.uint64)

    @staticmethod
    def _hashes(words: np.ndarray) -> np.ndarray:
        marks = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE):
            marks = (marks ^ words[k : k + len(marks)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            marks ^= marks >> np.uint64(29)
        return marks

    def _fingerprints(self, words: np.ndarray, wanted: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Place and hash of the smallest of each few neighbouring shingles; only those in ``wanted``, if given."""
        marks = self._hashes(words)
        if len(marks) <= NEIGHBOURS:
            kept = np.arange(len(marks))
        else:
            windows = np.lib.stride_tricks.sliding_window_view(marks, NEIGHBOURS)
            kept = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
        if wanted is not None:
            kept = kept[np.isin(marks[kept], wanted)]
        return list(zip(kept.tolist(), marks[kept].tolist(), strict=True))

    def _align(self, notice: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
        """Most words of the notice matched in order near the diagonal, with the first and last word of the text that match.

        Each cell has the score, the number of matches, and the first and last of them."""
        nothing = (0.0, 0, -1, -1)
        above = [nothing] * (2 * BAND + 1)
        best = nothing
        for i, word in enumerate(notice.tolist()):
            row = []
            for k in range(2 * BAND + 1):
                j = i + shift + k - BAND
                score, matches, first, last = above[k]
                if 0 <= j < len(words) and words[j] == word:
                    cell = (score + 1, matches + 1, j if first < 0 else first, j)
                else:
                    cell = (score - GAP, matches, first, last)
                others = ([above[k + 1]] if k < 2 * BAND else []) + ([row[-1]] if row else [])
                for score, matches, first, last in others:
                    if score - GAP > cell[0]:
                        cell = (score - GAP, matches, first, last)
                row.append(cell if cell[0] > 0 else nothing)
            above = row
            best = max(best, *row)
        return best[1:]

    def _agrees(self, notice: int, part: np.ndarray) -> bool:
        """Whether a part of a text has all words that tell the notice from others, and none that tells others from it."""
        words = set(part.tolist())
        return self.needed[notice] <= words and words & self.telling <= self.needed[notice]

    def find(self, text: str, coverage: float) -> list[dict]:
        """Notices of which at least this share was found; of those that overlap, the one with most words."""
        numbers = np.fromiter(map(self.number.get, (words := WORD.findall(text.lower())), [0] * len(words)), np.int64, len(words))
        known = np.flatnonzero(numbers)
        if len(known) < SHINGLE:
            return []
        hits = self._fingerprints(numbers, self.marks)
        tried, found = set(), []
        for place, mark in hits:
            for notice, own in self.places[mark]:
                shift = place - own
                if any((notice, near) in tried for near in range(shift - BAND // 2, shift + BAND // 2 + 1)):
                    continue
                tried.add((notice, shift))
                matched, first, last = self._align(self.notices[notice], numbers, shift)
                if matched >= coverage * len(self.notices[notice]) and self._agrees(notice, numbers[first : last + 1]):
                    found.append((matched, matched / len(self.notices[notice]), -first, -last, notice))
        kept: list[tuple] = []
        for item in sorted(found, reverse=True):
            if all(-item[3] < -other[2] or -other[3] < -item[2] for other in kept):
                kept.append(item)
        if not kept:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        return sorted(({"license": self.names[n], "coverage": share, "start": spans[-first][0], "end": spans[-last][1]} for _, share, first, last, n in kept), key=lambda x: x["start"])


def find_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] = NOTICES, text: str = "text", coverage: float = 0.8) -> DataFrame:
    """Adds ``licenses``, an array of (license, coverage, start, end) in order of start, replacing a column of that name.

    ``coverage`` is the share of a notice's words that have to be there, in
    order.  Positions count code points, ends are exclusive.  Null and empty
    texts have no licenses."""
    made: list[NoticeIndex] = []

    def find(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(NoticeIndex(notices))
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([made[0].find(t, coverage) if t else [] for t in texts.to_pylist()], kind)

    return in_small_batches(docs).withColumn("licenses", F.arrow_udf(find, FOUND)(text))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in every document, with how much of each was found and where."""
    return find_licenses(table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")
