"""Scores texts for insults with a support vector machine on a string kernel.

The kernel compares words by the runs of letters that they share, where a run
may skip letters at a discount.  So an insult is still recognised with letters
inserted or with punctuation between them.  The machine is trained on words of
labelled texts, mapped to their kernel values with a few landmark words
(Nystroem's method).  In scoring, a word first has to have enough runs in common
with the landmarks for any kernel value to matter, which few words do; a text
is then judged by its two most suspicious words.

In a short word, one wrong character breaks most runs.  So a word that is an
insult but for one character inserted or replaced scores like that insult,
unless clean training texts have it as a word of their own.  This holds for the
insults with few ordinary words around them.  Letters that stand alone, one
after the other, are read as one word, cut where a learned insult starts or ends.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass, field, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.labelled import held_out, training_texts
from trasloco.llm.texts import in_small_batches, table

#: Letters in a run, how many letters a run may skip, and the discount for each of these.
RUN, SKIPPED, DISCOUNT = 3, 2, 0.5
#: Kernel values are raised to this power, so that only close words are alike; lower values than the least count as 0.
POWER, LEAST = 6, 0.7
LETTERS = 32
FEATURES = LETTERS**RUN
INSULTS, OTHERS = 160, 32
TRAINING_ROWS = 4_000
WORDS_AT_ONCE = 256
WORDS_KEPT = 200_000
#: Landmarks are compared with every word by groups of neighbours in the alphabet before they are one by one.
GROUPS = 16
CHARACTERS_AT_ONCE = 1_000_000
#: Stands for any one character in an insult; such insults have at least so many letters of their own.
ANY, OWN_LETTERS = bytes([LETTERS]), 4
#: A word with one character that isn't a letter, besides punctuation around it.
ONE_SIGN = re.compile(r"[^\w$@*#]*([^\W\d_]*)(?:[\d$@*#]|(?<=\w)[\W_](?=[^\W\d_]))([^\W\d_]*)[^\w$@*#]*")
#: Three letters or more that each stand alone.
SPACED = re.compile(r"(?<!\w)\w(?:\W+\w(?!\w)){2,}")
PATTERNS = [(0, *rest) for rest in combinations(range(1, RUN + SKIPPED), RUN - 1)]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: runs by landmark, the landmarks' weights, and the logistic curve over the two highest word scores.

    ``altered`` has the scores of insults with one character open, ``ordinary`` the clean words that fit one of them,
    and ``insults`` the learned insults."""

    places: np.ndarray
    runs: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float, float]
    altered: dict[bytes, float] = field(default_factory=dict)
    ordinary: frozenset[bytes] = frozenset()
    insults: tuple[bytes, ...] = ()


def _letter_codes() -> np.ndarray:
    """Class of each code point: 0 for white space, 255 for what is skipped inside words, else 1 to 31."""
    codes = np.full(0x3000, 255, np.uint8)
    for point in range(len(codes)):
        letter = chr(point)
        if letter.isspace():
            codes[point] = 0
        elif letter.isalpha():
            codes[point] = point - 96 if "a" <= letter <= "z" else 27 + point % 5
    return codes


def _letters(text: str, codes: np.ndarray) -> np.ndarray:
    """Classes of a text's letters; each white space is a zero, and what else isn't a letter is left out."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(points < len(codes), codes[np.minimum(points, len(codes) - 1)], 27 + points % 5).astype(np.uint8)
    return letters[letters != 255]


def _runs(letters: np.ndarray):
    """For each pattern of skips: its discount and the run of letters at each position, 0 where a word ends before."""
    padded = np.concatenate([letters, np.zeros(RUN + SKIPPED, np.uint8)]).astype(np.int32)
    n = len(letters)
    alive = [padded[:n] > 0]
    for k in range(1, RUN + SKIPPED):
        alive.append(alive[-1] & (padded[k : k + n] > 0))
    for pattern in PATTERNS:
        run = padded[:n]
        for k in pattern[1:]:
            run = run * LETTERS + padded[k : k + n]
        yield DISCOUNT ** (pattern[-1] + 1 - RUN), np.where(alive[pattern[-1]], run, 0)


def _bounds(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First letter of each word, and the place after its last."""
    inside = np.concatenate([[False], letters > 0, [False]])
    return np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])


def _kernel(words: list[bytes], places: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Kernel values of words, given as letter classes, with each landmark."""
    values = []
    for at in range(0, len(words), WORDS_AT_ONCE):
        letters = np.frombuffer(b"\0".join(words[at : at + WORDS_AT_ONCE]) + b"\0", np.uint8)
        shared, norm = np.zeros((len(letters), runs.shape[1]), np.float32), np.zeros(len(letters), np.float32)
        for discount, run in _runs(letters):
            shared += np.float32(discount) * runs[places[run]]
            norm += np.float32(discount**2) * (run > 0)
        starts = _bounds(letters)[0]
        alike = np.add.reduceat(shared, starts, axis=0) / np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1e-6))[:, None]
        values.append(np.where(alike >= LEAST, np.minimum(alike, 1.2), 0) ** POWER)
    return np.concatenate(values) if values else np.zeros((0, runs.shape[1]), np.float32)


def _landmark_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row of each run of letters in a small table, and that table: the landmarks' runs, scaled to length 1."""
    own = [list(_runs(np.frombuffer(word, np.uint8))) for word in words]
    known = np.unique(np.concatenate([[0], *(run for word in own for _, run in word)]))
    places = np.zeros(FEATURES, np.int32)
    places[known] = np.arange(len(known))
    table = np.zeros((len(known), len(words)), np.float32)
    for j, word in enumerate(own):
        for discount, run in word:
            np.add.at(table[:, j], places[run], discount)
    table[0] = 0
    return places, table / np.maximum(np.sqrt((table**2).sum(axis=0)), 1e-6)


def _group_runs(places: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which runs of letters the landmarks of each group have."""
    met = np.zeros((len(runs), GROUPS), np.float32)
    for group, members in enumerate(np.array_split(np.arange(runs.shape[1]), GROUPS)):
        met[:, group] = runs[:, members].max(axis=1, initial=0) > 0
    return met[places]


def _near_words(letters: np.ndarray, met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the words that can reach the least kernel value with a landmark.

    A kernel value is at most the root of the share of the word that the landmark's group has too."""
    starts, ends = _bounds(letters)
    near = []
    for at in range(0, len(starts), 4096):
        first, last = starts[at], ends[min(at + 4096, len(ends)) - 1]
        common, norm = np.zeros((last - first, GROUPS), np.float32), np.zeros(last - first, np.float32)
        for discount, run in _runs(letters[first:last]):
            common += np.float32(discount**2) * met[run]
            norm += np.float32(discount**2) * (run > 0)
        own = starts[at : at + 4096] - first
        common, norm = np.add.reduceat(common, own, axis=0).max(axis=1), np.add.reduceat(norm, own)
        near.append((common > 0) & (common >= LEAST**2 * norm))
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return starts[near], ends[near]


def _one_open(word: bytes) -> list[bytes]:
    """The word with each of its letters in turn left open."""
    return [word[:i] + ANY + word[i + 1 :] for i in range(len(word))]


def _altered_insults(scores: dict[bytes, float]) -> dict[bytes, float]:
    """Scores of the insults with one character inserted between their letters or put in place of one."""
    altered: dict[bytes, float] = {}
    for word, score in scores.items():
        inserted = [word[:i] + ANY + word[i:] for i in range(1, len(word))] if len(word) >= OWN_LETTERS else []
        for form in inserted + (_one_open(word) if len(word) > OWN_LETTERS else []):
            altered[form] = max(score, altered.get(form, 0))
    return altered


class WordScores:
    """Scores words by a model and remembers them from one batch of texts to the next."""

    def __init__(self, model: ToxicityModel):
        self.model, self.codes = model, _letter_codes()
        # Only landmarks that speak for toxicity can raise a score.
        self.met = _group_runs(model.places, model.runs[:, model.weights > 0])
        self.insults = re.compile(b"|".join(map(re.escape, sorted(model.insults, key=len, reverse=True))) or b"(?!)")
        self.longest = max(map(len, model.altered), default=0)
        self.seen: set[str] = set()
        self.high: dict[str, float] = {}

    def _learn(self, words: list[str]) -> None:
        letters = _letters(" ".join(words), self.codes)
        starts, ends = _near_words(letters, self.met)
        if len(starts):
            whole, word = letters.tobytes(), np.cumsum(letters == 0)[starts]
            scores = _kernel([whole[i:j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)], self.model.places, self.model.runs) @ self.model.weights
            self.high.update((words[i], score) for i, score in zip(word.tolist(), scores.tolist(), strict=True) if score > 0)
        if self.longest and words:
            for word, own in zip(words, letters.tobytes().split(b"\0"), strict=True):
                score = self._altered(word, own)
                if score > self.high.get(word, 0):
                    self.high[word] = score
        self.seen.update(words)

    def _altered(self, word: str, letters: bytes) -> float:
        """Score of the insult that the word is but for one character, else 0."""
        if not OWN_LETTERS <= len(letters) <= self.longest or letters in self.model.ordinary:
            return 0
        forms = _one_open(letters)
        if not word.isalpha() and (parts := ONE_SIGN.fullmatch(word)):
            forms.append(ANY.join(_letters(part, self.codes).tobytes() for part in parts.groups()))
        return max(self.model.altered.get(form, 0) for form in forms)

    def _joined(self, spaced: re.Match) -> str:
        """Letters that stand alone as one word, with spaces around the insults in it."""
        if len(spaced[0].split()) == 1:
            return spaced[0]
        word = re.sub(r"\W+", "", spaced[0])
        letters = _letters(word, self.codes).tobytes()
        if len(letters) != len(word):
            return word
        cuts = [0, *(place for insult in self.insults.finditer(letters) for place in insult.span()), len(word)]
        return " ".join(word[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))

    def highest(self, texts: list[str]) -> np.ndarray:
        """The two highest scores of words in each text, 0 at least; a word that occurs twice counts twice."""
        best, at = np.zeros((len(texts), 2)), 0
        while at < len(texts):
            group, size = [], 0
            while at + len(group) < len(texts) and size < CHARACTERS_AT_ONCE:
                size += len(texts[at + len(group)])
                group.append(SPACED.sub(self._joined, texts[at + len(group)]).split())
            self._learn(list(set().union(*group) - self.seen))
            for i, words in enumerate(group, at):
                scores = sorted(self.high[word] for word in words if word in self.high)[-2:]
                best[i, : len(scores)] = scores[::-1]
            if len(self.seen) > WORDS_KEPT:
                self.seen.clear()
                self.high.clear()
            at += len(group)
        return best


def _word_counts(texts: list[str], toxic: np.ndarray, codes: np.ndarray) -> dict[bytes, list[int]]:
    """In how many clean and toxic texts each word occurs."""
    counts: dict[bytes, list[int]] = {}
    for text, label in zip(texts, toxic.tolist(), strict=True):
        for word in {w for w in _letters(text, codes).tobytes().split(b"\0") if RUN <= len(w) <= 40}:
            counts.setdefault(word, [0, 0])[label] += 1
    return counts


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Trains on texts and their labels.

    Labels hold for whole texts, so the words that speak for a toxic text are
    those that several toxic texts have and clean texts hardly ever.  Without
    such words every text gets the share of toxic texts as its score."""
    codes = _letter_codes()
    share = np.clip(toxic.mean() if len(toxic) else 0, 0.001, 0.999)
    counts = _word_counts(texts, toxic, codes)
    odds = {w: np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((clean + 0.5) / ((~toxic).sum() + 1)) for w, (clean, bad) in counts.items() if bad >= max(3, 0.01 * toxic.sum())}
    bad = sorted((w for w, x in odds.items() if x > 2.5), key=lambda w: (-counts[w][1], w))[:INSULTS]
    bad.sort()
    if not bad or toxic.all():
        return ToxicityModel(np.zeros(FEATURES, np.int32), np.zeros((1, 1), np.float32), np.zeros(1), (0.0, 0.0, float(np.log(share / (1 - share)))))
    # The clean words that come closest to the insults teach most.
    places, runs = _landmark_runs(bad)
    letters = np.frombuffer(b"\0".join(sorted(w for w, (times, _) in counts.items() if times and w not in odds)) + b"\0", np.uint8)
    starts, ends = _near_words(letters, _group_runs(places, runs))
    clean = [letters[i:j].tobytes() for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]
    alike = _kernel(clean, places, runs)
    near, around = alike.max(axis=1, initial=0), (alike > 0).sum(axis=0)
    clean = [clean[i] for i in np.argsort(-near, kind="stable")[:4000] if near[i] > 0]
    landmarks = bad + clean[:OTHERS]
    places, runs = _landmark_runs(landmarks)
    kernel = _kernel(landmarks, places, runs)
    size, turn = np.linalg.eigh((kernel + kernel.T) / 2)
    whiten = turn / np.sqrt(np.maximum(size, 0.05))
    x = _kernel(bad + clean, places, runs) @ whiten
    y = np.repeat([1.0, -1.0], [len(bad), len(clean)])
    weight = np.array([counts[word][int(sign > 0)] for word, sign in zip(bad + clean, y, strict=True)], float)
    weight /= weight.sum()
    w, ridge = np.zeros(x.shape[1]), 1e-4
    step = 1 / (2 * np.linalg.norm((x * weight[:, None]).T @ x, 2) + ridge)
    for _ in range(2000):  # squared hinge loss; words unlike any landmark score 0, one below the boundary
        w += step * (2 * x.T @ (weight * y * np.maximum(0, 1 - y * (x @ w - 1))) - ridge * w)
    weights = whiten @ w
    # Where clean words crowd around an insult, a new word next to it is rather one of them.
    own = (_kernel(bad, places, runs) @ weights).tolist()
    altered = _altered_insults({word: score for word, score, others in zip(bad, own, around.tolist(), strict=True) if score > 0 and others < counts[word][1]})
    ordinary = frozenset(word for word, (times, _) in counts.items() if times and any(form in altered for form in _one_open(word)))
    model = ToxicityModel(places, runs, weights, (0.0, 0.0, 0.0), altered, ordinary, tuple(word for word, score in zip(bad, own, strict=True) if score > 0))
    return replace(model, curve=_logistic(WordScores(model).highest(texts), toxic))


def _logistic(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the labels on the two highest word scores, by Newton's method."""
    x = np.column_stack([best, np.ones(len(best))]).astype(float)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), x.T @ (toxic - p) - 0.05 * w)
    return tuple(w.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``toxicity``, a probability from 0 to 1, replacing a column of that name.  Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    made: list[WordScores] = []

    def score(texts: pa.Array) -> pa.Array:
        one, two, offset = shared.value["curve"]
        if not made:
            made.append(WordScores(ToxicityModel(**shared.value)))
        best = made[0].highest([t or "" for t in texts.to_pylist()])
        return pa.array(1 / (1 + np.exp(-np.clip(best[:, 0] * one + best[:, 1] * two + offset, -30, 30))), pa.float64())

    return in_small_batches(docs).withColumn("toxicity", F.arrow_udf(score, "double")(text))


def train_on_labels(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_ROWS) -> ToxicityModel:
    """Trains on about ``bound`` of the labelled documents that aren't held out."""
    rows = training_texts(docs, labels, "toxic", bound).toPandas()
    return fit_toxicity(rows["text"].tolist(), rows["label"].to_numpy() == 1)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model trained on the labelled documents."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_on_labels(docs, table(spark, source_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
