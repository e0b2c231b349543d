"""Encodes texts as the pieces of a SentencePiece model and decodes them again.

The new words of a batch are joined to one text, whose suffixes are sorted.
Every piece of the vocabulary finds its occurrences there by binary search.
They become edges between positions, kept by where they start, and each word is
then relaxed to its final pieces: as long as an edge spans two neighbours, the
one with the best score joins them.  That is how a byte-pair model is defined,
so the ids are the same as those of the model's own library.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trasloco.llm.texts import in_small_batches, table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Spaces with the Latin letters or with the other characters that follow, or a line's end.
WORD = re.compile(f"{SPACE}*[{LETTER}]+|{SPACE}*[^{LETTER}{SPACE}\n]+|{SPACE}+|\n")
CHARACTERS_AT_ONCE = 3_000_000
WORDS_KEPT = 300_000
#: Words of more characters are relaxed one by one.
LONG = 48

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_vocabulary(path: str) -> dict:
    """Pieces, scores and byte ids of a SentencePiece file; the model must be of the byte-pair kind with bytes for unknown characters."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in ids]
    known = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    return {
        "pieces": [model.id_to_piece(i) if plain[i] else "" for i in ids],
        "scores": [model.get_score(i) for i in ids],
        "bytes": [known[f"<0x{byte:02X}>"] for byte in range(256)],
    }


class PieceCoder:
    """Encodes and decodes texts, and remembers the words it has met."""

    def __init__(self, pieces: list[str], scores: list[float], bytes: list[int]):
        self.pieces, self.bytes = pieces, bytes
        self.value_of_byte = {i: byte for byte, i in enumerate(bytes)}
        self.scores = np.array([*scores, -np.inf])
        self.none = len(pieces)
        self.longest = max(map(len, pieces))
        letters = sorted(set("".join(pieces)))
        self.codes = np.zeros(0x110000, np.int64)
        self.codes[list(map(ord, letters))] = np.arange(1, len(letters) + 1)
        self.bits = int(len(letters) + 1).bit_length()
        self.packed = 62 // self.bits
        # Words can be encoded apart if no piece reaches from one into the next.
        self.word = WORD if all(WORD.fullmatch(piece) for piece in pieces if piece) else re.compile(r"(?s).+")
        self._forget()

    def _forget(self) -> None:
        """Starts anew: no word has a number, and there are no ids of words."""
        self.known: dict[str, int] = {}
        self.word_ids, self.word_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id and length of each piece, and its letters as packed codes from each place on."""
        ids = np.array([i for i, piece in enumerate(self.pieces) if piece])
        lengths = np.array([len(self.pieces[i]) for i in ids])
        spelled = np.zeros((len(ids), self.longest + self.packed), np.int64)
        spelled[np.arange(spelled.shape[1]) < lengths[:, None]] = self.codes[np.frombuffer("".join(self.pieces).encode("utf-32-le"), np.uint32)]
        return ids, lengths, self._pack(spelled)

    def _pack(self, codes: np.ndarray) -> np.ndarray:
        """As many codes as fit in one number, from each position of the last axis on."""
        n = codes.shape[-1]
        padded = np.concatenate([codes, np.zeros((*codes.shape[:-1], self.packed), np.int64)], axis=-1)
        keys = np.zeros_like(codes)
        for k in range(self.packed):
            keys = (keys << self.bits) | padded[..., k : k + n]
        return keys

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """For each position and length, the piece that lies there."""
        keys = self._pack(codes)
        order = np.argsort(keys)
        depth = self.packed
        while depth < self.longest:  # suffixes that agree so far are told apart by what follows
            rank = np.zeros(len(codes) + depth, np.int64)
            now = keys[order] if depth == self.packed else both[order]
            rank[order] = np.cumsum(np.diff(now, prepend=now[0]) != 0) + 1
            both = rank[: len(codes)] * (len(codes) + 2) + rank[depth:]
            order, depth = np.argsort(both), 2 * depth
        padded = np.concatenate([keys, np.zeros(self.longest, np.int64)])
        ids, lengths, spelled = self.vocabulary
        low, high = np.zeros(len(ids), np.int64), np.full(len(ids), len(codes))
        for at in range(0, self.longest, self.packed):
            open_bits = self.bits * np.clip(self.packed - (lengths - at), 0, self.packed)
            active = np.flatnonzero((lengths > at) & (low < high))
            least, most = spelled[active, at], spelled[active, at] + (np.int64(1) << open_bits[active]) - 1
            first = self._search(padded, order + at, low[active], high[active], least)
            high[active] = self._search(padded, order + at, first, high[active], most + 1)
            low[active] = first
        times = high - low
        places = order[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
        edges = np.full((len(codes) + 1, self.longest + 1), self.none, np.int32)
        edges[places, np.repeat(lengths, times)] = np.repeat(ids, times)
        return edges

    @staticmethod
    def _search(keys: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Binary search of all wanted keys at once, each between its own bounds."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            below = open_ & (keys[order[np.minimum(middle, len(order) - 1)]] < wanted)
            low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
        return low

    def _relax(self, edges: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the final pieces of all words: in each round every word joins its best pair, the first among equals."""
        lengths = ends - starts
        word = np.repeat(np.arange(len(starts)), lengths)
        left = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        right, done = left + 1, []
        while len(left):
            pair = np.full(len(left), -np.inf)
            size = right[1:] - left[:-1]
            fits = np.flatnonzero((word[1:] == word[:-1]) & (size <= self.longest))
            pair[fits] = self.scores[edges[left[fits], size[fits]]]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.maximum.reduceat(pair, first)
            counts = np.diff(first, append=len(word))
            open_ = np.repeat(best > -np.inf, counts)
            done.append((left[~open_], right[~open_]))
            hit = np.flatnonzero(open_ & (pair == np.repeat(best, counts)))
            hit = hit[np.diff(word[hit], prepend=-1) != 0]
            right[hit] = right[hit + 1]
            open_[hit + 1] = False
            left, right, word = left[open_], right[open_], word[open_]
        left, right = (np.concatenate(x) if done else np.zeros(0, np.int64) for x in zip(*done, strict=True)) if done else (left, right)
        order = np.argsort(left)
        return left[order], right[order]

    def _relax_long(self, edges: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for one word, with a queue of pairs."""
        after, before = list(range(1, end - start + 1)), list(range(-1, end - start - 1))
        queue: list[tuple[float, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < end - start:
                upto = after[after[left]]
                if upto - left <= self.longest and (piece := edges[start + left, upto - left]) != self.none:
                    heapq.heappush(queue, (-self.scores[piece], left, upto))

        for left in range(end - start):
            offer(left)
        while queue:
            _, left, upto = heapq.heappop(queue)
            middle = after[left]
            if middle < 0 or middle >= end - start or after[middle] != upto:
                continue
            after[left], after[middle] = upto, -1
            if upto < end - start:
                before[upto] = left
            offer(before[left])
            offer(left)
        left = np.array([i for i, upto in enumerate(after) if upto > 0])
        return left + start, np.array([upto for upto in after if upto > 0]) + start

    def _learn(self, words: list[str]) -> None:
        text = "\0".join(words) + "\0"
        codes = self.codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        edges = self._edges(codes)
        lengths = np.array(list(map(len, words)))
        starts = np.cumsum(lengths + 1) - lengths - 1
        short = lengths <= LONG
        found = [self._relax(edges, starts[short], (starts + lengths)[short])]
        found += [self._relax_long(edges, start, start + size) for start, size in zip(starts[~short].tolist(), lengths[~short].tolist(), strict=True)]
        left, right = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(left)
        left, right = left[order], right[order]
        ids = edges[left, right - left]
        counts = np.diff(np.searchsorted(left, np.append(starts, len(text))))
        unknown = np.flatnonzero(ids == self.none)
        if len(unknown):  # characters without a piece are spelled in bytes
            spelled = [[self.bytes[x] for x in text[left[i]].encode("utf-8", "replace")] for i in unknown.tolist()]
            extra = np.array(list(map(len, spelled))) - 1
            np.add.at(counts, np.searchsorted(starts, left[unknown], "right") - 1, extra)
            times = np.ones(len(ids), np.int64)
            times[unknown] += extra
            ids = np.repeat(ids, times)
            ids[ids == self.none] = list(chain.from_iterable(spelled))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.word_ids = np.concatenate([self.word_ids, ids])
        self.word_ends = np.concatenate([self.word_ends, self.word_ends[-1] + np.cumsum(counts)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of all texts, and where each text's ids start and end; an empty text has none."""
        found, counts, at = [], [0], 0
        while at < len(texts):
            if len(self.known) > WORDS_KEPT:
                self._forget()
            group, size = [], 0
            while at < len(texts) and size < CHARACTERS_AT_ONCE:
                group.append(self.word.findall(SPACE + texts[at].replace(" ", SPACE)) if texts[at] else [])
                size += len(texts[at])
                at += 1
            new = [word for word in set().union(*group) if word not in self.known]
            if new:
                self._learn(new)
            word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(group)), np.int64)
            sizes = self.word_ends[word + 1] - self.word_ends[word]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            found.append(self.word_ids[np.repeat(self.word_ends[word] - upto[:-1], sizes) + np.arange(upto[-1])])
            counts += np.diff(upto[np.cumsum([0, *map(len, group)])]).tolist()
        return np.concatenate([*found, np.zeros(0, np.int32)]), np.cumsum(counts)

    @cached_property
    def spelled(self) -> tuple[pa.Array, np.ndarray]:
        """The text of each piece, and which ones are bytes that aren't a character of their own."""
        texts = [piece.replace(SPACE, " ") for piece in self.pieces]
        for i, byte in self.value_of_byte.items():
            texts[i] = chr(byte) if byte < 128 else ""
        partial = np.zeros(len(texts), bool)
        partial[[i for i, byte in self.value_of_byte.items() if byte >= 128]] = True
        return pa.array(texts, pa.string()), partial

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of the pieces, without the space that encoding puts in front."""
        spelled, partial = self.spelled
        texts = pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), spelled.take(pa.array(ids))), "")
        in_bytes = np.diff(np.concatenate([[0], np.cumsum(partial[ids])])[ends]) > 0
        if in_bytes.any():
            whole = [self._decode_bytes(ids[ends[i] : ends[i + 1]]) for i in np.flatnonzero(in_bytes).tolist()]
            texts = pc.replace_with_mask(texts, pa.array(in_bytes), pa.array(whole, pa.string()))
        return pc.if_else(pc.starts_with(texts, " "), pc.binary_replace_slice(texts.cast(pa.binary()), 0, 1, b"").cast(pa.string()), texts)

    def _decode_bytes(self, ids: np.ndarray) -> str:
        parts = (bytes([self.value_of_byte[i]]) if i in self.value_of_byte else self.pieces[i].encode() for i in ids.tolist())
        return b"".join(parts).decode("utf-8", "replace").replace(SPACE, " ")


def encode_texts(docs: DataFrame, vocabulary: dict, text: str = "text") -> DataFrame:
    """Adds ``pieces``, the ids of each text's pieces, replacing a column of that name.  Null texts count as empty."""
    shared, made = docs.sparkSession.sparkContext.broadcast(vocabulary), []

    def encode(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(PieceCoder(**shared.value))
        ids, ends = made[0].encode([t or "" for t in texts.to_pylist()])
        return pa.ListArray.from_arrays(ends.astype(np.int32), ids)

    return in_small_batches(docs).withColumn("pieces", F.arrow_udf(encode, "array<int>")(text))


def decode_pieces(docs: DataFrame, vocabulary: dict, pieces: str = "pieces") -> DataFrame:
    """Adds ``decoded``, the text of each list of ids, replacing a column of that name.

    Texts come back as they were, but for the character that stands for a space
    in the vocabulary, which becomes one.  Null lists give empty texts."""
    shared, made = docs.sparkSession.sparkContext.broadcast(vocabulary), []

    def decode(lists: pa.Array) -> pa.Array:
        if not made:
            made.append(PieceCoder(**shared.value))
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
        return made[0].decode(lists.flatten().to_numpy(), ends)

    return in_small_batches(docs).withColumn("decoded", F.arrow_udf(decode, "string")(pieces))


def default_vocabulary() -> dict:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    vocabulary = default_vocabulary()
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    both = decode_pieces(encode_texts(docs, vocabulary), vocabulary)
    return both.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
