"""SentencePiece encoding and decoding in vectorised batches, exact to the model's own library.

Texts are cut into words; words not seen before are encoded together, all of one length at a
time. For every end position a dynamic program tries each piece that may end there and keeps
a pointer back: for unigram models the one with the highest total score, for byte-pair models
the one that merging would leave standing beside the piece before it. A byte-pair encoding is
the only cover of a word whose neighbouring pieces all keep apart when merged alone, so the
result equals merging step by step.

Text in scripts without spaces, and other long words, are cut first wherever no piece of the
vocabulary could reach across; no merge can either, so the ids stay the same.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.llm.tables import steps, texts_of

SPACE = "▁"
# Stands for a literal U+2581 in a text, which must not read as a space; no valid text holds it.
LITERAL = "\ud800"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Odd factor of the rolling hash of substrings, modulo 2**64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Begins a part of a word that was cut off from what stands before it.
JOINED = "\ud801"
# Words of more characters are cut, so many of them at a time.
LONG, WINDOW = 40, 1 << 16
# Bytes of words whose ids are remembered, and what each takes beside its text and ids.
KNOWN_BYTES, WORD_BYTES = 64 << 20, 200
# Positions of words that advance together, and bytes of text split into words at a time.
POSITIONS, TEXT_BYTES = 200_000, 2 << 20
PAIR_BITS = 21


class PieceModel:
    """One model file's pieces, with encoders and decoders over whole batches."""

    def __init__(self, path: str, unigram: bool = False):
        lib = sentencepiece.SentencePieceProcessor(model_file=path)
        self.unigram, size = unigram, lib.vocab_size()
        self.names = [lib.id_to_piece(i) for i in range(size)]
        self.score = np.array([lib.get_score(i) for i in range(size)] + [0.0])
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i))]
        self.unknown = lib.unk_id()
        self.byte_id = {int(self.names[i][3:5], 16): i for i in range(size) if lib.is_byte(i)}
        self.id_of = {self.names[i]: i for i in plain}
        self.longest = max(map(len, self.id_of))
        if any(SPACE in name.lstrip(SPACE) for name in self.id_of):
            raise ValueError("the model has pieces that go on past the start of a word")
        codes = np.array([_hash(self.names[i]) for i in plain], np.uint64)
        order = np.argsort(codes)
        self.keys, self.key_ids = codes[order], np.array(plain, np.int64)[order]
        # Verdicts on pairs of pieces, each at the slot of its hash; a later pair may take the slot over.
        self.pair, self.apart = np.full(1 << PAIR_BITS, -1, np.int64), np.zeros(1 << PAIR_BITS, bool)
        self.words: dict[str, bytes] = {}
        self.words_size = 0
        raw = [name.replace(SPACE, " ").encode() for name in self.names]
        for i in range(size):
            if lib.is_byte(i):
                raw[i] = bytes([int(self.names[i][3:5], 16)])
            elif lib.is_control(i) or lib.is_unknown(i):
                raw[i] = b""
        self.raw_len = np.array([len(r) for r in raw], np.int64)
        self.raw_start = np.cumsum(self.raw_len) - self.raw_len
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        split = [self._words(t) for t in texts]
        if self.words_size > KNOWN_BYTES:
            self.words.clear()
            self.words_size = 0
        new = set().union(*split).difference(self.words)
        by_length: dict[int, list[str]] = {}
        for w in new:
            by_length.setdefault(len(w) - 1 if w[:1] == JOINED else len(w) + 1, []).append(w)
        for length, words in by_length.items():
            step = max(1, POSITIONS // length)
            for i in range(0, len(words), step):
                self._encode_equal(words[i:i + step], length)
        known = self.words
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in split]

    def _words(self, text: str) -> list[str]:
        """The words of a text, each without the one space that begins it; long ones in parts."""
        if not text:
            return []
        if SPACE in text:
            text = text.replace(SPACE, LITERAL)
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        # Without byte pieces, unknown characters side by side have one id together and must not be parted.
        if self.byte_id and max(map(len, words)) > LONG:
            return [part for w in words for part in (self._parts(w) if len(w) > LONG else (w,))]
        return words

    def _parts(self, word: str) -> list[str]:
        """A long word cut at every place that no piece reaches across; later parts begin with ``JOINED``."""
        text, cuts = SPACE + word, [np.zeros(1, np.int64)]
        for start in range(0, len(text), WINDOW):
            # Pieces that begin before the window can reach into it.
            first = max(0, start - self.longest)
            codes = _codes(text[first:start + WINDOW + self.longest])
            crossed = np.zeros(len(codes) + 1, np.int64)
            for size, ids in enumerate(self._pieces(codes.reshape(1, -1)), 1):
                begins = np.flatnonzero(ids[0] >= 0)
                if size > 1:
                    np.add.at(crossed, begins + 1, 1)
                    np.add.at(crossed, begins + size, -1)
            free = np.flatnonzero(np.cumsum(crossed) == 0) + first
            cuts.append(free[(free > max(start, 1) - 1) & (free < min(start + WINDOW, len(text))) & (free > 0)])
        places = [*np.unique(np.concatenate(cuts)).tolist(), len(text)]
        parts = [JOINED + text[a:b] for a, b in zip(places, places[1:])]
        return [parts[0][2:], *parts[1:]]

    def _pieces(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """For each size from 1 up, the piece that begins at each position of the rows, or -1."""
        code = np.zeros(codes.shape, np.uint64)
        for size in range(1, min(codes.shape[1], self.longest) + 1):
            code = code[:, :codes.shape[1] - size + 1] * FACTOR + codes[:, size - 1:]
            at = np.minimum(np.searchsorted(self.keys, code), len(self.keys) - 1)
            yield np.where(self.keys[at] == code, self.key_ids[at], -1)

    def _encode_equal(self, words: list[str], length: int) -> None:
        """Viterbi over words of one length, all positions of the batch in step."""
        n, unseen = len(words), len(self.names)
        texts = [w[1:] if w[:1] == JOINED else SPACE + w for w in words]
        found = list(self._pieces(_codes("".join(texts)).reshape(n, length)))
        found[0] = np.where(found[0] < 0, unseen, found[0])
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        last = np.full((n, length + 1), -1, np.int64)
        back = np.zeros((n, length + 1), np.int64)
        lowest = self.score.min() - 10
        for end in range(1, length + 1):
            for size in range(min(end, self.longest), 0, -1):
                piece = found[size - 1][:, end - size]
                rows = np.flatnonzero(piece >= 0)
                if not self.unigram:  # one piece at most fits here
                    rows = rows[best[rows, end] < 0]
                if not len(rows):
                    continue
                piece, before = piece[rows], last[rows, end - size]
                if self.unigram:
                    score = best[rows, end - size] + np.where(piece == unseen, lowest, self.score[piece])
                else:
                    score = np.where(self._keep_apart(before, piece), 0.0, -np.inf)
                better = score > best[rows, end]
                rows = rows[better]
                best[rows, end], last[rows, end], back[rows, end] = score[better], piece[better], size
        out, row, end = [], np.arange(n), np.full(n, length)
        while len(row):
            size = back[row, end]
            out.append((row, end, last[row, end]))
            end = end - size
            row, end = row[end > 0], end[end > 0]
        rows, ends, ids = (np.concatenate(x) for x in zip(*out))
        order = np.lexsort((ends, rows))
        rows, ends, ids = rows[order], ends[order], ids[order].astype(np.int32)
        starts = np.searchsorted(rows, np.arange(n + 1))
        odd = set(rows[ids == unseen].tolist())
        for i, w in enumerate(words):
            own = ids[starts[i]:starts[i + 1]]
            if i in odd:
                own = self._spelled(texts[i], own, ends[starts[i]:starts[i + 1]])
            self.words[w] = own.tobytes()
            self.words_size += WORD_BYTES + len(w) + own.nbytes

    def _spelled(self, word: str, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Characters without a piece as their bytes, or as the unknown id in models without bytes."""
        out: list[int] = []
        for piece, end in zip(ids.tolist(), ends.tolist()):
            if piece < len(self.names):
                out.append(piece)
            elif self.byte_id:
                out += [self.byte_id[b] for b in (SPACE if word[end - 1] == LITERAL else word[end - 1]).encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return np.array(out, np.int32)

    def _keep_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the two pieces' text would give back the same two pieces."""
        pairs = (left + 1) << 32 | right
        slots = (pairs.astype(np.uint64) * FACTOR >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        verdicts, missing = self.apart[slots], np.flatnonzero(self.pair[slots] != pairs)
        if len(missing):
            new, where = np.unique(pairs[missing], return_inverse=True)
            found = np.array([self._apart((pair >> 32) - 1, pair & 0xFFFFFFFF) for pair in new.tolist()])
            verdicts[missing] = found[where]
            self.pair[slots[missing]], self.apart[slots[missing]] = pairs[missing], found[where]
        return verdicts

    def _apart(self, left: int, right: int) -> bool:
        # A character without a piece never merges, so only the piece beside it must stand by itself.
        want = [self.names[i] for i in (left, right) if 0 <= i < len(self.names)]
        if right == len(self.names) or left == len(self.names):
            return all(self.merged(name) == [name] for name in want)
        return self.merged("".join(want)) == want

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging of a short text, best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.score[i], k) for k in range(len(parts) - 1)
                      if (i := self.id_of.get(parts[k] + parts[k + 1])) is not None]
            if not ranked:
                break
            k = min(ranked)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids; bytes that form no valid character become U+FFFD."""
        size = self.raw_len[ids]
        ends = np.cumsum(size)
        if not len(ids) or not ends[-1]:
            return ""
        at = np.arange(ends[-1]) + np.repeat(self.raw_start[ids] - ends + size, size)
        text = self.raw[at].tobytes().decode("utf-8", "replace")
        return text[1:] if text[0] == " " else text


def _codes(text: str) -> np.ndarray:
    """The characters as numbers above zero."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + 1


def _hash(text: str) -> int:
    code = 0
    for c in text:
        code = (code * int(FACTOR) + ord(c) + 1) % (1 << 64)
    return code


@lru_cache(maxsize=2)
def load_model(path: str, unigram: bool = False) -> PieceModel:
    """The model of a file, kept for the life of the Python process."""
    return PieceModel(path, unigram)


def ship_model(spark: SparkSession, path: str) -> str:
    """Copy a model file to every executor; the name returned opens it there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", unigram: bool = False) -> DataFrame:
    """Piece ids of every text: the id column, ``ids``, ``n_tokens`` and ``exact``, whether
    decoding the ids gives the text back unchanged.

    ``model_path`` is a file that the session's driver can open. A null or empty text has no
    ids and is exact. One row per input row; other columns are not read.
    """
    name = ship_model(docs.sparkSession, model_path)
    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name), unigram)
        for batch in batches:
            for part in steps(batch, "text", TEXT_BYTES):
                texts = texts_of(part)
                ids = model.encode(texts)
                sizes = np.array([len(x) for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                exact = [model.decode(x) == t for x, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(sizes), pa.array(exact)],
                    ["id", "ids", "n_tokens", "exact"])

    out = rows.mapInArrow(encode, f"id {id_type}, ids array<int>, n_tokens bigint, exact boolean")
    return out.withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """The texts of rows with piece ids in ``ids``: the id column and ``text``. Null ids are empty."""
    name = ship_model(encoded.sparkSession, model_path)
    rows = encoded.select(F.col(id_column).alias("id"), F.col("ids").cast("array<int>").alias("ids"))
    id_type = rows.schema["id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name))
        for batch in batches:
            texts = [model.decode(np.array(x or [], np.int64)) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(decode, f"id {id_type}, text string").withColumnRenamed("id", id_column)
