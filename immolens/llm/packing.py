"""Packing tokenized documents into sequences of fixed length.

Pattern packing: sequences are planned on the histogram of piece lengths, which
has one count per length however large the corpus is. Patterns of a few lengths
that fill a sequence are enumerated, non-negative least squares finds how often
to repeat each so that together they match the histogram, and the repeats are
rounded. What rounding leaves over is packed best-fit, longest first. Every
piece then finds its place from its length and its number among the pieces of
that length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immolens.llm.numbering import number_rows, salt
from immolens.llm.words import in_chunks
from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PATTERNS = 6_000        # patterns offered to the fit
FIT_STEPS = 400
CACHED_WORDS = 500_000  # words whose tokens a Python worker keeps

Pattern = tuple[int, ...]


# Planning on the histogram


def enumerate_patterns(counts: np.ndarray, seed: int = 3) -> list[Pattern]:
    """Full or nearly full sequences of one to five of the lengths that occur.

    ``counts[n]`` is the number of pieces of n tokens. Lengths are drawn as
    often as they occur; the last one is the longest that still fits.
    """
    room = len(counts) - 1
    lengths = np.flatnonzero(counts)
    rng = np.random.default_rng(seed)
    patterns = {(room,)} if counts[room] else set()
    share = counts[lengths] / counts.sum()
    for drawn in rng.choice(lengths, (PATTERNS, 4), p=share):
        for given in range(1, 5):
            left = room - int(drawn[:given].sum())
            if left < lengths[0]:
                break
            last = int(lengths[np.searchsorted(lengths, left, "right") - 1])
            if left - last <= room // 256:
                patterns.add(tuple(sorted((*map(int, drawn[:given]), last), reverse=True)))
                break
    return sorted(patterns)


def fit_repeats(patterns: list[Pattern], counts: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 with the least squared difference between the lengths used and ``counts``.

    Accelerated projected gradient steps; patterns are index lists, so a step
    costs one pass over them.
    """
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.concatenate([np.array(p) for p in patterns])

    def used(x):
        return np.bincount(length, x[owner], len(counts))

    def back(r):
        return np.bincount(owner, r[length], len(patterns))

    top = np.ones(len(patterns))
    for _ in range(20):     # the largest eigenvalue, for the step size
        top = back(used(top / np.linalg.norm(top)))
    step = 1 / np.linalg.norm(top)
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(FIT_STEPS):
        new = np.maximum(ahead - step * back(used(ahead) - counts), 0)
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / grown * (new - x)
        x, momentum = new, grown
    return x


def best_fit(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Packs the counted lengths, longest first, each where the least room stays.

    Sequences with the same contents are kept as one entry with a number.
    """
    room = len(counts) - 1
    rooms: list[int] = []                       # sorted rooms of the open sequences
    open_: dict[int, list[tuple[Pattern, int]]] = {}
    full: list[tuple[Pattern, int]] = []

    def put(pattern: Pattern, number: int, left: int) -> None:
        if left == 0:
            full.append((pattern, number))
        else:
            if left not in open_:
                insort(rooms, left)
            open_.setdefault(left, []).append((pattern, number))

    for length in np.flatnonzero(counts)[::-1].tolist():
        waiting = int(counts[length])
        while waiting:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = room // length           # new sequences take as many as fit
                number = max(waiting // each, 1)
                each = min(each, waiting)
                put((length,) * each, number, room - each * length)
                waiting -= number * each
                continue
            left = rooms[at]
            pattern, number = open_[left].pop()
            if not open_[left]:
                del open_[left]
                rooms.pop(at)
            taken = min(number, waiting)
            if taken < number:
                put(pattern, number - taken, left)
            put((*pattern, length), taken, left - length)
            waiting -= taken
    return full + [entry for entries in open_.values() for entry in entries]


def plan(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """(lengths in a sequence, number of such sequences) that use up the histogram exactly."""
    left = counts.astype(np.int64).copy()
    planned = []
    if left.sum():
        patterns = enumerate_patterns(left)
        repeats = fit_repeats(patterns, left.astype(float)) if patterns else []
        for pattern, repeat in sorted(zip(patterns, repeats), key=lambda p: -p[1]):
            lengths, each = np.unique(pattern, return_counts=True)
            number = min(int(round(repeat)), int((left[lengths] // each).min()))
            if number > 0:
                left[lengths] -= number * each
                planned.append((pattern, number))
    return planned + best_fit(left)


class Places:
    """Where the i-th piece of a length goes."""

    def __init__(self, planned: list[tuple[Pattern, int]], lengths: int):
        rows, sequence = [], 0
        for pattern, number in planned:
            offset = 0
            for length in pattern:
                rows.append((length, number, sequence, offset))
                offset += length
            sequence += number
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.sequences = sequence
        before = np.cumsum(table[:, 1]) - table[:, 1]
        self.start_of_length = np.searchsorted(table[:, 0], np.arange(lengths))
        self.length_begins = np.append(before, table[:, 1].sum())[self.start_of_length]
        self.before, self.sequence, self.offset = before, table[:, 2], table[:, 3]

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = self.length_begins[length] + number
        slot = np.searchsorted(self.before, wanted, "right") - 1
        return self.sequence[slot] + wanted - self.before[slot], self.offset[slot]


# Tokens


# Byte-level models spell bytes as characters: those that Latin-1 cannot print are numbered from 256 on.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN_BYTES)}
# How the tokenizer splits lower-case text. It holds for text without the characters below: those past Latin
# may have several forms, fractions and raised digits are no digits to Python, and separators no space to others.
PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
NOT_PLAIN = re.compile("[\x1c-\x1f\u00b2\u00b3\u00b9\u00bc-\u00be\u0250-\U0010ffff]")
SPECIAL = "<|"      # begins special tokens
SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class WordTokens(dict):
    """Token ids of word parts as little-endian 32-bit bytes, encoded when first asked for.

    For a lower-casing byte-level tokenizer that splits at white space. The
    parts of plain Latin text are given straight to its model. Other words go through the whole tokenizer one by one.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.other_words: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        spelled = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self[part] = self.as_bytes([token.id for token in self.model.tokenize(spelled)])
        return ids

    @staticmethod
    def as_bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def word(self, word: str) -> bytes:
        if not NOT_PLAIN.search(word) and SPECIAL not in word:
            return b"".join(map(self.__getitem__, PART.findall(word.lower())))
        if word not in self.other_words:
            self.other_words[word] = self.as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return self.other_words[word]

    def ids(self, text: str) -> bytes:
        for known in (self, self.other_words):
            if len(known) > CACHED_WORDS:
                known.clear()
        if NOT_PLAIN.search(text) or SPECIAL in text:
            return b"".join(map(self.word, SPACE.split(text)))
        return b"".join(map(self.__getitem__, PART.findall(text.lower())))


@cache
def word_tokens(path: str) -> WordTokens:
    """One per Python worker; its words serve all tasks that run there."""
    return WordTokens(path)


def pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as tokens, cut only where too long.

    Each document ends with the id 0. A null text counts as empty. The
    tokenizer's file must be at the same path on every executor.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    width = 4 * sequence_tokens

    def cut(batches):
        known = word_tokens(tokenizer_path)
        for batch in batches:
            for begin, texts in in_chunks(batch.column("text").to_pylist()):
                row, start, length, checksum = [], [], [], []
                for i, text in enumerate(texts):
                    ids = known.ids(text) + end
                    for at in range(0, len(ids), width):
                        part = ids[at:at + width]
                        row.append(begin + i)
                        start.append(at // 4)
                        length.append(len(part) // 4)
                        checksum.append(zlib.crc32(part))
                starts = pa.array(start, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(np.array(start) // sequence_tokens, pa.int32()), starts,
                     pa.array(length, pa.int64()), pa.array(checksum, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to the pieces of (doc_id, text) rows.

    Repeated rows are packed one by one. An empty table gives no pieces.
    """
    spark = documents.sparkSession
    cut = written_table(pieces(documents, tokenizer_path, sequence_tokens), work_dir(spark, "pieces"))
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for row in cut.groupBy("length").count().collect():     # one row per length
        counts[row["length"]] = row["count"]
    places = Places(plan(counts), sequence_tokens + 1)
    numbered = number_rows(cut.withColumn("_bucket", salt(cut, "doc_id", "piece")), "length", ["_bucket"], ["doc_id", "piece"],
                           "number").drop("_bucket")

    def place(batches):
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in cut.dtypes)
    return numbered.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack(read_table(spark, tables_dir, "documents"), word_tokenizer())
