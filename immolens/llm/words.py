"""Texts as arrays of code points and words, for scoring whole batches with NumPy.

A word is a run of letters and combining marks. Words never cross documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir

CHUNK_CHARS = 4_000_000     # texts scored at once; a longer text is a chunk of its own

# Tables cover planes 0 and 1. Letters of later planes are Han characters and count as one of them.
_COVERED = 0x20000
_HAN = 0x4E00


def _folding() -> np.ndarray:
    folded = np.zeros(_COVERED, np.uint32)
    for code in range(_COVERED):
        char = chr(code)
        if unicodedata.category(char)[0] in "LM":
            small = char.lower()
            folded[code] = ord(small) if len(small) == 1 else code
    return folded


FOLDED = _folding()     # letters and marks in lower case, 0 for everything else
LETTER = np.fromiter((chr(code).isalpha() for code in range(_COVERED)), bool, _COVERED)


@dataclass
class Words:
    """``codes`` are the texts' code points; ``folded`` has letters in lower case and 0 elsewhere."""

    codes: np.ndarray
    folded: np.ndarray
    first: np.ndarray       # where each document starts in codes
    start: np.ndarray       # where each word starts in codes
    end: np.ndarray
    doc: np.ndarray         # the document of each word

    def with_letters(self) -> Words:
        """Leaves out words that consist of marks only."""
        keep = self.per_word(LETTER[self.codes].astype(np.int32)) > 0
        return Words(self.codes, self.folded, self.first, self.start[keep], self.end[keep], self.doc[keep])

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sums a value of every code point over each word."""
        if not len(self.start):
            return np.zeros(0, values.dtype)
        edges = np.column_stack([self.start, self.end]).ravel()
        return np.add.reduceat(np.append(values, values[:1]), edges)[::2]


def split_words(texts: list[str]) -> Words:
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) and codes.max() >= _COVERED:
        later, at = np.unique(np.maximum(codes, _COVERED), return_inverse=True)
        stand_in = np.array([_HAN if chr(code).isalpha() else 0 for code in later.tolist()], np.uint32)
        codes = np.where(codes < _COVERED, codes, stand_in[at])
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    folded = FOLDED[codes]
    edges = np.flatnonzero(np.diff(folded > 0, prepend=False))
    start, end = edges[::2], edges[1::2]
    doc = np.searchsorted(first, start, "right") - 1
    return Words(codes, folded, first, start, end, doc)


def in_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) in chunks of at most ``CHUNK_CHARS``; a null text is empty."""
    begin, size, chunk = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if chunk and size + len(text) > CHUNK_CHARS:
            yield begin, chunk
            begin, size, chunk = i, 0, []
        chunk.append(text)
        size += len(text) + 1
    if chunk:
        yield begin, chunk


def in_step(lengths: np.ndarray, backwards: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """Walks many sequences, stored one after another, side by side.

    Yields (n, positions): the positions of the t-th items of the ``n``
    sequences that have one, longest sequence first, for t = 0, 1, 2, ...
    """
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
    for t in range(longest - 1, -1, -1) if backwards else range(longest):
        yield int(alive[t]), begin[: alive[t]] + t


def map_texts(df: DataFrame, schema: str, score) -> DataFrame:
    """Replaces ``text`` by what ``score`` makes of it; the other columns stay.

    ``score`` takes a list of texts and returns one Arrow array per new column.
    ``schema`` has the new columns.
    """
    keep = [c for c in df.columns if c != "text"]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.select(keep)
            for begin, chunk in in_chunks(batch.column("text").to_pylist()):
                rows = own.slice(begin, len(chunk))
                yield pa.RecordBatch.from_arrays([*rows.columns, *score(chunk)], names=[*keep, *names])

    names = [part.split()[0] for part in schema.split(";")]
    return df.mapInArrow(run, ", ".join([x for x in (kept, schema.replace(";", ",")) if x]))


def bounded_sample(df: DataFrame, rows: int, key: str, salt: str = "sample") -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``key`` and ``salt``; all rows if there are fewer.

    A smaller sample of a sample needs another salt: by the same hash, rows chosen once are chosen again.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def fold(key: str, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a key belongs to."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """``documents`` with their labels, for about ``rows`` labels at most, stored for repeated reading.

    The labels are sampled first, so what is broadcast has at most that many rows.
    """
    chosen = F.broadcast(bounded_sample(labels, rows, key))
    return written_table(documents.join(chosen, key), work_dir(documents.sparkSession, "labelled-sample"))
