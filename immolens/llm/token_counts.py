"""Exact token counts of every prefix of a text.

The tokenizer splits a text into parts and encodes each part by itself. Within a
part, the tokens of a prefix are those of a shorter prefix and one more token,
which must be a token that the merges leave alone next to the last one. So each
prefix takes one step from a shorter one, and a part is never encoded twice.
With the counts of all prefixes stored, any question about a truncated text or a
token budget is a lookup.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immolens.llm.packing import BYTE_LETTERS
from immolens.llm.words import in_chunks
from immolens.sources.tables import read_table

TOKEN_LIMIT = 1024
SPELLED_SPACE = chr(BYTE_LETTERS[ord(" ")])
CACHED_PARTS = 500_000      # parts whose prefix counts a Python worker keeps
WINDOW_CHARS = 1_000_000    # text split at once

# How the byte-level tokenizer splits a text before it merges bytes.
PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
WHITE_SPACE = regex.compile(r"\s")
WINDOW_END = regex.compile(r"(?<=\S)\s")    # the tokenizer always splits here
SPLIT_UNTIL_WHOLE = {"'re", "'ve", "'ll"}   # one part, but two as long as the last letter is missing


class PrefixCounts(dict):
    """The token count of each prefix of a part, one per character, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.alone: dict[int, bool] = {}
        self.special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special_strings = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.tokens = ahocorasick.Automaton()
        self.spelled = {}
        for spelled, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.tokens.add_word(spelled, (len(spelled), number))
            self.spelled[number] = spelled
        self.tokens.make_automaton()

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row are what the tokenizer makes of their joined text."""
        found = self.model.tokenize(self.spelled[left] + self.spelled[right])
        apart = self.alone[left << 32 | right] = [t.id for t in found] == [left, right]
        return apart

    def __missing__(self, part: str) -> bytes:
        short = part.isascii() and part.isprintable()
        data = part if short else part.encode("utf-8", "surrogatepass").decode("latin-1")
        alone = self.alone.get
        count, last = [0] * (len(data) + 1), [-1] * (len(data) + 1)
        for end, (length, token) in self.tokens.iter(data.replace(" ", SPELLED_SPACE) if short else data.translate(BYTE_LETTERS)):
            end += 1
            if last[end] < 0:
                before = end - length
                if before:
                    left = last[before]
                    apart = alone(left << 32 | token)
                    if not (self.stay_apart(left, token) if apart is None else apart):
                        continue
                count[end], last[end] = count[before] + 1, token
        if part in SPLIT_UNTIL_WHOLE:
            count[2] = 2
        if len(data) == len(part):
            del count[0]
        else:
            count = [count[end] for end in accumulate(len(c.encode("utf-8", "surrogatepass")) for c in part)]
        found = self[part] = struct.pack(f"<{len(count)}I", *count)
        return found

    def of_plain(self, text: str) -> np.ndarray:
        """Counts for the prefixes of 1, 2, ... characters of a text, whose special strings count as ordinary text."""
        found, base, begin = [], 0, 0
        while begin < len(text):
            cut = WINDOW_END.search(text, begin + WINDOW_CHARS) if len(text) > begin + WINDOW_CHARS else None
            end = cut.start() if cut else len(text)
            counts = self.of_window(text[begin:end])
            counts += np.uint32(base)
            found.append(counts)
            # white space at the end of a window is followed by nothing there, and no window ends in it
            base, begin = int(counts[-1]), end
        return np.concatenate(found) if found else np.zeros(0, np.uint32)

    def of_window(self, text: str) -> np.ndarray:
        parts = (ASCII_PART if text.isascii() else PART).findall(text)
        counts = np.frombuffer(b"".join(map(self.__getitem__, parts)), "<u4").astype(np.uint32)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths)
        totals = counts[ends - 1]
        counts += np.repeat(np.cumsum(totals, dtype=np.uint32) - totals, lengths)
        # As long as a text ends in white space, all of it is one part; the next letter takes its last character.
        spaces = np.fromiter(map(str.isspace, parts), bool, len(parts))
        for i in np.flatnonzero(spaces[:-1]).tolist():
            if WHITE_SPACE.match(parts[i]) and WHITE_SPACE.match(parts[i + 1]):
                run = parts[i] + parts[i + 1][0]
                before = counts[ends[i - 1] - 1] if i else 0
                counts[ends[i]] = before + int.from_bytes(self[run][-4:], "little")
        return counts

    def of_text(self, text: str) -> np.ndarray:
        """Counts for the prefixes of 0, 1, 2, ... characters."""
        if len(self) > CACHED_PARTS:
            self.clear()
        if len(self.alone) > 8 * CACHED_PARTS:
            self.alone.clear()
        found, base, begin = [np.zeros(1, np.uint32)], 0, 0
        for special in self.special_strings.finditer(text):
            # up to its last character, a special string is ordinary text
            counts = self.of_plain(text[begin:special.end() - 1]) + np.uint32(base)
            plain = special.start() - begin
            base = (int(counts[plain - 1]) if plain else base) + 1
            found += [counts, np.array([base], np.uint32)]
            begin = special.end()
        found.append(self.of_plain(text[begin:]) + np.uint32(base))
        return np.concatenate(found)


@cache
def prefix_counts(path: str) -> PrefixCounts:
    """One per Python worker; its parts serve all tasks that run there."""
    return PrefixCounts(path)


def count_prefixes(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``prefix_tokens`` to rows with ``text``: the token counts of its first 0, 1, 2, ... characters.

    Counts are those of the whole prefix encoded by itself, without added begin
    or end tokens. A null or empty text has the single count 0. An added column
    replaces one of the same name. The tokenizer's file (byte-level, as for the
    ``tokenizers`` library) must be at the same path on every executor.
    """
    documents = documents.drop("prefix_tokens")
    columns = documents.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = prefix_counts(tokenizer_path)
        for batch in batches:
            for begin, texts in in_chunks(batch.column("text").to_pylist()):
                counts = [known.of_text(text) for text in texts]
                offsets = np.cumsum([0, *map(len, counts)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(counts).view(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.slice(begin, len(texts)).columns, lists], names=[*columns, "prefix_tokens"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(count, f"{kinds}, prefix_tokens array<int>")


def tokens_of_first(characters: Column | int, prefix_tokens: str = "prefix_tokens") -> Column:
    """The tokens of the text cut to so many characters."""
    last = F.size(prefix_tokens) - 1
    return F.get(prefix_tokens, F.least(F.lit(characters) if isinstance(characters, int) else characters, last))


def characters_within(tokens: Column | int, prefix_tokens: str = "prefix_tokens") -> Column:
    """The most characters that the text can be cut to and still have at most so many tokens.

    A longer prefix can have fewer tokens, so the last one that fits is the answer.
    """
    budget = F.lit(tokens) if isinstance(tokens, int) else tokens
    return F.size(prefix_tokens) - F.array_position(F.reverse(F.transform(prefix_tokens, lambda n: n <= budget)), True)


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bytes and tokens of every document, and whether they exceed the limit of a model's context."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sized = documents.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_prefixes(sized, byte_tokenizer()).select(
        "doc_id", "n_bytes", F.element_at("prefix_tokens", -1).cast("long").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
