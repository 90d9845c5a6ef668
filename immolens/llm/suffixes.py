"""Removing passages that repeat anywhere in a corpus, by suffix arrays.

A byte goes if a string of ``LEAST_BYTES`` bytes that covers it also starts
somewhere else. To find such strings without one suffix array over everything,
each string is sent to the shard of its lowest hash among the short grams inside
it: equal strings have equal grams, so they meet. Neighbouring strings mostly
share their lowest gram and travel as one stretch of text. Stretches whose gram
occurs only once are dropped at once, and equal stretches travel as one with a
count. Each shard sorts its stretches into a suffix array in two stages and
compares neighbours.

Where the stretches of one gram are too much text for one suffix array, they are
cut finer. Equal strings have the gram at the same place, so a piece holds only
strings with the gram at a few neighbouring places, and pieces meet by the text that
all strings of such places contain. At the finest, a piece is one string.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table

LEAST_BYTES = 200
GRAM_BYTES = 32
CHUNK_BYTES = 1_000_000         # text hashed at once
LONGEST_STRETCH = 4_096         # string starts per stretch
SORTED_BYTES = 250_000          # text after which a suffix array takes no further gram
CROWDED_BYTES = 500_000         # text with one gram that is cut finer before it is sorted
PLACES = (16, 1)                # neighbouring places of the gram per piece, first and second time
PARTED_BYTES = 4_000_000        # text of pieces handed on at once

_BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


# Stretches


def slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    n = len(data)
    power = np.cumprod(np.full(n, _BASE, np.uint64))
    inverse = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power)])
    grams = (total[GRAM_BYTES:] - total[:-GRAM_BYTES]) * inverse[: n - GRAM_BYTES + 1]
    grams ^= grams >> np.uint64(31)
    return grams * np.uint64(0xBF58476D1CE4E5B9)


def holds_twice(grams: np.ndarray, lowest: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the strings that start from ``begin`` to ``end`` hold their lowest gram twice, and so may repeat each other."""
    width = len(grams) - len(lowest) + 1
    none = np.zeros(width - 1, np.uint64)
    # a gram is the lowest of some string if it equals the highest of the lowest grams around it
    at = np.flatnonzero(grams == slide(np.concatenate([none, lowest, none]), width, np.maximum))
    again = grams[at[1:]] == grams[at[:-1]]
    one, other = at[:-1][again], np.append(at[1:][again], len(grams) + width)
    return other[np.searchsorted(one, begin)] <= end + width - 2


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The runs of string starts with the same lowest gram.

    Returns (row, first, starts, gram, digest, whether the run may repeat itself).
    """
    found = []
    rows, firsts, parts, size = [], [], [], 0

    def flush():
        if not parts:
            return
        joined = b"".join(parts)
        lengths = np.array([len(p) for p in parts])
        begin = np.cumsum(lengths) - lengths
        grams = gram_hashes(np.frombuffer(joined, np.uint8))
        gram = slide(grams, LEAST_BYTES - GRAM_BYTES + 1, np.minimum)
        part = np.repeat(np.arange(len(parts)), lengths)[: len(gram)]
        inside = np.arange(len(gram)) - begin[part]
        whole = inside + LEAST_BYTES <= lengths[part]
        opens = whole.copy()
        opens[1:] &= (gram[1:] != gram[:-1]) | (part[1:] != part[:-1]) | (inside[1:] % LONGEST_STRETCH == 0)
        at = np.flatnonzero(opens)
        closes = np.append(at[1:], len(gram))
        closes = np.minimum(closes, (begin + lengths)[part[at]] - LEAST_BYTES + 1)
        digest = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b + LEAST_BYTES - 1]) for a, b in zip(at.tolist(), closes.tolist())),
                             np.uint64, len(at))
        found.append((np.array(rows)[part[at]], np.array(firsts)[part[at]] + inside[at], closes - at, gram[at], digest,
                      holds_twice(grams, gram, at, closes)))

    for row, text in enumerate(texts):
        for first in range(0, len(text) - LEAST_BYTES + 1, CHUNK_BYTES):
            if size > CHUNK_BYTES:
                flush()
                rows, firsts, parts, size = [], [], [], 0
            rows.append(row)
            firsts.append(first)
            parts.append(text[first:first + CHUNK_BYTES + LEAST_BYTES - 1])
            size += len(parts[-1])
    flush()
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.zeros(0, np.uint64) for _ in range(6))


def parts(piece: bytes, starts: int, places: int) -> dict[tuple[int, int], tuple[int, int, list[int]]]:
    """Cuts a stretch where the lowest gram of its strings moves on by ``places`` within the string.

    Returns {(key, digest): (first, starts, every first of an equal part)}. The key
    stands for the text around the gram that all strings of these places share.
    """
    grams = gram_hashes(np.frombuffer(piece, np.uint8))
    at = np.flatnonzero(grams == grams[:LEAST_BYTES - GRAM_BYTES + 1].min())
    start = np.arange(starts)
    gram = at[np.searchsorted(at, start)]
    block = (gram - start) // places
    opens = np.flatnonzero(np.diff(gram, prepend=-1).astype(bool) | np.diff(block, prepend=-1).astype(bool))
    shared = gram[opens] - block[opens] * places
    found: dict = {}
    for a, b, w, n in zip(opens.tolist(), [*opens[1:].tolist(), starts], shared.tolist(), block[opens].tolist()):
        key = xxhash.xxh3_64_intdigest(piece[w:w + LEAST_BYTES - places + 1], n)
        digest = xxhash.xxh3_64_intdigest(piece[a:b + LEAST_BYTES - 1])
        found.setdefault((key, digest), (a, b - a, []))[2].append(a)
    return found


# Suffix arrays


def two_stage_order(data: bytes, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` positions of ``data``, sorted by the ``LEAST_BYTES`` bytes from there on.

    A suffix is rising if it is smaller than the one after it. Only rising
    suffixes are sorted. Then the buckets of suffixes with the same first byte
    are scanned in order: whenever a suffix comes up, the falling suffix that
    starts one byte earlier is next in its own bucket.
    """
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    change = np.flatnonzero(np.diff(text))
    up = np.append(text[change + 1] > text[change], False)
    rising = np.repeat(up, np.diff(np.concatenate([[-1], change, [n - 1]])))
    needed = np.zeros(n, bool)
    needed[wanted] = True
    # a falling suffix also needs those after it, down to the first rising one or the end
    stops = np.append(np.flatnonzero(rising), n - 1)
    stop = stops[np.searchsorted(stops, wanted)]
    needed |= np.cumsum(np.bincount(wanted, minlength=n + 1) - np.bincount(stop + 1, minlength=n + 1))[:n] > 0
    sources = np.flatnonzero(needed & rising)
    ordered = np.array(sorted(sources.tolist(), key=lambda i: data[i:i + LEAST_BYTES]), np.int64)
    risen = np.split(ordered, np.searchsorted(text[ordered], np.arange(1, 256)))
    fallen: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[n - 1]:
        fallen[text[n - 1]].append(np.array([n - 1]))
    out, nothing = [], np.zeros(0, np.int64)

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Hands on the falling suffixes one byte earlier; returns those of the same bucket."""
        before = found[found > 0] - 1
        before = before[needed[before] & ~rising[before]]
        first = text[before]
        same = before[first == byte]
        before, first = before[first != byte], first[first != byte]
        if len(before):
            by_bucket = np.argsort(first, kind="stable")
            before, first = before[by_bucket], first[by_bucket]
            edges = [0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), len(first)]
            for a, b in zip(edges[:-1], edges[1:]):
                fallen[first[a]].append(before[a:b])
        return same

    for byte in range(256):
        found = np.concatenate(fallen[byte]) if fallen[byte] else nothing
        while len(found):
            out.append(found)
            found = induce(found, byte)
        if len(risen[byte]):
            out.append(risen[byte])
            induce(risen[byte], byte)
    order = np.concatenate([nothing, *out])
    chosen = np.zeros(n, bool)
    chosen[wanted] = True
    return order[chosen[order]]


def repeated_starts(texts: list[bytes], starts: np.ndarray) -> list[np.ndarray]:
    """Per text, which of its first ``starts`` strings also start elsewhere in the texts."""
    data = b"".join(texts)
    lengths = np.array([len(t) for t in texts])
    begin = np.cumsum(lengths) - lengths
    wanted = np.repeat(begin - (np.cumsum(starts) - starts), starts) + np.arange(starts.sum())
    order = two_stage_order(data, wanted)
    words = np.zeros(len(data), np.uint64)      # eight bytes from each position on
    padded = np.frombuffer(data + bytes(8), np.uint8)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(data)]
    same = np.arange(len(order) - 1)            # neighbours whose common prefix is long enough so far
    for at in range(0, LEAST_BYTES, 8):
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    hit = np.zeros(len(data), bool)
    hit[order[same]] = hit[order[same + 1]] = True
    return np.split(hit[wanted], np.cumsum(starts)[:-1])


# Jobs


def _key() -> dict:
    """128 bits that identify a row by its id and text, nulls included."""
    return {"k1": F.xxhash64("doc_id", "text"), "k2": F.xxhash64("text", "doc_id", F.lit(1))}


def _covered(hit: np.ndarray) -> list[tuple[int, int]]:
    """The byte ranges that repeated strings at these starts cover."""
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    return [(a, b + LEAST_BYTES - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """(k1, k2, ranges): the byte ranges of each document that repeat, as (first, ranges from there on)."""
    spark = documents.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        return written_table(df, work_dir(spark, name))

    def cut(batches):
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            row, first, starts, gram, digest, twice = stretches(texts)
            row = pa.array(row.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("k1").take(row), batch.column("k2").take(row), pa.array(first.astype(np.int64)),
                 pa.array(starts.astype(np.int32)), pa.array(gram.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(twice.astype(bool))],
                names=["k1", "k2", "first", "starts", "gram", "digest", "twice"])

    keyed = documents.select("text", *[c.alias(k) for k, c in _key().items()])
    every = store(keyed.mapInArrow(cut, "k1 long, k2 long, first long, starts int, gram long, digest long, twice boolean"), "stretches")
    shared = every.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("again")).where("n > 1 or again")
    found = store(every.drop("twice").join(shared.select("gram"), "gram"), "shared-stretches")
    different = store(
        found.groupBy("gram", "digest").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("k1", "k2", "first", "starts")).alias("at"))
        .select("gram", "digest", "copies", "at.*"), "different-stretches")
    wanted = _with_crowds(different).groupBy("k1", "k2").agg(
        F.collect_list(F.struct("gram", "digest", "copies", "first", "starts", "crowded")).alias("wanted"))

    def fetch(batches):
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                data = text.as_py().encode("utf-8", "surrogatepass")
                for w in wanted:
                    w["piece"] = data[w["first"]:w["first"] + w["starts"] + LEAST_BYTES - 1]
                yield pa.RecordBatch.from_pylist(wanted, schema=piece_schema)

    piece_schema = pa.schema([("gram", pa.int64()), ("digest", pa.int64()), ("copies", pa.int64()), ("starts", pa.int32()),
                              ("crowded", pa.bool_()), ("piece", pa.binary())])
    pieces = store(keyed.join(wanted, ["k1", "k2"]).dropDuplicates(["k1", "k2"]).select("text", "wanted").mapInArrow(
        fetch, "gram long, digest long, copies long, starts int, crowded boolean, piece binary"), "pieces")
    ranges = store(_sorted_ranges(pieces, PLACES), "ranges")
    return found.join(ranges, ["gram", "digest"]).groupBy("k1", "k2").agg(
        F.collect_set(F.struct("first", "ranges")).alias("ranges"))


def _with_crowds(pieces: DataFrame) -> DataFrame:
    """Marks the pieces of grams that have too much text for one suffix array."""
    text = F.sum(F.col("starts").cast("long") + LEAST_BYTES - 1)
    crowds = pieces.groupBy("gram").agg(text.alias("text")).where(F.col("text") > CROWDED_BYTES)
    return pieces.join(crowds.select("gram", F.lit(True).alias("crowded")), "gram", "left").fillna(False, ["crowded"])


def _sorted_ranges(pieces: DataFrame, places: tuple[int, ...]) -> DataFrame:
    """(gram, digest, ranges): what repeats in each piece, from suffix arrays of the pieces with the same gram.

    Crowded grams are cut into parts by the first of ``places`` and sorted by the keys of those.
    """
    def compare(batches):
        waiting, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SORTED_BYTES and row["gram"] != waiting[-1]["gram"]:
                    yield marked(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row["piece"])
        if waiting:
            yield marked(waiting)

    def marked(rows) -> pa.RecordBatch:
        hits = repeated_starts([r["piece"] for r in rows], np.array([r["starts"] for r in rows]))
        out = [(r["gram"], r["digest"], _covered(hit | (r["copies"] > 1))) for r, hit in zip(rows, hits)]
        return pa.RecordBatch.from_pylist(
            [{"gram": g, "digest": d, "ranges": [{"begin": a, "end": b} for a, b in c]} for g, d, c in out if c], schema=range_schema)

    range_schema = pa.schema([("gram", pa.int64()), ("digest", pa.int64()),
                              ("ranges", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])
    # a gram of the last parts has one string only, so none of those is a crowd
    ranges = ((pieces.where("not crowded") if places else pieces).repartition("gram").sortWithinPartitions("gram")
              .mapInArrow(compare, "gram long, digest long, ranges array<struct<begin:int,end:int>>"))
    crowded = pieces.where("crowded")
    if not places or crowded.isEmpty():
        return ranges

    def cut(batches):
        for batch in batches:
            out, size = [], 0
            for row in batch.to_pylist():
                for (key, digest), (first, starts, firsts) in parts(row["piece"], row["starts"], places[0]).items():
                    piece = row["piece"][first:first + starts + LEAST_BYTES - 1]
                    out.append((row["gram"], row["digest"], key, digest, row["copies"] * len(firsts), starts, firsts, piece))
                    size += len(piece)
                if size > PARTED_BYTES:
                    yield parted(out)
                    out, size = [], 0
            if out:
                yield parted(out)

    def parted(rows) -> pa.RecordBatch:
        whole, digest, key, part, copies, starts, firsts, piece = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(whole, pa.int64()), pa.array(digest, pa.int64()), pa.array(np.array(key, np.uint64).view(np.int64)),
             pa.array(np.array(part, np.uint64).view(np.int64)), pa.array(copies, pa.int64()), pa.array(starts, pa.int32()),
             pa.array(firsts, pa.list_(pa.int32())), pa.array(piece, pa.binary())],
            names=["whole_gram", "whole_digest", "gram", "digest", "copies", "starts", "firsts", "piece"])

    spark = pieces.sparkSession
    every = written_table(crowded.mapInArrow(
        cut, "whole_gram long, whole_digest long, gram long, digest long, copies long, starts int, firsts array<int>, piece binary"),
        work_dir(spark, "parts"))
    different = every.groupBy("gram", "digest").agg(
        F.sum("copies").alias("copies"), F.first("starts").alias("starts"), F.first("piece").alias("piece"))
    shared = written_table(_with_crowds(different), work_dir(spark, "different-parts"))
    moved = F.flatten(F.transform("firsts", lambda first: F.transform("ranges", lambda r: F.struct(
        (r["begin"] + first).alias("begin"), (r["end"] + first).alias("end")))))
    inside = every.drop("piece").join(_sorted_ranges(shared, places[1:]), ["gram", "digest"]).groupBy(
        F.col("whole_gram").alias("gram"), F.col("whole_digest").alias("digest")).agg(F.flatten(F.collect_list(moved)).alias("ranges"))
    return ranges.union(inside)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Adds kept_text, n_bytes, n_removed, n_spans and kept_sha256 to rows with doc_id and text.

    Repeats are judged on the input, so all their occurrences go. A null text
    counts as empty; texts shorter than a string stay whole. Equal rows are
    copies of each other. Where a cut falls inside a character, ``kept_text``
    drops the rest of it; the checksum is that of the bytes.
    """
    added = ["kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    documents = documents.drop(*added)
    ranges = repeated_ranges(documents)
    columns = documents.columns

    def clean(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                kept, removed, spans = data, 0, 0
                if found:
                    edge = np.zeros(len(data) + 1, np.int64)
                    for part in found:
                        for r in part["ranges"]:
                            edge[part["first"] + r["begin"]] += 1
                            edge[part["first"] + r["end"]] -= 1
                    gone = np.cumsum(edge[:-1]) > 0
                    removed, spans = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((kept.decode("utf-8", "ignore"), len(data), removed, spans, hashlib.sha256(kept).hexdigest()))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            new = [pa.array(values, kind) for values, kind in zip(zip(*out) if out else [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], *new], names=[*columns, *added])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    keyed = documents.withColumns(_key())
    return keyed.join(ranges, ["k1", "k2"], "left").mapInArrow(
        clean, f"{kinds}, kept_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages that repeat in the corpus."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
