"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints are near if at most ``NEAR_BITS`` of their 64 bits differ.
Each is mapped to the numbers of set bits in its 32 two-bit segments. The
Manhattan distance of two such vectors is never above the number of differing
bits. With the segments in five bands, vectors within distance 3 agree in at
least two bands, so a grid over each two bands brings all near vectors into a
common cell. There, rows are compared in order of their total bit count, first
by Manhattan distance, then exactly.

Counts are kept in unary (0, 1, 2 as 00, 01, 11), so that a vector is a 64-bit
number and the Manhattan distance is the number of differing bits.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.components import connected_components, tie_roots
from immolens.llm.groups import meet, whole_cells
from immolens.llm.words import map_texts
from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table

SHINGLE_WORDS = 3
NEAR_BITS = 3
HASH_SEED = 42
PART_ROWS = 4_096       # fingerprints of a crowded cell that are compared at once, twice over

# First segment of each band, and the end.
BANDS = (0, 7, 14, 20, 26, 32)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 without words.

    Capital letters A to Z count as small ones. A text with fewer words than a
    shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replaces ``text`` by its fingerprint as a signed 64-bit number. A null text counts as empty."""
    return map_texts(documents.drop("fingerprint"), "fingerprint long", lambda texts: [
        pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))])


def segment_counts(prints: Column) -> Column:
    """The numbers of set bits in the two-bit segments, in unary."""
    low = F.lit(0x5555555555555555)
    shifted = F.shiftrightunsigned(prints, 1)
    return prints.bitwiseOR(shifted).bitwiseAND(low).bitwiseOR(
        F.shiftleft(prints.bitwiseAND(shifted).bitwiseAND(low), 1))


def grid_cells(counts: Column) -> Column:
    """The cell of the vector in each grid over two bands."""
    def band(i: int) -> int:
        return sum(3 << 2 * segment for segment in range(BANDS[i], BANDS[i + 1]))

    masks = [band(i) | band(j) for i, j in combinations(range(len(BANDS) - 1), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def near_links(prints: DataFrame, near_bits: int = NEAR_BITS) -> DataFrame:
    """(a, b) links that connect all near fingerprints, from (node, fingerprint) with distinct fingerprints.

    Not every near pair is a link: per cell, each node is tied to one node of its group.
    """
    if near_bits > NEAR_BITS:
        raise ValueError(f"the grids find fingerprints that differ in up to {NEAR_BITS} bits")
    counted = prints.withColumn("counts", segment_counts(F.col("fingerprint")))
    members = counted.select("node", "fingerprint", "counts", F.bit_count("counts").alias("total"),
                             F.explode(grid_cells(F.col("counts"))).alias("grid"))

    def compare(batches):
        for table in whole_cells(batches):
            cell, node, total = (table.column(c).to_numpy() for c in ("cell", "node", "total"))
            exact, counts = (table.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "counts"))
            root = np.arange(len(cell))
            first, apart = np.arange(len(cell)), 0
            while len(first):
                apart += 1
                first = first[first + apart < len(cell)]
                second = first + apart
                close = (cell[first] == cell[second]) & (total[second] - total[first] <= near_bits)
                first, second = first[close], second[close]
                near = np.bitwise_count(counts[first] ^ counts[second]) <= near_bits
                a, b = first[near], second[near]
                near = np.bitwise_count(exact[a] ^ exact[b]) <= near_bits
                if near.any():
                    root = tie_roots(root, a[near], b[near])
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], names=["a", "b"])

    return meet(members, "grid", "node", PART_ROWS, ["total"]).mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, near_bits: int = NEAR_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row, from (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over near
    fingerprints, the document's own included. Equal fingerprints are compared
    once. Texts without words share fingerprint 0.
    """
    spark = documents.sparkSession
    prints = written_table(fingerprints(documents.select("doc_id", "text"), shingle_words), work_dir(spark, "fingerprints"))
    distinct = written_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), work_dir(spark, "distinct-fingerprints"))
    groups = connected_components(near_links(distinct, near_bits))
    component = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(written_table(component, work_dir(spark, "fingerprint-groups")), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def simhash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint, in hexadecimal, and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
