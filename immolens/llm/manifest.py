"""A Merkle manifest of a dataset: one root that vouches for every row.

Rows become leaves, in order within a group; neighbours are hashed in pairs, level
by level, up to one subroot per group, and the subroots likewise up to one root.
Only every ``STORED_LEVELS``-th level is written. Between two written levels lie
small aligned subtrees. To prove a leaf, the subtree above it is built again from
its stored nodes, hands out the siblings on the way up, and is dropped.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.numbering import number_in_order
from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table

STORED_LEVELS = 9
SUBTREE = 1 << STORED_LEVELS    # nodes of a stored level under one node of the next
DIGEST = 64                     # characters of a digest in hexadecimal
CHECKED_SHARE = 7               # the self-test alters one row in so many


def combine(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """The digest of a row. Each value follows its length in bytes, so no two rows are spelled the same; a null is "-"."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


# Subtrees


def levels_above(nodes: int) -> int:
    """How often ``nodes`` nodes are paired until one is left."""
    return (nodes - 1).bit_length()


def build_subtree(digests: list[str], levels: int) -> list[list[str]]:
    """A subtree from its stored nodes to its top. A node without a neighbour is hashed alone."""
    built = [digests]
    for _ in range(levels):
        below = built[-1]
        built.append([combine(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return built


def siblings(built: list[list[str]], place: int) -> str:
    """The neighbours of a stored node and of the nodes above it, one after another."""
    found = []
    for level in built[:-1]:
        found += level[place ^ 1:(place ^ 1) + 1]
        place >>= 1
    return "".join(found)


def fold(digest: str, place: int, nodes: int, proof: str) -> str:
    """The top of a tree with ``nodes`` leaves, from the leaf at ``place`` and its siblings."""
    for _ in range(levels_above(nodes)):
        if place ^ 1 >= nodes:
            digest = combine(digest)
        else:
            other, proof = proof[:DIGEST], proof[DIGEST:]
            digest = combine(other, digest) if place & 1 else combine(digest, other)
        place, nodes = place >> 1, (nodes + 1) >> 1
    return digest


# Trees


class Trees:
    """The stored levels of one tree per ``tree``, from the leaves up, as (tree, place, nodes, digest).

    ``nodes`` counts the tree's nodes on the level. A tree that is finished
    passes its top on, so the last level has the top of every tree.
    """

    def __init__(self, leaves: DataFrame, folder: str):
        self.levels = [leaves]

        def top(rows: pa.Table) -> pa.Table:
            first = rows.sort_by("place").to_pydict()
            levels = min(STORED_LEVELS, levels_above(first["nodes"][0]))
            return pa.table({"tree": first["tree"][:1], "place": [first["place"][0] >> STORED_LEVELS],
                             "nodes": [(first["nodes"][0] + SUBTREE - 1) >> STORED_LEVELS],
                             "digest": build_subtree(first["digest"], levels)[-1]})

        while not self.levels[-1].where("nodes > 1").isEmpty():
            nodes = self.levels[-1].select("tree", "place", "nodes", "digest", _subtree())
            above = nodes.groupBy("tree", "_subtree").applyInArrow(top, "tree string, place long, nodes long, digest string")
            self.levels.append(written_table(above, os.path.join(folder, f"level-{len(self.levels) * STORED_LEVELS}")))

    @property
    def tops(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")

    def proofs(self) -> DataFrame:
        """The rows of the leaves with ``proof``: the siblings on the way to the top of their tree."""
        above = self.levels[-1].select("tree", "place", F.lit("").alias("proof"))
        for level in self.levels[-2:0:-1]:
            above = self._hand_out(level.select("tree", "place", "nodes", "digest"), above).select("tree", "place", "proof")
        return self._hand_out(self.levels[0], above)

    @staticmethod
    def _hand_out(nodes: DataFrame, above: DataFrame) -> DataFrame:
        columns = nodes.columns
        above = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "proof")

        def prove(rows: pa.Table, top: pa.Table) -> pa.Table:
            rows = rows.select(columns).sort_by("place")
            built = build_subtree(rows.column("digest").to_pylist(), min(STORED_LEVELS, levels_above(rows.column("nodes")[0].as_py())))
            higher = top.column("proof")[0].as_py()
            proofs = [siblings(built, place) + higher for place in range(len(rows))]
            return rows.append_column("proof", pa.array(proofs, pa.string()))

        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        return (nodes.withColumn("_subtree", _subtree()).groupBy("tree", "_subtree")
                .cogroup(above.groupBy("_tree", "_place")).applyInArrow(prove, f"{kinds}, proof string"))


def _subtree() -> Column:
    return F.shiftright("place", STORED_LEVELS).alias("_subtree")


# Manifests


def prove_rows(rows: DataFrame, group: str, order: str, folder: str) -> DataFrame:
    """Proofs for rows with ``digest`` and ``claimed``, the digest of the row as someone else has it.

    Leaves are ordered by ``order`` within each ``group`` (rows that share it, by
    digest), and groups by their UTF-8 bytes; nulls come first. Adds ``subroot``,
    ``root``, ``proof`` (the siblings' digests from the leaf to the root, one
    after another) and ``folded_root``, which equals the root only if the claimed
    row is the row. Repeated rows are leaves of their own. No rows have no root.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = rows.select(F.col(order).alias("key"), "digest", "claimed", named.alias("tree"))
    leaves = number_in_order(kept, "tree", ["key", "digest"], "place", "nodes", os.path.join(folder, "leaves"))
    groups = Trees(leaves, os.path.join(folder, "groups"))
    subroots = number_in_order(groups.tops.withColumns({"group": F.col("tree"), "tree": F.lit("")}), "tree", ["group"], "place", "nodes",
                               os.path.join(folder, "subroots"))
    whole = Trees(subroots, os.path.join(folder, "whole"))
    root = whole.tops.select("tree", F.col("digest").alias("root"))
    shared = whole.proofs().join(root, "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("place").alias("group_place"),
        F.col("nodes").alias("groups"), F.col("proof").alias("group_proof"))

    @F.udf("string", useArrow=True)
    def folded(claimed, place, nodes, proof, group_place, groups, group_proof):
        return fold(fold(claimed, place, nodes, proof), group_place, groups, group_proof)

    return groups.proofs().join(shared, "tree").select(
        F.col("key").alias(order), "digest", "subroot", "root", F.concat("proof", "group_proof").alias("proof"),
        folded("claimed", "place", "nodes", "proof", "group_place", "groups", "group_proof").alias("folded_root"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf and a digest of its proof, with a self-test.

    In one of ``CHECKED_SHARE`` documents the test claims a length that is off by
    one, so ``verified`` must be false there and true elsewhere.
    """
    documents = read_table(spark, tables_dir, "documents")

    def digest(length: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string")) % CHECKED_SHARE == 0
    rows = documents.select("doc_id", "lang", digest(F.col("n_chars")).alias("digest"),
                            digest(F.col("n_chars") + F.coalesce(altered.cast("int"), F.lit(0))).alias("claimed"))
    return prove_rows(rows, "lang", "doc_id", work_dir(spark, "manifest")).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
