"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their cosine is high enough.
Directions are the pairs of two random sets, one for each half of the
components, so a vector's products with both sets tell all the filters it passes
without trying them one by one. Several such codes, each with halves of its own,
make it near certain that similar vectors pass a common filter. Vectors that
meet in a filter are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.components import connected_components, tie_roots
from immolens.llm.groups import meet, whole_cells
from immolens.llm.vectors import to_matrix, usable
from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table

SIMILAR = 0.95
CODES = 10                  # independent codes; together they miss 0.4% of the pairs at cosine 0.95 and fewer above
CODE_WORDS = 512            # directions per half; a code has as many filters as pairs of them
FILTERS_PASSED = 2          # per code by a vector on average
SEED = 11
PART_ROWS = 2_048           # vectors of a crowded filter that are compared at once, twice over


@dataclass
class CapFilters:
    """One product code: the filters are all pairs of a left and a right direction."""

    order: np.ndarray       # of the components, before they are halved
    left: np.ndarray
    right: np.ndarray
    least: float

    @classmethod
    def draw(cls, width: int, number: int) -> CapFilters:
        """The least cosine is set on random vectors so that they pass ``FILTERS_PASSED`` filters on average."""
        rng = np.random.default_rng([SEED, width, number])

        def directions(rows, columns):
            drawn = rng.normal(size=(rows, max(columns, 1)))
            return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)

        half = width // 2
        left, right = directions(CODE_WORDS, half)[:, :half], directions(CODE_WORDS, width - half)
        trial = directions(64, width)
        cosines = ((trial[:, :half] @ left.T)[:, :, None] + (trial[:, half:] @ right.T)[:, None]).ravel()
        passed = FILTERS_PASSED * len(trial)
        return cls(rng.permutation(width), left, right, float(np.partition(cosines, -passed)[-passed]))

    def passed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of the filters that each unit vector passes, in order; at least its closest one."""
        half = self.left.shape[1]
        vectors = vectors[:, self.order]
        out = []
        for a, b in zip(vectors[:, :half] @ self.left.T, vectors[:, half:] @ self.right.T):
            highest_a, highest_b = a.max(), b.max()
            least = min(self.least, highest_a + highest_b)
            i, j = np.flatnonzero(a + highest_b >= least), np.flatnonzero(b + highest_a >= least)
            x, y = np.nonzero(a[i][:, None] + b[j] >= least)
            out.append(i[x] * CODE_WORDS + j[y])
        return out


def filtered(nodes: DataFrame) -> DataFrame:
    """Adds ``filters``, all filters a vector passes, to (node, weight, vector) rows."""

    def decode(batches):
        known: dict[int, list[CapFilters]] = {}
        for batch in batches:
            vectors = to_matrix(batch.column("vector"))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            widths = np.diff(batch.column("vector").offsets.to_numpy())
            filters = [None] * len(widths)
            for width in np.unique(widths).tolist():
                if width not in known:
                    known[width] = [CapFilters.draw(width, number) for number in range(CODES)]
                rows = np.flatnonzero(widths == width)
                for begin in range(0, len(rows), 2_000):
                    part = rows[begin:begin + 2_000]
                    for row, *passed in zip(part, *[code.passed(vectors[part, :width]) for code in known[width]]):
                        filters[row] = np.concatenate([p + (width * CODES + n) * CODE_WORDS**2 for n, p in enumerate(passed)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(filters, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "filters"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    return nodes.mapInArrow(decode, f"{kinds}, filters array<long>")


def met_before(filters: list[np.ndarray], here: int) -> np.ndarray:
    """(row, row): whether two vectors also share a filter with a lower number than ``here``."""
    lower = [f[: np.searchsorted(f, here)] for f in filters]
    number, place = np.unique(np.concatenate(lower), return_inverse=True)
    passes = np.zeros((len(filters), len(number)), np.float32)
    passes[np.repeat(np.arange(len(filters)), [len(f) for f in lower]), place] = 1
    passes = passes[:, passes.sum(axis=0) > 1]
    return passes @ passes.T > 0


def count_links(nodes: DataFrame, least_cosine: float = SIMILAR) -> DataFrame:
    """(node, root, n_links): links of each node found in a filter, and a node it is connected to.

    Each linked pair is counted in the lowest filter that both pass. Pairs are
    never written out.
    """
    members = written_table(filtered(nodes), work_dir(nodes.sparkSession, "filtered-vectors"))
    members = members.withColumn("filter", F.explode("filters")).withColumn("here", F.col("filter"))

    def compare(batches):
        for table in whole_cells(batches, 4_000):
            cell, node, here, weight, side = (table.column(c).to_numpy() for c in ("cell", "node", "here", "weight", "side"))
            vectors = to_matrix(table.column("vector"))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            lists = table.column("filters").combine_chunks()
            numbers, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            offsets = offsets - offsets[0]
            edges = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)), len(cell))
            out = []
            for begin, end in zip(edges[:-1], edges[1:]):
                linked = vectors[begin:end] @ vectors[begin:end].T >= least_cosine
                np.fill_diagonal(linked, False)
                if side[begin:end].any():
                    linked &= side[begin:end, None] != side[begin:end]
                rows = np.flatnonzero(linked.any(axis=1))
                if not len(rows):
                    continue
                linked = linked[np.ix_(rows, rows)]
                rows += begin
                a, b = np.nonzero(np.triu(linked))
                root = tie_roots(np.arange(len(rows)), a, b)
                new = linked & ~met_before([numbers[offsets[r]:offsets[r + 1]] for r in rows], here[begin])
                out.append((node[rows], node[rows[root]], new @ weight[rows]))
            found = [np.concatenate(x) if out else np.zeros(0, np.int64) for x in (zip(*out) if out else [()] * 3)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["node", "root", "n_links"])

    return meet(members, "filter", "node", PART_ROWS, ["node"]).mapInArrow(compare, "node long, root long, n_links long")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = SIMILAR) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row, from (vec_id, vector).

    Links join vectors of the same length with at least ``least_cosine``;
    ``component_id`` is the smallest vec_id reachable over them. Equal vectors
    are linked without being compared. Vectors that are null, empty, zero or not
    finite have no links.
    """
    spark = vectors.sparkSession
    key = [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(SEED), "vector").alias("more_key")]
    sound = usable(vectors.select("vec_id", "vector"), "vector").where(F.exists("vector", lambda x: x != 0))
    nodes = written_table(
        sound.groupBy(*key).agg(F.min_by("vector", "vec_id").alias("vector"), F.min("vec_id").alias("node"),
                                F.count(F.lit(1)).alias("weight")), work_dir(spark, "distinct-vectors"))
    found = written_table(count_links(nodes.select("node", "weight", "vector"), least_cosine), work_dir(spark, "vector-links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = written_table(
        nodes.drop("vector").join(links, "node", "left").join(components, "node", "left").select(
            "key", "more_key", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id")), work_dir(spark, "vector-groups"))
    lone = F.coalesce("component_id", "vec_id")
    keyed = sound.select("vec_id", *key).join(groups, ["key", "more_key"]).drop("key", "more_key")
    return vectors.select("vec_id").join(keyed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), lone.alias("component_id"), (F.col("vec_id") == lone).alias("kept"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and whether to keep it for every embedding."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return near_duplicate_vectors(embeddings.select("vec_id", F.col("embedding").alias("vector")))
