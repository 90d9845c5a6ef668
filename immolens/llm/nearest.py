"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt into shards of bounded size. Each shard is split at medians
into a tree whose nodes know the tight bounding box of their vectors. A query
opens nodes in order of the best score their box allows and stops when that is
below its k-th score so far. Queries first search the shard they lie in; the
k-th score found there goes with them to all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.vectors import to_matrix, usable
from immolens.sources.sinks import written_table
from immolens.sources.storage import work_dir
from immolens.sources.tables import read_table

SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192       # queries that search a shard in one task
LEAF_ROWS = 128
LEVELS = 256                # levels per unit when components are made whole numbers


class KDTree:
    """Nodes are ranges of the reordered rows; children follow their parent."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(ids))
        self.ranges, self.children, low, high = [(0, len(ids))], [], [], []
        node = 0
        while node < len(self.ranges):
            begin, end = self.ranges[node]
            mine = points[order[begin:end]]
            low.append(mine.min(axis=0))
            high.append(mine.max(axis=0))
            if end - begin > LEAF_ROWS:
                widest = int((high[-1] - low[-1]).argmax())
                middle = (end - begin) // 2
                order[begin:end] = order[begin:end][np.argpartition(mine[:, widest], middle)]
                self.children.append((len(self.ranges), len(self.ranges) + 1))
                self.ranges += [(begin, begin + middle), (begin + middle, end)]
            else:
                self.children.append(())
            node += 1
        self.ids, self.points = ids[order], points[order]
        self.low, self.high = np.array(low), np.array(high)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray):
        """(query, id, score) of the k best others of each query that reach its ``least`` score."""
        best_possible = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for query_id, query, bound, kth in zip(query_ids, queries, best_possible, least):
            found_ids, found = np.zeros(0, np.int64), np.zeros(0)
            nodes = [(-bound[0], 0)]
            while nodes and -nodes[0][0] >= kth:
                node = heapq.heappop(nodes)[1]
                for child in self.children[node]:
                    if bound[child] >= kth:
                        heapq.heappush(nodes, (-bound[child], child))
                if not self.children[node]:
                    begin, end = self.ranges[node]
                    score = self.points[begin:end] @ query
                    good = np.flatnonzero((score >= kth) & (self.ids[begin:end] != query_id))
                    if len(good):
                        found_ids = np.append(found_ids, self.ids[begin:end][good])
                        found = np.append(found, score[good])
                        best = np.lexsort((found_ids, -found))[:k]
                        found_ids, found = found_ids[best], found[best]
                        if len(found) == k:
                            kth = max(kth, found[-1])
            yield query_id, found_ids, found


def _search_shards(rows: DataFrame, k: int) -> DataFrame:
    """Per ``shard`` and ``block``, the best vectors for the rows with a ``least`` score."""

    def search(group: pa.Table) -> pa.Table:
        is_query = group.column("least").is_valid().to_numpy()
        points = to_matrix(group.column("vector"))
        ids = group.column("vec_id").to_numpy()
        stored = group.column("stored").to_numpy()
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if stored.any():
            tree = KDTree(ids[stored], points[stored])
            least = group.column("least").to_numpy()[is_query]
            for query, found, score in tree.search(ids[is_query], points[is_query], k, least):
                for part, values in zip(out, (np.full(len(found), query), found, score)):
                    part.append(values)
        query, found, score = map(np.concatenate, out)
        return pa.table({"query_id": query, "vec_id": found, "score": score.astype(np.int64)})

    return rows.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best other vectors for every query row.

    Takes (vec_id, vector) rows of whole numbers; ``is_query`` is a condition on
    them. Ties go to the smaller vec_id. With fewer than k others, all are
    returned. A shorter vector counts as ending in zeros. An empty table or no
    query gives no rows.
    """
    stored = written_table(vectors, work_dir(vectors.sparkSession, "search-vectors"))
    sizes = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).first()
    shards = -(-sizes.rows // SHARD_ROWS) or 1
    blocks = -(-sizes.queries // BLOCK_QUERIES) or 1
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    nothing, lowest = F.lit(None).cast("double"), F.lit(float("-inf"))
    stored = stored.withColumn("shard", home)
    at_home = _search_shards(stored.withColumns({
        "block": F.lit(0), "stored": F.lit(True), "least": F.when(is_query, lowest).otherwise(nothing)}), k)
    at_home = written_table(at_home, work_dir(vectors.sparkSession, "home-results"))
    found = at_home
    if shards > 1:
        kth = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("kth"))
        queries = (
            stored.where(is_query).join(kth, "vec_id", "left")
            .withColumn("least", F.coalesce("kth", lowest)).withColumn("home", F.col("shard"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
            .withColumns({"block": F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int"), "stored": F.lit(False)}))
        columns = ["shard", "block", "vec_id", "vector", "stored", "least"]
        trees = stored.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "stored": F.lit(True), "least": nothing})
        found = found.union(_search_shards(trees.select(columns).union(queries.select(columns)), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best matches among all embeddings for every ``every``-th one."""
    embeddings = usable(read_table(spark, tables_dir, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * LEVELS).cast("double"))
    return top_k(embeddings.select("vec_id", whole.alias("vector")), F.col("vec_id") % every == 0, k)
