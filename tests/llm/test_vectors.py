"""Vector search and near-duplicates on small tables, against brute force."""

import numpy as np
from pyspark.sql import functions as F

from immolens.llm import nearest, similar
from immolens.llm.components import connected_components

ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [float("inf")] + [1.0] * 7]


def test_search_equals_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 100)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    points = np.random.default_rng(3).integers(-5, 6, (500, 6)).astype(float)
    points[100:200] = points[100]       # a third of the best matches are ties
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    rows = nearest.top_k(df, F.col("vec_id") % 9 == 0, 5).collect()
    want = set()
    for i in range(0, 500, 9):
        score = points @ points[i]
        best = [j for j in np.lexsort((np.arange(500), -score)) if j != i][:5]
        want |= {(i, rank + 1, int(j), int(score[j])) for rank, j in enumerate(best)}
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert nearest.top_k(df.limit(0), F.lit(True), 5).count() == 0
    assert nearest.top_k(df.limit(3), F.lit(True), 5).count() == 6


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar, "PART_ROWS", 16)
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(60, 8)), np.ones((60, 8)) + rng.normal(size=(60, 8)) / 50])
    points = np.concatenate([points, points[50:70]])
    vectors = [p.tolist() for p in points] + ODD
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    rows = similar.near_duplicate_vectors(df).orderBy("vec_id").collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(points))
    for _ in range(20):
        group = np.where(linked, group, len(points)).min(axis=1)
    assert [r.component_id for r in rows] == [*group.tolist(), *range(len(points), len(vectors))]
    assert [r.n_links for r in rows] == [*(linked.sum(axis=1) - 1).tolist(), *[0] * len(ODD)]
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert similar.near_duplicate_vectors(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 99), (100, 99)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 100: 99}
