"""Manifests of small tables made up for the tests, against a tree built in memory."""

from collections import defaultdict
from hashlib import sha256

import pytest

from immolens.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, longer=0):
    values = [row[0], row[1], row[2], None if row[3] is None else row[3] + longer, row[4]]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top, and every leaf's siblings."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            proofs[i] += nodes[p ^ 1:(p ^ 1) + 1]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        place = [p // 2 for p in place]
    return nodes[0], proofs


@pytest.mark.parametrize("stored_levels", [2, 9])
def test_manifest_equals_a_tree_in_memory(spark, monkeypatch, stored_levels):
    monkeypatch.setattr(manifest, "STORED_LEVELS", stored_levels)
    monkeypatch.setattr(manifest, "SUBTREE", 1 << stored_levels)
    langs = ["en"] * 60 + ["fr"] * 9 + [None, "é", "", None] + ["de"] * 2
    rows = [(i * 3 % 75, "web" if i % 4 else None, lang, i % 5 or None, "x" * i if i % 6 else None) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, source string, lang string, n_chars int, text string")
    claimed = manifest.row_digest(*[docs[c] for c in ("doc_id", "source", "lang")], docs["n_chars"] + (docs["doc_id"] % 2), docs["text"])
    leaves = docs.select("doc_id", "lang", manifest.row_digest(*[docs[c] for c in docs.columns]).alias("digest"), claimed.alias("claimed"))
    found = manifest.prove_rows(leaves, "lang", "doc_id", manifest.work_dir(spark, "manifest")).collect()
    groups = defaultdict(list)
    for row in sorted(rows + rows[:1], key=lambda r: (r[0], leaf(r))):
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([leaf(r) for r in groups[g]]) for g in order}
    root, upper = tree([built[g][0] for g in order])
    want = set()
    for g, above in zip(order, upper):
        for row, below in zip(groups[g], built[g][1]):
            same = row[0] % 2 == 0 or row[3] is None
            want.add((row[0], leaf(row), built[g][0], root, "".join(below + above), same))
    assert len(found) == len(rows) + 1
    assert {(r.doc_id, r.digest, r.subroot, r.root, r.proof, r.folded_root == root) for r in found} == want


def test_small_manifests(spark):
    def proofs(df):
        return manifest.prove_rows(df.selectExpr("doc_id", "lang", "sha2(text, 256) as digest", "sha2(text, 256) as claimed"),
                                   "lang", "doc_id", manifest.work_dir(spark, "manifest")).collect()

    one = spark.createDataFrame([(None, None, "a")], "doc_id long, lang string, text string")
    [row] = proofs(one)
    assert row.digest == row.subroot == row.root == row.folded_root == digest("a") and row.proof == ""
    assert proofs(one.limit(0)) == []
