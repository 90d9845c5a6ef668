"""Stages of the corpus pipeline on small tables made up for the tests."""

from collections import Counter

import numpy as np

import corpus_pipeline
from immolens.llm import mixing


def test_one_of_each_group_stays_without_unique_ids(spark):
    texts = [" ".join(f"{word}{i}" for i in range(80)) for word in ("house", "garden", "street", "window")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[2]), (None, texts[3]), (3, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(texts[0], None), (texts[1], 3), (texts[2], 7), (texts[3], 7)])


LINES = {"en": "the house garden with window street near and very bright morning".split(),
         "fr": "une maison jardin avec fenêtre rue près été très belle matin".split()}
EXTRA = ["score", "spans", "lang_pred", "n_bytes", "k1", "ranges", "copies", "size", "kept_text"]


def documents(spark, rows):
    """Documents whose other columns have the names of those that operators add."""
    kinds = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in EXTRA)
    return spark.createDataFrame([(*row, len(row[1] or ""), *EXTRA) for row in rows], kinds)


def prose(lang, seed, words=80):
    return " ".join(np.random.default_rng(seed).choice(LINES[lang], words))


def unharmed(found):
    return all([r[c] for c in EXTRA] == EXTRA for r in found)


def test_unknown_scripts_and_empty_texts_go(spark):
    rows = [(i, prose(lang, i), lang, "web") for i, lang in enumerate(["en", "fr"] * 20)]
    rows += [(None, prose("en", 90), None, None), (None, prose("en", 90), None, None), (50, "Καλημέρα σε όλο τον κόσμο", None, "web"),
             (51, None, "en", "web"), (52, "12 ✌️ 🏴\U000e0067\U000e007f", None, "web")]
    docs = documents(spark, rows)
    found = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert unharmed(found) and Counter((r.doc_id, r.text) for r in found) == Counter(row[:2] for row in rows[:42])


def test_repeated_passages_leave_the_rest(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(None, "first " + passage, "en", "web"), (None, passage + " second", "en", "web"), (7, passage, "en", "web"), (8, None, "en", "web")]
    found = corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "").collect()
    assert unharmed(found) and all(r.n_chars == len(r.text) for r in found)
    assert sorted(r.text.strip() for r in found) == ["first", "second"]


def test_mixing_keeps_rows_without_unique_ids(spark):
    rows = [(None if i % 2 else 5, prose("en", i), "en", "ab"[i % 3 > 0]) for i in range(60)] + [(9, prose("fr", 1), "fr", None)] * 3
    docs = documents(spark, rows)
    found = corpus_pipeline.mix_sources(spark, docs, "").collect()
    drawn = mixing.mixture(docs).collect()
    assert unharmed(found) and len(found) == sum(r.copies for r in drawn)
    assert {r.source for r in found} == {"a", "b", None} and any(r.doc_id is None for r in found)
    sizes = Counter(r.text for r in found)
    assert max(sizes[text] for _, text, _, source in rows if source) <= 3 and sizes[rows[-1][1]] <= 9


def test_whole_run_and_an_empty_table(spark, scratch_dir):
    rows = [(i, prose(lang, i, 300), lang, "web") for i, lang in enumerate(["en", "fr"] * 15)]
    for name, part in (("some", rows), ("none", [])):
        documents(spark, part).write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        found = corpus_pipeline.run(spark, f"{scratch_dir}/{name}").collect()
        assert {r.doc_id for r in found} <= {r[0] for r in part} and bool(found) == bool(part)
