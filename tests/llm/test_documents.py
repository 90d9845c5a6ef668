"""Document operators on small tables made up for the tests, against brute force."""

import hashlib
import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from immolens.llm import language, mixing, packing, quality, sharding, simhash, suffixes, toxicity
from immolens.llm.words import bounded_sample

WORDS = {"en": "the house garden with window street near and very bright".split(),
         "fr": "une maison jardin avec fenêtre rue près été très belle".split()}
SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string, _class string"


def prose(lang, seed, words=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], words))


def table(spark, texts, langs=None, sources=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "a", "Ça va", "123 456", "x" * 5000, prose("en", 1, 3000), prose("en", 1, 3000), "漢字 かな 😀"]


def test_languages_and_spans(spark):
    texts = [prose(lang, i) for i in range(40) for lang in ("en", "fr")]
    model = language.fit_languages(table(spark, texts, ["en", "fr"] * 40))
    mixed = prose("en", 900) + ". " + prose("fr", 901)
    found = language.label_languages(table(spark, [prose("fr", 500), prose("en", 501), mixed, *ODD]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:2]] == ["fr", "en"]
    assert [(s.lang, mixed[s.start:s.end].split()[0]) for s in found[2].spans] == [("en", mixed.split()[0]), ("fr", prose("fr", 901).split()[0])]
    for row, text in zip(found[3:], ODD):
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in text or "")) == (row.spans == [])
    nothing = language.fit_languages(table(spark, texts).limit(0))
    assert {r.lang_pred for r in language.label_languages(table(spark, texts[:3]), nothing).collect()} == {"und"}


def test_only_letters_have_a_language_and_any_number_is_known():
    names = [f"l{i}" for i in range(300)]
    gram = np.full((300, language.GRAMS), -20, np.float32)
    scripts = np.tile([s == "latin" for s in language.SCRIPTS], (300, 1))
    gram[290] = -10
    model = language.LanguageModel(names, gram, scripts)
    found = language.identify(model, ["some words", "\u270c\ufe0f", "\U0001f3f4\U000e0067\U000e007f", "\u0301", "\u03ba\u03b1\u03bb\u03b7"])
    assert found[0].to_pylist()[:4] == ["l290", "und", "und", "und"] and found[1].to_pylist() == [1, 0, 0, 0, 0]


def test_best_path_equals_trying_every_path():
    rng = np.random.default_rng(6)
    scores, lengths = rng.normal(0, 3, (11, 3)).astype(np.float32), np.array([5, 0, 6])
    found = language.best_path(scores, lengths, 2.0)
    for begin, end in ((0, 5), (5, 11)):
        def worth(path, begin=begin):
            return sum(scores[begin + i, s] for i, s in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert tuple(found[begin:end]) == max(itertools.product(range(3), repeat=end - begin), key=worth)


def test_few_documents_with_a_long_one_meet_their_target(spark):
    rng = np.random.default_rng(4)
    sizes = [*rng.integers(5, 40, 49).tolist(), 700]
    texts = [" ".join(["w"] * n) for n in [*sizes, *sizes]]
    rows = mixing.mixture(table(spark, texts, sources=["a"] * 50 + ["b"] * 50)).collect()
    for source in "ab":
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) < 0.1 * mine[0].target


def test_quality_tells_prose_from_noise(spark):
    good = [prose("en", i) for i in range(150)]
    noise = [" ".join(w + "%%#" for w in prose("en", i).split()) for i in range(60)]
    model = quality.fit_quality(table(spark, good[:80]), table(spark, good[80:140] + noise[:40]), 0.6)
    rows = quality.score_quality(table(spark, good[140:] + noise[40:] + ODD), model).orderBy("doc_id").collect()
    assert all(r.score >= 0.5 for r in rows[:10]) and all(r.score < 0.5 for r in rows[10:30])
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 30 + len(ODD)
    assert quality.fit_quality(table(spark, []), table(spark, good), 0.6).score(["a"])[0] == 0.5


def test_toxic_words_are_found_in_place(spark):
    # "vilename" stands for an insult; it is made up for the test
    texts = [prose("en", i) + (" you vilename there " + prose("en", 1000 + i, 9) + " vilenames" if i % 4 == 0 else "") for i in range(200)]
    labelled = table(spark, texts).selectExpr("doc_id", "text", "cast(doc_id % 4 = 0 as int) as toxic")
    model = toxicity.fit_toxicity(labelled)
    unseen = ["The vilename of " + prose("en", 5000) + " VILENAME", prose("en", 5001)]
    rows = toxicity.score_toxicity(table(spark, unseen + ODD), model).orderBy("doc_id").collect()
    assert rows[0].score > 0.5 and all(r.score < 0.5 for r in rows[1:])
    assert [unseen[0][s.start:s.end].lower() for s in rows[0].toxic_spans] == ["vilename", "vilename"]
    clean = toxicity.fit_toxicity(labelled.where("toxic = 0"))
    assert toxicity.score_toxicity(table(spark, unseen), clean).where("score > 0.01").count() == 0


def test_rare_toxic_words_are_found(spark):
    # "vilename" and "grubface" stand for insults; they are made up for the test
    texts = [prose("en", i, 9) + (" grubface" if i % 600 == 0 else " vilename" if i % 6 == 0 else "") for i in range(3000)]
    model = toxicity.fit_toxicity(table(spark, texts).selectExpr("doc_id", "text", "cast(doc_id % 6 = 0 as int) as toxic"))
    unseen = [prose("en", 5000, 9) + " grubface", prose("en", 5001, 9) + " vilename", prose("en", 5002, 9)]
    rows = toxicity.score_toxicity(table(spark, unseen), model).orderBy("doc_id").collect()
    assert [r.score > 0.5 for r in rows] == [True, True, False]
    assert [[t[s.start:s.end] for s in r.toxic_spans] for t, r in zip(unseen, rows)] == [["grubface"], ["vilename"], []]


def test_tagger_reads_few_documents_of_a_sample(spark, monkeypatch):
    read, fit = [], toxicity.fit_tagger
    monkeypatch.setattr(toxicity, "TAGGED_DOCUMENTS", 50)
    monkeypatch.setattr(toxicity, "fit_tagger", lambda features, texts, toxic: read.append(len(texts)) or fit(features, texts, toxic))
    labelled = table(spark, [prose("en", i, 9) for i in range(3000)]).selectExpr("doc_id", "text", "cast(doc_id % 4 = 0 as int) as toxic")
    toxicity.fit_toxicity(bounded_sample(labelled, 1000, "doc_id"))
    assert 50 < read[0] < 150


def test_shards_are_stable_and_slots_gapless(spark):
    df = table(spark, ODD * 30)
    rows = sharding.assign_shards(df.union(df.limit(5)), "doc_id", 7).collect()
    assert len(rows) == 305
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 7) for r in rows) and any(r.grown_shard == 7 for r in rows)
    assert sharding.assign_shards(df.limit(0), "doc_id", 7).count() == 0


@pytest.mark.parametrize("n", [1, 2, 16, 17])
def test_jump_hash_moves_only_into_the_new_shard(n):
    keys = np.arange(-5000, 5000, dtype=np.int64)
    before, after = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
    assert before.min() == 0 and before.max() == n - 1
    assert ((before == after) | (after == n)).all() and abs((after == n).mean() - 1 / (n + 1)) < 0.02


def test_mixture_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    sources = [["a", "b", "c", None][int(x)] for x in rng.choice(4, 4000, p=[0.1, 0.2, 0.6, 0.1])]
    texts = [" ".join(["w"] * int(n)) for n in rng.integers(0, 60, 4000)]
    rows = mixing.mixture(table(spark, texts, sources=sources)).collect()
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(text.split())
    # weights 5, 2, 1 and 5 again; "a" and null reach three times their size, "b" and "c" share the rest 2 to 1
    left = sum(sizes.values()) - 3 * sizes["a"] - 3 * sizes[None]
    want = {"a": 3 * sizes["a"], None: 3 * sizes[None], "b": min(left * 2 / 3, 3 * sizes["b"])}
    want["c"] = left - want["b"]
    for source, target in want.items():
        mine = [r for r in rows if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * target for r in mine)
        assert abs(sum(r.copies * r["size"] for r in mine) - target) <= max(0.01 * target, 120)
    assert all(0 <= r.copies <= 3 for r in rows)
    assert mixing.mixture(table(spark, texts).limit(0)).count() == 0


def test_packing_loses_no_token(spark):
    path = packing.word_tokenizer()
    whole = packing.word_tokens(path).tokenizer
    texts = [*ODD, "It's ²³ ½ ª ß İ ΑΣ é a_b__% <|endoftext|>x \x1c\u0085y", *[prose("fr", i, 10 * i) for i in range(60)]]
    rows = packing.pack(table(spark, texts), path, 256).collect()
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in parts] == [
            (a, len(ids[a:a + 256]), zlib.crc32(ids[a:a + 256].tobytes())) for a in range(0, len(ids), 256)]
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 256 and len(used) <= 1.05 * sum(used.values()) / 256 + 1
    assert packing.pack(table(spark, []), path).count() == 0


def test_plans_use_up_the_histogram():
    counts = np.bincount(np.clip(np.random.default_rng(1).lognormal(5, 1, 50_000).astype(int) + 1, 1, 512), minlength=513)
    used, sequences = np.zeros(513, int), 0
    for pattern, number in packing.plan(counts):
        assert sum(pattern) <= 512 and number > 0
        np.add.at(used, list(pattern), number)
        sequences += number
    assert (used == counts).all() and sequences <= 1.001 * (counts * np.arange(513)).sum() / 512 + 1


def test_simhash_groups_equal_brute_force(spark):
    base = [prose("en", i, 300) for i in range(30)]
    near = [b + " end" for b in base[:15]] + [b.upper() for b in base[:5]]
    texts = [*ODD, *base, *near]
    rows = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()

    def bits(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [r.fingerprint % (1 << 64) for r in rows] == prints
    assert [r.component_id for r in rows] == group
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_near_fingerprints_meet_in_a_crowded_cell(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 8)
    prints = [sum(1 << b for b in (i % 60, (i * 7) % 60)) for i in range(60)]
    nodes = spark.createDataFrame(list(enumerate(sorted(set(prints)))), "node long, fingerprint long")
    links = simhash.near_links(nodes).collect()
    values = sorted(set(prints))
    reached = {0}
    for _ in values:
        reached |= {b for a, b in links if a in reached} | {a for a, b in links if b in reached}
    want = {0}
    for _ in values:
        want |= {j for i in want for j in range(len(values)) if (values[i] ^ values[j]).bit_count() <= 3}
    assert reached == want


@pytest.mark.parametrize("crowded", [1_000_000, 3_000, 0])
def test_repeated_passages_go_everywhere(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED_BYTES", crowded)
    passage = prose("fr", 77, 50)
    assert len(passage.encode()) > 220
    texts = [*ODD, passage + prose("en", 5), "x " + prose("en", 6) + passage, passage[30:] + "é", "ha " * 90, "é" * 130]
    texts += [prose("en", i, 30) + "1" * (190 + i) + prose("en", 20 + i % 3, 60) for i in range(12)]
    rows = suffixes.remove_repeats(table(spark, texts)).collect()
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    assert len(rows) == len(texts)
    for r in rows:
        d = data[r.doc_id]
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(d), gone.sum(), hashlib.sha256(kept).hexdigest())
        assert r.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum() and r.kept_text == kept.decode("utf-8", "ignore")
    assert suffixes.remove_repeats(table(spark, [])).count() == 0
