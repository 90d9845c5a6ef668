"""Best phrases against a count of everything, on texts made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from immolens.llm import collocations


def expected(rows, least, places):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= least}
        inside = {q for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if often[q := p[i:i + n]] == a}
        found = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:places])}
    return out


@pytest.mark.parametrize("first, growth, bits", [(10_000_000, 32, 26), (300, 8, 26), (300, 32, 9)])
def test_best_phrases_equal_a_full_count(spark, monkeypatch, first, growth, bits):
    for name, value in {"LEAST_COUNT": 5, "FIRST_OCCURRENCES": first, "GROWTH": growth, "TABLE_BITS": bits}.items():
        monkeypatch.setattr(collocations, name, value)
    rng = np.random.default_rng(8)
    vocabulary = np.array([f"w{i}" for i in range(150)] + ["été", "THE", "of", "漢字", "a\u0085b"])
    share = 1 / np.arange(1, 156)
    rows = [(["en", "fr", None, "und"][i % 4], "".join(w + [" ", "  ", "\t", ", ", "\n"][s] for w, s in zip(
        rng.choice(vocabulary, 60, p=share / share.sum()), rng.choice(5, 60, p=[0.8, 0.05, 0.05, 0.05, 0.05])))) for i in range(150)]
    rows += [("en", "new york city hall"), ("en", "x x x x x x x x")] * 9 + [("en", None), ("fr", ""), (None, " .,"), ("de", "word " * 3)]
    df = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in collocations.best_phrases(df, 12).collect()} == expected(rows, 5, 12)


def test_no_phrases(spark):
    df = spark.createDataFrame([("en", "a b c", 1)], "lang string, text string, n long")
    assert collocations.best_phrases(df).count() == collocations.best_phrases(df.limit(0)).count() == 0
