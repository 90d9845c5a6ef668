"""Prefix counts against the tokenizer itself, on texts made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolens.llm import token_counts

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'re", "'r", "'ll", "'s", "<|endoftext|>", "<|end", "é", "漢", "😀", "12", "!", "...", "_", " ",
         "\u0085", "\x1c", "Hello", "ing", "x" * 40, "½", "́", "​", "-----", "'"]


def counts(tokenizer, text):
    return [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]


@pytest.mark.parametrize("window", [1_000_000, 8])
def test_every_prefix_counts_as_if_encoded_alone(monkeypatch, window):
    monkeypatch.setattr(token_counts, "WINDOW_CHARS", window)
    known = token_counts.PrefixCounts(token_counts.byte_tokenizer())
    rng = np.random.default_rng(5)
    for _ in range(1500):
        text = "".join(rng.choice(PARTS, rng.integers(0, 12)))
        assert known.of_text(text).tolist() == counts(known.tokenizer, text), repr(text)


def test_truncation_and_budgets(spark):
    texts = [None, "", " \n", "hello there, hel", "The internationalisation of <|endoftext|>  x" + "y" * 3000, "漢字 かな " * 50]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, prefix_tokens string")
    path = token_counts.byte_tokenizer()
    tokenizer = token_counts.prefix_counts(path).tokenizer
    rows = token_counts.count_prefixes(df, path).select(
        "*", token_counts.tokens_of_first(7).alias("first"), token_counts.characters_within(4).alias("fits"),
        token_counts.characters_within(F.lit(0)).alias("none")).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        want = counts(tokenizer, text or "")
        assert row.prefix_tokens == want and row["first"] == want[:8][-1]
        assert row.fits == max(i for i, n in enumerate(want) if n <= 4) and row.none == 0
    assert token_counts.count_prefixes(df.limit(0), path).count() == 0
