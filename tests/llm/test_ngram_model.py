"""The bigram model against exact counting. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendstate.llm import ngram_model

WORDS = [f"w{n}" for n in range(60)] + ["É", "a\x1cb", "\U0001f600", "x" * 300]


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def made_up_texts(seed, n=120):
    """Chains of words that tend to follow each other; one word is very common."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "Alone", "THE the\x0bThe\x0cthe", "the " * 3000]
    for _ in range(n):
        at, words = rng.randrange(60), []
        for _ in range(rng.randint(1, 40)):
            at = (at * 7 + rng.choice([1, 1, 1, 2, rng.randrange(64)])) % 64
            words += [WORDS[at]] + ["the"] * rng.randint(0, 1)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def expected(texts, learned):
    """(tokens, known tokens, base score, score) of each text by exact counts."""
    counts, pairs = Counter(), Counter()
    for text in learned:
        found = tokens(text)
        counts.update(found)
        pairs.update(zip([None, *found], found))
    outcomes = sum(counts.values()) + len(counts) + 1
    strength = ngram_model.STRENGTH
    rows = []
    for text in texts:
        found = tokens(text)
        base = [(counts[t] + 1) / outcomes for t in found]
        seen = [pairs[pair] for pair in zip([None, *found], found)]
        smooth = [(c + strength * b) / (counts[u] + strength) for c, b, u in zip(seen, base, [None, *found])]
        rows.append((len(found), sum(t in counts for t in found), sum(map(math.log10, base)), sum(map(math.log10, smooth))))
    return rows


@pytest.mark.parametrize("limits", [{}, {"frequent": 20, "bucket_bytes": 900, "slice_bytes": 700}, {"frequent": 1}])
def test_scores_are_near_those_of_exact_counts(spark, limits):
    learned, texts = made_up_texts(1), made_up_texts(2) + ["unseen words only"]
    schema = "doc_id int, text string, score string"
    model = ngram_model.learn_ngrams(spark.createDataFrame([(n, t, "") for n, t in enumerate(learned)], schema).repartition(4), **limits)
    assert model.slices > 1 or "slice_bytes" not in limits
    rows = [(n, t, "") for n, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, "the end", ""), (None, "the end", ""), (9, "another text of the same id", "")]
    found = ngram_model.score_texts(spark.createDataFrame(rows, schema).repartition(3), model).collect()
    want = [(row[0], *values) for row, values in zip(rows, expected([r[1] for r in rows], learned))]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert len(found) == len(want)
    for got, exact in zip(sorted(map(tuple, found), key=order), sorted(want, key=order)):
        assert got[:3] == exact[:3]
        assert got[3] == pytest.approx(exact[3], abs=1e-8)
        # A level holds counts up to a third apart, and one unseen pair in 200 seems seen.
        assert got[4] == pytest.approx(exact[4], abs=0.13 * exact[1] + 2)


def test_small_counts_are_kept_exactly():
    hashes = np.random.default_rng(1).integers(0, 2**63, 40_000).astype(np.uint64)
    counts = np.random.default_rng(2).choice([1, 2, 3, 4, 5, 1000], 20_000)
    filter_ = ngram_model.Slice(7, [ngram_model.make_filter(hashes[:20_000], counts)])
    found = filter_.count(hashes, np.full(len(hashes), 7))
    assert (found[:20_000] >= 0.7 * counts).all()
    small = counts < 5
    assert (found[:20_000][small] == counts[small]).mean() > 0.95
    assert (found[20_000:] == 0).mean() > 0.95
    once = ngram_model.Slice(0, [ngram_model.make_filter(hashes[:9], np.ones(9))])
    assert (once.count(hashes[:9], np.zeros(9, dtype=np.int64)) == 1).all()


def test_different_words_have_different_hashes():
    words = [f"{a}{b}" for a in ("", "é", "x" * 9, "ab", "ba") for b in range(20_000)]
    hashes = ngram_model.word_hashes(pa.array(["first", *words])[1:])
    assert len(set(hashes.tolist())) == len(words)
    assert (ngram_model.word_hashes(pa.array(words[::-1]))[::-1] == hashes).all()


def test_without_texts(spark):
    nothing = spark.createDataFrame([], "doc_id int, text string")
    model = ngram_model.learn_ngrams(nothing)
    assert ngram_model.score_texts(nothing, model).count() == 0
    one = ngram_model.score_texts(spark.createDataFrame([(1, "some words")], "doc_id int, text string"), model).first()
    assert (one["n_tokens"], one["n_known"], one["base_score"], one["score"]) == (3, 0, 0.0, 0.0)
