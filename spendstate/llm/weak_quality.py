"""Document quality without hand labels: voting heuristics and a hashed scorer.

Several heuristics vote on each text or abstain. Expectation-maximisation finds
how accurate each one is from how they agree, using only the counts of distinct
vote patterns over all documents. The resulting posterior labels train a linear
model over hashed word shapes, which also scores texts that no heuristic judges.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendstate.llm.columns import add_columns, prepare_text_session, share_of

GOOD, BAD, ABSTAIN = 1, 0, -1
HASH_BITS = 16
# At most about this many texts train the scorer, split over this many tasks.
MAX_TRAINING_TEXTS = 20_000
TRAINERS = 8
EPOCHS = 5
RATE = 0.5
MARKS = frozenset("%#$&*|<>{}[]\\^~=_+@")
SHAPES = str.maketrans({c: "9" for c in "0123456789"})


@dataclass
class Statistics:
    """What the heuristics and the scorer look at in one text."""

    words: int
    distinct: float
    marked: float
    upper: float
    mean_length: float
    line_words: float
    ended: float
    letters: float
    plain: float


def statistics(text: str | None) -> Statistics:
    words = text.split() if text else []
    n = max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()] if text else []
    return Statistics(
        words=len(words),
        distinct=len(set(words)) / n,
        marked=sum(not MARKS.isdisjoint(w) for w in words) / n,
        upper=sum(w.isupper() and len(w) > 1 for w in words) / n,
        mean_length=sum(map(len, words)) / n,
        line_words=len(words) / max(1, len(lines)),
        ended=sum(line.rstrip()[-1] in ".!?:\"'”»" for line in lines) / max(1, len(lines)),
        letters=sum(map(str.isalpha, text)) / max(1, sum(map(len, words))) if text else 0.0,
        plain=sum(w.rstrip(".,;:!?")[-1:].isalnum() and not w.endswith("!!") for w in words) / n,
    )


def _judge(value: float, good, bad) -> int:
    return GOOD if good(value) else BAD if bad(value) else ABSTAIN


def votes(s: Statistics) -> str:
    """One letter per heuristic: g (good), b (bad) or - (no opinion)."""
    # Repetition is normal in long texts, so distinct words are compared with
    # what a text of this length usually has.
    expected = min(1.0, 2.5 * max(1, s.words) ** -0.25)
    cast = [
        _judge(s.words, lambda v: v >= 50, lambda v: v < 3),
        _judge(s.distinct / expected, lambda v: v > 0.6, lambda v: v < 0.35),
        _judge(s.marked, lambda v: v < 0.02, lambda v: v > 0.1),
        _judge(s.upper, lambda v: v < 0.05, lambda v: v > 0.2),
        _judge(s.mean_length, lambda v: 3.5 < v < 9, lambda v: v < 2.5 or v > 12),
        _judge(s.line_words, lambda v: v >= 8, lambda v: v < 3),
        _judge(s.ended, lambda v: v > 0.7, lambda v: v < 0.3),
        _judge(s.letters, lambda v: v > 0.92, lambda v: v < 0.85),
        _judge(s.plain, lambda v: v > 0.9, lambda v: v < 0.7),
    ]
    return "".join("bg-"[v] for v in cast)


def estimate_accuracies(patterns: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """Posterior chance of good quality for each vote pattern, by EM.

    Returns it with the model: for quality bad and good, each heuristic's chances
    to vote bad, good and not at all. Heuristics are taken as independent given
    the quality, and as better than guessing at the start.
    """
    names = sorted(patterns)
    if not names:
        return {}, np.zeros((2, 0, 3))
    cast = np.array([["bg-".index(v) for v in name] for name in names])
    weight = np.array([patterns[name] for name in names], dtype=float)
    one_hot = np.eye(3)[cast]
    rarity = -np.log(np.einsum("p,pjv->jv", weight, one_hot) / weight.sum() + 1e-9)
    decided = (one_hot[:, :, 1] * rarity[:, 1] - one_hot[:, :, 0] * rarity[:, 0]).sum(axis=1)
    good = 1 / (1 + np.exp(-decided))
    for _ in range(rounds):
        chances = []
        for share in (1 - good, good):
            seen = np.einsum("p,pjv->jv", weight * share, one_hot) + 1.0
            chances.append(seen / seen.sum(axis=1, keepdims=True))
        model = np.array(chances)
        prior = np.clip((weight * good).sum() / weight.sum(), 0.01, 0.99)
        fit = np.einsum("pjv,qjv->pq", one_hot, np.log(model)) + np.log([1 - prior, prior])
        good = 1 / (1 + np.exp(np.clip(fit[:, 0] - fit[:, 1], -30, 30)))
    return dict(zip(names, good.tolist())), model


def features(text: str | None, s: Statistics) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text: shares of word shapes, and binned statistics."""
    shares: dict[str, float] = {}
    step = 1.0 / max(1, s.words)
    for word in text.split() if text else []:
        body = word.strip(".,;:!?\"'()")
        shape = "w" if body.isalpha() and not body.isupper() else word.translate(SHAPES)[-4:]
        shares[shape] = shares.get(shape, 0.0) + step
    binned = {
        f"n{int(np.log2(s.words + 1))}": 1.0,
        f"d{int(10 * s.distinct * max(1, s.words) ** 0.25)}": 1.0,
        f"m{int(10 * s.marked)}": 1.0,
        f"u{int(10 * s.upper)}": 1.0,
        f"l{int(min(20, s.mean_length))}": 1.0,
        f"e{int(5 * s.ended)}": 1.0,
        f"r{int(np.log2(s.line_words + 1))}": 1.0,
        "bias": 1.0,
    }
    named = {f"s{shape}": share for shape, share in shares.items()} | binned
    mask = (1 << HASH_BITS) - 1
    places = np.array([zlib.crc32(name.encode()) & mask for name in named])
    return places, np.array(list(named.values()))


def count_vote_patterns(documents: DataFrame, text: str = "text") -> dict[str, int]:
    """How many documents got each pattern of votes; at most 3**9 patterns."""

    def compute():
        return lambda values: [[votes(statistics(t)) for t in values.to_pylist()]]

    cast = add_columns(documents.select(text), text, "votes string", compute).groupBy("votes").count()
    return {r["votes"]: r["count"] for r in cast.collect()}


def learn_quality(documents: DataFrame) -> np.ndarray:
    """Train the scorer's weights on ``text``; no labels are read.

    An empty table gives weights of zero, by which every text is of quality 0.5.

    Vote patterns are counted over all documents. The weights are the mean of
    what ``TRAINERS`` tasks learn from disjoint parts of a sample.
    """
    spark = prepare_text_session(documents.sparkSession)
    patterns = count_vote_patterns(documents)
    posterior, _ = estimate_accuracies(patterns)
    share = min(1.0, MAX_TRAINING_TEXTS / max(1, sum(patterns.values())))
    sample = share_of(documents.select("text"), "text", share)
    labels = spark.sparkContext.broadcast(posterior)

    def train(batches):
        weights = np.zeros(1 << HASH_BITS)
        rows = []
        for batch in batches:
            for text in batch.column(0).to_pylist():
                s = statistics(text)
                rows.append((*features(text, s), labels.value.get(votes(s), 0.5)))
        for epoch in range(EPOCHS):
            for at in np.random.default_rng(epoch).permutation(len(rows)):
                places, values, label = rows[at]
                chance = 1 / (1 + np.exp(-np.clip(weights[places] @ values, -30, 30)))
                weights[places] += RATE / (1 + epoch) / 4 * (label - chance) * values
        if rows:
            columns = [pa.array([len(rows)], pa.int64()), pa.array([weights.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["texts", "weights"])

    parts = sample.repartition(TRAINERS).mapInArrow(train, "texts bigint, weights binary").collect()
    total = sum(r["texts"] for r in parts)
    mean = np.zeros(1 << HASH_BITS)
    for r in parts:
        mean += np.frombuffer(r["weights"]) * (r["texts"] / total)
    return mean


def add_quality(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with ``votes`` and ``quality`` (0 to 1) in place of the text.

    Null, empty and very long texts are scored like all others.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def compute():
        learned = shared.value

        def columns(values):
            cast, scores = [], []
            for value in values.to_pylist():
                s = statistics(value)
                places, amounts = features(value, s)
                cast.append(votes(s))
                scores.append(float(1 / (1 + np.exp(-np.clip(learned[places] @ amounts, -30, 30)))))
            return cast, scores

        return columns

    return add_columns(documents, text, "votes string, quality double", compute).drop(text)
