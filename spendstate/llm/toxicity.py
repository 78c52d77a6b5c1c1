"""Toxic passages as maximum-scoring segments of word log-odds.

Each word's log-odds between toxic and clean texts are estimated with a Dirichlet
prior, so rare words need more evidence. So are those of word beginnings, which stand
for inflected forms and compounds too rare to judge by themselves. Words without
evidence cost a little.
One linear scan finds every maximal segment of a text. Extreme-value statistics
say how likely a clean text of that length holds a segment as good, which makes
texts of all lengths comparable; a logistic fit turns that into a probability.
"""

from __future__ import annotations

import heapq
import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import add_columns, prepare_text_session, share_of, shared, stored

WORD = re.compile(r"[^\W\d_]+")
# At most about this many labelled texts are learned from.
MAX_TRAINING_TEXTS = 40_000
# The prior counts this many words, dealt out by frequency, and a half for each
# word, so that a word never seen in clean texts still needs several toxic ones.
PRIOR_WORDS = 1000.0
PRIOR_EACH = 0.5
# Words of at least so many letters also count by their first ones.
STEM_LETTERS = 4
# What a word without evidence costs.
COST = 0.2
# A word scores if its log-odds are this many standard deviations above zero.
MIN_DEVIATIONS = 3.0
# A segment is significant if a clean text has one as good with at most this chance.
SIGNIFICANT = 0.01
# Texts that agree on so many of their smallest shingle hashes are near copies.
SKETCH_HASHES = 4


@dataclass
class ToxicityModel:
    """Scores of words and stems, extreme-value parameters and the logistic calibration."""

    scores: dict[str, float]
    stems: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = -20.0


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score).

    ``hits`` are the positions and scores of the scoring words; every word in
    between costs ``COST``. Segments are disjoint, and each one's score can't be
    raised by making it longer or shorter.
    """
    # Candidates: first and last word, sum before and after them, and the place of
    # the nearest earlier candidate with a smaller sum before it, or -1.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for position, score in hits:
        total -= COST * (position - at)
        first, before, after = position, total, total + score
        total, at = after, position + 1
        while True:
            near = len(found) - 1
            while near >= 0 and found[near][2] >= before:
                near = found[near][4]
            if near < 0 or found[near][3] >= after:
                found.append((first, position, before, after, near))
                break
            first, before = found[near][0], found[near][2]
            del found[near:]
    return [(first, last, after - before) for first, last, before, after, _ in found]


def scoring_words(words: list[str], model: ToxicityModel) -> list[tuple[int, float]]:
    """Positions and scores of the words with evidence, their own or their stem's, whichever is higher."""
    scores, stems = model.scores, model.stems
    return [
        (at, max(scores.get(word, 0.0), stems.get(word[:STEM_LETTERS], 0.0)))
        for at, word in enumerate(words)
        if word in scores or word[:STEM_LETTERS] in stems
    ]


def _chance(score: float, n_words: int, model: ToxicityModel) -> float:
    """Natural log of the expected number of such segments in a clean text."""
    return math.log(model.scale * max(n_words, 1)) - model.decay * score


def assess(text: str | None, model: ToxicityModel) -> tuple[float, list[tuple[int, int]]]:
    """The evidence against a text, and its significant toxic passages.

    Evidence adds up over the passages: minus the log chance of each.
    """
    words = WORD.findall(text.lower()) if text else []
    evidence, passages = 0.0, []
    for first, last, score in maximal_segments(scoring_words(words, model)):
        chance = _chance(score, len(words), model)
        if chance < 0:
            evidence -= chance
        if chance <= math.log(SIGNIFICANT):
            passages.append((first, last))
    return evidence, passages


def probability(evidence: float, model: ToxicityModel) -> float:
    return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, model.slope * math.log1p(evidence) + model.intercept))))


def _sketch(text: str) -> int:
    """One hash of the smallest hashes of the text's five-word shingles.

    Near copies mostly share it; texts with only a passage in common rarely do.
    """
    import xxhash

    words = text.split()
    shingles = {" ".join(words[at : at + 5]) for at in range(max(1, len(words) - 4))}
    smallest = heapq.nsmallest(SKETCH_HASHES, map(xxhash.xxh3_64_digest, shingles))
    return xxhash.xxh3_64_intdigest(b"".join(smallest)) >> 1


def _without_copies(rows: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of ``rows``, once for near copies with the same label.

    The text with the smallest ``doc_id`` stays.
    """

    def compute():
        return lambda values: [[_sketch(t) for t in values.to_pylist()]]

    sketched = add_columns(rows.withColumn("whole", F.col("text")), "whole", "sketch bigint", compute)
    first = sketched.groupBy("sketch", "toxic").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    return first.select("first.text", "toxic")


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Learn from the ``text`` of ``documents`` and ``toxic`` (0 or 1) of ``labels``.

    They belong together by ``doc_id``; rows with a null are ignored, and of
    several labels the highest counts. Of more than ``max_texts`` labels, a share
    chosen by a hash of the id is learned from. That bounds the labels, which are
    sent to the documents, so that only texts to learn from are shuffled. Copies
    and near copies of a text count once, so a text that was copied often doesn't
    make its every word look toxic.
    """
    spark = prepare_text_session(documents.sparkSession)
    judged = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    judged = judged.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_texts / max(1, judged.count()))
    judged = share_of(judged, "doc_id", share)
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(judged), "doc_id")
    texts = stored(_without_copies(rows), "toxicity-texts")

    def count(batches):
        for batch in batches:
            times: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORD.findall(text.lower()))
                # A hyphen, which no word holds, marks the stems.
                for term in words | {word[:STEM_LETTERS] + "-" for word in words if len(word) >= STEM_LETTERS}:
                    times.setdefault(term, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(times)), *(pa.array([v[k] for v in times.values()], pa.int64()) for k in (0, 1))],
                names=["word", "clean", "toxic"],
            )

    counts = texts.select("text", "toxic").mapInArrow(count, "word string, clean bigint, toxic bigint")
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = stored(counts, "toxicity-words")
    clean, toxic = (float(x or 0) for x in counts.agg(F.sum("clean"), F.sum("toxic")).first())
    if not clean or not toxic:
        return ToxicityModel({})
    prior = F.lit(PRIOR_WORDS) * (F.col("clean") + F.col("toxic")) / (clean + toxic) + PRIOR_EACH
    of_toxic, of_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(of_toxic / (toxic + PRIOR_WORDS - of_toxic)) - F.log(of_clean / (clean + PRIOR_WORDS - of_clean))
    scored = counts.select("word", "clean", odds.alias("odds"), F.sqrt(1 / of_toxic + 1 / of_clean).alias("sd"))
    chosen = scored.where((F.col("odds") >= MIN_DEVIATIONS * F.col("sd")) & (F.col("toxic") > 1)).collect()
    terms = {r["word"]: r["odds"] for r in chosen if r["odds"] > COST}
    model = ToxicityModel(
        {term: odds for term, odds in terms.items() if term[-1] != "-"},
        {term[:-1]: odds for term, odds in terms.items() if term[-1] == "-"},
    )
    if not terms:
        return model
    model.decay = _decay([(r["odds"], r["clean"] / clean) for r in chosen if r["odds"] > COST])
    return _calibrated(texts, model, spark)


def _decay(scoring: list[tuple[float, float]]) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the words of clean texts."""
    rest = 1.0 - sum(rate for _, rate in scoring)

    def excess(decay):
        return rest * math.exp(-decay * COST) + sum(p * math.exp(min(700.0, decay * s)) for s, p in scoring) - 1.0

    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(low, 1e-3)


def _calibrated(texts: DataFrame, model: ToxicityModel, spark) -> ToxicityModel:
    """Fit the extreme-value scale to clean texts, then the logistic curve to all."""

    def measured(of: ToxicityModel, column):
        sent = shared(spark, of)

        def compute():
            known = sent()
            return lambda values: [[column(t, known) for t in values.to_pylist()]]

        found = add_columns(texts.select("toxic", "text"), "text", "value double", compute)
        return found.select("toxic", F.round("value", 2).alias("value")).groupBy("toxic", "value").count()

    def best_scaled(text, of):
        words = WORD.findall(text.lower())
        best = max((s for _, _, s in maximal_segments(scoring_words(words, of))), default=0.0)
        # Gumbel: the mean of exp(-decay * best) * words estimates 1 / scale.
        return math.exp(-of.decay * best) * max(1, len(words))

    clean = measured(model, best_scaled).where("toxic = 0")
    mean = clean.agg(F.sum(F.col("value") * F.col("count")) / F.sum("count")).first()[0]
    model.scale = 1.0 / max(mean or 1.0, 1e-9)
    table = measured(model, lambda text, of: assess(text, of)[0]).collect()
    x = np.log1p(np.array([r["value"] for r in table]))
    y = np.array([r["toxic"] for r in table], dtype=float)
    n = np.array([r["count"] for r in table], dtype=float)
    weights = np.zeros(2)
    features = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (n * (y - p)) - 1e-3 * weights
        curve = (features * (n * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, gradient), -2, 2)
    model.slope, model.intercept = max(0.0, float(weights[0])), float(weights[1])
    return model


def add_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``passages`` in place of the text.

    ``passages`` holds the first and last word numbers of each significant toxic
    passage, one after the other. Null, empty and wordless texts get the score of
    a text without evidence.
    """
    sent = shared(documents.sparkSession, model)

    def compute():
        learned = sent()

        def columns(values):
            found = [assess(t, learned) for t in values.to_pylist()]
            scores = [probability(evidence, learned) for evidence, _ in found]
            return scores, [[edge for pair in passages for edge in pair] for _, passages in found]

        return columns

    return add_columns(documents, text, "score double, passages array<int>", compute).drop(text)
