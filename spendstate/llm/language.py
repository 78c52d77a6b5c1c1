"""Language identification with bit-sliced Bloom filters of n-grams.

Each filter slot holds one bit per language, so a lookup returns all languages
that contain an n-gram at once. A text's n-grams are counted per language, the
counts are corrected for the filters' false positives, and the highest decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import add_columns, prepare_text_session, share_of, shared

UNDETERMINED = "und"
GRAM_BYTES = 4
SLOT_BITS = 20
# At most about this many labelled documents are learned from.
MAX_TRAINING_DOCUMENTS = 20_000
# An n-gram belongs to the languages where it is at least this share as frequent
# as in the language that uses it most.
MIN_SHARE = 0.25
# A text with a smaller share of known n-grams is in a language that wasn't learned.
KNOWN_SHARE = 0.25
# ASCII characters that aren't letters separate words; all other bytes stay.
TO_SPACES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class LanguageFilters:
    """``slots`` has a row of language bits per slot; ``fill`` the share of set bits."""

    languages: list[str]
    slots: np.ndarray
    fill: np.ndarray


def grams(text: str) -> np.ndarray:
    """The overlapping n-grams of a text's letters, as unsigned integers."""
    data = b" " + text.lower().encode().translate(TO_SPACES) + b"  "
    return np.ndarray((len(data) - GRAM_BYTES + 1,), "<u4", data, strides=(1,))


def _places(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter slots of each n-gram."""
    mixed = found.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return (mixed >> np.uint64(40)) & mask, (mixed >> np.uint64(12)) & mask


def learn_languages(labelled: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageFilters:
    """Learn the filters from ``text`` and ``lang``; rows with a null are ignored.

    Of more than ``max_documents`` rows, an evenly spread share is learned from,
    chosen by a hash of the text. N-grams are counted on the executors.
    """
    prepare_text_session(labelled.sparkSession)
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = min(1.0, max_documents / max(1, rows.count()))
    chosen = share_of(rows, "text", share)

    def count(batches):
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # Each n-gram counts once per text, so repetitive texts weigh no more.
                texts.setdefault(lang, []).append(np.unique(grams(text)))
            for lang, found in texts.items():
                gram, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(times.astype(np.int64))],
                    names=["lang", "gram", "times"],
                )

    counts = chosen.mapInArrow(count, "lang string, gram bigint, times bigint")
    counts = counts.groupBy("gram", "lang").agg(F.sum("times").alias("times")).where("times > 1")
    sizes = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 8))), dtype=np.uint8)
    # A bounded sample has a bounded number of n-grams.
    table = counts.toPandas()
    number = table["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
    rate = table["times"].to_numpy() / table["lang"].map(sizes).to_numpy(dtype=float)
    highest = rate if not len(table) else table.assign(rate=rate).groupby("gram")["rate"].transform("max").to_numpy()
    holds = rate >= MIN_SHARE * highest
    for place in _places(table["gram"].to_numpy()[holds]):
        np.bitwise_or.at(slots, (place, number[holds] // 8), np.left_shift(1, number[holds] % 8).astype(np.uint8))
    fill = np.unpackbits(slots, axis=1, bitorder="little").mean(axis=0)[: len(languages)]
    return LanguageFilters(languages, slots, fill)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """The language of a text and the corrected share of its n-grams found in it."""
    if not text or not filters.languages or not has_letter(text):
        return UNDETERMINED, 0.0
    first, second = _places(grams(text))
    hits = []
    for plane in filters.slots.T:
        masks = np.bincount(plane[first] & plane[second], minlength=256)
        hits.append(masks @ BITS_OF_BYTE)
    false = filters.fill**2
    found = np.concatenate(hits)[: len(false)] / len(first)
    share = (found - false) / np.maximum(1 - false, 1e-9)
    best = int(np.argmax(share))
    return filters.languages[best], float(min(1.0, max(0.0, share[best])))


BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def add_language(documents: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) in place of the text.

    Texts that are null or have no letter are ``und`` with score 0. A text in a
    language that was never learned gets the nearest one, with a low score.
    Without any labelled text to learn from, everything is ``und``.
    """
    sent = shared(documents.sparkSession, filters)

    def compute():
        learned = sent()

        def columns(values):
            found = [identify(t, learned) for t in values.to_pylist()]
            return [lang for lang, _ in found], [score for _, score in found]

        return columns

    return add_columns(documents, text, "lang_pred string, score double", compute).drop(text)


def keep_identified(documents: DataFrame, known_share: float = KNOWN_SHARE) -> DataFrame:
    """``documents`` without those in a language that their labels don't cover.

    Learns from the documents' own ``lang`` labels. A text goes if less than
    ``known_share`` of its n-grams are known in any learned language, if it is null or
    if it has no letter. Without any label to learn from, only the last two go. Rows
    with a null or repeated doc_id are judged by their text alone, like all others.
    """
    filters = learn_languages(documents)
    sent = shared(documents.sparkSession, filters)

    def keep(batches):
        learned = sent()

        def kept(text):
            if not learned.languages:
                return bool(text and has_letter(text))
            lang, score = identify(text, learned)
            return lang != UNDETERMINED and score >= known_share

        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([kept(t) for t in texts], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
