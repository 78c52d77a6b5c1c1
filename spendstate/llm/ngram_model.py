"""Log probabilities of texts under a smoothed bigram model of a corpus.

The counts of word pairs lie in a log-frequency Bloom filter. A count is kept as its
level, rising with its logarithm, and a pair enters the filter once for each level up to
its own; asking for one level after another until one is missing gives the level back.
Single words are counted exactly. No pair occurs more often than its words, which
uncovers most pairs that only seem to be in the filter.

The probability of word w after word u, with a prior of ``STRENGTH`` words that follow
the words' own frequencies p(w), is

    (count(u, w) + STRENGTH * p(w)) / (count(u) + STRENGTH).

Its logarithm is a difference of two terms, each about n-grams of one word. So filter and
word counts are cut into slices by word, and the n-grams of the texts are sent to the
slice that knows them. Each slice adds its own terms to a text's score. More text makes
more slices, not larger ones.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import prepare_text_session, stored

STRENGTH = 1000.0
# A word with at least one in so many tokens is frequent, so there are at most so many
# frequent words. Their exact counts go to every task.
FREQUENT = 1 << 17
# Text whose n-grams share a bucket of the filter, and bytes of a slice of it.
BUCKET_BYTES = 16 << 20
SLICE_BYTES = 8 << 20
# Tokens that a slice looks up at once.
TOKENS_AT_ONCE = 1 << 19
# The smallest count of each level: small counts have levels of their own.
LEVELS = np.unique(np.ceil(1.4 ** np.arange(127)))
BITS_PER_ENTRY, PROBES = 16, 5
# Stands for the end of a text among the hashes of words.
END = np.uint64(0)
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def _scrambled(numbers: np.ndarray) -> np.ndarray:
    mixed = (numbers ^ (numbers >> HALF)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> HALF)) * np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hashes of non-empty words: their bytes, each weighted by its place, added up."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    _, ends, data = words.cast(pa.binary()).buffers()
    ends = np.frombuffer(ends, dtype=np.int32)[words.offset : words.offset + len(words) + 1]
    starts, lengths = ends[:-1] - ends[0], np.diff(ends)
    weights = _scrambled(np.arange(1, lengths.max() + 1).astype(np.uint64)) | np.uint64(1)
    place = np.arange(ends[-1] - ends[0]) - np.repeat(starts, lengths)
    values = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] + np.uint64(1)
    return _scrambled(np.add.reduceat(values * weights[place], starts))


class Tokens:
    """The words of a column of texts, an end after each text.

    ``vocabulary`` has the hashes of the different words, ``codes`` each token's place
    in it and ``lengths`` the number of tokens of each text.
    """

    def __init__(self, texts: pa.Array):
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        flat, owner = words.flatten(), pc.list_parent_indices(words)
        there = pc.greater(pc.binary_length(flat), 0)
        coded, owner = flat.filter(there).dictionary_encode(), owner.filter(there).to_numpy()
        self.vocabulary = np.append(word_hashes(coded.dictionary), END)
        self.lengths = np.bincount(owner, minlength=len(texts)) + 1
        ends = np.cumsum(self.lengths) - 1
        self.codes = np.full(self.lengths.sum(), len(self.vocabulary) - 1)
        inside = np.ones(len(self.codes), dtype=bool)
        inside[ends] = False
        self.codes[inside] = coded.indices.to_numpy()
        self.starts = ends + 1 - self.lengths

    def pairs(self) -> np.ndarray:
        """A hash of each token and the one before it; a text's first follows an end."""
        words = self.vocabulary[self.codes]
        return _scrambled(np.roll(words, 1) * np.uint64(3) + words)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Values of the tokens added up for each text."""
        return np.add.reduceat(values, self.starts)


def _count_of(words: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of ``words`` among the sorted words ``known``, 0 for the others."""
    if not len(known):
        return np.zeros(len(words), dtype=np.int64)
    place = np.searchsorted(known, words).clip(max=len(known) - 1)
    return np.where(known[place] == words, counts[place], 0)


@dataclass
class Homes:
    """Where n-grams are kept: a pair with its second word, unless that is frequent."""

    buckets: int
    frequent: np.ndarray
    counts: np.ndarray

    def count(self, words: np.ndarray) -> np.ndarray:
        """Counts of the frequent ones among ``words``, 0 for the others."""
        return _count_of(words, self.frequent, self.counts)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> HALF) * np.uint64(self.buckets) >> HALF).astype(np.int64)


@dataclass
class NgramModel:
    """A fitted model: the filter's buckets with the counts of their words in ``buckets``."""

    buckets: DataFrame
    homes: Homes
    slices: int
    tokens: int
    distinct: int


def _entries(hashes: np.ndarray, level: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter's word for each n-gram at a level, and the bits set in it."""
    mixed = _scrambled((hashes & LOW) + np.uint64(level << 32))
    bits = np.zeros(len(mixed), dtype=np.uint64)
    for probe in range(PROBES):
        bits |= np.uint64(1) << (mixed >> np.uint64(58 - 6 * probe) & np.uint64(63))
    return ((mixed & LOW) * sizes >> HALF).astype(np.int64), bits


def make_filter(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter of n-grams, told apart by the lower half of their hashes.

    All bits of an entry lie in one 64-bit word, so a look-up reads memory once.
    """
    levels = np.searchsorted(LEVELS, counts, side="right")
    size = np.uint64(-(-int(levels.sum()) * BITS_PER_ENTRY // 64))
    words = np.zeros(int(size), dtype=np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, bits = _entries(hashes[levels >= level], level, size)
        np.bitwise_or.at(words, place, bits)
    return words.tobytes()


class Slice:
    """Consecutive buckets of the filter, from the bucket ``first`` on."""

    def __init__(self, first: int, filters: list[bytes]):
        self.first, self.last = first, first + len(filters)
        self.words = np.frombuffer(b"".join(filters), dtype=np.uint64)
        self.sizes = np.array([len(f) // 8 for f in filters], dtype=np.uint64)
        self.offsets = np.cumsum(self.sizes).astype(np.int64) - self.sizes.astype(np.int64)

    def holds(self, homes: np.ndarray) -> np.ndarray:
        return (homes >= self.first) & (homes < self.last)

    def count(self, hashes: np.ndarray, homes: np.ndarray) -> np.ndarray:
        """The smallest count of each n-gram's level, 0 if it isn't in the filter."""
        level, levels = 0, np.zeros(len(hashes), dtype=np.int64)
        bucket = homes - self.first
        left = np.flatnonzero(self.sizes[bucket])
        hashes, sizes, offsets = hashes[left], self.sizes[bucket[left]], self.offsets[bucket[left]]
        while len(left):
            level += 1
            place, bits = _entries(hashes, level, sizes)
            found = self.words[place + offsets] & bits == bits
            left, hashes, sizes, offsets = left[found], hashes[found], sizes[found], offsets[found]
            levels[left] = level
        return np.append(0, LEVELS)[levels]


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _joined(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all values of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def learn_ngrams(texts: DataFrame, frequent: int = FREQUENT, bucket_bytes: int = BUCKET_BYTES, slice_bytes: int = SLICE_BYTES) -> NgramModel:
    """Count the words and pairs of words of all ``texts`` (a column ``text``).

    Words are runs of anything but ASCII white space, letters A-Z lower-cased; the end
    of a text counts as a word. A null text is an empty one. Without any rows the model
    knows no words.
    """
    spark = prepare_text_session(texts.sparkSession)
    texts = texts.select("text")

    def count_words(batches):
        for batch in batches:
            if batch.num_rows:
                tokens = Tokens(batch.column(0))
                counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
                yield _batch({"word": tokens.vocabulary.view(np.int64), "n": counts})

    words = texts.mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words, "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most ``frequent`` words, as their shares add up to one.
    often = words.where(F.col("n") > total / frequent).toArrow()
    keys, counts = (often.column(name).to_numpy() for name in ("word", "n"))
    order = np.argsort(keys.view(np.uint64))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    homes = Homes(size // bucket_bytes + 1, keys.view(np.uint64)[order], counts[order])

    def count_ngrams(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = Tokens(batch.column(0))
            rare = (homes.count(tokens.vocabulary) == 0)[tokens.codes]
            hashes, pairs = tokens.vocabulary[tokens.codes], tokens.pairs()
            home = homes.of(np.where(rare, hashes, pairs))
            # A bucket in the upper half, a fingerprint in the lower one.
            keys = pairs & LOW | home.astype(np.uint64) << HALF
            keys, counts = _added_up(keys, np.ones(len(keys), dtype=np.int64))
            buckets, first = np.unique(keys >> HALF, return_index=True)
            ends = [*first[1:].tolist(), len(keys)]
            prints, counts = keys.astype(np.uint32), counts.astype(np.uint32)
            yield _batch({
                "bucket": buckets.astype(np.int64),
                "prints": [prints[a:b].tobytes() for a, b in zip(first, ends)],
                "counts": [counts[a:b].tobytes() for a, b in zip(first, ends)],
            })

    def fill(parts: pa.Table, words: pa.Table) -> pa.Table:
        prints, counts = (_joined(parts.column(c), np.uint32) for c in ("prints", "counts"))
        prints, counts = _added_up(prints, counts.astype(np.int64))
        known = words.column("word").to_numpy().view(np.uint64)
        order = np.argsort(known)
        return pa.table({
            "bucket": parts.column("bucket")[:1],
            "bits": [make_filter(prints.astype(np.uint64), counts)],
            "words": [known[order].tobytes()],
            "counts": [words.column("n").to_numpy()[order].tobytes()],
        })

    ngrams = texts.mapInArrow(count_ngrams, "bucket bigint, prints binary, counts binary")
    home = F.shiftrightunsigned(F.shiftrightunsigned("word", 32) * homes.buckets, 32)
    others = words.where(F.col("n") <= total / frequent).select(home.alias("bucket"), "word", "n")
    filled = ngrams.groupBy("bucket").cogroup(others.groupBy("bucket")).applyInArrow(
        fill, "bucket bigint, bits binary, words binary, counts binary"
    )
    buckets = stored(filled, "ngram-filter")
    filter_bytes = buckets.agg(F.coalesce(F.sum(F.octet_length("bits")), F.lit(0))).first()[0]
    return NgramModel(buckets, homes, min(homes.buckets, filter_bytes // slice_bytes + 1), total, distinct)


def _look_up(
    asked: pa.RecordBatch, part: Slice, words: np.ndarray, counts: np.ndarray, outcomes: int
) -> tuple[np.ndarray, list[bytes]]:
    """What a slice's n-grams add to the sums of each text that asks for them.

    Returns the groups of texts, and for each group rows of four numbers: a text's place
    in the group, its known words, and what to add to its sum of logarithms and its score.
    """
    sizes = pc.binary_length(asked.column("pairs")).to_numpy() // 4
    groups, place = np.unique(asked.column("texts").to_numpy(), return_inverse=True)
    rows = _joined(asked.column("rows"), np.uint16)
    wide = int(rows.max()) + 1
    place = np.repeat(place * wide, sizes) + rows
    exact = _count_of(_joined(asked.column("words"), np.uint64), words, counts)
    rare = np.repeat(pc.binary_length(asked.column("words")).to_numpy() > 0, sizes)
    prior = np.empty(len(rare))
    prior[~rare] = _joined(asked.column("priors"), np.float16)
    prior[rare] = STRENGTH * (exact + 1) / outcomes
    pairs = _joined(asked.column("pairs"), np.uint32).astype(np.uint64)
    seen = part.count(pairs, np.repeat(asked.column("bucket").to_numpy(), sizes))
    seen[rare] = np.minimum(seen[rare], exact)
    terms = np.log10(1 + seen / prior)
    terms[rare] += np.log10(prior[rare]) - np.log10(exact + STRENGTH)
    known, logs = np.zeros(len(rare)), np.zeros(len(rare))
    known[rare], logs[rare] = exact > 0, np.log10(exact + 1)
    texts = np.flatnonzero(np.bincount(place))
    sums = np.stack([texts % wide, *(np.bincount(place, values)[texts] for values in (known, logs, terms))], axis=1)
    cuts = np.searchsorted(texts, wide * np.arange(len(groups) + 1))
    return groups, [sums[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def _add_up(parts: pa.Table) -> pa.Table:
    """The sums of a group of texts, with what the slices add to them."""
    texts = parts.filter(pc.is_valid(parts.column("n_tokens")))
    added = _joined(parts.column("added").drop_null(), np.float64).reshape(-1, 4)
    place, row = added[:, 0].astype(np.int64), texts.column("row").to_numpy()
    known, logs, score = (
        texts.column(name).to_numpy() + np.bincount(place, added[:, n], len(row))[row]
        for n, name in enumerate(("n_known", "logs", "score"), 1)
    )
    return pa.table({
        "doc_id": texts.column("doc_id"),
        "n_tokens": texts.column("n_tokens"),
        "n_known": known.astype(np.int64),
        "logs": logs.astype(np.float64),
        "score": score.astype(np.float64),
    })


def score_texts(documents: DataFrame, model: NgramModel) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score and score.

    ``n_tokens`` counts a text's words and its end, ``n_known`` those that the model has
    seen. ``base_score`` is the text's log10 probability by its words' exact frequencies,
    each count raised by one, ``score`` the one by the bigram model. A null text counts
    as an empty one; repeated rows and null ids keep a row each; other columns are
    ignored.
    """
    prepare_text_session(documents.sparkSession)
    homes, slices = model.homes, model.slices
    outcomes = model.tokens + model.distinct + 1
    numbered = documents.select(F.monotonically_increasing_id().alias("number"), "doc_id", "text")
    sums = {"doc_id": numbered.schema["doc_id"].dataType.simpleString(), "n_tokens": "bigint"}
    sums |= {"n_known": "bigint", "logs": "double", "score": "double"}
    # Texts of one batch are a group, named by its first number; ``row`` is the place in it.
    grouped = {"texts": "bigint", "row": "bigint"} | sums
    questions = {"bucket": "bigint", "rows": "binary", "pairs": "binary", "words": "binary", "priors": "binary"}

    def ask(batches):
        """The sums over each text's frequent words, and what to ask the slices.

        A question holds a group's tokens of one bucket: the places of their texts, their
        pairs, and the words if these are rare, else the priors.
        """
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = Tokens(batch.column("text"))
            counts = homes.count(tokens.vocabulary)
            often = counts > 0
            priors = STRENGTH * (counts + 1) / outcomes
            terms = np.where(often, np.log10(priors) - np.log10(counts + STRENGTH), 0.0)
            group_id = batch.column("number")[0].as_py()
            yield _batch({
                "texts": pa.array(np.full(batch.num_rows, group_id)),
                "row": np.arange(batch.num_rows),
                "doc_id": batch.column("doc_id"),
                "n_tokens": tokens.lengths,
                "n_known": tokens.sums(often.astype(np.int64)[tokens.codes]),
                "logs": tokens.sums(np.log10(counts + 1.0)[tokens.codes]),
                "score": tokens.sums(terms[tokens.codes]),
                "bucket": pa.nulls(batch.num_rows, pa.int64()),
                **{name: pa.nulls(batch.num_rows, pa.binary()) for name in ("rows", "pairs", "words", "priors")},
            })
            words, pairs, often = tokens.vocabulary[tokens.codes], tokens.pairs(), often[tokens.codes]
            group = 2 * homes.of(np.where(often, pairs, words)) + often
            order = np.argsort(group, kind="stable")
            group = group[order]
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            spans = list(zip(first.tolist(), [*first[1:].tolist(), len(group)], (group[first] & 1).tolist()))
            rows = np.repeat(np.arange(batch.num_rows, dtype=np.uint16), tokens.lengths)[order]
            pairs, words = pairs[order].astype(np.uint32), words[order]
            priors = priors.astype(np.float16)[tokens.codes][order]
            n = len(spans)
            yield _batch({
                "texts": pa.array(np.full(n, group_id)),
                "row": pa.nulls(n, pa.int64()),
                "doc_id": pa.nulls(n, batch.column("doc_id").type),
                **{name: pa.nulls(n, pa.int64()) for name in ("n_tokens", "n_known")},
                **{name: pa.nulls(n, pa.float64()) for name in ("logs", "score")},
                "bucket": group[first] >> 1,
                "rows": [rows[a:b].tobytes() for a, b, _ in spans],
                "pairs": [pairs[a:b].tobytes() for a, b, _ in spans],
                "words": [b"" if known else words[a:b].tobytes() for a, b, known in spans],
                "priors": [priors[a:b].tobytes() if known else b"" for a, b, known in spans],
            })

    def answer(batches):
        """Pass the texts' sums on and answer the questions; the slice's buckets come first."""
        held, part = {}, None
        for batch in batches:
            for row in batch.filter(pc.is_valid(batch.column("bits"))).to_pylist():
                held[row["bucket"]] = row["bits"], row["words"], row["counts"]
            texts = batch.filter(pc.is_valid(batch.column("n_tokens"))).select(list(grouped))
            yield _batch({**dict(zip(grouped, texts.columns)), "added": pa.nulls(texts.num_rows, pa.binary())})
            asked = batch.filter(pc.is_valid(batch.column("pairs")))
            if not asked.num_rows:
                continue
            if part is None:
                number = asked.column("slice")[0].as_py()
                first, last = (-(-homes.buckets * n // slices) for n in (number, number + 1))
                parts = [held.pop(b, (b"", b"", b"")) for b in range(first, last)]
                part = Slice(first, [bits for bits, _, _ in parts])
                # Buckets follow the order of the hashes, so all words are sorted.
                words = np.frombuffer(b"".join(w for _, w, _ in parts), dtype=np.uint64)
                counts = np.frombuffer(b"".join(c for _, _, c in parts), dtype=np.int64)
            ends = np.cumsum(pc.binary_length(asked.column("pairs")).to_numpy() // 4, dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // TOKENS_AT_ONCE)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), asked.num_rows]):
                groups, added = _look_up(asked.slice(start, end - start), part, words, counts, outcomes)
                nothing = {name: pa.nulls(len(groups), texts.column(name).type) for name in grouped}
                yield _batch({**nothing, "texts": groups, "added": added})

    def declared(columns: dict) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in columns.items())

    asked = numbered.mapInArrow(ask, declared(grouped | questions))
    together = asked.withColumn("bucket", F.coalesce("bucket", F.col("texts") % homes.buckets)).unionByName(
        model.buckets.withColumn("texts", F.lit(-1).cast("bigint")), allowMissingColumns=True
    )
    together = together.withColumn("slice", F.expr(f"cast(bucket * {slices} div {homes.buckets} as int)"))
    parts = together.repartitionById(slices, F.col("slice")).sortWithinPartitions("texts")
    parts = parts.mapInArrow(answer, declared(grouped | {"added": "binary"}))
    whole = parts.groupBy("texts").applyInArrow(_add_up, declared(sums))
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(outcomes)))
    return whole.select("doc_id", "n_tokens", "n_known", base.alias("base_score"), "score")
