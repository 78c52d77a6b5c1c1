"""Removes lines that repeat across documents, with two Bloom filters.

The first pass adds each document's lines to a filter of lines seen once, and to
a second one if the first held them already. Only lines in the second filter may
repeat, so only these are shuffled, as text, for exact confirmation and the
choice of the document that keeps them. Filters have a fixed size whatever the
corpus: a corpus too large for them shuffles more lines but loses none.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import prepare_text_session, splittable, utf8

MIN_CHARS = 10
# Each filter takes 2**FILTER_BITS bits (16 MB), in slices that are merged apart.
FILTER_BITS = 27
SLICE_BITS = 21
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes | None, min_chars: int) -> dict[bytes, list[int]]:
    """The line numbers of every key long enough to be removed.

    A key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate((text or b"").lower().split(b"\n")):
        key = line.strip(WHITE_SPACE)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            found.setdefault(key, []).append(number)
    return found


def _places(keys, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each key."""
    import xxhash

    hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
    mask = np.uint64((1 << bits) - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


def _has(filter_: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (filter_[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _set(filter_: np.ndarray, place: np.ndarray) -> None:
    np.bitwise_or.at(filter_, place >> 3, np.left_shift(1, place & 7).astype(np.uint8))


def repeated_line_filter(documents: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> np.ndarray:
    """Bloom filter of lines that two documents may hold, over all documents.

    Each task fills its own pair of filters and sends the slices it touched. A
    bit set in two tasks' first filters is set in the merged second one.
    """
    prepare_text_session(documents.sparkSession)
    slice_bytes = 1 << (min(bits, SLICE_BITS) - 3)

    def fill(batches):
        once = np.zeros(1 << (bits - 3), dtype=np.uint8)
        twice = np.zeros_like(once)
        for batch in batches:
            keys = [k for text in utf8(batch.column(0)) for k in line_keys(text, min_chars)]
            if not keys:
                continue
            first, second = _places(keys, bits)
            order = np.lexsort((second, first))
            first, second = first[order], second[order]
            again = np.append(False, (first[1:] == first[:-1]) & (second[1:] == second[:-1]))
            again |= _has(once, first) & _has(once, second)
            for place in (first, second):
                _set(twice, place[again])
            for place in (first, second):
                _set(once, place)
        for k, at in enumerate(range(0, len(once), slice_bytes)):
            part = once[at : at + slice_bytes]
            if part.any():
                packed = [zlib.compress(x[at : at + slice_bytes].tobytes(), 1) for x in (once, twice)]
                columns = [pa.array([k], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)]
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "once", "twice"])

    def merge(batches):
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for k, *packed in zip(*(batch.column(c).to_pylist() for c in range(3))):
                once, twice = (np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in packed)
                if k not in merged:
                    merged[k] = [once.copy(), twice.copy()]
                else:
                    merged[k][1] |= twice | (merged[k][0] & once)
                    merged[k][0] |= once
        for k, (_, twice) in merged.items():
            columns = [pa.array([k], pa.int32()), pa.array([twice.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["slice", "twice"])

    slices = documents.select("text").mapInArrow(fill, "slice int, once binary, twice binary")
    merged = slices.repartition("slice").mapInArrow(merge, "slice int, twice binary")
    whole = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for row in merged.toLocalIterator():
        whole[row["slice"] * slice_bytes :][:slice_bytes] = np.frombuffer(row["twice"], dtype=np.uint8)
    return whole


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """Lines to drop: doc_id, version (a hash of the text) and their numbers.

    The smallest doc_id that holds a key keeps its lines. Rows with a null doc_id
    neither lose lines nor make others lose them.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    suspected = documents.sparkSession.sparkContext.broadcast(repeated_line_filter(rows, min_chars, bits))

    def suspects(batches):
        seen_twice = suspected.value
        for batch in batches:
            ids, versions, keys, numbers = [], [], [], []
            for doc_id, version, text in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))
            ):
                found = line_keys(text, min_chars)
                if not found:
                    continue
                first, second = _places(found, bits)
                for (key, lines), hit in zip(
                    found.items(), (_has(seen_twice, first) & _has(seen_twice, second)).tolist()
                ):
                    if hit:
                        ids.append(doc_id)
                        versions.append(version)
                        keys.append(key)
                        numbers.append(lines)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(versions, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(numbers, pa.list_(pa.int32())),
                ],
                names=["doc_id", "version", "key", "numbers"],
            )

    held = rows.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        suspects, "doc_id bigint, version bigint, key binary, numbers array<int>"
    )
    span = held.groupBy("key").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
    keepers = splittable(span.where("keeper < last").select("key", "keeper"), "key")
    dropped = held.join(keepers, "key").where("doc_id > keeper")
    return dropped.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("numbers")).alias("dropped_lines"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """``documents`` with repeated lines removed from ``text``.

    Keys of at least ``min_chars`` code points that two documents hold lose all
    their lines but those of the smallest doc_id. The other lines keep their
    order. Adds ``n_lines`` (before removal; a null or empty text is one empty
    line) and ``n_dropped``; columns of these names are replaced. Every row is
    kept, and a null text stays null.
    """
    kept = [c for c in documents.columns if c not in ("n_lines", "n_dropped", "text")]
    drops = repeated_lines(documents, min_chars, bits).select(
        F.col("doc_id").alias("__id"), F.col("version").alias("__version"), "dropped_lines"
    )
    matched = (F.col("doc_id").cast("bigint") == F.col("__id")) & (F.xxhash64("text") == F.col("__version"))
    joined = documents.select(*kept, "text").join(drops, matched, "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # Without dropped lines the text is returned as it is, not split and joined.
    rest = F.filter(
        F.transform(lines, lambda line, at: F.when(~F.array_contains("dropped_lines", at), line)),
        lambda line: line.isNotNull(),
    )
    text = F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    found = joined.select(
        *kept,
        text.alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
    order = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*order, "n_lines", "n_dropped")
