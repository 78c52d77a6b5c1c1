"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint is cut into five blocks. Two fingerprints that differ in at most
three bits agree on at least two blocks, so they meet under one of ten keys made
of two blocks each, where their distance is verified. Keys shared by very many
fingerprints are refined: three of six parts of the other bits must agree too,
which leaves at most 2**20 fingerprints under one refined key.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import add_columns, prepare_text_session, splittable, stored, utf8
from spendstate.llm.components import smallest_reachable

WORDS_PER_SHINGLE = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Keys that more fingerprints share are refined.
REFINE_ABOVE = 1000


def fingerprint(text: bytes | None, width: int = WORDS_PER_SHINGLE) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit integer; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer than ``width`` words is one shingle. A bit is set if more than
    half of the shingles' hashes have it.
    """
    import xxhash

    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    count = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, text: str = "text", width: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``documents`` with ``simhash``, the fingerprint as a signed 64-bit integer.

    The text column is dropped. Null and blank texts have fingerprint zero.
    """

    def compute():
        def columns(values):
            found = np.array([fingerprint(t, width) for t in utf8(values)], dtype=np.uint64)
            return [pa.array(found.view(np.int64))]

        return columns

    found = add_columns(documents, text, "simhash bigint", compute)
    return found.drop(text)


def _masks(bits: list[int], parts: int, agreeing: int) -> list[int]:
    """Masks of every choice of ``agreeing`` among ``parts`` equal parts of ``bits``."""
    cut = [part.tolist() for part in np.array_split(np.array(bits), parts)]
    return [sum(1 << b for part in chosen for b in part) for chosen in combinations(cut, agreeing)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


BLOCK_MASKS = _masks(list(range(64)), MAX_DISTANCE + 2, 2)
REFINED_MASKS = [
    [mask | part for part in _masks([b for b in range(64) if not mask >> b & 1], 2 * MAX_DISTANCE, MAX_DISTANCE)]
    for mask in BLOCK_MASKS
]


def _keys(masks: list[int], first: int):
    fields = [
        F.struct(F.lit(first + k).alias("mask"), F.col("simhash").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for k, m in enumerate(masks)
    ]
    return F.array(*fields)


def close_pairs(fingerprints: DataFrame) -> DataFrame:
    """Links between fingerprints at most three bits apart.

    ``fingerprints`` has distinct ``simhash`` values and a ``node`` id for each.
    Returns ``a`` and ``b``, node ids. Of the links under one key only a tree that
    joins the same fingerprints is returned, so a dense group gives no more links
    than it has members.
    """
    prepare_text_session(fingerprints.sparkSession)
    keyed = fingerprints.select("node", "simhash", F.explode(_keys(BLOCK_MASKS, 0)).alias("key"))
    keyed = keyed.select("node", "simhash", "key.mask", "key.bits")
    crowded = keyed.groupBy("mask", "bits").count().where(F.col("count") > REFINE_ABOVE)
    keyed = keyed.join(splittable(crowded, "mask", "bits"), ["mask", "bits"], "left")
    refined = F.lit(None)
    for k, masks in enumerate(REFINED_MASKS):
        keys = _keys(masks, len(BLOCK_MASKS) + k * len(masks))
        refined = F.when(F.col("mask") == k, keys).otherwise(refined)
    plain = F.array(F.struct("mask", "bits"))
    keys = F.when(F.col("count").isNull(), plain).otherwise(refined)
    met = keyed.select("node", "simhash", F.explode(keys).alias("key"))
    met = met.select("key.mask", "key.bits", "simhash", "node").repartition("mask", "bits")
    return met.sortWithinPartitions("mask", "bits").mapInArrow(_link_neighbours, "a bigint, b bigint")


def _link_neighbours(batches):
    """Link close fingerprints among the rows of each key, which come in a row."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(4)])
        if not rows.shape[1]:
            continue
        same = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
        last = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if last or held and (held[-1][:2, -1] != rows[:2, 0]).any():
            yield _links(np.concatenate([*held, rows[:, :last]], axis=1))
            held = []
        held.append(rows[:, last:])
    if held:
        yield _links(np.concatenate(held, axis=1))


def _links(rows: np.ndarray) -> pa.RecordBatch:
    mask, bits, prints, node = rows
    n = len(node)
    root = np.arange(n)
    here = np.arange(n)
    apart = 0
    while len(here):
        apart += 1
        here = here[here < n - apart]
        here = here[(mask[here] == mask[here + apart]) & (bits[here] == bits[here + apart])]
        close = here[np.bitwise_count((prints[here] ^ prints[here + apart]).view(np.uint64)) <= MAX_DISTANCE]
        first, second = root[close], root[close + apart]
        new = first != second
        if new.any():
            _join_trees(root, first[new].tolist(), second[new].tolist())
    tied = np.flatnonzero(root != np.arange(n))
    return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], names=["a", "b"])


def _join_trees(root: np.ndarray, first: list[int], second: list[int]) -> None:
    """Merge the trees of each pair of roots and point all members at their root."""
    parent: dict[int, int] = {}

    def top(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x

    for a, b in zip(first, second):
        a, b = top(a), top(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    old = np.array(sorted(parent))
    new = np.array([top(x) for x in old.tolist()])
    at = np.minimum(np.searchsorted(old, root), len(old) - 1)
    moved = old[at] == root
    root[moved] = new[at[moved]]


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most three bits.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id reachable. Documents without words all share fingerprint
    zero. Rows with a null doc_id are grouped too but never name a group; a group
    without any doc_id has a null component_id.
    """
    ids = documents.select(F.col("doc_id").cast("bigint"), "text")
    prints = stored(add_fingerprints(ids), "fingerprints")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("node"))
    linked = smallest_reachable(close_pairs(distinct.where("node is not null")))
    named = distinct.join(linked, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(splittable(named, "simhash"), "simhash", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with only the smallest doc_id of each near-duplicate group.

    Rows with a null doc_id are kept, and so are rows that repeat the kept doc_id.
    """
    groups = near_duplicate_groups(documents)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti")
