"""Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Rows form one tree per family (such as a source): digests in order, every ``FANOUT``
consecutive ones hashed into one until a single one is left. The families' roots, in
order, form the last tree in the same way.

Trees are built from subtrees of bounded size. Each subtree is reduced to its top
digest first, and the far fewer tops go through the same steps, up to the root. Then
every subtree's digests meet, in one group, the outer part of their path that came
back from above. That group completes the proofs and folds them. A family of any size
is spread over many groups, and small families share one.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import prepare_text_session, stored

FANOUT = 3
# Leaves of a subtree: a power of the fan-out.
SUBTREE = FANOUT**8
# Marks the place of the proven digest among its siblings in a step of a proof.
PLACE = "*"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields, in hex.

    Each field goes in as its length in UTF-8 bytes, a colon and its text, so no two
    different rows give the same input. A null is a dash.
    """
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        written = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        parts.append(F.coalesce(written, F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(digest: str, proof: list[str]) -> str:
    """The root that a digest and its proof lead to."""
    for step in proof:
        digest = _hash(step.replace(PLACE, digest))
    return digest


def _levels(digests: list[str], height: int | None) -> list[list[str]]:
    """All levels of a tree over ``digests``, up to ``height`` or to a single digest."""
    levels = [digests]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _paths(levels: list[list[str]], outer: list[str]) -> list[list[str]]:
    """Each digest's proof: its steps in this tree, then the ``outer`` ones."""
    paths = [outer]
    for level in reversed(levels[:-1]):
        steps = []
        for i in range(len(level)):
            first = i - i % FANOUT
            steps.append("".join(level[first:i]) + PLACE + "".join(level[i + 1 : first + FANOUT]))
        paths = [[step, *paths[i // FANOUT]] for i, step in enumerate(steps)]
    return paths


def _placed(nodes: DataFrame, subtree: int) -> DataFrame:
    """``nodes`` in order, each with its subtree and the group that reduces it.

    Sorted rows are numbered within their partition. One row per partition then tells
    the number of rows before it and where the family starts that it continues.
    """
    order = ["family", "place", "digest"]
    ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("number", F.monotonically_increasing_id())

    def mark(batches):
        """Add the number of the row with which the row's family starts here."""
        last = start = None
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = batch.column("number").to_numpy()
            family = pa.chunked_array([last, batch.column("family")] if last is not None else [batch.column("family")])
            codes = family.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            new = np.diff(codes) != 0 if last is not None else np.append(True, np.diff(codes) != 0)
            starts = np.maximum.accumulate(np.where(new, numbers, numbers[0] if start is None else start))
            last, start = batch.column("family")[-1:], starts[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts)], names=[*batch.schema.names, "starts"])

    schema = ranged.select("*", F.col("number").alias("starts")).schema
    ranged = stored(ranged.mapInArrow(mark, schema), "ordered-digests")
    # A partition's number is in the upper bits of its rows' numbers.
    part = F.shiftright("number", 33)
    parts = ranged.groupBy(part.alias("part")).agg(
        F.count("*").alias("rows"),
        F.min(F.struct("number", "family")).alias("first"),
        F.max(F.struct("number", "family", "starts")).alias("last"),
    )
    offsets, before, begun, family = [], 0, 0, ()
    for row in sorted(parts.collect()):
        first = row["first"]["number"]
        begins = begun if (row["first"]["family"],) == family else before
        offsets.append((row["part"], first, before, begins))
        family = (row["last"]["family"],)
        if row["last"]["starts"] != first:
            begins = before + row["last"]["starts"] - first
        before, begun = before + row["rows"], begins
    # One row per partition.
    known = nodes.sparkSession.createDataFrame(offsets, "part bigint, first bigint, before bigint, begins bigint")
    joined = ranged.withColumn("part", part).join(F.broadcast(known), "part")
    position = F.col("before") + F.col("number") - F.col("first")
    start = F.when(F.col("starts") == F.col("first"), F.col("begins")).otherwise(
        F.col("before") + F.col("starts") - F.col("first")
    )
    return (
        joined.withColumn("position", position)
        .withColumn("start", start)
        .withColumn("tree", F.col("start") + F.expr(f"(position - start) div {subtree} * {subtree}"))
        .withColumn("superblock", F.expr(f"tree div {subtree}"))
        .select("place", "digest", "claimed", "position", "start", "tree", "superblock")
    )


def _subtrees(nodes: pd.DataFrame, subtree: int):
    """Each subtree of a group: its rows in order and its levels.

    A family's first subtree ends in a single digest by itself. Later ones are raised
    to the same height, even from a single leaf.
    """
    full = next(h for h in range(64) if FANOUT**h >= subtree)
    for tree, rows in nodes.sort_values("position").groupby("tree"):
        height = None if rows["start"].iloc[0] == tree else full
        yield tree, rows, _levels(rows["digest"].tolist(), height)


def _proven(nodes: DataFrame, subtree: int, roots: bool = False) -> DataFrame:
    """Proofs of ``nodes``: see ``manifest``. ``roots`` says that these are the families' roots."""
    placed = _placed(nodes, subtree)

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        tops = [(tree, rows["start"].iloc[0], levels[-1][0]) for tree, rows, levels in _subtrees(group, subtree)]
        return pd.DataFrame(tops, columns=["place", "family", "digest"])

    leaves = placed.select("superblock", "position", "start", "tree", "digest")
    tops = leaves.groupBy("superblock").applyInPandas(reduce, "place bigint, family bigint, digest string")
    tops = stored(tops, "subtrees").withColumn("claimed", F.lit(None).cast("string"))
    trees, most = tops.agg(F.count("*"), F.max(F.col("place") - F.col("family"))).first()
    if trees <= 1:
        above = tops.withColumn("proof", F.array().cast("array<string>")).withColumn("root", F.col("digest"))
        above = above.withColumn("subroot", F.col("digest"))
    elif roots or most:  # a family still has several digests
        above = _proven(tops, subtree, roots)
    else:
        above = _proven(tops.withColumn("family", F.lit(0)), subtree, roots=True).withColumn("subroot", F.col("digest"))
    above = above.select("place", "proof", "subroot", "root", F.expr(f"place div {subtree}").alias("superblock"))

    columns = ["place", "digest", "claimed", "proof", "subroot", "root", "folded"]

    def finish(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        above, parts = above.set_index("place"), []
        for tree, rows, levels in _subtrees(group, subtree):
            outer = above.loc[tree]
            proofs = _paths(levels, list(outer["proof"]))
            folded = [fold(c, p) if isinstance(c, str) else None for c, p in zip(rows["claimed"], proofs)]
            rows = rows.assign(proof=proofs, subroot=outer["subroot"], root=outer["root"], folded=folded)
            parts.append(rows[columns])
        return pd.concat(parts)

    place = nodes.schema["place"].dataType.simpleString()
    schema = f"place {place}, digest string, claimed string, proof array<string>, subroot string, root string, folded string"
    return placed.groupBy("superblock").cogroup(above.groupBy("superblock")).applyInPandas(finish, schema)


def manifest(leaves: DataFrame, subtree: int = SUBTREE) -> DataFrame:
    """Every leaf's proof, its family's root and the root of all.

    ``leaves`` has ``family``, ``place`` (its order within the family), ``digest`` and
    ``claimed``: the digest of the record as it is found now, or null. Families are
    ordered by their UTF-8 bytes, a null one first; a null place comes first, and leaves
    at the same place are ordered by digest. Repeated rows are leaves of their own.

    Returns place, digest, claimed, proof, subroot, root and ``folded``: the root that
    ``claimed`` leads to, which is ``root`` only if the record is unchanged. Other
    columns are ignored. An empty table has no rows and so no root.
    """
    prepare_text_session(leaves.sparkSession)
    return _proven(leaves.select("family", "place", "digest", "claimed"), subtree)
