"""Connected components of a link table, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.llm.columns import splittable, stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, itself included.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links don't matter. Returns ``node`` and ``component``, one row per
    node with a link to another node. Each round hangs every node's neighbours
    on the smallest of them, so even long chains shrink in few rounds. Rounds
    are joins and minimum aggregates: no node's neighbours meet in one task.
    """
    edges = stored(_oriented(links), "links")
    before = _signature(edges)
    while before[0]:
        edges = stored(_hang_smaller(_hang_larger(edges)), "links")
        now = _signature(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _oriented(links: DataFrame) -> DataFrame:
    pair = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pair.distinct()


def _signature(edges: DataFrame) -> tuple:
    spread = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(spread)).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    # A node without smaller neighbours is itself the smallest: its links stay.
    larger = edges.select(F.col("b").alias("node"), F.col("a").alias("larger"))
    found = larger.join(splittable(smallest.withColumnRenamed("a", "node"), "node"), "node", "left")
    return found.select(F.col("larger").alias("a"), F.coalesce("root", "node").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    hung = edges.join(splittable(smallest, "a"), "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.unionByName(smallest.withColumnRenamed("root", "b")).distinct()
