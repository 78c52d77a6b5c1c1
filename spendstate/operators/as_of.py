"""As-of join: each row with the version of its key that was in force at its time.

Versions and rows are sorted together by key and time and dealt out in ranges, so a key
with much of either side spreads over several partitions. Within a partition a window
carries the last version forward. Only the first key of a partition can continue from
earlier ones; what it starts with is a table of at most one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendstate.config import ensure_checkpoint_dir


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, since: str, rank: list[str]) -> DataFrame:
    """``rows`` with the columns of the latest of their key's ``versions`` by then.

    A version is in force from its time ``since`` on, that instant included. Of those
    that share it, the highest by ``rank`` wins. A row without time or earlier version
    gets nulls. Rows and versions without key match nothing. Columns of ``versions``
    other than the key must not occur in ``rows``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    details = [since, *[c for c in versions.columns if c not in (key, since)]]
    version = F.struct(*details)
    nothing = F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType)
    mixed = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_kind"),
        F.struct(*rank).alias("_rank"), version.alias("_version"), F.lit(None).cast(rows.schema.simpleString()).alias("_row"),
    ).unionByName(
        rows.select(
            F.col(key).alias("_key"), F.col(time).alias("_at"), F.lit(1).alias("_kind"),
            F.lit(None).cast(versions.select(F.struct(*rank).alias("r")).schema["r"].dataType).alias("_rank"),
            nothing.alias("_version"), F.struct(*rows.columns).alias("_row"),
        )
    )
    order = ["_at", "_kind", "_rank"]
    # Stored once: both passes below must see the same partitions.
    dealt = mixed.repartitionByRange("_key", *order).withColumn("_part", F.spark_partition_id()).checkpoint()

    last = F.max_by("_version", F.when(F.col("_kind") == 0, F.struct("_at", "_rank")))
    ends = dealt.where("_key is not null").groupBy("_part", "_key").agg(last.alias("_last"))
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_part", "_key", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    carried = carried.where("_carried is not null")

    so_far = Window.partitionBy("_part", "_key").orderBy(*order)
    found = F.coalesce(F.last("_version", ignorenulls=True).over(so_far), F.col("_carried"))
    # At most one row per partition.
    joined = dealt.join(F.broadcast(carried), ["_part", "_key"], "left").withColumn("_found", found)
    timed = F.when(F.col("_at").isNotNull(), F.col("_found"))
    return joined.where("_kind = 1").select("_row.*", *[timed[c].alias(c) for c in details])
