"""Seeded running totals after every transaction, split evenly across tasks.

A running total is a prefix sum per user in event order. The plain window form,
``sum(price) over (partition by uid order by ...)``, sends all of one user's rows
to a single task; a buyer holding a third of the stream would then hold a third
of the job. Here the rows are range-partitioned on ``(uid, kind, order...)``
instead, so a heavy user's rows spread over consecutive partitions:

1. range-partition and sort the seeds (``kind`` 0) and transactions (``kind`` 1);
2. sum each user's rows per partition -- one row per (partition, user);
3. for users that continue from earlier partitions, add up those partitions'
   sums. Only the first user of a partition can continue one, so this table has
   at most one row per partition: a proven bound that makes it safe to broadcast;
4. one ordered pass per partition (Arrow batches through pandas) adds the offset
   to a local cumulative sum.

The range-partitioned rows are checkpointed to the shared checkpoint folder and
read by steps 2 and 4, so both see the same partitions and the rows are
shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from spendstate.config import ensure_checkpoint_dir

SEED_KIND = 0
TRANSACTION_KIND = 1


def seed_rows(seed: DataFrame, key: str = "uid") -> DataFrame:
    """Seed state ``(key, total, cnt)`` as running-total input rows."""
    return seed.select(
        F.col(key),
        F.lit(SEED_KIND).alias("kind"),
        F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.col("cnt").cast("bigint"), F.lit(0)).alias("units"),
        F.lit(0).cast("bigint").alias("priced"),
    )


def transaction_rows(transactions: DataFrame, price: str = "price") -> DataFrame:
    """Transactions as running-total input rows; every other column passes through.

    A null price adds nothing to the total; ``priced`` counts the prices present.
    """
    return (
        transactions.withColumn("kind", F.lit(TRANSACTION_KIND))
        .withColumn("amount", F.coalesce(F.col(price).cast("double"), F.lit(0.0)))
        .withColumn("units", F.lit(1).cast("bigint"))
        .withColumn("priced", F.col(price).isNotNull().cast("bigint"))
    )


def running_totals(
    seeds: DataFrame,
    transactions: DataFrame,
    order: list[str],
    key: str = "uid",
    partitions: int | None = None,
) -> DataFrame:
    """Each transaction with its user's ``total``, ``cnt`` and ``origin`` after it.

    ``seeds`` come from ``seed_rows`` (one row per user at most), ``transactions``
    from ``transaction_rows``. A user's transactions are taken in ``order``
    (ascending, nulls first). ``total`` = seed total + prices so far, unrounded;
    ``cnt`` = seed count + transactions so far; ``origin`` is ``seed`` or ``new``
    on a user's first transaction (with or without a seed) and ``state`` after;
    ``priced`` counts the user's transactions so far that had a price. Seed-only
    users produce no rows.
    """
    core = [key, "kind", "amount", "units", "priced"]
    passthrough = [c for c in transactions.columns if c not in core]
    seed_side = seeds.select(
        *core, *[F.lit(None).cast(transactions.schema[c].dataType).alias(c) for c in passthrough]
    )
    rows = seed_side.unionByName(transactions.select(*core, *passthrough))
    sort_cols = [key, "kind", *order]
    # The partitioned rows are checkpointed once: the per-partition sums and the
    # final pass must see the very same partitions, and a second range exchange
    # would sample its own boundaries.
    ensure_checkpoint_dir(rows.sparkSession)
    # Without an explicit count, adaptive execution sizes the range partitions;
    # merged partitions stay contiguous ranges, so the scheme is unchanged.
    by_range = rows.repartitionByRange(partitions, *sort_cols) if partitions else rows.repartitionByRange(*sort_cols)
    ranged = (
        by_range
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    per_part = ranged.groupBy("_part", key).agg(
        F.sum("amount").alias("p_amount"),
        F.sum("units").alias("p_units"),
        F.sum("kind").alias("p_events"),
        F.sum("priced").alias("p_priced"),
        F.max(F.when(F.col("kind") == SEED_KIND, 1).otherwise(0)).alias("p_seeded"),
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        per_part.select(
            "_part",
            F.col(key).alias("_off_key"),
            F.sum("p_amount").over(earlier).alias("off_amount"),
            F.sum("p_units").over(earlier).alias("off_units"),
            F.sum("p_events").over(earlier).alias("off_events"),
            F.sum("p_priced").over(earlier).alias("off_priced"),
            F.max("p_seeded").over(earlier).alias("off_seeded"),
        )
        .where(F.col("off_units").isNotNull())
        .withColumnRenamed("_part", "_off_part")
    )
    # At most one row per partition (see the module notes), so broadcasting is safe.
    joined = ranged.join(
        F.broadcast(offsets),
        (ranged["_part"] == offsets["_off_part"]) & ranged[key].eqNullSafe(offsets["_off_key"]),
        "left",
    ).drop("_off_part", "_off_key")

    in_schema = joined.schema
    out_fields = [in_schema[key]] + [in_schema[c] for c in passthrough] + [
        StructField("total", DoubleType()),
        StructField("cnt", LongType()),
        StructField("origin", StringType()),
        StructField("priced", LongType()),
    ]
    out_schema = StructType(out_fields)
    out_cols = [key, *passthrough]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key, carry_null, carry = None, False, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key]
            isnull = keys.isna().to_numpy()
            # A row continues the previous row's user when the keys are equal
            # (two nulls count as equal); the first row compares with the carry.
            same = (keys == keys.shift(1)).to_numpy() | (isnull & np.roll(isnull, 1))
            if carry is None:
                same[0] = False
            elif isnull[0] or carry_null:
                same[0] = bool(isnull[0] and carry_null)
            else:
                same[0] = keys.iloc[0] == carry_key
            run = np.cumsum(~same)
            kind = pdf["kind"].to_numpy()
            frame = pd.DataFrame(
                {
                    "run": run,
                    "amount": pdf["amount"].to_numpy(dtype=float),
                    "units": pdf["units"].to_numpy(dtype=np.int64),
                    "events": (kind == TRANSACTION_KIND).astype(np.int64),
                    "seeded": (kind == SEED_KIND).astype(np.int64),
                    "priced": pdf["priced"].to_numpy(dtype=np.int64),
                }
            )
            g = frame.groupby("run", sort=False)
            cum_amount = g["amount"].cumsum().to_numpy()
            cum_units = g["units"].cumsum().to_numpy()
            cum_events = g["events"].cumsum().to_numpy()
            cum_seeded = g["seeded"].cummax().to_numpy()
            cum_priced = g["priced"].cumsum().to_numpy()
            if carry is not None:
                first = run == 0
                cum_amount = cum_amount + np.where(first, carry[0], 0.0)
                cum_units = cum_units + np.where(first, carry[1], 0)
                cum_events = cum_events + np.where(first, carry[2], 0)
                cum_seeded = np.maximum(cum_seeded, np.where(first, carry[3], 0))
                cum_priced = cum_priced + np.where(first, carry[4], 0)
            off_amount = pdf["off_amount"].fillna(0.0).to_numpy(dtype=float)
            off_units = pdf["off_units"].fillna(0).to_numpy(dtype=np.int64)
            off_events = pdf["off_events"].fillna(0).to_numpy(dtype=np.int64)
            off_seeded = pdf["off_seeded"].fillna(0).to_numpy(dtype=np.int64)
            off_priced = pdf["off_priced"].fillna(0).to_numpy(dtype=np.int64)
            total = off_amount + cum_amount
            cnt = off_units + cum_units
            events_so_far = off_events + cum_events
            seeded = np.maximum(off_seeded, cum_seeded)
            origin = np.where(events_so_far == 1, np.where(seeded > 0, "seed", "new"), "state")
            last = len(pdf) - 1
            carry_key, carry_null = keys.iloc[last], bool(isnull[last])
            carry = (cum_amount[last], cum_units[last], cum_events[last], cum_seeded[last], cum_priced[last])
            keep = kind == TRANSACTION_KIND
            out = pdf.loc[keep, out_cols].copy()
            out["total"] = total[keep]
            out["cnt"] = cnt[keep]
            out["origin"] = origin[keep]
            out["priced"] = (off_priced + cum_priced)[keep]
            yield out.reset_index(drop=True)

    return joined.mapInPandas(scan, out_schema)
