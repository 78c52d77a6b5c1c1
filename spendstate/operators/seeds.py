"""Archive aggregation: the per-user seed every live total starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(history: DataFrame) -> DataFrame:
    """Archive rows that have a user id; an empty or blank id is kept."""
    return history.where(F.col("uid").isNotNull())


def history_totals(history: DataFrame) -> DataFrame:
    """Per user (null ids form one group): spend rounded to cents, and id count.

    ``total`` is the sum of non-null prices rounded half away from zero, null when
    the group has no price; ``n`` counts non-null ids, so the null group has 0.
    The aggregate combines map-side, so a user holding a large share of the rows
    costs one partial row per task, not a hot reducer.
    """
    return history.groupBy("uid").agg(
        F.round(F.sum("price"), 2).alias("total"), F.count("uid").alias("n")
    )


def seed_projection(history: DataFrame) -> DataFrame:
    """Seed state ``(uid, total, cnt)`` per non-null user id.

    ``total`` is 0.0 when all of a user's prices are null; ``cnt`` counts rows,
    repeats included.
    """
    totals = history_totals(drop_null_keys(history.select("uid", "price")))
    return totals.select(
        "uid",
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        F.col("n").cast("bigint").alias("cnt"),
    )


def advance_totals(state: DataFrame, step: DataFrame) -> DataFrame:
    """Add one step of archive rows to running per-user sums.

    ``state`` is ``(uid, price_sum, prices, n)``, unrounded; ``step`` holds raw
    archive rows. Null ids form one group, matched null-safely. Round only when
    reporting (``report_running_totals``), so the order of steps does not change
    the final cents.
    """
    add = step.groupBy("uid").agg(
        F.sum("price").alias("add_sum"), F.count("price").alias("add_prices"), F.count("uid").alias("add_n")
    )
    joined = state.join(add, state["uid"].eqNullSafe(add["uid"]), "full_outer")
    return joined.select(
        F.coalesce(state["uid"], add["uid"]).alias("uid"),
        (F.coalesce(state["price_sum"], F.lit(0.0)) + F.coalesce(add["add_sum"], F.lit(0.0))).alias("price_sum"),
        (F.coalesce(state["prices"], F.lit(0)) + F.coalesce(add["add_prices"], F.lit(0))).alias("prices"),
        (F.coalesce(state["n"], F.lit(0)) + F.coalesce(add["add_n"], F.lit(0))).alias("n"),
    )


def report_running_totals(state: DataFrame) -> DataFrame:
    """Running sums as ``history_totals`` rows: rounded once, null without prices."""
    return state.select(
        "uid",
        F.when(F.col("prices") > 0, F.round("price_sum", 2)).alias("total"),
        F.col("n").cast("bigint").alias("n"),
    )
