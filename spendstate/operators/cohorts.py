"""Lifetime value by customer age: spend per cohort and month since its first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_values(transactions: DataFrame) -> DataFrame:
    """Spend of users who started in the same month, for every month since.

    ``transactions`` has ``uid``, ``price`` (null counts as zero) and ``day``, any
    date of the transaction's month. Returns cohort (its first month's first day),
    month_no (from 0), users, buyers in that month, spend, and ltv: spend so far
    per user. Transactions without a day form one row with a null cohort.

    Rows are summed per user and month before anything else, so later steps hold
    at most one row per user and month, however much a user buys.
    """
    months = transactions.groupBy("uid", F.trunc("day", "month").alias("month")).agg(
        F.sum(F.coalesce("price", F.lit(0.0))).alias("spend")
    )
    first = F.min("month").over(Window.partitionBy("uid"))
    dated = months.withColumn("cohort", F.when(F.col("month").isNotNull(), first))
    age = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    cells = dated.groupBy("cohort", age.cast("bigint").alias("month_no")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("spend").alias("spend")
    )
    # Every user of a cohort bought in its first month.
    so_far = Window.partitionBy("cohort").orderBy("month_no")
    users = F.first("buyers").over(so_far)
    return cells.select(
        "cohort", "month_no", users.alias("users"), "buyers", "spend", (F.sum("spend").over(so_far) / users).alias("ltv")
    )
