"""Active users of any span of days, from one stored summary per day.

A summary holds a day's number of transactions and a sketch of its users. Sketches merge
without counting anyone twice, so a span of days is counted from its summaries alone,
and a new day is added without reading the others again. Summaries are only ever
appended: a day summarised again gets a newer one, which replaces the older when read.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sketches of 2**14 registers (16 KB a day) have a standard error of about 0.8 %.
SKETCH_BITS = 14
SUMMARY = "day date, transactions bigint, users binary, written bigint"
SPANS = (7, 30)


class DailyUsers:
    """Daily summaries below ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def add(self, transactions: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> None:
        """Summarise the days from ``start`` until before ``end``, or all on that side if None.

        ``transactions`` has ``uid`` and the time ``at``; rows with a null in either don't
        count. It must hold all transactions of these days. The bounds are conditions on
        ``at``, so they reach the scan behind it.
        """
        rows = transactions.where("uid is not null and at is not null")
        if start is not None:
            rows = rows.where(F.col("at") >= F.lit(start).cast("timestamp"))
        if end is not None:
            rows = rows.where(F.col("at") < F.lit(end).cast("timestamp"))
        days = rows.groupBy(F.to_date("at").alias("day")).agg(
            F.count(F.lit(1)).alias("transactions"), F.hll_sketch_agg("uid", SKETCH_BITS).alias("users")
        )
        days.withColumn("written", F.lit(time.time_ns())).write.mode("append").parquet(self.folder)

    def summaries(self, spark: SparkSession) -> DataFrame:
        """The newest summary of each day: day, transactions and the sketch ``users``."""
        stored = spark.read.schema(SUMMARY).parquet(self.folder)
        newest = F.max_by(F.struct("transactions", "users"), "written").alias("newest")
        return stored.groupBy("day").agg(newest).select("day", "newest.*")

    def rolling(self, spark: SparkSession, spans: tuple[int, ...] = SPANS) -> DataFrame:
        """Per day with transactions: their number, and the users of the days that end with it.

        ``buyers_7d`` counts the users of 7 calendar days, and so on for each of ``spans``.
        """
        ages = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
        dealt = self.summaries(spark).select("*", ages).withColumn("day", F.date_add("day", F.col("age")))
        users = [
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < span, F.col("users")))).alias(f"buyers_{span}d")
            for span in spans
        ]
        own = F.max(F.when(F.col("age") == 0, F.col("transactions"))).alias("transactions")
        return dealt.groupBy("day").agg(own, *users).where("transactions is not null")
