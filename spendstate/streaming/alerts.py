"""Alerts for users whose lifetime spend reaches a new level.

A level is new if neither the user's seed nor any earlier running total had reached it,
so falling below it by a refund and reaching it again gives no second alert. What has
to be remembered for that is one number per user: the highest total so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spendstate.schemas import STATE
from spendstate.sources.keyed import few_keys, rows_of
from spendstate.streaming.jobs import StreamPaths
from spendstate.streaming.state import keep, kept_before

LEVELS = (100, 1000, 10000)
PEAK = StructType([StructField("uid", StringType()), StructField("peak", DoubleType())])


def _highest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid").agg(F.max("peak").alias("peak"))


def levels_reached(changes: DataFrame, peaks: DataFrame, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """One row per user and level that ``changes`` reach and ``peaks`` had not.

    ``changes`` are changelog rows, ``peaks`` (uid, peak) the highest totals before
    them; a user without one starts at 0. Totals are compared in whole cents. Returns
    uid, level and the first message after which the level was reached, with the
    user's state after it.
    """
    cents = F.round("total", 2)
    reached = (
        changes.where(cents >= min(levels))
        .join(peaks, "uid", "left")
        .withColumn("level", F.explode(F.array(*[F.lit(level).cast("bigint") for level in levels])))
        .where((cents >= F.col("level")) & (F.round(F.coalesce("peak", F.lit(0.0)), 2) < F.col("level")))
    )
    first = F.min_by(F.struct("message_id", "total", "cnt"), "cnt")
    return reached.groupBy("uid", "level").agg(first.alias("_f")).select("uid", "level", "_f.*")


def raise_alerts(spark: SparkSession, batch_id: int, paths: StreamPaths, levels: tuple[int, ...] = LEVELS) -> None:
    """Write the alerts of one micro-batch, from its part of the changelog.

    A replayed batch meets the same earlier peaks and overwrites its own alerts.
    """
    changes = spark.read.parquet(f"{paths.changelog}/batch_id={batch_id}")
    users = changes.select("uid").distinct()
    keys = few_keys(users)
    seeds = spark.read.schema(STATE).parquet(paths.seed).select("uid", F.col("total").alias("peak"))
    before = rows_of(kept_before(spark, paths.peaks, batch_id, PEAK).unionByName(seeds), users, keys)
    peaks = _highest(before)
    levels_reached(changes, peaks, levels).write.mode("overwrite").parquet(f"{paths.alerts}/batch-{batch_id}")
    keep(_highest(changes.select("uid", F.col("total").alias("peak"))), batch_id, paths.peaks, _highest)


def read_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(f"{paths.alerts}/batch-*")
