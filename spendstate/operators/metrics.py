"""Operational metrics of the stream and of seed lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_batch_summary(calls: DataFrame) -> DataFrame:
    """Per (run, micro-batch): calls, errors, timed calls and latency statistics."""
    latency = F.col("latency_ms")
    return calls.groupBy("run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count(latency).alias("timed"),
        F.sum(latency).alias("latency_sum"),
        F.min(latency).alias("latency_min"),
        F.max(latency).alias("latency_max"),
        F.avg(latency).alias("latency_mean"),
    )


def latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: timed calls and approximate p50/p90/p99 latency (rank error 1/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        calls.where(F.col("latency_ms").isNotNull())
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select(
            "run_id",
            "calls",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def hourly_volume(decoded: DataFrame) -> DataFrame:
    """Exact per-hour volume of the topic, by UTC hour of publish time.

    Deliveries are first folded to one row per message id (copies share their
    publish time, so their hour), which leaves a single distinct count -- users
    -- for the hourly aggregate instead of several expanded ones.
    """
    ok = F.col("reason").isNull()
    # Copies of a message id decode alike, so grouping on the decoded values as
    # well still gives one group per id -- and keeps it a hash aggregate.
    per_message = decoded.groupBy(
        F.date_trunc("hour", "publish_time").alias("hour"),
        "message_id",
        ok.cast("int").alias("ok"),
        F.when(ok, F.col("uid")).alias("uid"),
        F.when(ok, F.col("price")).alias("price"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_message.groupBy("hour").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("ok").cast("bigint").alias("accepted"),
        F.sum(1 - F.col("ok")).cast("bigint").alias("rejected"),
        F.countDistinct("uid").alias("users"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend"),
    )


def hourly_active_users(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of publish time: exact messages and approximate distinct users."""
    return transactions.groupBy(F.date_trunc("hour", "publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("uid", rsd).alias("users_approx"),
    )


def lag_summary(messages: DataFrame, batch_id: int, processed_at: dt.datetime) -> DataFrame:
    """One row on a micro-batch: waiting times and lateness of its messages.

    Lag is ``processed_at`` minus publish time, lateness publish time minus event
    time, both in milliseconds. A lateness outside the 64-bit range counts as the
    nearest bound.
    """
    at = F.lit(processed_at.replace(microsecond=processed_at.microsecond // 1000 * 1000)).cast("timestamp")
    published = F.unix_millis("publish_time")
    bound = F.when(F.col("transaction_ts") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    measured = messages.select(
        (F.unix_millis(at) - published).alias("lag"),
        F.coalesce(F.try_subtract(published, F.col("transaction_ts")), bound).alias("lateness"),
    )
    return measured.agg(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        at.alias("processed_at"),
        F.count(F.lit(1)).alias("messages"),
        F.max("lag").alias("max_lag_ms"),
        F.avg("lag").alias("mean_lag_ms"),
        F.max("lateness").alias("max_lateness_ms"),
        F.avg(F.col("lateness").cast("double")).alias("mean_lateness_ms"),
    )
