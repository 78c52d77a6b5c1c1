"""Lifetime-value reports in batch: current totals, backfills and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstate.config import new_run_dir
from spendstate.functions.messages import encode_state
from spendstate.functions.numbers import conform
from spendstate.functions.times import wall_clock_as_utc
from spendstate.operators import cohorts, running
from spendstate.operators import seeds as seed_ops
from spendstate.operators import totals as total_ops
from spendstate.operators.as_of import join_as_of
from spendstate.plans import common
from spendstate.plans.common import archive_seed, live_transactions, open_tables
from spendstate.sources.tables import read_history
from spendstate.streaming.archive import archive_rows

# Order of one user's transactions in backfills: event time, then ids.
EVENT_ORDER = ["transaction_ts", "transaction_id", "message_id"]


def current_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest spend and count: seed plus accepted messages."""
    return common.current_totals(open_tables(spark, tables_dir))


def encode_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each user as ``{"total":T,"count":C}``."""
    totals = current_totals(spark, tables_dir)
    return totals.select("uid", encode_state().alias("value"))


def snapshot_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted message with its archive seed; unseeded users kept."""
    tables = open_tables(spark, tables_dir)
    txns = live_transactions(tables, ["message_id", "uid", "price"])
    return total_ops.attach_seed(txns, archive_seed(tables)).select(
        "message_id", "uid", "price", "seed_total", "seed_cnt"
    )


def lookup_as_of_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived or live transaction with the exported seed in force when it was published."""
    tables = open_tables(spark, tables_dir)
    columns = ["message_id", "uid", "publish_time"]
    archived = seed_ops.drop_null_keys(tables.history()).select(*columns)
    transactions = archived.unionByName(live_transactions(tables, columns).select(*columns))
    seeds, _ = conform(tables.lookup_batches())
    seeds = seeds.select("uid", "exported_at", "batch_id", "total", "cnt")
    found = join_as_of(transactions, seeds, "uid", "publish_time", "exported_at", ["batch_id", "cnt", "total"])
    return found.select(*columns, "batch_id", "exported_at", "total", "cnt")


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted message with its lookup-table seed; users without a row kept."""
    tables = open_tables(spark, tables_dir)
    txns = live_transactions(tables, ["message_id", "uid", "price"])
    seeds = total_ops.lookup_seed(tables.lookup())
    return total_ops.attach_seed(txns, seeds).select("message_id", "uid", "price", "seed_total", "seed_cnt")


def _running(tables) -> DataFrame:
    txns = live_transactions(tables, ["message_id", "uid", "price", "transaction_id", "transaction_ts"])
    return running.running_totals(
        running.seed_rows(archive_seed(tables)), running.transaction_rows(txns), EVENT_ORDER
    )


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded spend and count after every accepted message, in event-time order."""
    result = _running(open_tables(spark, tables_dir))
    return result.select("message_id", "uid", "total", "cnt", "origin")


def state_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each update's base came from: ``state``, ``seed`` or ``new``."""
    return _running(open_tables(spark, tables_dir)).select("message_id", "uid", "origin")


def origin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and users per origin of the state they started from."""
    origins = state_origin(spark, tables_dir)
    return origins.groupBy("origin").agg(
        F.count(F.lit(1)).alias("updates"), F.countDistinct("uid").alias("users")
    )


def ltv_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 8, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Each user's spend and count from messages with event time before ``as_of``."""
    tables = open_tables(spark, tables_dir)
    cutoff = int(as_of.timestamp() * 1000)
    txns = live_transactions(tables, ["message_id", "uid", "price", "transaction_ts"]).where(
        F.col("transaction_ts") < cutoff
    )
    return total_ops.current_totals(archive_seed(tables), txns)


def seed_only_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded users without any accepted message, with their seed."""
    tables = open_tables(spark, tables_dir)
    txns = live_transactions(tables, ["message_id", "uid"])
    return total_ops.users_without_messages(archive_seed(tables), txns)


def new_user_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen in the stream, without a seed: first publish time and totals."""
    tables = open_tables(spark, tables_dir)
    txns = live_transactions(tables, ["message_id", "publish_time", "uid", "price"])
    return total_ops.new_users(archive_seed(tables), txns).select("uid", "first_seen", "total", "cnt")


def top_ltv_users(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest lifetime spend, ranked."""
    return total_ops.top_users(current_totals(spark, tables_dir), k)


def ltv_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, approximate median/p90/p99 lifetime spend, and the maximum."""
    return total_ops.total_quantiles(current_totals(spark, tables_dir))


def cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How lifetime value grows with customer age, by month of first transaction.

    Archived transactions count in the month of their event, live ones in the
    month they were published.
    """
    tables = open_tables(spark, tables_dir)
    archived = seed_ops.drop_null_keys(tables.history()).select("uid", "price", F.to_date("transaction_ts").alias("day"))
    live = live_transactions(tables, ["message_id", "uid", "price", "publish_time"])
    return cohorts.cohort_values(archived.unionByName(live.select("uid", "price", F.to_date("publish_time").alias("day"))))


# The shared events table as transactions: split instant between seed and live
# events, and the user-id moduli that leave some users without seed or live rows.
EVENTS_SPLIT = dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc)
EVENTS_SEED_MODULUS = 5
EVENTS_LIVE_MODULUS = 7


def events_running_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value after every live event of the shared events table.

    Events map to transactions (``uid_<user_id>``, value as price, event id as
    transaction id, wall-clock time read as UTC). Events before the split seed
    users whose id is not a multiple of 5; events from the split on, of users
    whose id is not a multiple of 7, are live. A null value counts as zero, events
    without a user or time are left out, and totals are rounded to cents.
    """
    tables = open_tables(spark, tables_dir)
    events = tables.events().select(
        "user_id",
        F.concat(F.lit("uid_"), F.col("user_id").cast("string")).alias("uid"),
        F.coalesce("value", F.lit(0.0)).alias("price"),
        F.col("event_id").cast("string").alias("transaction_id"),
        wall_clock_as_utc("ts").alias("event_time"),
    ).where("user_id is not null and event_time is not null")
    split = F.lit(EVENTS_SPLIT).cast("timestamp")
    history = events.where((F.col("event_time") < split) & (F.col("user_id") % EVENTS_SEED_MODULUS != 0))
    seed = history.groupBy("uid").agg(
        F.round(F.sum("price"), 2).alias("total"), F.count(F.lit(1)).alias("cnt")
    )
    live = events.where((F.col("event_time") >= split) & (F.col("user_id") % EVENTS_LIVE_MODULUS != 0))
    result = running.running_totals(
        running.seed_rows(seed),
        running.transaction_rows(live.select("uid", "price", "transaction_id", "event_time")),
        ["event_time", "transaction_id", "price"],
    )
    return result.select("uid", "transaction_id", F.round("total", 2).alias("total"), "cnt")


def reseed_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds recomputed from a copy of the archive extended by the live messages.

    The accepted messages are landed as archive rows (as the archiving stream
    does) and appended to a copy of the history; seeds recomputed from the copy
    must equal the streamed current totals to the cent.
    """
    tables = open_tables(spark, tables_dir)
    copy = f"{new_run_dir(spark, 'reseed')}/history"
    tables.history().write.parquet(copy)
    archive_rows(common.decoded_topic(tables)).write.mode("append").parquet(copy)
    return seed_ops.seed_projection(read_history(spark, copy))
