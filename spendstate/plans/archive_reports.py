"""Jobs over the archive and the lookup table: seeds, upserts, audits, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstate.config import new_run_dir
from spendstate.functions.numbers import conform, require
from spendstate.operators import audits, lookup, metrics
from spendstate.operators import messages as msg_ops
from spendstate.operators import seeds as seed_ops
from spendstate.plans.common import archive_seed, decoded_topic, open_tables
from spendstate.sources import lookup_store
from spendstate.sources.tables import read_history
from spendstate.streaming.archive import ARCHIVE_COLUMNS, compact_archive
from spendstate.streaming.kept_totals import DAY, KeptTotals


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive as stored; a file of other column types fails the read."""
    return read_history(spark, open_tables(spark, tables_dir).path("txn_history"), every_file=True)


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive rewritten in few large files, without exact repeats."""
    folder = f"{new_run_dir(spark, 'archive-compaction')}/archive"
    compact_archive(open_tables(spark, tables_dir).history(), folder)
    return read_history(spark, folder).select(*ARCHIVE_COLUMNS)


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with a user id."""
    return seed_ops.drop_null_keys(open_tables(spark, tables_dir).history())


def history_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user archive spend rounded to cents and row count, null ids grouped."""
    history = open_tables(spark, tables_dir).history().select("uid", "price")
    return seed_ops.history_totals(history)


def seed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed state per user: rounded spend (0.0 without prices) and row count."""
    return archive_seed(open_tables(spark, tables_dir))


# Days that are added one by one after the first load of an archive.
DAILY_LOADS = 2


def incremental_history_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive totals from kept sums: a first load, then one day after the other.

    Equal to a full recomputation. Rows without an event time are added last.
    """
    history = open_tables(spark, tables_dir).history().select("uid", "price", "transaction_ts")
    kept = KeptTotals(new_run_dir(spark, "kept-totals"))
    day = F.to_date("transaction_ts")
    first, last = history.agg(F.min(day), F.max(day)).first()
    if first is not None:
        loaded = max(first, last - DAILY_LOADS * DAY)
        kept.add_days(history, first, loaded)
        for number in range((last - loaded).days):
            kept.add_days(history, loaded + (number + 1) * DAY, loaded + (number + 1) * DAY)
    kept.add_undated(history)
    return seed_ops.report_running_totals(kept.sums(spark))


def lookup_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert archive seeds into the lookup table as a new table version."""
    tables = open_tables(spark, tables_dir)
    store = lookup_store.LookupStore(new_run_dir(spark, "lookup-upsert"))
    version = store.write_version(lookup.upsert(tables.lookup(), archive_seed(tables)))
    return store.read(spark, version)


def lookup_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lookup rows of every user seen among accepted messages."""
    tables = open_tables(spark, tables_dir)
    seen = msg_ops.accepted(decoded_topic(tables)).select("uid").distinct()
    rows = tables.lookup().join(seen, "uid", "left_semi")
    return rows.select(
        "uid",
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
    )


def conform_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rows with numbers converted; bad text goes to a quarantine table."""
    tables = open_tables(spark, tables_dir)
    valid, quarantine = conform(tables.lookup_batches())
    quarantine.write.parquet(f"{new_run_dir(spark, 'conform-numbers')}/quarantine")
    return valid.select("batch_id", "exported_at", "uid", "total", "cnt")


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rows as text with a required uid; rows without one are quarantined."""
    tables = open_tables(spark, tables_dir)
    valid, quarantine = require(tables.lookup_batches(), ["uid"], ["uid", "total", "cnt"])
    quarantine.write.parquet(f"{new_run_dir(spark, 'require-columns')}/quarantine")
    return valid.select("batch_id", "exported_at", "uid", "total", "cnt")


def lookup_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup table after applying every exported batch in export order."""
    tables = open_tables(spark, tables_dir)
    final, quarantine = lookup.replay_batches(tables.lookup(), tables.lookup_batches())
    run = new_run_dir(spark, "lookup-batch-replay")
    quarantine.write.parquet(f"{run}/quarantine")
    store = lookup_store.LookupStore(f"{run}/lookup")
    return store.read(spark, store.write_version(final))


def lookup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose stored lookup values differ from their archive seed."""
    tables = open_tables(spark, tables_dir)
    return audits.lookup_drift(tables.lookup(), archive_seed(tables))


def lookup_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids that clash ignoring case or exceed the 100-character key."""
    tables = open_tables(spark, tables_dir)
    uids = (
        tables.history()
        .select("uid")
        .unionByName(msg_ops.accepted(decoded_topic(tables)).select("uid"))
        .unionByName(tables.lookup().select("uid"))
    )
    return audits.key_clashes(uids)


def archive_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows whose raw payload disagrees with their typed columns."""
    return audits.archive_consistency(open_tables(spark, tables_dir).history())


def lookup_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed lookup calls per micro-batch: counts, errors and latency statistics."""
    return metrics.lookup_batch_summary(open_tables(spark, tables_dir).lookup_calls())


def lookup_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lookup latency quantiles per streaming run."""
    return metrics.latency_quantiles(open_tables(spark, tables_dir).lookup_calls())
