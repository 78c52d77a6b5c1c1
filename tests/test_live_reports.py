"""Reports on running streams, and upkeep of the archive they write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendstate.plans import archive_reports, stream_jobs
from spendstate.plans.common import live_transactions, open_tables
from spendstate.schemas import HISTORY, MESSAGES
from spendstate.sources.tables import read_history
from spendstate.streaming.archive import ARCHIVE_COLUMNS, compact_archive


def test_lags_cover_every_message(spark, data_dir):
    folder = f"{data_dir}/odd"
    batches = stream_jobs.stream_lag_report(spark, folder).orderBy("batch_id").collect()
    applied = live_transactions(open_tables(spark, folder))
    first, count = applied.agg(F.min(F.unix_millis("publish_time")), F.count("*")).first()
    assert [b.batch_id for b in batches] == list(range(len(batches))) and len(batches) > 1
    assert sum(b.messages for b in batches) == count > 0
    waited = [b.processed_at.timestamp() * 1000 - b.max_lag_ms for b in batches if b.messages]
    assert min(waited) == pytest.approx(first, abs=0.5)


def _rows(df):
    return sorted(str([sorted(v.items()) if isinstance(v, dict) else v for v in row]) for row in df.collect())


def test_compaction_keeps_each_distinct_row_once(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    stored = _rows(open_tables(spark, folder).history())
    compacted = archive_reports.archive_compaction(spark, folder)
    assert _rows(compacted) == sorted(set(stored)) and len(set(stored)) < len(stored)
    compact_archive(compacted, scratch)
    assert _rows(read_history(spark, scratch).select(*ARCHIVE_COLUMNS)) == sorted(set(stored))


def test_archive_file_of_other_columns_fails_the_read(spark, scratch):
    rows = spark.createDataFrame([("a", "x", 1.0, *[None] * 7)], HISTORY)
    for name, other in {"types": rows.withColumn("price", F.col("price").cast("int")), "columns": rows.drop("item")}.items():
        folder = f"{scratch}/{name}"
        rows.write.parquet(folder)
        assert read_history(spark, folder, every_file=True).count() == 1
        other.write.mode("append").parquet(folder)
        with pytest.raises(ValueError, match="price: stored int|item: missing"):
            read_history(spark, folder, every_file=True)


def test_archive_of_a_topic_without_accepted_messages(spark, scratch):
    """A made-up topic on which every payload is broken."""
    message = ("m1", dt.datetime(2026, 1, 1), "sub", {}, "{")
    spark.createDataFrame([message], MESSAGES).write.parquet(f"{scratch}/txn_messages.parquet")
    found = stream_jobs.history_archive(spark, scratch)
    assert found.columns == ARCHIVE_COLUMNS and found.count() == 0
