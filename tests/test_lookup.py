"""Lookup-table upserts, batch replay and drift."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from spendstate.operators.audits import lookup_drift
from spendstate.operators.seeds import history_totals, report_running_totals
from spendstate.streaming.kept_totals import LOG, KeptTotals

STATE = "uid string, total double, cnt bigint"


def test_drift_kinds(spark):
    table = spark.createDataFrame(
        [("same", 1.0, 1), ("extra", 1.0, 1), ("cnt", 1.0, 2), ("tot", 1.5, 1), ("nul", None, 1)], STATE
    )
    seed = spark.createDataFrame(
        [("same", 1.004, 1), ("missing", 1.0, 1), ("cnt", 1.0, 1), ("tot", 1.0, 1), ("nul", 1.0, 1)], STATE
    )
    got = {r.uid: r.kind for r in lookup_drift(table, seed).collect()}
    assert got == {"extra": "extra", "missing": "missing", "cnt": "cnt", "tot": "total", "nul": "total"}


def test_kept_totals_add_only_new_days(spark, scratch):
    T = lambda day, hour=5: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    # Made-up archive rows.
    rows = [("a", 1.25, T(1)), ("a", None, T(1)), (None, 4.0, T(2)), ("b", None, T(2, 23)), ("a", 2.0, T(4, 0)), ("c", 3.0, None)]
    schema = "uid string, price double, transaction_ts timestamp"
    archive, kept = spark.createDataFrame(rows, schema), KeptTotals(scratch)
    report = lambda: {tuple(r) for r in report_running_totals(kept.sums(spark)).collect()}
    assert report() == set() and kept.days(spark) == []
    march = lambda day: dt.date(2025, 3, day)
    kept.add_days(archive, march(1), march(2))
    assert report() == {("a", 1.25, 2), (None, 4.0, 0), ("b", None, 1)}
    # Days in the sums are not read again, whatever the archive says about them now.
    changed = archive.withColumn("price", F.when(F.to_date("transaction_ts") < march(3), 1000.0).otherwise(F.col("price")))
    KeptTotals(scratch).add_days(changed, march(1), march(4))
    kept.add_undated(changed)
    kept.add_undated(changed)
    assert report() == {tuple(r) for r in history_totals(archive).collect()}
    assert set(kept.days(spark)) == {march(1), march(2), march(3), march(4), None}
    # An interrupted step leaves the earlier sums in force.
    spark.createDataFrame([], LOG).write.mode("overwrite").parquet(f"{scratch}/copy-{(3 + 1) % 2}/days")
    assert len(kept.days(spark)) == 5
    kept.add_days(archive, march(6), march(6))
    assert report() == {tuple(r) for r in history_totals(archive).collect()}
