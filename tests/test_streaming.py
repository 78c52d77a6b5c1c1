"""Streaming jobs run as real streams: several micro-batches, checkpoints, restarts."""

import datetime as dt
import json
import threading
import time

import pytest
from pyspark.sql import functions as F

from spendstate.plans import ltv_reports
from spendstate.schemas import HISTORY, MESSAGES
from spendstate.sources.topic import publish_segments, read_topic
from spendstate.streaming import jobs, ltv
from spendstate.streaming.alerts import raise_alerts, read_alerts
from spendstate.streaming.jobs import StreamPaths

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _history(spark, rows):
    full = [(u, "x", p, f"h{i}", T0, None, None, None, None, None) for i, (u, p) in enumerate(rows)]
    return spark.createDataFrame(full, HISTORY)


def _messages(spark, rows):
    out = []
    for mid, uid, price, tid, ts in rows:
        value = json.dumps(
            {"uid": uid, "item": "snack", "price": price, "transaction_id": tid, "transaction_ts": ts}
        )
        out.append((mid, T0 + dt.timedelta(seconds=ts), "sub", {}, value))
    return spark.createDataFrame(out, MESSAGES)


# Made-up archive and live messages (the hand-worked case of the design notes).
HISTORY_ROWS = [("a", 10.0), ("a", 20.004), ("z", 5.0), ("n", None), (None, 7.0)]
BATCH_1 = [("m1", "a", 1.0, "t1", 100), ("m2", "a", 2.0, "t2", 200), ("m3", "b", 4.0, "t3", 300)]
BATCH_2 = [
    ("m4", "a", 2.0, "t2", 200),
    ("m5", "n", 3.0, "t4", 400),
    ("m6", "b", -1.5, "t5", 50),
    ("m2", "a", 2.0, "t2", 200),  # a redelivery: counts once
]
BAD = [("m7", "x", None, None, None)]


def test_snapshot_job_restart_keeps_pinned_seed(spark, scratch):
    paths = StreamPaths(scratch)
    topic = f"{scratch}/topic"
    publish_segments(_messages(spark, BATCH_1), topic, 1)
    # One micro-batch a run: within it a user's messages are taken in order of publication.
    ltv.run_snapshot_job(spark, _history(spark, HISTORY_ROWS), topic, paths, files_per_trigger=None)
    publish_segments(_messages(spark, BATCH_2), topic, 1)
    bad = spark.createDataFrame([("m7", T0, "sub", {}, '{"uid":"b"')], MESSAGES)
    publish_segments(bad, topic, 1)
    # The archive grows between the runs; the restarted run keeps the pinned seed.
    grown = _history(spark, HISTORY_ROWS + [("a", 1000.0)])
    ltv.run_snapshot_job(spark, grown, topic, paths, files_per_trigger=None)

    changes = jobs.read_changelog(spark, paths)
    per_message = {r.message_id: (round(r.total, 6), r.cnt, r.origin) for r in changes.collect()}
    assert per_message["m1"] == (31.0, 3, "seed")
    assert per_message["m3"] == (4.0, 1, "new")
    assert per_message["m5"] == (3.0, 2, "seed")
    assert len(per_message) == changes.count() == 6
    final = {r.uid: (round(r.total, 6), r.cnt) for r in jobs.final_states(changes).collect()}
    assert final == {"a": (35.0, 5), "b": (2.5, 2), "n": (3.0, 2)}
    rejects = jobs.read_rejects(spark, paths).collect()
    assert [(r.message_id, r.reason) for r in rejects] == [("m7", "malformed")]
    republished = spark.read.parquet(paths.republished).count()
    assert republished == 6


def test_each_payload_is_decoded_once(spark, scratch):
    paths = StreamPaths(scratch)
    topic = f"{scratch}/topic"
    # Made-up payloads that don't decode; each delivery of one is kept.
    bad = spark.createDataFrame([("m7", T0, "sub", {}, '{"uid":"b"')] * 2, MESSAGES)
    messages = _messages(spark, BATCH_1 + BATCH_2).unionByName(bad)
    publish_segments(messages, topic, 1)
    query = jobs.start_decoded_table(jobs.decoded_stream(spark, topic), paths)
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 9
    rows = spark.read.schema(jobs.DECODED_SCHEMA).parquet(paths.decoded).collect()
    assert sorted(row.message_id for row in rows) == ["m1", "m2", "m3", "m4", "m5", "m6", "m7", "m7"]
    assert {(row.uid, row.price, row.value, row.reason) for row in rows if row.message_id == "m7"} == {
        (None, None, '{"uid":"b"', "malformed")
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_totals_equal_batch_totals(spark, data_dir, folder):
    from spendstate.plans import stream_jobs

    tables_dir = f"{data_dir}/{folder}"
    batch = {r.uid: (r.total, r.cnt) for r in ltv_reports.current_totals(spark, tables_dir).collect()}
    for job in (stream_jobs.snapshot_ltv_job, stream_jobs.stream_current_totals):
        streamed = {r.uid: (r.total, r.cnt) for r in job(spark, tables_dir).collect()}
        assert streamed
        for uid, (total, cnt) in streamed.items():
            assert batch[uid][1] == cnt, uid
            assert batch[uid][0] == pytest.approx(total, abs=1e-6), uid


def test_state_changelog_has_one_row_per_message_after_restart(spark, data_dir):
    from spendstate.plans import stream_jobs

    rows = stream_jobs.state_changelog(spark, f"{data_dir}/sf0.001")
    assert rows.count() == rows.select("message_id").distinct().count()
    runs = ltv_reports.running_totals(spark, f"{data_dir}/sf0.001")
    assert rows.count() == runs.count()
    laws = rows.groupBy("uid").agg(F.count(F.lit(1)).alias("k"), F.min("cnt").alias("lo"), F.max("cnt").alias("hi"))
    assert laws.where(F.col("hi") - F.col("lo") + 1 != F.col("k")).count() == 0


def _rows_scanned(df):
    """Rows that the scans of a query handed on, from Spark's own metrics."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = (plan.executedPlan() if plan.getClass().getSimpleName().startswith("AdaptiveSparkPlan") else plan).collectLeaves()
    return sum(leaves.apply(n).metrics().apply("numOutputRows").value() for n in range(leaves.size()))


def test_failed_lookup_fails_the_batch_and_is_replayed(spark, scratch):
    import os

    paths = StreamPaths(f"{scratch}/job")
    topic = f"{scratch}/topic"
    publish_segments(_messages(spark, BATCH_1 + BATCH_2), topic, 2)
    table = spark.createDataFrame([("a", 30.0, 2), ("n", 0.0, 1)], "uid string, total double, cnt bigint")
    table.write.parquet(f"{scratch}/lookup")
    marker = f"{scratch}/lookup-failed-once"

    def unavailable_once(batches):
        # A made-up outage: the first read of the lookup table fails.
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise OSError("lookup table unavailable")
        yield from batches

    flaky = spark.read.parquet(f"{scratch}/lookup").mapInPandas(unavailable_once, table.schema)
    ltv.run_lookup_job(spark, lambda: flaky, topic, paths)
    assert os.path.exists(marker)
    final = {r.uid: (round(r.total, 6), r.cnt) for r in jobs.final_states(jobs.read_changelog(spark, paths)).collect()}
    assert final == {"a": (35.0, 5), "b": (2.5, 2), "n": (3.0, 2)}


def test_messages_delivered_long_after_publication_count(spark, scratch):
    paths = StreamPaths(scratch)
    topic = f"{scratch}/topic"
    publish_segments(_messages(spark, BATCH_2), topic, 1)
    late = _messages(spark, BATCH_1).withColumn("publish_time", F.expr("publish_time - interval 30 days"))
    publish_segments(late, topic, 1)
    ltv.run_snapshot_job(spark, _history(spark, HISTORY_ROWS), topic, paths)
    final = {r.uid: (round(r.total, 6), r.cnt) for r in jobs.final_states(jobs.read_changelog(spark, paths)).collect()}
    assert final == {"a": (35.0, 5), "b": (2.5, 2), "n": (3.0, 2)}


def test_relaunch_applies_what_the_archive_gained_later(spark, scratch):
    paths, topic = StreamPaths(scratch), f"{scratch}/topic"
    publish_segments(_messages(spark, BATCH_1), topic, 1)
    archived = [("a", "x", 1.0, "t1", T0, "sub", "m1", T0, None, None)]
    archive = spark.createDataFrame(archived, HISTORY)
    ltv.run_snapshot_job(spark, archive, topic, paths, stop_after_batches=0, skip_archived=True)
    # While the run is down, the archive gains messages that its seed doesn't hold.
    grown = spark.createDataFrame(archived + [("a", "x", 2.0, "t2", T0, "sub", "m5", T0, None, None)], HISTORY)
    publish_segments(_messages(spark, [("m5", "a", 2.0, "t5", 500)]), topic, 1)
    ltv.run_snapshot_job(spark, grown, topic, paths, skip_archived=True)
    final = {r.uid: (r.total, r.cnt) for r in jobs.final_states(jobs.read_changelog(spark, paths)).collect()}
    assert final == {"a": (5.0, 3), "b": (4.0, 1)}


def test_totals_advance_while_messages_keep_arriving(spark, scratch):
    paths, topic = StreamPaths(scratch), f"{scratch}/topic"
    publish_segments(_messages(spark, [("m0", "a", 1.0, "t", 0)]), topic, 1)
    seeds = spark.createDataFrame([("a", 10.0, 2)], "uid string, total double, cnt bigint")
    run = ltv.follow_topic(spark, lambda: read_topic(spark, topic), lambda: seeds, paths)
    following = threading.Thread(target=run.follow, args=(0.2,))
    following.start()
    try:
        applied, published, until = 0, 1, time.monotonic() + 120
        while applied < 4 and time.monotonic() < until:
            publish_segments(_messages(spark, [(f"m{published}", "a", 1.0, "t", published)]), topic, 1)
            published += 1
            totals = run.queries.get(1)
            progress = totals and totals.lastProgress
            applied = progress["batchId"] if progress else 0
    finally:
        run.stop()
        following.join(60)
    assert applied >= 4 and not following.is_alive()


def test_lookups_are_measured_once_per_user(spark, data_dir):
    from spendstate.plans import stream_jobs
    from spendstate.plans.common import live_transactions, open_tables

    folder = f"{data_dir}/odd"
    calls = stream_jobs.live_lookup_metrics(spark, folder).orderBy("batch_id").collect()
    tables = open_tables(spark, folder)
    users = live_transactions(tables).select("uid").distinct()
    assert [c.batch_id for c in calls] == list(range(len(calls))) and len(calls) > 1
    assert all(c.lookups == c.found + c.absent and (c.lookup_ms is None) == (c.lookups == 0) for c in calls)
    assert sum(c.lookups for c in calls) == users.count()
    assert sum(c.found for c in calls) == users.join(tables.lookup(), "uid", "left_semi").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_new_spend_level_gives_one_alert(spark, data_dir, folder):
    from spendstate.plans import stream_jobs
    from spendstate.plans.common import archive_seed, live_transactions, open_tables

    tables = open_tables(spark, f"{data_dir}/{folder}")
    alerts = stream_jobs.spend_level_alerts(spark, f"{data_dir}/{folder}").collect()
    found = {(a.uid, a.level) for a in alerts}
    assert len(found) == len(alerts) > 0 and all(round(a.total, 2) >= a.level for a in alerts)
    seeds = {r.uid: r.total for r in archive_seed(tables).collect()}
    moves = live_transactions(tables).groupBy("uid").agg(F.sum("price"), F.sum(F.greatest("price", F.lit(0.0))))
    for uid, change, gains in moves.collect():
        seed = seeds.get(uid, 0.0)
        for level in (100, 1000, 10000):
            if round(seed, 2) < level <= round(seed + change, 2):
                assert (uid, level) in found
            if seed + gains < level - 0.01 or round(seed, 2) >= level:
                assert (uid, level) not in found


def test_a_level_reached_again_after_a_refund_gives_no_second_alert(spark, scratch):
    paths, topic = StreamPaths(scratch), f"{scratch}/topic"
    history = _history(spark, [("s", 150.0)])
    prices = [("a", 99.996), ("a", -50.0), ("a", 60.0), ("a", 5000.0), ("s", -100.0), ("s", 100.0), ("s", 900.0)]
    for n, (uid, price) in enumerate(prices):
        publish_segments(_messages(spark, [(f"m{n}", uid, price, "t", n)]), topic, 1)
    alert = lambda session, batch_id: raise_alerts(session, batch_id, paths)
    ltv.run_snapshot_job(spark, history, topic, paths, after_batch=alert)
    got = {(a.uid, a.level, a.message_id, a.cnt) for a in read_alerts(spark, paths).collect()}
    assert got == {("a", 100, "m0", 1), ("a", 1000, "m3", 4), ("s", 1000, "m6", 4)}
    # The last batch replayed after a crash writes the same alerts again.
    last = spark.read.parquet(paths.changelog).agg(F.max("batch_id")).first()[0]
    raise_alerts(spark, last, paths)
    assert read_alerts(spark, paths).count() == 3
