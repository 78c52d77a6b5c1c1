"""Streaming jobs over a folder of tables, each run to completion.

The live topic table is first published into a topic folder of ordered
segments (as a producer would), so every job reads it as a real stream over
several micro-batches with a checkpoint. Each call works in a fresh folder
below ``spark.checkpoint.dir`` and returns what its stream wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstate.config import new_run_dir, parallelism
from spendstate.functions.messages import encode_transaction
from spendstate.operators import lookup as lookup_ops
from spendstate.operators.metrics import lag_summary
from spendstate.operators.seeds import seed_projection
from spendstate.plans.common import decoded_topic, open_tables
from spendstate.schemas import HISTORY, MESSAGES, STATE
from spendstate.sources.lookup_store import LookupStore
from spendstate.sources.tables import Tables, read_history
from spendstate.sources.topic import message_sink as write_messages
from spendstate.sources.topic import publish_segments, read_topic
from spendstate.streaming import jobs, ltv, sessions
from spendstate.streaming.alerts import raise_alerts, read_alerts
from spendstate.streaming.archive import ARCHIVE_COLUMNS, archive_rows
from spendstate.streaming.jobs import StreamPaths

# A micro-batch reads at most about this many messages; a longer topic gets more
# micro-batches. Small topics get MIN_BATCHES, so that restarts can be shown.
BATCH_MESSAGES = 1_000_000
MIN_BATCHES = 2


def _files_per_trigger(spark: SparkSession) -> int:
    """One topic file per core in each micro-batch, so every core decodes."""
    return parallelism(spark)


def _publish(spark: SparkSession, messages: DataFrame, topic_dir: str) -> str:
    batches = max(MIN_BATCHES, -(-messages.count() // BATCH_MESSAGES))
    return publish_segments(messages, topic_dir, batches * _files_per_trigger(spark))


def _deploy(spark: SparkSession, tables_dir: str, job: str) -> tuple[Tables, StreamPaths, str]:
    tables = open_tables(spark, tables_dir)
    paths = StreamPaths(new_run_dir(spark, job))
    topic = _publish(spark, tables.messages(), f"{paths.root}/topic")
    return tables, paths, topic


def _changelog(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return jobs.read_changelog(spark, paths)


def snapshot_ltv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline with a pinned archive seed; returns each streamed user's final state."""
    tables, paths, topic = _deploy(spark, tables_dir, "snapshot-ltv")
    ltv.run_snapshot_job(spark, tables.history(), topic, paths, _files_per_trigger(spark))
    return jobs.final_states(_changelog(spark, paths))


def stream_totals_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-message running totals over the stream, seeded from a pinned snapshot."""
    tables, paths, topic = _deploy(spark, tables_dir, "totals-snapshot")
    ltv.run_snapshot_job(spark, tables.history(), topic, paths, _files_per_trigger(spark))
    return _changelog(spark, paths).select("message_id", "uid", "total", "cnt", "origin")


def state_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended state changes, written across a stop and a restart."""
    tables, paths, topic = _deploy(spark, tables_dir, "state-changelog")
    ltv.run_snapshot_job(spark, tables.history(), topic, paths, _files_per_trigger(spark), stop_after_batches=1)
    ltv.run_snapshot_job(spark, tables.history(), topic, paths, _files_per_trigger(spark))
    return _changelog(spark, paths).select("message_id", "uid", "transaction_id", "total", "cnt")


def stream_restart_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of a run stopped part-way and restarted from its checkpoint.

    While the job is down the archive grows, as it does when the archiving
    stream lands the live messages in it: the run works on a copy of the
    archive, and the accepted messages are appended to the copy before the
    restart. The restarted run keeps the seed pinned by the first run, so no
    message is counted twice.
    """
    tables, paths, topic = _deploy(spark, tables_dir, "restart-recovery")
    archive = f"{paths.root}/archive_copy"
    tables.history().write.parquet(archive)
    ltv.run_snapshot_job(
        spark, read_history(spark, archive), topic, paths, _files_per_trigger(spark), stop_after_batches=1
    )
    archive_rows(decoded_topic(tables)).write.mode("append").parquet(archive)
    ltv.run_snapshot_job(spark, read_history(spark, archive), topic, paths, _files_per_trigger(spark))
    return jobs.final_states(_changelog(spark, paths))


def lookup_ltv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline seeded from the upserted lookup table; each streamed user's final state."""
    tables, paths, topic = _deploy(spark, tables_dir, "lookup-ltv")
    store = LookupStore(f"{paths.root}/lookup")
    version = ltv.bootstrap_lookup(spark, tables.history(), tables.lookup(), store)
    ltv.run_lookup_job(spark, lambda: store.read(spark, version), topic, paths, _files_per_trigger(spark))
    return jobs.final_states(_changelog(spark, paths))


def bootstrap_then_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup table the stream's first micro-batch reads: the finished upsert."""
    tables, paths, topic = _deploy(spark, tables_dir, "bootstrap-stream")
    store = LookupStore(f"{paths.root}/lookup")
    version = ltv.bootstrap_lookup(spark, tables.history(), tables.lookup(), store)
    ltv.run_lookup_job(spark, lambda: store.read(spark, version), topic, paths, _files_per_trigger(spark))
    return store.read(spark, version)


def stream_totals_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-message running totals, seeded from the lookup table on first sight."""
    tables, paths, topic = _deploy(spark, tables_dir, "totals-lookup")
    ltv.run_lookup_job(spark, tables.lookup, topic, paths, _files_per_trigger(spark))
    return _changelog(spark, paths).select("message_id", "uid", "total", "cnt", "origin")


def live_lookup_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed lookups of a running totals job per micro-batch: how many, how many found, how long."""
    tables, paths, topic = _deploy(spark, tables_dir, "live-lookups")
    ltv.run_lookup_job(spark, tables.lookup, topic, paths, _files_per_trigger(spark), measure_lookups=True)
    return jobs.read_lookup_calls(spark, paths)


def spend_level_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for each user and spend level that a live message reaches first.

    The run is stopped after its first micro-batch and started again, as a
    deployment is.
    """
    tables, paths, topic = _deploy(spark, tables_dir, "spend-levels")

    def alert(session: SparkSession, batch_id: int) -> None:
        raise_alerts(session, batch_id, paths)

    for stop_after in (1, None):
        ltv.run_snapshot_job(
            spark, tables.history(), topic, paths, _files_per_trigger(spark), stop_after, after_batch=alert
        )
    return read_alerts(spark, paths)


def stream_current_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuously maintained table of changed users' current totals."""
    tables, paths, topic = _deploy(spark, tables_dir, "current-totals")
    jobs.pin_seed(spark, seed_projection(tables.history()), paths.seed)
    ltv.run_current_totals(spark, topic, paths, seed_path=paths.seed, files_per_trigger=_files_per_trigger(spark))
    return ltv.read_current_totals(spark, paths)


def archive_replay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user totals rebuilt from zero by replaying archived raw payloads."""
    tables = open_tables(spark, tables_dir)
    paths = StreamPaths(new_run_dir(spark, "archive-replay"))
    # A row without a message id repeats no other: its place in the archive is its id.
    place = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    own = {"value": F.col("data"), "message_id": F.coalesce("message_id", place)}
    payloads = tables.history().where(F.col("data").isNotNull()).select(
        *[own.get(f.name, F.col(f.name)).alias(f.name) for f in MESSAGES.fields]
    )
    topic = _publish(spark, payloads, f"{paths.root}/topic")
    ltv.run_current_totals(spark, topic, paths, files_per_trigger=_files_per_trigger(spark), quarantine=True)
    return ltv.read_current_totals(spark, paths)


# Messages published before this instant are in the topic when a live run starts,
# and in the archive when a lost run is launched again.
HALFWAY = dt.datetime(2026, 1, 8, tzinfo=dt.timezone.utc)


def _run_while_lookup_changes(spark: SparkSession, tables: Tables, store: LookupStore, paths: StreamPaths) -> None:
    """Follow the topic while the lookup table is upserted and messages are published.

    The exported batches are applied to the table once the messages published so
    far are processed; the other messages are published after that.
    """
    files = _files_per_trigger(spark)
    topic = f"{paths.root}/topic"
    early = F.col("publish_time") < F.lit(HALFWAY)
    _publish(spark, tables.messages().where(early), topic)
    run = ltv.follow_topic(spark, lambda: read_topic(spark, topic, files), lambda: store.current(spark), paths)
    try:
        run.catch_up()
        refreshed, quarantine = lookup_ops.replay_batches(store.current(spark), tables.lookup_batches())
        quarantine.write.parquet(f"{paths.root}/lookup_quarantine")
        store.write_version(refreshed)
        _publish(spark, tables.messages().where(~early), topic)
        run.catch_up()
    finally:
        run.stop()


def lookup_live_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-message totals seeded from a lookup table upserted while the stream runs."""
    tables, paths = open_tables(spark, tables_dir), StreamPaths(new_run_dir(spark, "live-refresh"))
    store = LookupStore(f"{paths.root}/lookup")
    store.write_version(tables.lookup())
    _run_while_lookup_changes(spark, tables, store, paths)
    return _changelog(spark, paths).select("message_id", "uid", "total", "cnt", "origin")


def continuous_ltv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One live run seeded from archive totals, then from the refreshed lookup table.

    Returns the state of every user with an accepted message.
    """
    tables, paths = open_tables(spark, tables_dir), StreamPaths(new_run_dir(spark, "continuous-ltv"))
    store = LookupStore(f"{paths.root}/lookup")
    ltv.bootstrap_lookup(spark, tables.history(), tables.lookup(), store)
    _run_while_lookup_changes(spark, tables, store, paths)
    return jobs.final_states(_changelog(spark, paths))


def relaunch_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of a run that lost its checkpoint and starts from the archive.

    The archive holds the live messages published before ``HALFWAY``
    already; they are part of the seed and skipped in the topic.
    """
    tables, paths, topic = _deploy(spark, tables_dir, "relaunch")
    archive = f"{paths.root}/archive"
    tables.history().write.parquet(archive)
    landed = archive_rows(decoded_topic(tables)).where(F.col("publish_time") < F.lit(HALFWAY))
    landed.write.mode("append").parquet(archive)
    ltv.run_snapshot_job(
        spark, read_history(spark, archive), topic, paths, _files_per_trigger(spark), skip_archived=True
    )
    # A user's last state has the highest count, its seed included.
    seeds = spark.read.schema(STATE).parquet(paths.seed)
    return jobs.final_states(seeds.unionByName(_changelog(spark, paths).select("uid", "total", "cnt")))


def stream_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each micro-batch's messages had waited, and how late their events were."""
    tables, paths, topic = _deploy(spark, tables_dir, "stream-lag")
    out = f"{paths.root}/lags"

    def measure(batch: DataFrame, batch_id: int) -> None:
        lag_summary(batch, batch_id, dt.datetime.now(dt.timezone.utc)).write.mode("overwrite").parquet(
            f"{out}/batch-{batch_id}"
        )

    def start():
        with jobs.state_partitions(spark):
            return (
                jobs.accepted_once(jobs.decoded_stream(spark, topic, _files_per_trigger(spark)))
                .writeStream.foreachBatch(measure)
                .option("checkpointLocation", paths.checkpoint("lags"))
                .trigger(availableNow=True)
                .start()
            )

    jobs.run_to_end(start)
    return spark.read.parquet(f"{out}/batch-*")


def purchase_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's live purchases as shopping sessions; late ones go to their own table.

    The topic is published in slices of time. The stream stops after each slice and
    goes on from its checkpoint with the next. A heartbeat a day later ends the last sessions.
    """
    messages = open_tables(spark, tables_dir).messages()
    paths = StreamPaths(new_run_dir(spark, "purchase-sessions"))
    topic = f"{paths.root}/topic"

    def apply(published: DataFrame, files: int) -> None:
        publish_segments(published, topic, files)
        jobs.run_to_end(lambda: sessions.start_sessions(read_topic(spark, topic, None), paths))

    count, last = messages.agg(F.count(F.lit(1)), F.max("publish_time")).first()
    slices = max(MIN_BATCHES, -(-count // BATCH_MESSAGES))
    at = messages.select(F.unix_micros("publish_time").cast("double").alias("at"))
    cuts = at.approxQuantile("at", [n / slices for n in range(1, slices)], 0.1 / slices)
    edges = [None, *(F.timestamp_micros(F.lit(int(cut))) for cut in sorted(set(cuts))), None]
    for start, end in zip(edges, edges[1:]):
        part = messages if start is None else messages.where(F.col("publish_time") >= start)
        apply(part if end is None else part.where(F.col("publish_time") < end), _files_per_trigger(spark))
    if last is not None:
        apply(sessions.heartbeat(spark, last + dt.timedelta(days=1)), 1)
    jobs.run_to_end(lambda: sessions.start_late_purchases(read_topic(spark, topic, _files_per_trigger(spark)), paths))
    return sessions.read_sessions(spark, paths)


def republish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages forwarded once each as compact JSON, exactly once."""
    tables, paths, topic = _deploy(spark, tables_dir, "republish")
    out = paths.republished

    def start():
        decoded = jobs.decoded_stream(spark, topic, _files_per_trigger(spark))
        with jobs.state_partitions(spark):
            return (
                jobs.accepted_once(decoded)
                .select(encode_transaction().alias("value"))
                .writeStream.format("parquet")
                .option("checkpointLocation", paths.checkpoint("republish"))
                .trigger(availableNow=True)
                .start(out)
            )

    jobs.run_to_end(start)
    return spark.read.parquet(out)


def history_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages landed as archive rows, partitioned by publish date."""
    tables, paths, topic = _deploy(spark, tables_dir, "history-archive")
    out = f"{paths.root}/archive"

    def start():
        decoded = jobs.decoded_stream(spark, topic, _files_per_trigger(spark))
        with jobs.state_partitions(spark):
            return (
                archive_rows(decoded, with_date=True)
                .writeStream.format("parquet")
                .partitionBy("publish_date")
                .option("checkpointLocation", paths.checkpoint("archive"))
                .trigger(availableNow=True)
                .start(out)
            )

    jobs.run_to_end(start)
    return spark.read.schema(HISTORY).parquet(out).select(*ARCHIVE_COLUMNS)


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads written by their own stateless streaming query."""
    tables, paths, topic = _deploy(spark, tables_dir, "stream-rejects")
    decoded = jobs.decoded_stream(spark, topic, _files_per_trigger(spark))
    jobs.run_to_end(lambda: jobs.start_rejects(decoded, paths))
    return spark.read.parquet(paths.rejects)


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows taken in, accepted and rejected per micro-batch, from the running query."""
    tables, paths, topic = _deploy(spark, tables_dir, "batch-metrics")
    out = f"{paths.root}/batch_counts"

    def count(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch overwrites its own counts; others stay.
        batch.agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col("reason").isNull()).alias("accepted_rows"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        ).write.mode("overwrite").parquet(f"{out}/batch-{batch_id}")

    def start():
        return (
            jobs.decoded_stream(spark, topic, _files_per_trigger(spark))
            .writeStream.foreachBatch(count)
            .option("checkpointLocation", paths.checkpoint("batch-counts"))
            .trigger(availableNow=True)
            .start()
        )

    jobs.run_to_end(start)
    return spark.read.parquet(f"{out}/batch-*")


def message_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream of raw payloads, landed with a checkpoint."""
    tables, paths, topic = _deploy(spark, tables_dir, "message-source")
    out = f"{paths.root}/landed"

    def start():
        return (
            read_topic(spark, topic, _files_per_trigger(spark))
            .select("value")
            .writeStream.format("parquet")
            .option("checkpointLocation", paths.checkpoint("source"))
            .trigger(availableNow=True)
            .start(out)
        )

    jobs.run_to_end(start)
    return spark.read.parquet(out)


def message_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's payloads published to an output topic folder, exactly once."""
    tables, paths, topic = _deploy(spark, tables_dir, "message-sink")
    out = f"{paths.root}/output_topic"
    jobs.run_to_end(
        lambda: write_messages(read_topic(spark, topic, _files_per_trigger(spark)), out, paths.checkpoint("sink"))
    )
    return spark.read.parquet(out)


