"""The lifetime-value streaming jobs, as functions of inputs and folders.

* ``run_snapshot_job`` -- seed from an archive snapshot pinned at first launch,
  then per-message running totals.
* ``bootstrap_lookup`` and ``run_lookup_job`` -- upsert archive totals into the
  lookup table first, then seed each user from that table when first seen.
* ``follow_topic`` -- the same over a live topic, without end, reading the lookup
  table anew in every micro-batch.
* ``run_current_totals`` -- a JVM-side streaming aggregate of seed plus
  messages, writing each micro-batch's changed users.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstate.operators import lookup as lookup_ops
from spendstate.operators import messages as msg_ops
from spendstate.operators import seeds as seed_ops
from spendstate.schemas import STATE
from spendstate.sources.keyed import write_keyed
from spendstate.sources.lookup_store import LookupStore
from spendstate.streaming import jobs
from spendstate.streaming.jobs import LiveRun, StreamPaths


def _decode_once(
    spark: SparkSession,
    topic_dir: str,
    paths: StreamPaths,
    files_per_trigger: int | None,
    skipped_ids: DataFrame | None = None,
) -> None:
    """Bring the decoded table up to date with the topic, without ``skipped_ids``."""

    def start():
        decoded = jobs.decoded_stream(spark, topic_dir, files_per_trigger)
        if skipped_ids is not None:
            decoded = decoded.join(skipped_ids, "message_id", "left_anti")
        return jobs.start_decoded_table(decoded, paths)

    jobs.run_to_end(start)


def _with_republish(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None, start_main) -> None:
    """Run the state query and the republishing query side by side, both to the end."""
    republish = jobs.start_republish(spark, paths, files_per_trigger)
    try:
        jobs.run_to_end(start_main)
    finally:
        try:
            republish.awaitTermination()
        except Exception:
            jobs.run_to_end(lambda: jobs.start_republish(spark, paths, files_per_trigger))


def run_snapshot_job(
    spark: SparkSession,
    history: DataFrame,
    topic_dir: str,
    paths: StreamPaths,
    files_per_trigger: int | None = 1,
    stop_after_batches: int | None = None,
    skip_archived: bool = False,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> None:
    """Seed once from ``history``, then keep per-user totals over the topic.

    The topic is first decoded once into the decoded table (accepted messages
    once per id, rejects with their reason); the state query and the
    republishing query stream from it. The state changelog is written per
    micro-batch. The seed is computed and pinned only
    when ``paths`` holds no committed seed, so a restart (even after the archive
    grew) reuses the first launch's seed. With ``stop_after_batches`` the run
    stops early, leaving the rest to the next run from the checkpoint. With
    ``skip_archived``, messages whose id is in ``history`` are not applied again:
    a run without a checkpoint can then start from an archive that already holds
    part of the topic. Those ids are pinned with the seed. ``after_batch`` is as in
    ``jobs.start_state_query``.
    """
    if skip_archived:
        jobs.pin_archive(spark, history, seed_ops.seed_projection(history), paths)
        archived = spark.read.schema("message_id string").parquet(paths.archived_ids)
    else:
        jobs.pin_seed(spark, seed_ops.seed_projection(history), paths.seed)
        archived = None
    _decode_once(spark, topic_dir, paths, files_per_trigger, archived)

    def start():
        messages = jobs.decoded_table_stream(spark, paths, files_per_trigger)
        seeds = lambda: spark.read.schema(STATE).parquet(paths.seed)
        return jobs.start_state_query(messages, seeds, paths, after_batch=after_batch)

    if stop_after_batches is not None:
        jobs.stop_after(start(), stop_after_batches)
        return
    _with_republish(spark, paths, files_per_trigger, start)


def bootstrap_lookup(spark: SparkSession, history: DataFrame, lookup: DataFrame, store: LookupStore) -> int:
    """Upsert archive totals into the lookup table, once per deployment.

    Returns the table version the stream must read. The write finishes before
    this returns, so no message is processed against a partial table.
    """
    version = 1
    if not jobs.committed(spark, store.path(version)):
        upserted = lookup_ops.upsert(lookup, seed_ops.seed_projection(history))
        write_keyed(upserted.select("uid", "total", F.col("cnt").cast("bigint").alias("cnt")), store.path(version))
    return store.adopt(version)


def run_lookup_job(
    spark: SparkSession,
    lookup: Callable[[], DataFrame],
    topic_dir: str,
    paths: StreamPaths,
    files_per_trigger: int | None = 1,
    measure_lookups: bool = False,
) -> None:
    """Per-user totals over the topic, seeding unseen users from a lookup table.

    ``lookup`` is called in every micro-batch and returns the table as it stands.
    Only users without a state are looked up. If the table cannot be read the
    batch fails and is replayed from the checkpoint: no user ever starts at zero
    because of a failed lookup. ``measure_lookups`` is as in ``jobs.start_state_query``.
    """
    _decode_once(spark, topic_dir, paths, files_per_trigger)

    def start():
        messages = jobs.decoded_table_stream(spark, paths, files_per_trigger)
        return jobs.start_state_query(messages, lookup, paths, measure_lookups=measure_lookups)

    _with_republish(spark, paths, files_per_trigger, start)


def follow_topic(
    spark: SparkSession,
    topic: Callable[[], DataFrame],
    lookup: Callable[[], DataFrame],
    paths: StreamPaths,
    files_per_trigger: int | None = None,
    broker: dict[str, str] | None = None,
) -> LiveRun:
    """Keep per-user totals over a live topic until the returned run is stopped.

    ``topic`` returns a streaming DataFrame with the columns of
    ``schemas.MESSAGES``: a folder (``sources.topic.read_topic``) or a broker
    (``from_kafka_records`` over Spark's Kafka source). ``lookup`` is as in
    ``run_lookup_job``, so changes of the table during the run reach every user
    seen later. Accepted messages are republished to a folder, or to the
    ``broker`` whose Kafka sink options are given.
    """

    def decode():
        return jobs.start_decoded_table(msg_ops.decode_messages(topic()), paths, trigger=jobs.FOLLOW)

    def total():
        messages = jobs.decoded_table_stream(spark, paths, files_per_trigger)
        return jobs.start_state_query(messages, lookup, paths, trigger=jobs.FOLLOW)

    def republish():
        return jobs.start_republish(spark, paths, files_per_trigger, trigger=jobs.FOLLOW, broker=broker)

    return LiveRun([decode, total, republish])


def _write_changed_users(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("msgs") > 0).select("uid", "total", "cnt").write.mode("overwrite").parquet(
            f"{root}/batch_id={batch_id}"
        )

    return write


def run_current_totals(
    spark: SparkSession,
    topic_dir: str,
    paths: StreamPaths,
    seed_path: str | None = None,
    files_per_trigger: int | None = 1,
    quarantine: bool = False,
) -> None:
    """Maintain each changed user's current totals as a table, per micro-batch.

    A streaming aggregate in update mode over the pinned seed (read once, as a
    stream) and the accepted messages: sums stay in the JVM and combine
    map-side. Each micro-batch writes the users it changed that have at least
    one message; ``read_current_totals`` resolves the latest row per user.
    """

    def start():
        decoded = jobs.decoded_stream(spark, topic_dir, files_per_trigger)
        txns = jobs.accepted_once(decoded).select(
            "uid", F.col("price").alias("amount"), F.lit(1).cast("bigint").alias("units"), F.lit(1).cast("bigint").alias("msgs")
        )
        if seed_path:
            seeds = spark.readStream.schema(STATE).parquet(seed_path).select(
                "uid", F.col("total").alias("amount"), F.col("cnt").alias("units"), F.lit(0).cast("bigint").alias("msgs")
            )
            txns = seeds.unionByName(txns)
        totals = txns.groupBy("uid").agg(
            F.sum("amount").alias("total"), F.sum("units").alias("cnt"), F.sum("msgs").alias("msgs")
        )
        with jobs.state_partitions(spark):
            return (
                totals.writeStream.outputMode("update")
                .foreachBatch(_write_changed_users(paths.current))
                .option("checkpointLocation", paths.checkpoint("current_totals"))
                .trigger(availableNow=True)
                .start()
            )

    if quarantine:
        rejects = jobs.start_rejects(jobs.decoded_stream(spark, topic_dir, files_per_trigger), paths)
        try:
            jobs.run_to_end(start)
        finally:
            rejects.awaitTermination()
    else:
        jobs.run_to_end(start)


def read_current_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The maintained table: each user's row from its latest micro-batch."""
    rows = spark.read.parquet(paths.current)
    return rows.groupBy("uid").agg(F.max_by(F.struct("total", "cnt"), "batch_id").alias("_s")).select(
        "uid", "_s.total", F.col("_s.cnt").cast("bigint").alias("cnt")
    )
