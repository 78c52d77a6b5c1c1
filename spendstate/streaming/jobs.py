"""Streaming jobs: wiring sources, running totals and exactly-once outputs.

State changes are written from ``foreachBatch`` into folders
keyed by micro-batch id and overwritten on replay, so at-least-once batch
delivery still leaves exactly one copy of every row. Stateless outputs use the
file sink, whose own commit log makes them exactly-once.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendstate.config import parallelism
from spendstate.functions.messages import encode_transaction
from spendstate.operators import messages as msg_ops
from spendstate.sources.keyed import write_keyed
from spendstate.sources.tables import committed
from spendstate.sources.topic import read_topic
from spendstate.streaming.state import advance, latest_states


@dataclass
class StreamPaths:
    """Folders of one streaming deployment below a shared root."""

    root: str

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    @property
    def seed(self) -> str:
        return f"{self.root}/pinned_seed"

    @property
    def archived_ids(self) -> str:
        return f"{self.root}/pinned_message_ids"

    @property
    def lookups(self) -> str:
        return f"{self.root}/lookups"

    @property
    def alerts(self) -> str:
        return f"{self.root}/level_alerts"

    @property
    def peaks(self) -> str:
        return f"{self.root}/user_peaks"

    @property
    def changelog(self) -> str:
        return f"{self.root}/state_changelog"

    @property
    def states(self) -> str:
        return f"{self.root}/user_states"

    @property
    def republished(self) -> str:
        return f"{self.root}/republished"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def current(self) -> str:
        return f"{self.root}/current_totals"

    @property
    def decoded(self) -> str:
        return f"{self.root}/decoded_messages"


# Triggers: drain what the source holds and end, or follow it until stopped.
TO_THE_END = {"availableNow": True}
FOLLOW = {"processingTime": "1 second"}

# State is kept in RocksDB. A micro-batch uploads its changes rather than new snapshots,
# and the keys aren't counted, which would cost a second read for each write.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_partitions(
    spark: SparkSession, partitions: int | None = None, more: dict[str, str] | None = None
) -> Iterator[int]:
    """Start stateful queries with ``partitions`` state partitions.

    A streaming query fixes its shuffle partition count -- the number of state
    store partitions -- when it first starts, and keeps it in its checkpoint.
    The default is the cluster's parallelism rather than the batch setting,
    which adaptive execution would shrink for batch jobs but not for streams.
    State is kept in RocksDB, so it may outgrow the executors' memory. ``more`` holds
    further settings for the query. Session settings are changed only while the query starts (the query takes its own
    copy of the session) and restored afterwards.
    """
    count = partitions or parallelism(spark)
    settings = {
        "spark.sql.shuffle.partitions": str(count),
        **ROCKSDB_STATE,
        **(more or {}),
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield count
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def pin_seed(spark: SparkSession, seed: DataFrame, path: str) -> bool:
    """Write the seed once; a restart finds it committed and keeps it.

    Returns True when this call computed and wrote the seed. An unfinished
    earlier write is replaced.
    """
    if committed(spark, path):
        return False
    write_keyed(seed.select("uid", "total", "cnt"), path)
    return True


def pin_archive(spark: SparkSession, history: DataFrame, seed: DataFrame, paths: StreamPaths) -> None:
    """Pin the seed together with the ids of the messages that it holds already.

    The archive may grow while the run is down, or between the two writes. Both read
    the files that ``history`` listed when it was opened, and the ids are written
    first: once there is a seed, the ids beside it are those it was made from.
    """
    if not committed(spark, paths.seed):
        ids = history.select("message_id").where("message_id is not null").distinct()
        ids.write.mode("overwrite").parquet(paths.archived_ids)
        pin_seed(spark, seed, paths.seed)


def decoded_stream(spark: SparkSession, topic_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    return msg_ops.decode_messages(read_topic(spark, topic_dir, files_per_trigger))


def accepted_once(decoded: DataFrame) -> DataFrame:
    """Accepted messages with redeliveries of a message id removed.

    Every message id is remembered, so a message first delivered long after its
    publication still counts. The ids live in the RocksDB state store (see
    ``state_partitions``), on the executors' disks rather than their heap.
    """
    cols = ["message_id", "publish_time", "uid", "item", "price", "transaction_id", "transaction_ts"]
    return msg_ops.accepted(decoded).select(*cols).dropDuplicates(["message_id"])


def start_rejects(decoded: DataFrame, paths: StreamPaths, name: str = "rejects") -> StreamingQuery:
    """Stateless quarantine query: rejected payloads and reasons, exactly once."""
    return (
        msg_ops.rejected(decoded)
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint(name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start(paths.rejects)
    )


def start_state_query(
    messages: DataFrame,
    seeds: Callable[[], DataFrame],
    paths: StreamPaths,
    name: str = "totals",
    trigger: dict | None = None,
    measure_lookups: bool = False,
    after_batch: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Advance every user's state by each micro-batch and append the changelog.

    ``messages`` holds each accepted message once. ``seeds`` is called in every
    micro-batch and returns the table that users seen for the first time start from.
    With ``measure_lookups``, ``read_lookup_calls`` tells how these lookups went.
    ``after_batch`` is called once a batch's changelog and states are written, and
    again if the batch is replayed.
    """
    lookup_log = paths.lookups if measure_lookups else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        advance(batch, batch_id, seeds(), paths.changelog, paths.states, lookup_log)
        if after_batch is not None:
            after_batch(batch.sparkSession, batch_id)

    return (
        messages.writeStream.foreachBatch(apply)
        .option("checkpointLocation", paths.checkpoint(name))
        .trigger(**(trigger or TO_THE_END))
        .start()
    )


# The decoded table: accepted messages once per id, and every rejected delivery.
DECODED_SCHEMA = (
    "message_id string, publish_time timestamp, uid string, item string, price double, "
    "transaction_id string, transaction_ts bigint, value string, reason string"
)


def start_decoded_table(
    decoded: DataFrame, paths: StreamPaths, name: str = "decoded", trigger: dict | None = None
) -> StreamingQuery:
    """Decode the topic once into a table: accepted messages and rejects.

    Accepted messages are kept once per message id, with their typed fields;
    rejected deliveries keep their raw payload and reason. The file sink commits
    each micro-batch in its own log, so the table is exactly-once and later
    queries can stream from it without decoding or deduplicating again. Both kinds
    of rows take one path, so that each payload is parsed once.
    """
    is_accepted = F.col("reason").isNull()
    fields = [F.when(is_accepted, F.col(c)).alias(c) for c in msg_ops.TRANSACTION_COLUMNS]
    rows = decoded.select(
        "message_id",
        "publish_time",
        *fields,
        F.when(~is_accepted, F.col("value")).alias("value"),
        "reason",
        # Tells rejected deliveries apart, so that only accepted messages are deduplicated.
        F.when(~is_accepted, F.expr("uuid()")).alias("delivery"),
    )
    with state_partitions(decoded.sparkSession):
        return (
            rows.dropDuplicates(["message_id", "delivery"])
            .drop("delivery")
            .writeStream.format("parquet")
            .option("checkpointLocation", paths.checkpoint(name))
            .outputMode("append")
            .trigger(**(trigger or TO_THE_END))
            .start(paths.decoded)
        )


def decoded_table_stream(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None = None) -> DataFrame:
    """The accepted messages of the decoded table, as a stream."""
    reader = spark.readStream.schema(DECODED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(paths.decoded).where(F.col("reason").isNull()).drop("value", "reason")


def read_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Rejected deliveries with their reason, from the decoded table."""
    table = spark.read.schema(DECODED_SCHEMA).parquet(paths.decoded)
    return table.where(F.col("reason").isNotNull()).select("message_id", "value", "reason")


def start_republish(
    spark: SparkSession,
    paths: StreamPaths,
    files_per_trigger: int | None = None,
    name: str = "republish",
    trigger: dict | None = None,
    broker: dict[str, str] | None = None,
) -> StreamingQuery:
    """Republish each accepted message once as compact JSON.

    Messages go to the folder ``paths.republished``, exactly once, or with
    ``broker`` (options of Spark's Kafka sink, the topic included) to a broker,
    which may see a message again after a failure.
    """
    writer = (
        decoded_table_stream(spark, paths, files_per_trigger)
        .select(encode_transaction().alias("value"))
        .writeStream.option("checkpointLocation", paths.checkpoint(name))
        .outputMode("append")
        .trigger(**(trigger or TO_THE_END))
    )
    if broker:
        return writer.format("kafka").options(**broker).start()
    return writer.format("parquet").start(paths.republished)


class LiveRun:
    """Queries that follow a topic until ``stop``, each started again if it fails.

    ``starts`` begin the queries from their checkpoints, in the order in which they
    depend on each other's output. A query that fails ``attempts`` times without
    finishing a micro-batch in between ends the run with its error.
    """

    def __init__(self, starts: list[Callable[[], StreamingQuery]], attempts: int = 3):
        self.starts = starts
        self.attempts = attempts
        self.queries: dict[int, StreamingQuery] = {}
        self.failures = [0] * len(starts)
        self.stopped = threading.Event()

    def watch(self) -> None:
        """Start every query that isn't running."""
        for place, start in enumerate(self.starts):
            query = self.queries.get(place)
            if query is not None:
                progress = query.lastProgress
                if progress is not None and progress["numInputRows"]:
                    self.failures[place] = 0
                if query.isActive:
                    continue
                error = query.exception()
                self.failures[place] += error is not None
                if self.failures[place] >= self.attempts:
                    raise error
            self.queries[place] = start()

    def catch_up(self) -> None:
        """Return once everything published before this call has been applied.

        Waits for one query after the other, so it is for topics that pause: while
        messages keep arriving it may not return. ``follow`` doesn't wait.
        """
        self.watch()
        for place in range(len(self.starts)):
            while True:
                try:
                    self.queries[place].processAllAvailable()
                    break
                except StreamingQueryException:
                    self.watch()

    def follow(self, check_every: float = 10.0) -> None:
        """Keep all queries running side by side until ``stop`` is called."""
        self.stopped.clear()
        while not self.stopped.is_set():
            self.watch()
            self.stopped.wait(check_every)

    def stop(self) -> None:
        """Stop all queries; a later run goes on from their checkpoints."""
        self.stopped.set()
        for query in self.queries.values():
            query.stop()


def run_to_end(start: Callable[[], StreamingQuery], attempts: int = 3) -> StreamingQuery:
    """Run a query until its input is drained, restarting it from its checkpoint.

    A failed micro-batch (a lookup that cannot be read, a lost executor past
    task retries) stops the query; the restart replays that batch from the
    checkpoint, so nothing is skipped and nothing is applied twice.
    """
    last_error: Exception | None = None
    for _ in range(attempts):
        query = start()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException as error:
            last_error = error
    raise RuntimeError(f"streaming query failed {attempts} times: {last_error}") from last_error


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Stop ``query`` once it has completed ``batches`` micro-batches (or ended)."""
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] + 1 >= batches:
            break
        time.sleep(0.05)
    query.stop()


def read_changelog(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The state changelog: one row per processed message."""
    return spark.read.parquet(paths.changelog)


def read_lookup_calls(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """How a measured run's seed lookups went: one row per micro-batch."""
    return spark.read.parquet(f"{paths.lookups}/calls/batch-*")


def final_states(changelog: DataFrame) -> DataFrame:
    """Each user's last state in a changelog."""
    return latest_states(changelog)
