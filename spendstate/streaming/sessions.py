"""Shopping sessions: each user's live purchases, grouped while the stream runs.

A purchase belongs to the session before it if it follows within ``GAP``. Purchases
published long after they were made are late: they go to a table of their own and touch
no session. All others appear within a known time, so a session is written once, as
soon as none of them can still extend it, and then leaves the state.

Event time moves on with the purchases. On a quiet topic a heartbeat, which is a message
without a payload, moves it on instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendstate.functions.times import millis_to_timestamp
from spendstate.schemas import MESSAGES
from spendstate.streaming import jobs
from spendstate.streaming.jobs import StreamPaths

GAP = dt.timedelta(minutes=30)
LATE_AFTER = dt.timedelta(hours=6)
# How long after later-published messages a message may still be delivered.
DISORDER = dt.timedelta(minutes=10)
# A session window is open at its end; this makes a purchase exactly ``GAP`` later belong to it.
TICK = dt.timedelta(microseconds=1)
# Each task merges its own part of a session before the shuffle, so a user with much of a
# micro-batch sends one row per session and task.
MERGE_EARLY = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}

SESSIONS = "uid string, session_start timestamp, session_end timestamp, purchases bigint, spend double"
LATE = "message_id string, publish_time timestamp, uid string, price double, event_time timestamp"


def _duration(span: dt.timedelta) -> str:
    return f"{span // dt.timedelta(microseconds=1)} microseconds"


def timed_purchases(decoded: DataFrame) -> DataFrame:
    """Accepted deliveries and heartbeats with their ``event_time`` and whether they are ``late``.

    The event time is when the purchase was made, or published if that was earlier. It is
    null if a timestamp can't hold it; such a purchase is late if it lies in the past.
    """
    made = F.when(F.col("value").isNotNull(), millis_to_timestamp(F.col("transaction_ts")))
    late = F.coalesce(made < F.col("publish_time") - F.lit(LATE_AFTER), F.col("transaction_ts") < 0, F.lit(False))
    event_time = F.when(made.isNotNull() | ~late, F.least(made, "publish_time"))
    purchases = decoded.where(F.col("reason").isNull() | F.col("value").isNull())
    return purchases.select(
        "message_id", "publish_time", "uid", "price", event_time.alias("event_time"), late.alias("late")
    )


def purchase_sessions(purchases: DataFrame) -> DataFrame:
    """Sessions of a stream of ``timed_purchases``; redelivered messages count once.

    Heartbeats form sessions without a uid, which ``read_sessions`` leaves out.
    """
    in_time = purchases.where(~F.col("late")).select("message_id", "uid", "price", "event_time")
    once = in_time.withWatermark("event_time", _duration(LATE_AFTER + DISORDER)).dropDuplicates(
        ["message_id", "event_time"]
    )
    session = F.session_window("event_time", _duration(GAP + TICK))
    grouped = once.groupBy("uid", session.alias("session")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("spend")
    )
    last = F.col("session.end") - F.lit(GAP + TICK)
    return grouped.select(
        "uid", F.col("session.start").alias("session_start"), last.alias("session_end"), "purchases", "spend"
    )


def _start(rows: DataFrame, paths: StreamPaths, name: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint(name))
    return writer.outputMode("append").trigger(**(trigger or jobs.TO_THE_END)).start(f"{paths.root}/{name}")


def start_sessions(messages: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Write each session of the topic ``messages`` once it is complete."""
    with jobs.state_partitions(messages.sparkSession, more=MERGE_EARLY):
        return _start(purchase_sessions(timed_purchases(jobs.msg_ops.decode_messages(messages))), paths, "sessions", trigger)


def start_late_purchases(messages: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Write the late purchases of the topic ``messages``; a redelivery is written again."""
    late = timed_purchases(jobs.msg_ops.decode_messages(messages)).where("late").drop("late")
    return _start(late, paths, "late_purchases", trigger)


def read_sessions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The sessions written so far."""
    return spark.read.schema(SESSIONS).parquet(f"{paths.root}/sessions").where("uid is not null")


def read_late_purchases(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The late purchases written so far, each message once."""
    return spark.read.schema(LATE).parquet(f"{paths.root}/late_purchases").distinct()


def heartbeat(spark: SparkSession, at: dt.datetime) -> DataFrame:
    """A message without a payload, published at ``at``."""
    return spark.createDataFrame([(f"heartbeat-{at.isoformat()}", at, None, {}, None)], MESSAGES)
