"""Landing decoded messages as archive rows with their delivery metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.functions.times import millis_to_timestamp
from spendstate.operators import messages as msg_ops

ARCHIVE_COLUMNS = [
    "uid",
    "item",
    "price",
    "transaction_id",
    "transaction_ts",
    "subscription_name",
    "message_id",
    "publish_time",
    "data",
    "attributes",
]


def archive_rows(decoded: DataFrame, with_date: bool = False) -> DataFrame:
    """One archive row per accepted message id (batch or stream).

    The decoded fields with the event time as a UTC timestamp, the delivery
    metadata copied and the raw payload in ``data``. Rejected messages are not
    archived. ``publish_date`` (UTC date of publish time) is added for
    partitioned writes when ``with_date`` is set.
    """
    rows = msg_ops.accepted(decoded).select(
        "uid",
        "item",
        "price",
        "transaction_id",
        millis_to_timestamp(F.col("transaction_ts")).alias("transaction_ts"),
        "subscription_name",
        "message_id",
        "publish_time",
        F.col("value").alias("data"),
        "attributes",
    )
    rows = rows.dropDuplicates(["message_id"])
    if with_date:
        rows = rows.withColumn("publish_date", F.to_date("publish_time"))
    return rows


def compact_archive(history: DataFrame, folder: str) -> None:
    """Write ``history`` to the new ``folder`` without exact repeats, in large files.

    Rows that are equal in all columns are kept once; nulls are equal, and so are
    attributes with the same entries in any order. Files are partitioned by the UTC
    date of publication. Adaptive execution merges small dates and splits large
    ones, so that files get the session's advisory partition size. The old files
    are left alone: readers switch to the new folder when it is complete.
    """
    entries = F.array_sort(F.map_entries("attributes"))
    distinct = history.select(*ARCHIVE_COLUMNS).withColumn("attributes", entries).distinct()
    rows = distinct.withColumn("attributes", F.map_from_entries("attributes"))
    dated = rows.withColumn("publish_date", F.to_date("publish_time"))
    dated.hint("rebalance", F.col("publish_date")).write.partitionBy("publish_date").parquet(folder)
