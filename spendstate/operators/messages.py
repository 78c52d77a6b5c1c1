"""Accepted and rejected live messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.config import parallelism
from spendstate.functions.messages import with_decoded

TRANSACTION_COLUMNS = ["uid", "item", "price", "transaction_id", "transaction_ts"]


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over every core when its scan yields fewer tasks.

    Decoding costs CPU per row; a table stored as a few large row groups would
    otherwise be decoded by a few tasks while the rest of the cluster idles. An
    input that already has enough partitions is left alone, so large inputs are
    never reshuffled.
    """
    if df.isStreaming:
        return df
    cores = parallelism(df.sparkSession)
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every delivery with its decoded fields and ``reason`` (null if accepted)."""
    return with_decoded(spread(messages))


def accepted(decoded: DataFrame) -> DataFrame:
    """Deliveries whose payload decodes, repeats kept."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Deliveries whose payload does not decode: ``(message_id, value, reason)``."""
    return decoded.where(F.col("reason").isNotNull()).select("message_id", "value", "reason")


def distinct_accepted(decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per accepted message id: redeliveries of a message count once.

    Deliveries sharing a message id are copies, so their decoded columns are
    equal and a plain ``distinct`` keeps exactly one row per id. That plans as a
    hash aggregate combining copies map-side, where deduplicating on the id
    alone would sort every row. Only ``columns`` (default: id, publish time and
    the transaction) travel through the shuffle; they must include the id.
    """
    cols = columns or ["message_id", "publish_time", *TRANSACTION_COLUMNS]
    return accepted(decoded).select(*cols).distinct()
