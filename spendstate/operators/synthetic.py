"""Synthetic transaction traffic for load tests, derived from real rows.

Each template row (a user and an item, for example one archive row) yields one
transaction message: a price from 1.00 to 20.00, a UUID-formatted transaction
id and an event time, all derived from a hash of the row's content, its
place in its file and a seed. Reruns and task retries over the same files therefore
produce the same messages, and generation runs in the template's own
partitions without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstate.functions.messages import encode_transaction

# Prices span whole cents from 1.00 to 20.00.
PRICE_CENTS_MIN = 100
PRICE_CENTS_SPAN = 1901


def _uuid(hexed: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hexed, 1, 8),
        F.substring(hexed, 9, 4),
        F.concat(F.lit("4"), F.substring(hexed, 14, 3)),
        F.substring(hexed, 17, 4),
        F.substring(hexed, 21, 12),
    )


def synthetic_transactions(
    template: DataFrame,
    start: dt.datetime,
    span: dt.timedelta,
    seed: int = 42,
    subscription: str = "synthetic",
) -> DataFrame:
    """Topic rows (``schemas.MESSAGES``) with one synthetic message per template row.

    ``template`` is read straight from files and needs ``uid`` and ``item``; rows
    without a uid are skipped.
    Event times fall in ``[start, start + span)``; each message is published a
    second after its event.
    """
    # File and row number tell identical template rows apart however the files
    # are split into tasks, so reruns yield the same messages.
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    keyed = template.where(F.col("uid").isNotNull()).select(
        "uid",
        "item",
        F.xxhash64("uid", "item", *place, F.lit(seed)).alias("_h"),
        F.md5(F.concat_ws("/", "uid", "item", *place, F.lit(seed)).cast("binary")).alias("_md5"),
    )
    h = F.col("_h")
    start_ms = int(start.timestamp() * 1000)
    span_ms = int(span.total_seconds() * 1000)
    cents = F.lit(PRICE_CENTS_MIN) + F.pmod(h, F.lit(PRICE_CENTS_SPAN))
    txns = keyed.select(
        "uid",
        "item",
        (cents / 100.0).alias("price"),
        _uuid(F.col("_md5")).alias("transaction_id"),
        (F.lit(start_ms) + F.pmod(F.xxhash64(h, F.lit(1)), F.lit(span_ms))).alias("transaction_ts"),
        # All 128 bits of the hash as decimal digits, so that ids don't collide.
        F.concat(*[F.lpad(F.conv(F.substring("_md5", at, 16), 16, 10), 20, "0") for at in (1, 17)]).alias("message_id"),
    )
    return txns.select(
        "message_id",
        F.timestamp_millis(F.col("transaction_ts") + 1000).alias("publish_time"),
        F.lit(subscription).alias("subscription_name"),
        F.create_map().cast("map<string,string>").alias("attributes"),
        encode_transaction().alias("value"),
    )
