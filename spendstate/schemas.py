"""Declared schemas. Every read takes one of these; nothing is inferred."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The transaction archive: five transaction fields plus delivery metadata.
HISTORY = StructType(
    [
        StructField("uid", StringType()),
        StructField("item", StringType()),
        StructField("price", DoubleType()),
        StructField("transaction_id", StringType()),
        StructField("transaction_ts", TimestampType()),
        StructField("subscription_name", StringType()),
        StructField("message_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("data", StringType()),
        StructField("attributes", MapType(StringType(), StringType())),
    ]
)

# One delivery of the live topic; ``value`` is the raw JSON payload.
MESSAGES = StructType(
    [
        StructField("message_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("subscription_name", StringType()),
        StructField("attributes", MapType(StringType(), StringType())),
        StructField("value", StringType()),
    ]
)

# The keyed lookup table as stored (``cnt`` is a 32-bit integer on disk).
LOOKUP_STORED = "uid string, total double, cnt int"

# Per-user state: the shape of seeds, lookup rows and current totals.
STATE = StructType(
    [
        StructField("uid", StringType()),
        StructField("total", DoubleType()),
        StructField("cnt", LongType()),
    ]
)

# Exported lookup rows waiting to be upserted, numbers still as text.
LOOKUP_BATCHES = (
    "batch_id bigint, exported_at timestamp, uid string, total string, cnt string"
)

# One seed lookup made by a streaming run.
LOOKUP_CALLS = (
    "call_id bigint, run_id string, batch_id bigint, uid string, "
    "called_at timestamp, outcome string, latency_ms double"
)

# The shared events table, used as a second source of transactions.
EVENTS = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string"
)

# A decoded transaction: the five fields of the topic schema, in declared order.
TRANSACTION_FIELDS = ["uid", "item", "price", "transaction_id", "transaction_ts"]
