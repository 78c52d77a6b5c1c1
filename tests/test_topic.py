"""Adapters between Kafka records and topic messages."""

import datetime as dt

from spendstate.functions.messages import with_decoded
from spendstate.sources.topic import from_kafka_records, to_kafka_records

KAFKA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)
T0 = dt.datetime(2026, 1, 2, 3, 4, 5)


def test_kafka_records_become_messages(spark):
    payload = b'{"uid":"u","item":"i","price":1.5,"transaction_id":"t","transaction_ts":1}'
    # Made-up records: one carries the producer's message id, one does not.
    rows = [
        (None, payload, "txn", 3, 41, T0, 0, [("message_id", b"1000"), ("producer", b"till-1")]),
        (None, payload, "txn", 3, 42, T0, 0, None),
    ]
    messages = from_kafka_records(spark.createDataFrame(rows, KAFKA)).orderBy("message_id").collect()
    assert [m.message_id for m in messages] == ["1000", "txn:3:42"]
    assert messages[0].attributes == {"message_id": "1000", "producer": "till-1"}
    assert messages[1].attributes == {}
    assert messages[0].subscription_name == "txn" and messages[0].value == payload.decode()
    decoded = with_decoded(from_kafka_records(spark.createDataFrame(rows, KAFKA))).collect()
    assert all(r.reason is None and r.price == 1.5 for r in decoded)


def test_messages_become_kafka_records(spark):
    df = spark.createDataFrame([("u1", "hello")], "uid string, value string")
    record = to_kafka_records(df, key="uid").first()
    assert bytes(record.key) == b"u1" and bytes(record.value) == b"hello"
