"""Decoding, rejection and encoding of transaction messages."""

import json

import pytest
from pyspark.sql import functions as F

import brute_force_decoder
from spendstate.functions.messages import encode_state, encode_transaction, with_decoded
from spendstate.operators import messages as msg_ops
from spendstate.sources.tables import Tables

GOLDEN = '{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":12345}'

# Payload variations below are made up for the test; each changes the golden
# message in one way.
CASES = [
    (GOLDEN, None, ("uid", "item", 10.0, "t_id", 12345)),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":12345,"x":1}', None, ("uid", "item", 10.0, "t_id", 12345)),
    ('{"uid":"uid","item":"item","price":3,"transaction_id":"t_id","transaction_ts":12345}', None, ("uid", "item", 3.0, "t_id", 12345)),
    ('{"uid":"uid","item":"item","price":"9.5","transaction_id":"t_id","transaction_ts":12345}', None, ("uid", "item", 0.0, "t_id", 12345)),
    ('{"uid":"uid","item":"item","price":true,"transaction_id":"t_id","transaction_ts":12345}', None, ("uid", "item", 0.0, "t_id", 12345)),
    ('{"uid":"uid","item":"item","price":null,"transaction_id":"t_id","transaction_ts":12345}', None, ("uid", "item", 0.0, "t_id", 12345)),
    ('{"uid":"uid","item":7,"price":10.0,"transaction_id":"t_id","transaction_ts":12345}', None, ("uid", None, 10.0, "t_id", 12345)),
    ('{"uid":"uid","item":null,"price":10.0,"transaction_id":"t_id","transaction_ts":12345}', None, ("uid", None, 10.0, "t_id", 12345)),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":12.9}', None, ("uid", "item", 10.0, "t_id", 12)),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":-12.9}', None, ("uid", "item", 10.0, "t_id", -12)),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":"12"}', None, ("uid", "item", 10.0, "t_id", 0)),
    ('{"uid":"x","uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":12345}', None, ("uid", "item", 10.0, "t_id", 12345)),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":1e30}', "out_of_range", None),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":9223372036854775808}', "out_of_range", None),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":9223372036854775807}', None, ("uid", "item", 10.0, "t_id", 9223372036854775807)),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id"}', "missing_field", None),
    ('{"UID":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":12345}', "missing_field", None),
    ("{}", "missing_field", None),
    ('{"uid":7,"item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":12345}', "null_key", None),
    ('{"uid":null,"item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":12345}', "null_key", None),
    ('{"uid":"uid","item":"item","price":10.0,"transaction_id":"t_id","transaction_ts":123', "malformed", None),
    ("", "malformed", None),
    (" ", "malformed", None),
    ("{'uid':'uid','item':'item','price':10.0,'transaction_id':'t_id','transaction_ts':12345}", "malformed", None),
    ("[" + GOLDEN + "]", "malformed", None),
    (GOLDEN + " trailing", "malformed", None),
    (GOLDEN + GOLDEN, "malformed", None),
    (GOLDEN + "]", "malformed", None),
    ('"just text"', "malformed", None),
    (" " + GOLDEN + "\n", None, ("uid", "item", 10.0, "t_id", 12345)),
    ('{"uid":"Usr ","item":"Crème","price":-1.5,"transaction_id":"t","transaction_ts":0}', None, ("Usr ", "Crème", -1.5, "t", 0)),
]


def _decode(spark, values):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "message_id string, value string")
    rows = with_decoded(df).orderBy(F.col("message_id").cast("int")).collect()
    return [
        (r.reason, None if r.reason else (r.uid, r.item, r.price, r.transaction_id, r.transaction_ts))
        for r in rows
    ]


def test_decode_cases(spark):
    got = _decode(spark, [c[0] for c in CASES])
    for (value, reason, fields), (got_reason, got_fields) in zip(CASES, got):
        assert (got_reason, got_fields) == (reason, fields), value


def test_decode_matches_brute_force_on_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        messages = Tables(spark, f"{data_dir}/{folder}").messages()
        rows = with_decoded(messages).select(
            "value", "reason", "uid", "item", "price", "transaction_id", "transaction_ts"
        ).collect()
        for r in rows:
            reason, fields = brute_force_decoder.decode(r.value)
            mine = None if r.reason else (r.uid, r.item, r.price, r.transaction_id, r.transaction_ts)
            assert (r.reason, mine) == (reason, fields), r.value


def test_accepted_plus_rejected_is_input(spark, data_dir):
    messages = Tables(spark, f"{data_dir}/odd").messages()
    decoded = msg_ops.decode_messages(messages)
    assert msg_ops.accepted(decoded).count() + msg_ops.rejected(decoded).count() == messages.count()


def test_golden_encoding(spark):
    df = spark.createDataFrame(
        [("uid", "item", 10.0, "t_id", 12345)],
        "uid string, item string, price double, transaction_id string, transaction_ts bigint",
    )
    assert df.select(encode_transaction().alias("v")).first().v == GOLDEN


def test_encoding_round_trips_and_writes_nulls(spark):
    df = spark.createDataFrame(
        [("Ü \"q\"", None, 2.5, None, -5), ("a", "b", 0.1 + 0.2, "t", 1)],
        "uid string, item string, price double, transaction_id string, transaction_ts bigint",
    )
    out = [r.v for r in df.select(encode_transaction().alias("v")).collect()]
    assert out[0] == '{"uid":"Ü \\"q\\"","item":null,"price":2.5,"transaction_id":null,"transaction_ts":-5}'
    assert json.loads(out[1])["price"] == 0.1 + 0.2


def test_encode_state(spark):
    df = spark.createDataFrame([("a", 35.0, 5)], "uid string, total double, cnt bigint")
    assert df.select(encode_state().alias("v")).first().v == '{"total":35.0,"count":5}'


@pytest.mark.parametrize("value", [GOLDEN])
def test_decode_then_encode_is_identity_for_canonical_payloads(spark, value):
    df = spark.createDataFrame([("1", value)], "message_id string, value string")
    out = with_decoded(df).select(encode_transaction().alias("v")).first().v
    assert out == value
