"""Seeds, current totals and running totals against hand-worked and brute-force results."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendstate.operators import messages as msg_ops
from spendstate.operators import running
from spendstate.operators import seeds as seed_ops
from spendstate.plans import archive_reports, ltv_reports
from spendstate.sources.tables import Tables

HISTORY_SCHEMA = "uid string, price double"
HISTORY = [("a", 10.0), ("a", 20.004), ("z", 5.0), ("n", None), (None, 7.0)]
TXN_SCHEMA = "message_id string, uid string, price double, transaction_id string, transaction_ts bigint"
# Two batches of live transactions; "m4" repeats transaction t2 under a new message id.
TXNS = [
    ("m1", "a", 1.0, "t1", 100),
    ("m2", "a", 2.0, "t2", 200),
    ("m3", "b", 4.0, "t3", 300),
    ("m4", "a", 2.0, "t2", 200),
    ("m5", "n", 3.0, "t4", 400),
    ("m6", "b", -1.5, "t5", 50),
]


def test_history_totals_and_seed(spark):
    history = spark.createDataFrame(HISTORY, HISTORY_SCHEMA)
    totals = {r.uid: (r.total, r.n) for r in seed_ops.history_totals(history).collect()}
    assert totals == {"a": (30.0, 2), "z": (5.0, 1), "n": (None, 1), None: (7.0, 0)}
    seeds = {r.uid: (r.total, r.cnt) for r in seed_ops.seed_projection(history).collect()}
    assert seeds == {"a": (30.0, 2), "z": (5.0, 1), "n": (0.0, 1)}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_running_totals_hand_case(spark, partitions):
    seed = seed_ops.seed_projection(spark.createDataFrame(HISTORY, HISTORY_SCHEMA))
    txns = spark.createDataFrame(TXNS, TXN_SCHEMA)
    out = running.running_totals(
        running.seed_rows(seed),
        running.transaction_rows(txns),
        ["transaction_ts", "transaction_id", "message_id"],
        partitions=partitions,
    )
    got = {r.message_id: (round(r.total, 6), r.cnt, r.origin) for r in out.collect()}
    assert got == {
        "m1": (31.0, 3, "seed"),
        "m2": (33.0, 4, "state"),
        "m4": (35.0, 5, "state"),
        "m6": (-1.5, 1, "new"),
        "m3": (2.5, 2, "state"),
        "m5": (3.0, 2, "seed"),
    }


def _brute_running(seed: pd.DataFrame, txns: pd.DataFrame) -> dict:
    seeds = {r.uid: (r.total, r.cnt) for r in seed.itertuples()}
    out = {}
    order = txns.sort_values(["uid", "transaction_ts", "transaction_id", "message_id"], na_position="first")
    for uid, group in order.groupby("uid", sort=False):
        total, cnt = seeds.get(uid, (0.0, 0))
        first = "seed" if uid in seeds else "new"
        for i, r in enumerate(group.itertuples()):
            total += r.price
            cnt += 1
            out[r.message_id] = (total, cnt, first if i == 0 else "state")
    return out


@pytest.mark.parametrize("folder,partitions", [("sf0.01", 8), ("odd", 5), ("sf0.001", 16)])
def test_running_totals_match_brute_force(spark, data_dir, folder, partitions):
    tables = Tables(spark, f"{data_dir}/{folder}")
    seed = seed_ops.seed_projection(tables.history())
    txns = msg_ops.distinct_accepted(
        msg_ops.decode_messages(tables.messages()),
        ["message_id", "uid", "price", "transaction_id", "transaction_ts"],
    )
    out = running.running_totals(
        running.seed_rows(seed),
        running.transaction_rows(txns),
        ["transaction_ts", "transaction_id", "message_id"],
        partitions=partitions,
    )
    got = {r.message_id: (r.total, r.cnt, r.origin) for r in out.collect()}
    want = _brute_running(seed.toPandas(), txns.toPandas())
    assert got.keys() == want.keys()
    for mid, (total, cnt, origin) in want.items():
        g = got[mid]
        assert g[1:] == (cnt, origin), mid
        assert g[0] == pytest.approx(total, abs=1e-6), mid


def test_hot_user_is_split_across_partitions(spark):
    # A made-up stream in which one user holds most rows.
    rows = [(f"m{i:05d}", "hot" if i % 10 else f"u{i}", 1.0, f"t{i:05d}", i) for i in range(4000)]
    txns = spark.createDataFrame(rows, TXN_SCHEMA)
    seed = spark.createDataFrame([("hot", 100.0, 10)], "uid string, total double, cnt bigint")
    out = running.running_totals(
        running.seed_rows(seed), running.transaction_rows(txns), ["transaction_ts"], partitions=8
    )
    per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 4
    hot = out.where(F.col("uid") == "hot").orderBy("cnt").collect()
    assert [r.cnt for r in hot] == list(range(11, 11 + 3600))
    assert hot[-1].total == 100.0 + 3600


def test_current_totals_match_brute_force(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/odd")
    got = {r.uid: (r.total, r.cnt) for r in ltv_reports.current_totals(spark, f"{data_dir}/odd").collect()}
    hist = tables.history().select("uid", "price").toPandas()
    want = {}
    for uid, g in hist[hist.uid.notna()].groupby("uid"):
        s = g.price.sum(min_count=1)
        want[uid] = [0.0 if pd.isna(s) else round(s, 2), len(g)]
    txns = msg_ops.distinct_accepted(msg_ops.decode_messages(tables.messages())).toPandas()
    for r in txns.itertuples():
        cur = want.setdefault(r.uid, [0.0, 0])
        cur[0] += r.price
        cur[1] += 1
    assert got.keys() == want.keys()
    for uid, (total, cnt) in want.items():
        assert got[uid][1] == cnt
        assert got[uid][0] == pytest.approx(total, abs=1e-6)


def test_incremental_totals_equal_full_recomputation(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        inc = archive_reports.incremental_history_totals(spark, f"{data_dir}/{folder}")
        full = archive_reports.history_totals(spark, f"{data_dir}/{folder}")
        assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_advance_totals_step_by_step(spark):
    history = spark.createDataFrame(HISTORY, HISTORY_SCHEMA)
    state = spark.createDataFrame([], "uid string, price_sum double, prices bigint, n bigint")
    for part in ([HISTORY[0], HISTORY[3]], [HISTORY[1], HISTORY[4]], [HISTORY[2]]):
        state = seed_ops.advance_totals(state, spark.createDataFrame(part, HISTORY_SCHEMA))
    got = sorted(seed_ops.report_running_totals(state).collect(), key=lambda r: str(r.uid))
    want = sorted(seed_ops.history_totals(history).collect(), key=lambda r: str(r.uid))
    assert got == want
