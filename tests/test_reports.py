"""Jobs whose results are checked by brute force, by tolerance or by their laws."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute_force_decoder
from spendstate.operators import messages as msg_ops
from spendstate.plans import archive_reports, ltv_reports, stream_jobs
from spendstate.sources.tables import Tables, read_history


def _java_double(x: float) -> str:
    """A double as Java writes it: plain between 1e-3 and 1e7, else d.dddE<n>."""
    if x == 0:
        return "0.0" if str(x)[0] != "-" else "-0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        if "e" in text:
            text = format(Decimal(text), "f")
        return text if "." in text else text + ".0"
    mantissa, exponent = f"{x:.17e}".split("e")
    digits = repr(x).replace("-", "").replace(".", "").split("e")[0].lstrip("0") or "0"
    digits = digits.rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    exp = int(exponent)
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def _encode(uid, item, price, tid, ts):
    parts = [
        '"uid":' + json.dumps(uid, ensure_ascii=False),
        '"item":' + (json.dumps(item, ensure_ascii=False) if item is not None else "null"),
        '"price":' + _java_double(price),
        '"transaction_id":' + (json.dumps(tid, ensure_ascii=False) if tid is not None else "null"),
        '"transaction_ts":' + str(ts),
    ]
    return "{" + ",".join(parts) + "}"


def test_encode_states_reads_back_as_current_totals(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    states = {r.uid: json.loads(r.value) for r in ltv_reports.encode_states(spark, tables_dir).collect()}
    totals = {r.uid: (r.total, r.cnt) for r in ltv_reports.current_totals(spark, tables_dir).collect()}
    assert states.keys() == totals.keys()
    for uid, state in states.items():
        assert list(state) == ["total", "count"]
        assert state["count"] == totals[uid][1]
        assert state["total"] == pytest.approx(totals[uid][0], abs=1e-6)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_consistency_brute_force(spark, data_dir, folder):
    got = sorted(
        ((r.message_id, r.transaction_id, r.mismatch)
         for r in archive_reports.archive_consistency_check(spark, f"{data_dir}/{folder}").collect()),
        key=str,
    )
    want = []
    for r in Tables(spark, f"{data_dir}/{folder}").history().where(F.col("data").isNotNull()).collect():
        try:
            obj = json.loads(r.data, parse_float=Decimal, object_pairs_hook=dict)
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or any(k not in obj for k in brute_force_decoder.FIELDS):
            want.append((r.message_id, r.transaction_id, "undecodable"))
            continue
        col_ts = None if r.transaction_ts is None else int(r.transaction_ts.timestamp() * 1000)

        def number(v):
            # (comparable, value): numbers by value, JSON null as null, anything else differs.
            if v is None:
                return True, None
            if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
                return True, v
            return False, None

        ts_ok, js_ts = number(obj["transaction_ts"])
        if js_ts is not None:
            js_ts = int(js_ts) if abs(js_ts) < 2**63 else None
        price_ok, js_price = number(obj["price"])
        js_price = None if js_price is None else float(js_price)
        diffs = [
            name
            for name, a, b in [
                ("uid", _text(obj["uid"]), r.uid),
                ("item", _text(obj["item"]), r.item),
                ("price", js_price if price_ok else object(), r.price),
                ("transaction_id", _text(obj["transaction_id"]), r.transaction_id),
                ("transaction_ts", js_ts if ts_ok else object(), col_ts),
            ]
            if a != b
        ]
        if diffs:
            want.append((r.message_id, r.transaction_id, ",".join(diffs)))
    assert got == sorted(want, key=str)


def test_archive_replay_brute_force(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    got = {r.uid: (r.total, r.cnt) for r in stream_jobs.archive_replay_stream(spark, tables_dir).collect()}
    seen, want = set(), {}
    for r in Tables(spark, tables_dir).history().where(F.col("data").isNotNull()).collect():
        reason, fields = brute_force_decoder.decode(r.data)
        if reason or r.message_id in seen:
            continue
        seen.add(r.message_id)
        cur = want.setdefault(fields[0], [0.0, 0])
        cur[0] += fields[2]
        cur[1] += 1
    assert got.keys() == want.keys()
    for uid, (total, cnt) in want.items():
        assert got[uid][1] == cnt
        assert got[uid][0] == pytest.approx(total, abs=1e-6)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    exact = q * (n - 1)
    ranks = [i for i, v in enumerate(values) if v == got]
    return any(abs(i - exact) <= max(1, 0.01 * n) for i in ranks)


def test_quantiles_within_rank_tolerance(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    totals = [r.total for r in ltv_reports.current_totals(spark, tables_dir).collect()]
    row = ltv_reports.ltv_quantiles(spark, tables_dir).first()
    assert row.users == len(totals) and row.top == max(totals)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _rank_ok(totals, q, v)
    calls = Tables(spark, tables_dir).lookup_calls().where(F.col("latency_ms").isNotNull()).collect()
    for r in archive_reports.lookup_latency_quantiles(spark, tables_dir).collect():
        lat = [c.latency_ms for c in calls if c.run_id == r.run_id]
        assert r.calls == len(lat)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(lat, q, v)


@pytest.mark.parametrize("job", ["stream_totals_snapshot", "stream_totals_lookup"])
def test_stream_totals_laws(spark, data_dir, job):
    tables_dir = f"{data_dir}/odd"
    rows = getattr(stream_jobs, job)(spark, tables_dir).collect()
    tables = Tables(spark, tables_dir)
    if job == "stream_totals_snapshot":
        seeds = {r.uid: (r.total, r.cnt) for r in archive_reports.seed_projection(spark, tables_dir).collect()}
    else:
        seeds = {r.uid: (r.total or 0.0, r.cnt or 0) for r in tables.lookup().collect()}
    txns = msg_ops.distinct_accepted(msg_ops.decode_messages(tables.messages()), ["message_id", "uid", "price"]).collect()
    assert sorted(r.message_id for r in rows) == sorted(t.message_id for t in txns)
    by_user = {}
    for r in rows:
        by_user.setdefault(r.uid, []).append(r)
    prices = {}
    for t in txns:
        prices[t.uid] = prices.get(t.uid, 0.0) + t.price
    for uid, user_rows in by_user.items():
        seed_total, seed_cnt = seeds.get(uid, (0.0, 0))
        assert sorted(r.cnt for r in user_rows) == list(range(seed_cnt + 1, seed_cnt + len(user_rows) + 1))
        last = max(user_rows, key=lambda r: r.cnt)
        assert last.total == pytest.approx(seed_total + prices[uid], abs=1e-6)
        origins = sorted(r.origin for r in user_rows)
        first = "seed" if uid in seeds else "new"
        assert origins == sorted([first] + ["state"] * (len(user_rows) - 1))


def test_history_read_fails_on_mismatched_types(spark, scratch):
    bad = spark.createDataFrame([("a", "not a number")], "uid string, price string")
    bad.write.parquet(scratch)
    with pytest.raises(ValueError):
        read_history(spark, scratch)


def test_lookup_key_check_finds_case_and_length(spark, data_dir):
    rows = archive_reports.lookup_key_check(spark, f"{data_dir}/odd").collect()
    for r in rows:
        assert r.folded == r.folded.lower()
        assert (r.reason == "case" and r.variants > 1) or (r.reason == "length" and r.variants == 1)
