"""A plain-Python decoder of transaction payloads, used as a brute-force check.

It follows the decoding rules of ``spendstate.functions.messages`` with Python's
strict JSON parser, one payload at a time.
"""

from __future__ import annotations

import json
from decimal import Decimal

FIELDS = ["uid", "item", "price", "transaction_id", "transaction_ts"]
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


def _is_number(v) -> bool:
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def decode(value):
    """Return ``(reason, fields)``; ``reason`` is None for an accepted payload."""
    if value is None:
        return "malformed", None
    try:
        obj = json.loads(
            value,
            parse_float=Decimal,
            parse_constant=_reject_constant,
            object_pairs_hook=dict,
        )
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(f not in obj for f in FIELDS):
        return "missing_field", None
    if not isinstance(obj["uid"], str):
        return "null_key", None
    ts = obj["transaction_ts"]
    if _is_number(ts):
        if isinstance(ts, Decimal) and not ts.is_finite():
            return "out_of_range", None
        ts = int(ts)
        if ts < LONG_MIN or ts > LONG_MAX:
            return "out_of_range", None
    else:
        ts = 0
    price = obj["price"]
    price = float(price) if _is_number(price) else 0.0
    item = obj["item"] if isinstance(obj["item"], str) else None
    tid = obj["transaction_id"] if isinstance(obj["transaction_id"], str) else None
    return None, (obj["uid"], item, price, tid, ts)
