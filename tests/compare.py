"""Multiset comparison of Spark rows with DuckDB rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value.get("key"), list):
            value = dict(zip(value["key"], value["value"]))
        return tuple(sorted(value.items()))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "is_finite"):
        return float(value)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 4) if math.isfinite(v) else v))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return out


def same_rows(got, want, tol: float = 1e-6) -> str | None:
    """None when the two row lists are equal as multisets, else a description."""
    got = sorted(([_norm(v) for v in r] for r in got), key=_sort_key)
    want = sorted(([_norm(v) for v in r] for r in want), key=_sort_key)
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        return f"row {g} differs from {w}"
                elif not math.isclose(float(a), float(b), rel_tol=0, abs_tol=tol):
                    return f"row {g} differs from {w}"
            elif a != b:
                return f"row {g} differs from {w}"
    return None
