"""Helpers for comparing a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, v)
                 for v in row)


def rows_equal(left, right, rel=1e-9, abs_tol=1e-9) -> tuple[bool, str]:
    """Compare two row collections as multisets, numbers within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=lambda r: _key(r))
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=lambda r: _key(r))
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i}: widths differ"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} col {j}: {u} vs {v}\n{x}\n{y}"
            elif u != v:
                return False, f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
    return True, ""
