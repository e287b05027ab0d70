"""Result comparison for tests: rows as multisets, doubles to a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return ("v", v)


def _sort_key(row):
    return tuple((str(type(x[1])), str(x[1]) if not isinstance(x[1], float) else f"{x[1]:.6g}") if x[1] is not None
                 else ("", "") for x in row)


def _close(a, b, rel):
    if a[0] != "f" or b[0] != "f":
        if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
            return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
        return a == b
    x, y = a[1], b[1]
    if x is None or y is None:
        return x is y
    if math.isnan(x) and math.isnan(y):
        return True
    return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)


def rows_equal(left, right, rel=1e-9):
    """(ok, message): compare two lists of tuples as multisets."""
    a = sorted([tuple(_norm(v) if v is not None else ("v", None) for v in r) for r in left], key=_sort_key)
    b = sorted([tuple(_norm(v) if v is not None else ("v", None) for v in r) for r in right], key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {i} differs:\n  {x}\n  {y}"
    return True, ""
