"""Compare a Spark result with rows from another engine: same multiset of rows, doubles to a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def same_rows(a: list[tuple], b: list[tuple], digits: int = 6) -> tuple[bool, str]:
    ca = Counter(tuple(_norm(x, digits) for x in r) for r in a)
    cb = Counter(tuple(_norm(x, digits) for x in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return False, f"rows {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"
