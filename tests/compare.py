"""Order-free comparison of result rows, tolerant to float rounding."""

from __future__ import annotations

import math
from collections import Counter
from typing import Any


def norm(v: Any) -> Any:
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict(recursive=False).values())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(rel) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
