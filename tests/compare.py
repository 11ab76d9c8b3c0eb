"""Order-free comparison of result rows with a relative tolerance on doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict(recursive=False).items()))
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isinf(v):
            return (1, "inf" if v > 0 else "-inf")
        return (2, f"{v:.6e}" if v else "0")
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, repr(v))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalize(rows: Iterable[Sequence]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9, label: str = "") -> None:
    """Multiset equality of rows, doubles compared with relative tolerance ``rel``."""
    a = sorted(normalize(actual), key=lambda r: tuple(_key(v) for v in r))
    e = sorted(normalize(expected), key=lambda r: tuple(_key(v) for v in r))
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, rel), f"{label}: row {i} differs\n  got      {x}\n  expected {y}"
