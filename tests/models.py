"""Plain-Python models of the ordered folds, used as brute-force expectations in tests."""

from __future__ import annotations

import math
from collections import defaultdict

SEC = 1_000_000


def _valid(t) -> bool:
    return t is not None and not (isinstance(t, float) and math.isnan(t))


def rise_alerts(rows, hold_us=SEC):
    """rows: (key, ts_us, tie, value). Returns sorted (key, fire_us)."""
    by_key = defaultdict(list)
    for k, t, tie, v in rows:
        if _valid(v):
            by_key[k].append((t, tie, v))
    out = []
    for k, rs in by_key.items():
        rs.sort()
        prev, pending = None, None
        for t, _, v in rs:
            if pending is not None and pending <= t:
                out.append((k, pending))
                pending = None
            if prev is not None:
                if v > prev and pending is None:
                    pending = t + hold_us
                elif v < prev:
                    pending = None
            prev = v
        if pending is not None:
            out.append((k, pending))
    return sorted(out)


def periodic_mean(rows, delay_us=10 * SEC):
    """rows: (key, ts_us, tie, value). Returns sorted (key, fire_us, mean or None)."""
    by_key = defaultdict(list)
    for k, t, tie, v in rows:
        by_key[k].append((t, tie, v))
    out = []
    for k, rs in by_key.items():
        rs.sort()
        s, c, pending = 0.0, 0, None
        for t, _, v in rs:
            if pending is not None and pending <= t:
                out.append((k, pending, s / c if c else None))
                pending = None
            if pending is None:
                pending = t + delay_us
            if _valid(v):
                s += v
                c += 1
        if pending is not None:
            out.append((k, pending, s / c if c else None))
    return sorted(out, key=lambda r: (r[0], r[1]))
