"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    return ("s", v)


def _key(row):
    return tuple((t, round(x, 6) if t == "n" and math.isfinite(x) else x) if x is not None else ("", "") for t, x in row)


def assert_same_rows(spark_rows, duck_rows, rel_tol=1e-9, abs_tol=1e-9, ordered=False):
    """Both sides hold the same multiset of rows (in order when ``ordered``); numbers match
    within a relative tolerance, everything else exactly."""
    a = [tuple(_norm(v) if v is not None else None for v in r) for r in spark_rows]
    b = [tuple(_norm(v) if v is not None else None for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: repr(_key([x if x is not None else ("", None) for x in r])))
        b = sorted(b, key=lambda r: repr(_key([x if x is not None else ("", None) for x in r])))
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(ra, rb)):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {j}: {x} vs {y}\n{ra}\n{rb}"
            elif x[0] == "n" and y[0] == "n":
                assert math.isclose(x[1], y[1], rel_tol=rel_tol, abs_tol=abs_tol), f"row {i} col {j}: {x} vs {y}\n{ra}\n{rb}"
            else:
                assert x == y, f"row {i} col {j}: {x} vs {y}\n{ra}\n{rb}"
