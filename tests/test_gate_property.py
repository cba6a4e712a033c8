"""The completeness gate against a plain-Python statement of its rules on random panels.

The panels are generated for the test: several rows per day on the anchor's weekday and other
weekdays, random holiday factors, negative and zero amounts included.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monthcast.operators.quality import completeness_gate

ANCHOR = dt.date(2026, 4, 23)


def rules(rows, factors):
    """Per measure: (status, value) from the rows of the anchor's weekday up to the anchor."""
    totals: dict[dt.date, Decimal] = {}
    for day, value in rows:
        if day.weekday() == ANCHOR.weekday() and day <= ANCHOR:
            totals[day] = totals.get(day, Decimal(0)) + (Decimal(str(value)) if value is not None else Decimal(0))
    norm = {d: float(t) / factors.get(d, 1.0) for d, t in totals.items()}
    latest = norm[ANCHOR]
    base = [v for d, v in norm.items() if d < ANCHOR]
    if not base:
        return "NO_BASELINE", None
    deltas = [b - latest for b in base if b - latest > 0]
    if not deltas:
        return "PASS", None
    d = min(deltas)
    if latest + d == 0:
        return "FAIL", None
    ratio = abs(d / (latest + d))
    return ("FAIL" if ratio >= 0.6 else "WARN" if ratio >= 0.4 else "PASS"), ratio


@st.composite
def panels(draw):
    rows = [(ANCHOR, draw(st.integers(-100, 1000)) / 4)]
    for back in range(1, 36):
        for _ in range(draw(st.integers(0, 2))):
            rows.append((ANCHOR - dt.timedelta(days=back), draw(st.one_of(st.none(), st.integers(-100, 1000).map(lambda c: c / 4)))))
    days = draw(st.lists(st.sampled_from([ANCHOR - dt.timedelta(days=7 * k) for k in range(5)]), unique=True, max_size=3))
    factors = {d: draw(st.sampled_from([0.5, 0.8, 1.2])) for d in days}
    return rows, factors


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=panels())
def test_gate_matches_rules(spark, case):
    rows, factors = case
    panel = spark.createDataFrame(rows, "CREATED_DAY date, M double")
    cal = spark.createDataFrame([(d, "generated", f, 1.0 / f) for d, f in factors.items()],
                                "DAY_DATE date, DAY_COMMENTS string, SOFTENER double, MAGNIFIER double")
    got = completeness_gate(panel, cal, ANCHOR, ["M"]).first()
    status, value = rules(rows, factors)
    assert got.status == status
    if value is None:
        assert got.value is None
    else:
        assert abs(got.value - value) <= 1e-9 * max(1.0, abs(value))
