"""The forecast against a plain-Python statement of its rules on random small panels.

Panels and calendars are generated for the test: up to three series over the six weeks before
an anchor, with missing days, null values and holiday factors around the anchor.
"""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monthcast.operators.forecast import month_end_forecast
from tests.compare import assert_same_rows


def brute_force(rows, factors, anchor):
    def h(d):
        return factors.get(d, 1.0)

    end = anchor.replace(day=calendar.monthrange(anchor.year, anchor.month)[1])
    out = [(d, None, "Actual", s, 0.0 if v is None else v) for d, s, v in rows
           if d.year == anchor.year and d.month == anchor.month and d <= anchor]
    day = anchor + dt.timedelta(days=1)
    while day <= end:
        src = next(anchor - dt.timedelta(days=k) for k in range(7) if (anchor - dt.timedelta(days=k)).weekday() == day.weekday())
        on_src = [(s, v) for d, s, v in rows if d == src]
        if not on_src:
            out.append((day, None, "Forecast", None, 0.0))
        for s, v in on_src:
            out.append((day, src, "Forecast", s, 0.0 if v is None else v * (h(day) / h(src))))
        day += dt.timedelta(days=1)
    return out


@st.composite
def panels(draw):
    anchor = draw(st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2026, 12, 31)))
    series = ["A", "B", "C"][: draw(st.integers(1, 3))]
    rows = [(anchor, series[0], 10.0)]
    for back in range(1, 42):
        for s in series:
            if draw(st.booleans()):
                value = draw(st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: c / 100)))
                rows.append((anchor - dt.timedelta(days=back), s, value))
    factor_days = draw(st.lists(st.integers(-8, 31), max_size=6, unique=True))
    factors = {anchor + dt.timedelta(days=k): draw(st.sampled_from([0.5, 0.7, 0.85, 1.25])) for k in factor_days}
    return anchor, rows, factors


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=panels())
def test_forecast_matches_rules(spark, case):
    anchor, rows, factors = case
    panel = spark.createDataFrame(rows, "CREATED_DAY date, SERIES string, M double")
    cal = spark.createDataFrame([(d, "generated", f, 1.0 / f) for d, f in factors.items()],
                                "DAY_DATE date, DAY_COMMENTS string, SOFTENER double, MAGNIFIER double")
    got = month_end_forecast(panel, cal, anchor, ["SERIES"], ["M"]).collect()
    assert_same_rows(got, brute_force(rows, factors, anchor))
