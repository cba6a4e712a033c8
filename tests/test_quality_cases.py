"""Hand-computed cases for the completeness gate, validation and history checks (made-up panels)."""

from __future__ import annotations

import datetime as dt

import pytest

from monthcast.operators.holidays import empty_factors
from monthcast.operators.quality import (
    check_history,
    completeness_by_key,
    completeness_gate,
    completeness_history,
    validate_panel,
)

T = dt.date(2026, 3, 26)  # a Thursday
BASE = [T - dt.timedelta(days=7 * k) for k in range(1, 5)]

# Latest total and four earlier same-weekday totals per measure, with the expected grade.
GATE_CASES = {
    "M_EQUAL": (100, [100, 100, 100, 100], None, "PASS"),
    "M_030": (70, [100, 110, 120, 130], 0.30, "PASS"),
    "M_040": (60, [100, 110, 120, 130], 0.40, "WARN"),
    "M_060": (40, [100, 110, 120, 130], 0.60, "FAIL"),
    "M_NEAR": (100, [101, 300, 300, 300], 1 / 101, "PASS"),
    "M_SPIKE": (100, [90, 95, 99, 300], 2 / 3, "FAIL"),
}


def gate_panel(spark):
    names = list(GATE_CASES)
    rows = [(T, *[float(GATE_CASES[m][0]) for m in names])]
    for i, day in enumerate(BASE):
        rows.append((day, *[float(GATE_CASES[m][1][i]) for m in names]))
    schema = "CREATED_DAY date, " + ", ".join(f"{m} double" for m in names)
    return spark.createDataFrame(rows, schema), names


def test_gate_grades_and_inclusive_bounds(spark):
    panel, names = gate_panel(spark)
    got = {r.subject: (r.status, r.value) for r in completeness_gate(panel, empty_factors(spark), T, names).collect()}
    for m, (_, _, value, status) in GATE_CASES.items():
        assert got[m][0] == status, m
        assert got[m][1] == (None if value is None else pytest.approx(value)), m


def test_no_baseline_day(spark):
    panel = spark.createDataFrame([(T, 100.0)], "CREATED_DAY date, M double")
    row = completeness_gate(panel, empty_factors(spark), T, ["M"]).first()
    assert (row.status, row.value) == ("NO_BASELINE", None)


def test_holiday_anchor_is_normalized(spark):
    rows = [(T, 50.0)] + [(d, 100.0) for d in BASE]
    panel = spark.createDataFrame(rows, "CREATED_DAY date, M double")
    factors = spark.createDataFrame([(T, "made-up holiday", 0.5, 2.0)],
                                    "DAY_DATE date, DAY_COMMENTS string, SOFTENER double, MAGNIFIER double")
    normalized = completeness_gate(panel, factors, T, ["M"]).first()
    plain = completeness_gate(panel, None, T, ["M"], check="completeness_raw").first()
    assert (normalized.status, normalized.value) == ("PASS", None)
    assert (plain.check, plain.status, plain.value) == ("completeness_raw", "WARN", pytest.approx(0.5))


def test_zero_baseline_with_positive_delta_fails(spark):
    rows = [(T, -5.0), (BASE[0], 0.0)]
    panel = spark.createDataFrame(rows, "CREATED_DAY date, M double")
    row = completeness_gate(panel, None, T, ["M"]).first()
    assert (row.status, row.value) == ("FAIL", None)


def test_gate_by_key_counts_absent_days_as_zero(spark):
    rows = [(T, "A", 100.0), (BASE[0], "A", 100.0), (BASE[1], "A", 100.0),
            (T, "B", -10.0), (BASE[0], "B", -20.0),
            (BASE[0], "C", 50.0)]
    panel = spark.createDataFrame(rows, "CREATED_DAY date, VERTICAL string, M double")
    got = {r.VERTICAL: (r.STATUS, r.SHORTFALL) for r in completeness_by_key(panel, None, T, ["M"]).collect()}
    assert got["A"] == ("PASS", None)
    assert got["B"] == ("FAIL", None)  # a day without B totals 0, so the delta is 10 over a zero baseline
    assert got["C"] == ("FAIL", pytest.approx(1.0))


def test_history_grades_every_day(spark):
    rows = [(T - dt.timedelta(days=7 * k), v) for k, v in enumerate([40.0, 100.0, 100.0, 100.0, 100.0, 100.0])]
    panel = spark.createDataFrame(rows, "CREATED_DAY date, M double")
    got = {r.DAY: (r.STATUS, r.SHORTFALL) for r in completeness_history(panel, None, ["M"]).collect()}
    assert got[T] == ("FAIL", pytest.approx(0.6))
    assert got[T - dt.timedelta(days=35)] == ("NO_BASELINE", None)
    assert got[T - dt.timedelta(days=7)] == ("PASS", None)


def test_validation_findings(spark):
    # Made-up extract: a null dimension value, a text measure with one non-number, one bad date.
    rows = [("2026-03-01", None, "1.5"), ("2026-03-02", "x", "abc"), ("2026-02-30", "y", None)]
    panel = spark.createDataFrame(rows, "CREATED_DAY string, VERTICAL string, CLICK_COST string")
    got = {(r.check, r.subject): (r.status, r.value)
           for r in validate_panel(panel, "created_day", ["VERTICAL", "MEDIA_CHANNEL"], ["CLICK_COST", "LEAD_COST"]).collect()}
    assert got[("row_floor", "*")] == ("PASS", 3.0)
    assert got[("dimension", "VERTICAL")] == ("WARN", 1.0)
    assert got[("dimension", "MEDIA_CHANNEL")] == ("FAIL", None)
    assert got[("measure", "CLICK_COST")] == ("WARN", 1.0)
    assert got[("measure", "LEAD_COST")] == ("FAIL", None)
    assert got[("date", "created_day")] == ("FAIL", 1.0)


def test_row_floor_fails_on_one_row(spark):
    panel = spark.createDataFrame([(T, 1.0)], "CREATED_DAY date, M double")
    got = {r.check: r.status for r in validate_panel(panel, "CREATED_DAY", [], ["M"]).collect()}
    assert got["row_floor"] == "FAIL"


def test_history_sufficiency_on_day_three(spark):
    anchor = dt.date(2026, 3, 3)
    six = spark.createDataFrame([(anchor - dt.timedelta(days=i), 1.0) for i in range(6)], "CREATED_DAY date, M double")
    seven = spark.createDataFrame([(anchor - dt.timedelta(days=i), 1.0) for i in range(7)], "CREATED_DAY date, M double")
    assert check_history(six).first().status == "FAIL"
    assert check_history(seven).first().status == "PASS"
    assert check_history(six.limit(0)).first().asDict() == {"check": "history", "subject": "CREATED_DAY",
                                                            "status": "FAIL", "value": 0.0}
