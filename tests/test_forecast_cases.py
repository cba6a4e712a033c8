"""Hand-computed cases for the forecast: month positions, holiday mapping and missing weekdays.

The panel and calendar are made up for the tests. Every day of one series is worth 100 times its
holiday factor, so every forecast must equal 100 times the factor of the day it forecasts.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.operators.forecast import month_end_forecast, time_params
from monthcast.operators.holidays import empty_factors

D = dt.date

# A small holiday calendar for the tests: day and share of normal demand.
FACTORS = {D(2025, 4, 10): 0.8, D(2025, 4, 21): 0.6, D(2025, 4, 29): 0.9, D(2025, 5, 1): 0.4, D(2025, 5, 13): 0.6, D(2025, 5, 29): 0.8}


def factors_df(spark):
    rows = [(d, "test holiday", f, 1.0 / f) for d, f in FACTORS.items()]
    return spark.createDataFrame(rows, "DAY_DATE date, DAY_COMMENTS string, SOFTENER double, MAGNIFIER double")


def panel_df(spark, anchor: dt.date, days: int = 32, value=lambda d: 100.0 * FACTORS.get(d, 1.0)):
    rows = [(anchor - dt.timedelta(days=i), "S", value(anchor - dt.timedelta(days=i))) for i in range(days)]
    return spark.createDataFrame(rows, "CREATED_DAY date, SERIES string, M double")


def summary(df):
    rows = df.collect()
    act = [r for r in rows if r.RECORD_TYPE == "Actual"]
    fc = [r for r in rows if r.RECORD_TYPE == "Forecast"]
    return len(act), round(sum(r.M for r in act), 6), len(fc), round(sum(r.M for r in fc), 6), rows


@pytest.mark.parametrize(
    "anchor, case, actual_rows, actual_sum, forecast_rows, forecast_sum",
    [
        (D(2025, 4, 14), "mid_month", 14, 1380, 16, 1550),
        (D(2025, 4, 29), "mid_month", 29, 2830, 1, 100),
        (D(2025, 4, 30), "EOM", 30, 2930, 0, 0),
        (D(2025, 5, 1), "mid_month", 1, 40, 30, 2940),
        (D(2025, 5, 2), "first_7_days", 2, 140, 29, 2840),
    ],
)
def test_month_positions(spark, anchor, case, actual_rows, actual_sum, forecast_rows, forecast_sum):
    panel = panel_df(spark, anchor)
    out = month_end_forecast(panel, factors_df(spark), anchor, ["SERIES"], ["M"])
    n_act, s_act, n_fc, s_fc, rows = summary(out)
    assert (n_act, s_act, n_fc, s_fc) == (actual_rows, actual_sum, forecast_rows, forecast_sum)
    for r in rows:
        if r.RECORD_TYPE == "Forecast":
            assert r.M == pytest.approx(100.0 * FACTORS.get(r.DAY_DATE, 1.0))
            assert anchor - dt.timedelta(days=6) <= r.MAPPED_FROM <= anchor
            assert r.MAPPED_FROM.weekday() == r.DAY_DATE.weekday()
        else:
            assert r.MAPPED_FROM is None and r.DAY_DATE.month == anchor.month
    assert time_params(panel).first()["CASE"] == case


def test_holiday_anchor_as_written_scales_the_anchor_actual(spark):
    anchor = D(2025, 4, 29)
    out = month_end_forecast(panel_df(spark, anchor), factors_df(spark), anchor, ["SERIES"], ["M"],
                             soften_anchor_day=True)
    n_act, s_act, n_fc, s_fc, _ = summary(out)
    assert (n_act, s_act, n_fc, s_fc) == (29, 2821, 1, 100)


def test_source_week_across_months_restores_holiday_source(spark):
    anchor = D(2025, 5, 2)
    out = month_end_forecast(panel_df(spark, anchor), factors_df(spark), anchor, ["SERIES"], ["M"])
    row = out.where(F.col("DAY_DATE") == F.lit(D(2025, 5, 13))).first()
    assert row.MAPPED_FROM == D(2025, 4, 29)
    assert row.M == pytest.approx(90 * 0.6 / 0.9)


def test_leap_february(spark):
    for anchor, forecast_days, case in [(D(2020, 2, 28), 1, "mid_month"), (D(2020, 2, 29), 0, "EOM")]:
        panel = panel_df(spark, anchor, value=lambda d: 1.0)
        out = month_end_forecast(panel, empty_factors(spark), anchor, ["SERIES"], ["M"])
        assert out.where(F.col("RECORD_TYPE") == "Forecast").count() == forecast_days
        params = time_params(panel).first()
        assert (params.CASE, params.DAYS_IN_MONTH, params.DAYS_LEFT) == (case, 29, forecast_days)


def test_weekday_missing_from_last_week_gives_one_zero_row_per_day(spark):
    anchor = D(2026, 3, 12)  # a Thursday; the last week lacks its Monday (2026-03-09)
    rows = [(anchor - dt.timedelta(days=i), s, 10.0) for i in range(7) for s in ("A", "B")
            if (anchor - dt.timedelta(days=i)).weekday() != 0]
    panel = spark.createDataFrame(rows, "CREATED_DAY date, SERIES string, M double")
    out = month_end_forecast(panel, empty_factors(spark), anchor, ["SERIES"], ["M"])
    mondays = out.where(F.dayofweek("DAY_DATE") == 2).collect()
    assert sorted(r.DAY_DATE for r in mondays) == [D(2026, 3, 16), D(2026, 3, 23), D(2026, 3, 30)]
    assert all(r.SERIES is None and r.MAPPED_FROM is None and r.M == 0.0 for r in mondays)
    others = out.where((F.col("RECORD_TYPE") == "Forecast") & (F.dayofweek("DAY_DATE") != 2))
    assert others.where(F.col("SERIES").isNull()).count() == 0
    assert others.count() == 2 * (19 - 3)


def test_series_missing_only_its_own_source_day_gets_no_row(spark):
    anchor = D(2026, 3, 12)
    rows = [(anchor - dt.timedelta(days=i), "A", 1.0) for i in range(7)]
    rows += [(anchor - dt.timedelta(days=i), "B", 1.0) for i in range(1, 7)]  # B has no row on the anchor
    panel = spark.createDataFrame(rows, "CREATED_DAY date, SERIES string, M double")
    out = month_end_forecast(panel, empty_factors(spark), anchor, ["SERIES"], ["M"])
    thursdays = out.where((F.col("RECORD_TYPE") == "Forecast") & (F.dayofweek("DAY_DATE") == 5)).collect()
    assert sorted({r.SERIES for r in thursdays}) == ["A"]


def test_null_measure_on_source_day_forecasts_zero(spark):
    anchor = D(2026, 3, 12)
    rows = [(anchor - dt.timedelta(days=i), "A", None if i == 0 else 5.0) for i in range(7)]
    panel = spark.createDataFrame(rows, "CREATED_DAY date, SERIES string, M double")
    out = month_end_forecast(panel, empty_factors(spark), anchor, ["SERIES"], ["M"])
    values = {r.DAY_DATE: r.M for r in out.collect()}
    assert values[D(2026, 3, 19)] == 0.0 and values[anchor] == 0.0 and values[D(2026, 3, 13)] == 5.0


def test_no_dimensions_and_empty_panel(spark):
    anchor = D(2026, 3, 30)
    panel = spark.createDataFrame([(anchor, 3.0), (anchor - dt.timedelta(days=6), 2.0)], "CREATED_DAY date, M double")
    out = month_end_forecast(panel, empty_factors(spark), anchor, [], ["M"])
    assert sorted((r.DAY_DATE, r.M) for r in out.collect())[-1] == (D(2026, 3, 31), 2.0)
    empty = month_end_forecast(panel.limit(0), empty_factors(spark), None, [], ["M"])
    assert empty.count() == 0 and empty.columns == ["DAY_DATE", "MAPPED_FROM", "RECORD_TYPE", "M"]


def test_scaling_input_scales_output_and_dense_panel_row_count(spark):
    anchor = D(2025, 4, 14)
    series = ["S1", "S2", "S3"]
    rows = [(anchor - dt.timedelta(days=i), s, 10.0 + i + k) for i in range(40) for k, s in enumerate(series)]
    panel = spark.createDataFrame(rows, "CREATED_DAY date, SERIES string, M double")
    doubled = spark.createDataFrame([(d, s, 2 * v) for d, s, v in rows], "CREATED_DAY date, SERIES string, M double")
    one = {(r.DAY_DATE, r.SERIES): r.M for r in month_end_forecast(panel, factors_df(spark), anchor, ["SERIES"], ["M"]).collect()}
    two = {(r.DAY_DATE, r.SERIES): r.M for r in month_end_forecast(doubled, factors_df(spark), anchor, ["SERIES"], ["M"]).collect()}
    assert len(one) == len(series) * 30
    assert one.keys() == two.keys()
    assert all(two[k] == pytest.approx(2 * one[k]) for k in one)
