"""Readers and small operators: calendar files, user SQL, column conforming, single checks."""

from __future__ import annotations

import datetime as dt

import pytest

from monthcast.operators.extract import conform_columns, sort_extract, with_weekday
from monthcast.operators.quality import check_dates, check_dimensions, check_measures, check_row_floor
from monthcast.sources.calendar import read_holiday_calendar
from monthcast.sources.tables import sql_source


def test_calendar_text_and_csv_files(spark, tmp_path):
    # Made-up calendar files in both accepted layouts.
    txt = tmp_path / "calendar.txt"
    txt.write_text("DAY_DATE\tDAY_COMMENTS\tHOLIDAY_PCT_MODIFIER\n5/25/2026\tWeekend, long\t0.7\n07/04/2026\tSummer\t0.5\n")
    csv = tmp_path / "calendar.csv"
    csv.write_text('DAY_DATE,DAY_COMMENTS,HOLIDAY_PCT_MODIFIER\n5/25/2026,"Weekend, long",0.7\n7/4/2026,Summer,\n')
    a = sorted(tuple(r) for r in read_holiday_calendar(spark, str(txt)).collect())
    b = sorted(tuple(r) for r in read_holiday_calendar(spark, str(csv)).collect())
    assert a == [("07/04/2026", "Summer", 0.5), ("5/25/2026", "Weekend, long", 0.7)]
    assert b == [("5/25/2026", "Weekend, long", 0.7), ("7/4/2026", "Summer", None)]
    with pytest.raises(ValueError):
        read_holiday_calendar(spark, str(tmp_path / "calendar.json"))


def test_sql_source_with_arguments(spark):
    spark.createDataFrame([("2026-03-01", "a", 1.0), ("2026-03-02", "b", 2.0)], "d string, v string, m double") \
        .createOrReplaceTempView("made_up_extract")
    df = sql_source(spark, "SELECT d AS created_day, v AS vertical, m FROM made_up_extract WHERE m > :lo", {"lo": 1.5})
    conformed = with_weekday(conform_columns(df, "created_day"))
    row = conformed.first()
    assert conformed.columns == ["DAY_DATE", "VERTICAL", "M", "DOW"]
    assert (row.DAY_DATE, row.DOW) == (dt.date(2026, 3, 2), 0)
    assert [r.VERTICAL for r in sort_extract(conformed, ["VERTICAL"], "DAY_DATE").collect()] == ["b"]


def test_single_checks(spark):
    panel = spark.createDataFrame([("2026-03-01", None, 1.0)], "CREATED_DAY string, VERTICAL string, M double")
    assert check_row_floor(panel).first().status == "FAIL"
    assert [r.status for r in check_dimensions(panel, ["VERTICAL", "X"]).collect()] == ["WARN", "FAIL"]
    assert [r.status for r in check_measures(panel, ["M", "Y"]).collect()] == ["PASS", "FAIL"]
    assert check_dates(panel, "CREATED_DAY").first().status == "PASS"
    assert check_dates(panel, "NOPE").first().status == "FAIL"
