"""Stops, failed writes, moved run days and unusual input: nothing is lost, counted twice or let through."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.functions.dates import parse_iso_day
from monthcast.operators.holidays import load_holiday_calendar
from monthcast.operators.snapshots import read_snapshot_table, replace_snapshot, stamp_snapshot
from monthcast.plans.daily import forecast_facts
from monthcast.plans.common import ForecastSpec
from monthcast.plans.run import run_gated_forecast
from monthcast.sources.calendar import read_holiday_calendar
from monthcast.sources.tables import read_control_totals
from monthcast.streaming import jobs
from tests.compare import assert_same_rows
from tests.test_sinks import LAST, calendar, empty_snapshots, made_up_facts, ts


def test_stream_keeps_rows_that_arrive_around_their_run_day(spark, tmp_path):
    facts, factors = made_up_facts(spark), calendar(spark).factors
    source, out, ckpt = (str(tmp_path / x) for x in ("arrivals", "out", "ckpt"))
    is_search = F.col("media_channel") == "Search"
    # The first run day is the newest day itself: its rows are not in that run's window yet.
    for run, part in ((LAST, facts.where(is_search)), (LAST + dt.timedelta(days=1), facts.where(~is_search))):
        part.coalesce(1).write.mode("append").parquet(source)
        streamed = jobs.run_month_end_forecast(jobs.fact_stream(spark, source), factors, run, out, ckpt)
    batch, _ = forecast_facts(facts, factors, LAST + dt.timedelta(days=1))
    assert_same_rows(streamed.select(*batch.columns).collect(), batch.collect())


def test_an_inexact_date_column_does_not_skip_the_gate(spark, tmp_path):
    path, run = str(tmp_path / "snapshots"), LAST + dt.timedelta(days=1)
    empty_snapshots(spark, path)
    result = run_gated_forecast(
        spark, made_up_facts(spark, short_last_day=True), calendar(spark), run, ts(run, 6), path, str(tmp_path / "findings"),
        ForecastSpec(date_col="created_day"),
    )
    checks = {r["check"] for r in result.findings.where("status = 'FAIL'").collect()}
    assert not result.published and {"date", "completeness"} <= checks
    assert read_snapshot_table(spark, path).count() == 0


def test_a_failing_forecast_leaves_the_old_upload(spark, tmp_path):
    path, day = str(tmp_path / "snapshots"), dt.date(2026, 3, 20)
    rows = stamp_snapshot(spark.range(3).select(F.col("id").cast("double").alias("CALL_COST")), ts(day, 6))
    replace_snapshot(rows, path, day)
    with pytest.raises(Exception, match="broken on purpose"):
        replace_snapshot(rows.withColumn("CALL_COST", F.raise_error(F.lit("broken on purpose")).cast("double")), path, day)
    assert spark.read.parquet(path).count() == 3


def test_days_factors_and_totals_as_text(spark, tmp_path):
    days = spark.createDataFrame([("2026-03-01\n",), ("2026-03-01",)], "d string").select(parse_iso_day(F.col("d"))).collect()
    assert [r[0] for r in days] == [None, dt.date(2026, 3, 1)]
    (tmp_path / "calendar.csv").write_text("day_date,day_comments,holiday_pct_modifier\n3/2/2026,a,50%\n3/3/2026,b,0.5\n3/4/2026,c,\n")
    loaded = load_holiday_calendar(read_holiday_calendar(spark, str(tmp_path / "calendar.csv")))
    assert [r["REASON"] for r in loaded.quarantine.collect()] == ["bad_factor"]
    assert sorted(r["SOFTENER"] for r in loaded.factors.collect()) == [0.5, 1.0]
    header = "vertical,target_month,lead_revenue,lead_cost,click_revenue,click_cost,call_revenue,call_cost"
    (tmp_path / "totals.csv").write_text(f"{header}\nHome,2026-03,6,5,4,3,2,1\n")
    total = read_control_totals(spark, str(tmp_path / "totals.csv")).first()
    assert (total["vertical"], total["call_cost"], total["lead_revenue"]) == ("Home", 1.0, 6.0)
