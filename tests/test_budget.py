"""The month start forecast: better than the weekly repeat, complete, and blind to what came later."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from monthcast.plans.budget import month_start_forecast
from tests.compare import assert_same_rows


def test_forecast_beats_the_repeat(spark, tables_dir):
    rows = month_start_forecast(spark, tables_dir).collect()
    known = [r for r in rows if r["ACTUAL"] is not None]
    errors = [sum(abs(r[c] - r["ACTUAL"]) for r in known) for c in ("FORECAST", "REPEAT")]
    assert known and errors[0] <= 0.9 * errors[1]
    assert len({(r["DAY_DATE"], r["VERTICAL"]) for r in rows}) == len(rows) and all(r["FORECAST"] is not None for r in rows)


def test_later_rows_change_no_earlier_forecast(spark, tables_dir, tmp_path):
    cut, columns = dt.datetime(2026, 6, 1, 6, tzinfo=dt.timezone.utc), ["DAY_DATE", "VERTICAL", "FORECAST", "REPEAT"]
    spark.read.parquet(os.path.join(tables_dir, "exec_report.parquet")).where(F.col("loaded_at") < F.lit(cut)).write.parquet(str(tmp_path / "exec_report.parquet"))
    spark.read.parquet(os.path.join(tables_dir, "holiday_calendar.parquet")).write.parquet(str(tmp_path / "holiday_calendar.parquet"))
    whole, earlier = (month_start_forecast(spark, d).where("DAY_DATE < '2026-06-01'").select(columns) for d in (tables_dir, str(tmp_path)))
    assert_same_rows(whole.collect(), earlier.collect())
