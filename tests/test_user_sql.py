"""Forecasts from queries with columns of their own, control files, and reports on the gate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.operators.extract import daily_rollup, select_facts
from monthcast.operators.quality import completeness_gate, shortfall_by_key
from monthcast.operators.snapshots import read_upload_day
from monthcast.plans import gate
from monthcast.plans.common import ForecastSpec
from monthcast.plans.run import panel_of_spec, shared_rollup, usable_roles
from monthcast.plans.user_sql import run_sql_forecast
from monthcast.sources.tables import read_control_file
from tests.compare import assert_same_rows
from tests.test_sinks import LAST, calendar, made_up_facts, ts

RUN = LAST + dt.timedelta(days=1)
SPEC = ForecastSpec(dimensions=["SHOP", "GRÖSSE"], measures=["UNITS", "PRICE"], date_col="SOLD ON", name="shops")


def shop_result(spark, **columns):
    """A made-up query result: one row per day and shop, under names the package does not know."""
    days = spark.range(32).select(F.date_sub(F.lit(RUN), F.col("id").cast("int") + 1).alias("sold on"))
    base = {"shop": F.lit("a.b"), "gröSSe": F.lit(None), "units": F.lit(5), "price": F.lit("2.5"), "unused": F.lit(1)}
    return days.select("*", *[c.alias(n) for n, c in (base | columns).items() if c is not None])


def forecast(spark, tmp_path, result, spec=SPEC, run_ts=ts(RUN, 6)):
    return run_sql_forecast(result, spec, calendar(spark), RUN, run_ts, str(tmp_path / "shops"), str(tmp_path / "findings"))


def test_any_column_names_are_forecast_and_text_measures_warn(spark, tmp_path):
    run = forecast(spark, tmp_path, shop_result(spark))
    found = {(r["check"], r["subject"]): r["status"] for r in run.findings.collect()}
    assert run.published and found["measure", "PRICE"] == "WARN" and found["dimension", "GRÖSSE"] == "WARN" and found["measure", "UNITS"] == "PASS"
    rows = {r["DAY_DATE"]: r for r in run.snapshot.collect()}
    assert len(rows) == 31 and rows[dt.date(2026, 3, 31)]["PRICE"] == 2.5 and rows[dt.date(2026, 3, 31)]["SHOP"] == "a.b"
    # Another upload day is kept, the same one replaced.
    forecast(spark, tmp_path, shop_result(spark, units=F.lit(7)), run_ts=ts(RUN + dt.timedelta(days=1), 6))
    forecast(spark, tmp_path, shop_result(spark, units=F.lit(8)), run_ts=ts(RUN, 9))
    units = [{r["UNITS"] for r in read_upload_day(spark, str(tmp_path / "shops"), RUN + dt.timedelta(days=k)).collect() if r["DAY_DATE"] > dt.date(2026, 3, 2)} for k in (0, 1)]
    assert units == [{8.0}, {7.0}]


@pytest.mark.parametrize("column, check", [("units", "measure"), ("shop", "dimension"), ("sold on", "date")])
def test_a_missing_or_repeated_column_blocks(spark, tmp_path, column, check):
    missing = shop_result(spark).drop(column)
    for result in (missing, shop_result(spark).select("*", F.col(f"`{column}`").alias(column.title()))):
        run = forecast(spark, tmp_path, result)
        failed = {(r["check"], r["subject"]) for r in run.findings.where("status = 'FAIL'").collect()}
        assert not run.published and run.snapshot.count() == 0 and (check, column.upper()) in failed


def test_declared_names_must_match_exactly_and_have_one_role(spark, tmp_path):
    lower = ForecastSpec(dimensions=["shop"], measures=["UNITS"], date_col="SOLD ON")
    assert not forecast(spark, tmp_path, shop_result(spark), lower).published
    for names in (["SHOP", "UNITS"], ["DAY_DATE"]):
        with pytest.raises(ValueError, match="one role"):
            forecast(spark, tmp_path, shop_result(spark), ForecastSpec(dimensions=names, measures=["UNITS"], date_col="SOLD ON"))


def test_control_file_is_read_by_header(spark, tmp_path):
    schema, path = StructType().add("SHOP", LongType()).add("UNITS", DoubleType()), tmp_path / "control.csv"
    path.write_text("NOTE,UNITS,SHOP\nx,1.5,7\ny,,8\n")
    assert sorted(map(tuple, read_control_file(spark, str(path), schema).collect())) == [(7, 1.5), (8, None)]
    path.write_text("UNITS,NOTE\n1.5,7\n")
    with pytest.raises(ValueError, match="no column SHOP"):
        read_control_file(spark, str(path), schema)
    path.write_text("SHOP,UNITS\n7,many\n")
    with pytest.raises(Exception, match="UNITS is not a double: many"):
        read_control_file(spark, str(path), schema).collect()


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warehouse")
    made_up_facts(spark, short_last_day=True).write.parquet(str(path / "exec_report.parquet"))
    raw = spark.createDataFrame([("3/2/2026", "made-up holiday", 0.5)], "day_date string, day_comments string, holiday_pct_modifier double")
    raw.write.parquet(str(path / "holiday_calendar.parquet"))
    return str(path)


def test_missing_amounts_add_up_to_the_shortfall(spark, warehouse):
    panel = daily_rollup(select_facts(spark.read.parquet(f"{warehouse}/exec_report.parquet"), RUN), ["CAMPAIGN_ID"], PANEL_MEASURES)
    factors = calendar(spark).factors
    graded = {r["subject"]: r for r in completeness_gate(panel, factors, LAST, PANEL_MEASURES).collect()}
    rows = shortfall_by_key(panel, factors, LAST, PANEL_MEASURES, "CAMPAIGN_ID").collect()
    short = {m for m, r in graded.items() if r["status"] in ("WARN", "FAIL")}
    assert {r["MEASURE"] for r in rows} == short == {"CLICK_REVENUE"}
    assert sum(r["SHARE"] for r in rows) == pytest.approx(1)
    base = sum(r["BASELINE_VALUE"] for r in rows)
    assert sum(r["MISSING"] for r in rows) / base == pytest.approx(graded["CLICK_REVENUE"]["value"])


def test_gate_replay_equals_single_runs(spark, warehouse):
    replay = gate.completeness_gate_replay(spark, warehouse)
    facts, factors = spark.read.parquet(f"{warehouse}/exec_report.parquet"), calendar(spark).factors
    for run in (dt.date(2026, 2, 2), dt.date(2026, 2, 20), dt.date(2026, 3, 10), RUN):
        seen = select_facts(facts.where(F.col("loaded_at") < F.lit(ts(run, 6))), run)
        panel = daily_rollup(seen, [], PANEL_MEASURES)
        anchor = panel.agg(F.max("CREATED_DAY")).first()[0]
        single = completeness_gate(panel, factors, anchor, PANEL_MEASURES).select("subject", F.lit(anchor), "status", "value")
        got = replay.where(F.col("RUN_DAY") == F.lit(run)).select("MEASURE", "ANCHOR", "STATUS", "SHORTFALL")
        assert_same_rows(got.collect(), single.collect())


def test_shared_rollup_gives_every_spec_its_own_panel(spark, warehouse):
    facts = spark.read.parquet(f"{warehouse}/exec_report.parquet")
    specs = [
        ForecastSpec(), ForecastSpec(dimensions=[], measures=["LEAD_COST"], window_days=45, segment=None),
        ForecastSpec(dimensions=["CAMPAIGN_ID", "unknown"], segment="Auto", window_days=10), ForecastSpec(measures=[], segment="nowhere"),
    ]
    shared = shared_rollup(facts, RUN, specs)
    for spec in specs:
        own = daily_rollup(select_facts(facts, RUN, spec.window_days, spec.segment), *usable_roles(spec)) if spec.measures else None
        got = panel_of_spec(shared, RUN, spec)
        assert_same_rows(got.collect(), own.select(*got.columns).collect() if own is not None else [])
