"""Writing jobs on made-up facts: snapshot replacement, the gated run, backfill restarts, the
incremental panel store and the streaming jobs after a stop."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast.operators.holidays import load_holiday_calendar
from monthcast.operators import versions
from monthcast.operators.snapshots import create_snapshot_table, read_snapshot_table, replace_snapshot, stamp_snapshot
from monthcast.operators.tables import CommittedTable
from monthcast.operators.versions import current_versions
from monthcast.plans.run import replay_forecasts, run_gated_forecast, snapshot_backfill
from monthcast.plans.daily import forecast_facts
from monthcast.sources.tables import FACT_SCHEMA, SNAPSHOT_SCHEMA
from monthcast.streaming import jobs
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
FIRST = dt.date(2026, 2, 1)
LAST = dt.date(2026, 3, 19)  # newest business day; loads run the night after


def made_up_facts(spark, short_last_day: bool = False):
    """Two insurance series with one row per day each, loaded at 01:00 UTC the next day, a few
    loaded late, one copy and one restatement."""
    rows, fid = [], 0
    day = FIRST
    while day <= LAST:
        for vertical, channel, amount in (("Auto Insurance", "Search", 100.0), ("Insurance, Home", "Email", 40.0)):
            fid += 1
            share = 0.3 if short_last_day and day == LAST else 1.0
            lag = 9 if fid % 17 == 0 else 1
            loaded = dt.datetime(day.year, day.month, day.day, 1, tzinfo=UTC) + dt.timedelta(days=lag)
            rows.append(dict(fact_id=fid, created_day=day.isoformat(), vertical=vertical, media_channel=channel,
                             campaign_id=fid % 3, cpc_revenue=amount * share, ld_commission=amount / 10, loaded_at=loaded))
        day += dt.timedelta(days=1)
    rows.append(dict(rows[5]))
    rows.append(dict(rows[7], cpc_revenue=999.0, loaded_at=rows[7]["loaded_at"] + dt.timedelta(days=2)))
    full = [tuple(r.get(f.name) for f in FACT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def calendar(spark):
    raw = spark.createDataFrame([("3/2/2026", "made-up holiday", 0.5)],
                                "day_date string, day_comments string, holiday_pct_modifier double")
    return load_holiday_calendar(raw)


def ts(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def empty_snapshots(spark, path):
    create_snapshot_table(spark.createDataFrame([], SNAPSHOT_SCHEMA), path)


def test_replace_keeps_other_days_and_is_idempotent(spark, tmp_path):
    facts = made_up_facts(spark)
    forecast, _ = forecast_facts(facts, calendar(spark).factors, LAST + dt.timedelta(days=1))
    path = str(tmp_path / "snap")
    empty_snapshots(spark, path)
    a, b = dt.date(2026, 3, 19), dt.date(2026, 3, 20)
    replace_snapshot(stamp_snapshot(forecast, ts(a, 6)), path, a)
    replace_snapshot(stamp_snapshot(forecast, ts(b, 6)), path, b)
    replace_snapshot(stamp_snapshot(forecast, ts(b, 9)), path, b)
    replace_snapshot(stamp_snapshot(forecast, ts(b, 9)), path, b)
    table = read_snapshot_table(spark, path)
    n = forecast.count()
    per_day = {r[0]: (r[1], r[2]) for r in table.groupBy("FORECAST_UPLOAD_TRUNC_DATE")
               .agg(F.count(F.lit(1)), F.max("UPDATED_DATETIME")).collect()}
    assert per_day[a][0] == n and per_day[b][0] == n
    assert per_day[b][1].hour == 9 or per_day[b][1].astimezone(UTC).hour == 9
    replace_snapshot(stamp_snapshot(forecast.limit(0), ts(b, 10)), path, b)
    assert read_snapshot_table(spark, path).where(F.col("FORECAST_UPLOAD_TRUNC_DATE") == F.lit(b)).count() == 0


def test_blocked_run_writes_no_snapshot(spark, tmp_path):
    cal = calendar(spark)
    path, findings = str(tmp_path / "snap"), str(tmp_path / "findings")
    empty_snapshots(spark, path)
    run = LAST + dt.timedelta(days=1)
    blocked = run_gated_forecast(spark, made_up_facts(spark, short_last_day=True), cal, run, ts(run, 6), path, findings)
    assert not blocked.published and blocked.snapshot.count() == 0
    assert read_snapshot_table(spark, path).count() == 0
    statuses = {(r.check, r.subject): r.status for r in blocked.findings.collect()}
    assert statuses[("completeness", "CLICK_REVENUE")] == "FAIL"
    ok = run_gated_forecast(spark, made_up_facts(spark), cal, run, ts(run, 6), path, findings)
    assert ok.published
    assert read_snapshot_table(spark, path).count() == ok.snapshot.count() > 0


def test_backfill_resumes_to_the_same_table(spark, tmp_path):
    facts_dir = tmp_path / "warehouse"
    made_up_facts(spark).write.parquet(str(facts_dir / "exec_report.parquet"))
    spark.createDataFrame([("3/2/2026", "made-up holiday", 0.5)],
                          "day_date string, day_comments string, holiday_pct_modifier double") \
        .write.parquet(str(facts_dir / "holiday_calendar.parquet"))
    first, last = dt.date(2026, 3, 14), dt.date(2026, 3, 19)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    for p in (whole, parts):
        empty_snapshots(spark, p)
    snapshot_backfill(spark, str(facts_dir), whole, str(tmp_path / "f1"), first, last)
    snapshot_backfill(spark, str(facts_dir), parts, str(tmp_path / "f2"), first, dt.date(2026, 3, 16))
    snapshot_backfill(spark, str(facts_dir), parts, str(tmp_path / "f2"), first, last)
    cols = [c for c in SNAPSHOT_SCHEMA.fieldNames() if c != "UPDATED_DATETIME"]
    a = read_snapshot_table(spark, whole).select(cols).collect()
    b = read_snapshot_table(spark, parts).select(cols).collect()
    assert len(a) > 0
    assert_same_rows(a, b)


def test_replay_matches_one_run_per_day(spark):
    facts = made_up_facts(spark)
    cal = calendar(spark)
    replay = replay_forecasts(facts, cal.factors, dt.date(2026, 3, 1), dt.date(2026, 3, 20))
    for run in (dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 20)):
        cutoff = dt.datetime(run.year, run.month, run.day, 6, tzinfo=UTC)
        single, _ = forecast_facts(facts.where(F.col("loaded_at") < F.lit(cutoff)), cal.factors, run)
        got = replay.where(F.col("RUN_DAY") == F.lit(run)).drop("RUN_DAY")
        assert_same_rows(got.collect(), single.collect())


def test_current_version_table_feeds_the_forecast(spark, tmp_path):
    from monthcast.plans import daily, versions

    wh = tmp_path / "warehouse"
    made_up_facts(spark).write.parquet(str(wh / "exec_report.parquet"))
    spark.createDataFrame([("3/2/2026", "made-up holiday", 0.5)],
                          "day_date string, day_comments string, holiday_pct_modifier double") \
        .write.parquet(str(wh / "holiday_calendar.parquet"))
    stored = str(tmp_path / "current")
    versions.fact_version_dedup(spark, str(wh), stored)
    run = LAST + dt.timedelta(days=1)
    a = daily.month_end_forecast_current_versions(spark, str(wh), run)
    b = daily.month_end_forecast_current_versions(spark, str(wh), run, current_path=stored)
    assert_same_rows(a.collect(), b.collect())


def test_configured_specs_publish_or_block(spark, tmp_path):
    from monthcast.plans.run import run_configured_specs
    from monthcast.sources.tables import RUN_SPEC_SCHEMA

    wh = tmp_path / "warehouse"
    made_up_facts(spark).write.parquet(str(wh / "exec_report.parquet"))
    spark.createDataFrame([("3/2/2026", "made-up holiday", 0.5)],
                          "day_date string, day_comments string, holiday_pct_modifier double") \
        .write.parquet(str(wh / "holiday_calendar.parquet"))
    # Made-up job configurations: one per vertical, one with a misspelled dimension, one dry run.
    specs = [
        ("by_vertical", ["VERTICAL"], ["CLICK_REVENUE"], "CREATED_DAY", "by_vertical", "Insurance", 32, True),
        ("misspelled", ["VERTICAL", "MEDIA_CHANNLE"], ["LEAD_COST"], "CREATED_DAY", "misspelled", "Insurance", 32, True),
        ("dry_total", [], ["LEAD_COST"], "CREATED_DAY", "dry_total", None, 45, False),
    ]
    spark.createDataFrame(specs, RUN_SPEC_SCHEMA).write.parquet(str(wh / "run_specs.parquet"))
    out = str(tmp_path / "targets")
    summary = {r.SPEC_NAME: r for r in run_configured_specs(spark, str(wh), out, as_of=LAST + dt.timedelta(days=1)).collect()}
    assert summary["by_vertical"].PUBLISHED and summary["by_vertical"].ROWS > 0
    assert not summary["misspelled"].PUBLISHED and summary["misspelled"].BLOCKED_BY == "dimension:MEDIA_CHANNLE:FAIL"
    assert not summary["dry_total"].PUBLISHED and summary["dry_total"].BLOCKED_BY is None
    schema = StructType([SNAPSHOT_SCHEMA[c] for c in ["FORECAST_UPLOAD_TRUNC_DATE", "UPDATED_DATETIME", "DAY_DATE",
                                                      "MAPPED_FROM", "RECORD_TYPE", "VERTICAL", "CLICK_REVENUE"]])
    stored = read_snapshot_table(spark, os.path.join(out, "by_vertical"), schema)
    assert stored.count() == summary["by_vertical"].ROWS


def test_completeness_monitor_after_a_stop_equals_history(spark, tmp_path):
    from monthcast.operators.quality import completeness_history
    from monthcast.operators.extract import daily_rollup, select_facts

    facts = made_up_facts(spark).withColumn("_D", F.to_date("loaded_at"))
    source = str(tmp_path / "arrivals")
    days = sorted(r[0] for r in facts.select("_D").distinct().collect())
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3], days[-1] + dt.timedelta(days=1)]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    factors = calendar(spark).factors
    for lo, hi in zip(cuts, cuts[1:]):
        facts.where((F.col("_D") >= lo) & (F.col("_D") < hi)).drop("_D").coalesce(1).write.mode("append").parquet(source)
        grades = jobs.run_completeness_monitor(jobs.fact_stream(spark, source), factors, out, ckpt)
    rows = select_facts(made_up_facts(spark))
    expected = completeness_history(daily_rollup(rows, [], ["CALL_COST", "CALL_REVENUE", "CLICK_COST", "CLICK_REVENUE",
                                                           "LEAD_COST", "LEAD_REVENUE"]), factors,
                                    ["CALL_COST", "CALL_REVENUE", "CLICK_COST", "CLICK_REVENUE", "LEAD_COST", "LEAD_REVENUE"])
    assert_same_rows(grades.collect(), expected.collect())


def test_streaming_forecast_after_a_stop_equals_batch(spark, tmp_path):
    facts = made_up_facts(spark).withColumn("_D", F.to_date("loaded_at"))
    source = str(tmp_path / "arrivals")
    days = sorted(r[0] for r in facts.select("_D").distinct().collect())
    half = days[len(days) // 2]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run = LAST + dt.timedelta(days=1)
    factors = calendar(spark).factors
    for lo, hi in ((days[0], half), (half, days[-1] + dt.timedelta(days=1))):
        facts.where((F.col("_D") >= lo) & (F.col("_D") < hi)).drop("_D").coalesce(1).write.mode("append").parquet(source)
        streamed = jobs.run_month_end_forecast(jobs.fact_stream(spark, source), factors, run, out, ckpt)
    batch, _ = forecast_facts(made_up_facts(spark), factors, run)
    assert_same_rows(streamed.select(*batch.columns).collect(), batch.collect())


def test_a_task_gets_no_more_fact_lines_as_tables_grow(spark, monkeypatch):
    facts = made_up_facts(spark)
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    assert versions.dealt_by_fact(facts).rdd.getNumPartitions() == 1 + facts.count() // 10
    assert [(r.fact_id, r.VERSIONS, r.LAST_REVENUE) for r in versions.restatements(facts).collect()] == [(8, 2, 999.0)]


def test_dedup_rewrites_only_weeks_with_superseded_rows(spark, tmp_path):
    facts, source, out = made_up_facts(spark), str(tmp_path / "arrivals"), str(tmp_path / "out")

    def load(rows):
        rows.coalesce(1).write.mode("append").parquet(source)
        return jobs.run_fact_dedup(jobs.fact_stream(spark, source), out, str(tmp_path / "ckpt"), rows_per_file=5)

    load(facts)
    before = CommittedTable(spark, os.path.join(out, "current"), "LOAD_WEEK").state()["parts"]
    # Made-up later loads: fact 1 is restated twice, fact 2 arrives again as an older version, fact 3 as a copy.
    late = facts.where("fact_id = 1").withColumn("loaded_at", F.expr("timestamp'2026-03-21 01:00:00'"))
    later = late.withColumn("loaded_at", F.expr("timestamp'2026-03-22 01:00:00'"))
    older = facts.where("fact_id = 2").withColumn("loaded_at", F.expr("loaded_at - interval 1 hour"))
    current = load(late.union(later).union(older).union(facts.where("fact_id = 3")))
    after = CommittedTable(spark, os.path.join(out, "current"), "LOAD_WEEK").state()["parts"]
    assert {n for n in after if after[n] != before.get(n)} == {"LOAD_WEEK=2026-02-02", "LOAD_WEEK=2026-03-16"}
    expected = current_versions(facts.union(late).union(later).union(older))
    assert_same_rows(current.collect(), expected.collect())
