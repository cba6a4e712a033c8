"""Physical plan checks: filters reach the scan, unused columns are pruned, the forecast's joins
are broadcast, and nothing runs as a Python UDF or a cartesian product."""

from __future__ import annotations

import re

from monthcast.plans import checks, daily, run

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin|FlatMapGroupsInPandas")


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
        )
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_forecast_plan(spark, tables_dir):
    df = daily.month_end_forecast_from_facts(spark, tables_dir, as_of="2026-12-18")
    plan = plan_text(df)
    assert not FORBIDDEN.search(plan)
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_extract_pushes_window_and_segment(spark, tables_dir):
    df = daily.insurance_extract_panel(spark, tables_dir, as_of="2026-12-18")
    plan = plan_text(df)
    fact_scans = [s for s in scans(plan) if "exec_report" in s]
    assert fact_scans
    for s in fact_scans:
        assert "GreaterThanOrEqual(created_day,2026-11-16)" in s
        assert "LessThanOrEqual(created_day,2026-12-17)" in s
        assert "StringContains(vertical,Insurance)" in s
        read = s[s.index("ReadSchema"):]
        assert "event_ts" not in read and "campaign_id" not in read and "fact_id" not in read
    assert not FORBIDDEN.search(plan)


def test_replay_broadcasts_its_bounded_sides(spark, tables_dir):
    df = run.month_end_forecast_every_day(spark, tables_dir)
    plan = plan_text(df)
    assert not FORBIDDEN.search(plan)
    assert "BroadcastHashJoin" in plan


def test_hot_campaign_is_summed_map_side(spark):
    import datetime as dt

    from monthcast.operators.extract import extract_panel
    from monthcast.sources.tables import FACT_SCHEMA

    # Made-up fact lines: campaign 1 holds a third of all rows.
    names = [f.name for f in FACT_SCHEMA.fields]
    rows = []
    for i in range(3000):
        campaign = 1 if i % 3 == 0 else 100 + i % 50
        row = dict.fromkeys(names)
        row.update(fact_id=i, created_day=f"2026-03-{1 + i % 9:02d}", vertical="Insurance, Auto",
                   media_channel="Search", campaign_id=campaign, cpc_revenue=0.25 * (i % 7),
                   loaded_at=dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc))
        rows.append(tuple(row[n] for n in names))
    facts = spark.createDataFrame(rows, FACT_SCHEMA).repartition(6)
    panel = extract_panel(facts, dt.date(2026, 3, 10), dimensions=["CAMPAIGN_ID"], measures=["CLICK_REVENUE"])
    plan = plan_text(panel)
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning")  # partial step sits below the shuffle
    got = {(r.CREATED_DAY, r.CAMPAIGN_ID): r.CLICK_REVENUE for r in panel.collect()}
    expected: dict = {}
    for i in range(3000):
        key = (dt.date(2026, 3, 1 + i % 9), 1 if i % 3 == 0 else 100 + i % 50)
        expected[key] = expected.get(key, 0.0) + 0.25 * (i % 7)
    assert got == expected
