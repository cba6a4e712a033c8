"""Extract rules on made-up fact rows: window, segment, label cleaning, composite measures,
day validation, calendar parsing and quarantine."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.operators.extract import extract_panel, quarantine_bad_days
from monthcast.operators.holidays import calendar_runway, load_holiday_calendar
from monthcast.operators.versions import current_versions, keep_current_versions, reload_duplicates, restatements
from monthcast.plans.daily import top_campaigns_month_to_date
from monthcast.sources.tables import FACT_SCHEMA

AS_OF = dt.date(2026, 3, 10)
TS = dt.datetime(2026, 3, 10, 1, 0, tzinfo=dt.timezone.utc)


def fact(fact_id, day, vertical, channel, **amounts):
    row = {f.name: None for f in FACT_SCHEMA.fields}
    row.update(fact_id=fact_id, created_day=day, vertical=vertical, media_channel=channel, campaign_id=1,
               loaded_at=amounts.pop("loaded_at", TS))
    row.update(amounts)
    return tuple(row[f.name] for f in FACT_SCHEMA.fields)


def test_window_segment_labels_and_measures(spark):
    # Made-up fact lines covering the window edges, label spellings and bad days.
    rows = [
        fact(1, "2026-02-05", "Auto Insurance", "Search", cpc_revenue=1.0),         # as_of - 33: out
        fact(2, "2026-02-06", "Auto Insurance", "Search", cpc_revenue=2.0),         # as_of - 32: in
        fact(3, "2026-03-09", "Insurance, Auto", "Search", cpc_revenue=4.0, ppc_cost=1.5),  # as_of - 1: in
        fact(4, "2026-03-10", "Insurance, Auto", "Search", cpc_revenue=8.0),        # as_of: out
        fact(5, "2026-03-09", "Insurance, Auto", None, ld_rit_revenue=3.0),        # null channel
        fact(6, "2026-03-09", "Insurance, Auto", "", ld_commission=2.0),           # empty channel
        fact(7, "2026-03-09", "Insurance, Auto", " ", call_center_revenue=1.0),    # blank channel kept
        fact(8, "2026-03-09", "insurance, auto", "Search", cpc_revenue=100.0),     # lower case: not in segment
        fact(9, "2026-03-09", None, "Search", cpc_revenue=100.0),                  # null vertical: dropped
        fact(10, "2026-03-09", "Life Insurance", "Search "),                       # all amounts null
        fact(11, "2026-3-09", "Insurance, Auto", "Search", cpc_revenue=100.0),     # malformed day
        fact(12, None, "Insurance, Auto", "Search", cpc_revenue=100.0),            # missing day
    ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {(r.CREATED_DAY, r.VERTICAL, r.MEDIA_CHANNEL): r for r in extract_panel(facts, AS_OF).collect()}
    assert set(got) == {
        (dt.date(2026, 2, 6), "Insurance, Auto", "Search"),
        (dt.date(2026, 3, 9), "Insurance, Auto", "Search"),
        (dt.date(2026, 3, 9), "Insurance, Auto", "NULL"),
        (dt.date(2026, 3, 9), "Insurance, Auto", " "),
        (dt.date(2026, 3, 9), "Insurance, Life", "Search "),
    }
    search = got[(dt.date(2026, 3, 9), "Insurance, Auto", "Search")]
    assert (search.CLICK_REVENUE, search.CLICK_COST) == (4.0, 1.5)
    missing = got[(dt.date(2026, 3, 9), "Insurance, Auto", "NULL")]
    assert (missing.LEAD_REVENUE, missing.LEAD_COST) == (3.0, 2.0)
    empty = got[(dt.date(2026, 3, 9), "Insurance, Life", "Search ")]
    assert [empty[m] for m in ["CALL_COST", "CALL_REVENUE", "CLICK_COST", "CLICK_REVENUE", "LEAD_COST", "LEAD_REVENUE"]] == [0.0] * 6

    quarantined, clean = quarantine_bad_days(facts)
    assert sorted((r.fact_id, r.REASON) for r in quarantined.collect()) == [(11, "bad_day"), (12, "null_day")]
    assert clean.count() == len(rows) - 2


def test_sums_are_exact_and_order_free(spark):
    rows = [fact(i, "2026-03-09", "Insurance, Home", "Email", cpc_revenue=0.1) for i in range(1000)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA).repartition(7)
    assert extract_panel(facts, AS_OF).first().CLICK_REVENUE == 100.0


def test_versions_and_copies(spark):
    later = dt.datetime(2026, 3, 11, 2, 0, tzinfo=dt.timezone.utc)
    rows = [
        fact(1, "2026-03-09", "Insurance, Auto", "Search", cpc_revenue=1.0),
        fact(1, "2026-03-09", "Insurance, Auto", "Search", cpc_revenue=1.0),                    # exact copy
        fact(1, "2026-03-09", "Insurance, Auto", "Search", cpc_revenue=5.0, loaded_at=later),   # restatement
        fact(2, "bad", None, None),
    ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    current = {r.fact_id: r for r in current_versions(facts).collect()}
    assert current[1].cpc_revenue == 5.0 and current[2].created_day == "bad"
    assert {r.fact_id: r for r in keep_current_versions(facts).collect()} == current
    rest = restatements(facts).collect()
    assert [(r.fact_id, r.VERSIONS, r.FIRST_REVENUE, r.LAST_REVENUE) for r in rest] == [(1, 2, 1.0, 5.0)]
    dup = {r.LOAD_DAY: (r.ROWS, r.DISTINCT_ROWS, r.COPIES) for r in reload_duplicates(facts).collect()}
    assert dup == {dt.date(2026, 3, 10): (3, 2, 1), dt.date(2026, 3, 11): (1, 1, 0)}


def test_top_campaigns_keep_every_tie(spark, tmp_path):
    rows = [fact(i, "2026-03-09", "Insurance, Home", "Email", cpc_revenue=float(i < 2)) for i in range(3000)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA).withColumn("campaign_id", F.col("fact_id"))
    facts.write.parquet(str(tmp_path / "exec_report.parquet"))
    top = top_campaigns_month_to_date(spark, str(tmp_path), AS_OF, k=5).collect()
    assert len(top) == 3000
    assert {(r.REVENUE, r.SHARE, r.RANK) for r in top} == {(1.0, 0.5, 1), (0.0, 0.0, 3)}


def test_calendar_quarantine_and_runway(spark):
    # Made-up calendar rows: padded and unpadded dates, spaces, a conflict, bad date and factors.
    raw = spark.createDataFrame(
        [
            ("5/25/2026", "a", 0.7), ("05/26/2026", " b ", 0.5), (" 7/4/2026 ", "c", None),
            ("12/25/2026", "d", 0.5), ("12/25/2026", "e", 0.55), ("1/1/2027", "f", 0.5), ("1/1/2027", "g", 0.5),
            ("TBD", "h", 0.9), ("3/9/2026", "i", 0.0), ("11/30/2026", "j", 1.25),
        ],
        "day_date string, day_comments string, holiday_pct_modifier double",
    )
    cal = load_holiday_calendar(raw)
    got = {r.DAY_DATE: (r.SOFTENER, r.MAGNIFIER) for r in cal.factors.collect()}
    assert got == {
        dt.date(2026, 5, 25): (0.7, pytest.approx(1 / 0.7)), dt.date(2026, 5, 26): (0.5, 2.0),
        dt.date(2026, 7, 4): (1.0, 1.0), dt.date(2027, 1, 1): (0.5, 2.0), dt.date(2026, 11, 30): (1.25, 0.8),
    }
    reasons = sorted((r.RAW_DAY_DATE, r.REASON) for r in cal.quarantine.collect())
    assert reasons == [("12/25/2026", "conflicting_factor"), ("12/25/2026", "conflicting_factor"),
                       ("3/9/2026", "bad_factor"), ("TBD", "bad_date")]
    findings = {r.subject: (r.status, r.value) for r in cal.findings().collect()}
    assert findings == {"bad_date": ("WARN", 1.0), "bad_factor": ("WARN", 1.0), "conflicting_factor": ("WARN", 2.0)}
    runway = calendar_runway(cal.factors, dt.date(2026, 6, 1)).first()
    assert (runway.status, runway.value) == ("WARN", None)
    runway = calendar_runway(cal.factors, dt.date(2026, 4, 1), k=5).first()
    assert (runway.status, runway.value) == ("PASS", 54.0)


def test_label_helpers_and_composites(spark):
    from monthcast.functions.labels import canonicalize_labels, label_missing
    from monthcast.operators.extract import composite_measures
    from monthcast.operators.holidays import holiday_factors

    df = spark.createDataFrame([(None,), ("",), (" ",), ("Home Insurance",), ("Insurance, Home",), ("home insurance",)], "v string")
    got = [tuple(r) for r in df.select(label_missing(F.col("v")), canonicalize_labels(F.col("v"))).collect()]
    assert got == [("NULL", None), ("NULL", ""), (" ", " "), ("Home Insurance", "Insurance, Home"),
                   ("Insurance, Home", "Insurance, Home"), ("home insurance", "home insurance")]
    facts = spark.createDataFrame([fact(1, "2026-03-09", "x", "y", sh_call_net_revenue=2.5, call_center_revenue=None)], FACT_SCHEMA)
    row = composite_measures(facts, ["CALL_REVENUE", "LEAD_COST"]).first()
    assert (row.CALL_REVENUE, row.LEAD_COST) == (2.5, 0.0)
    cal = spark.createDataFrame([(dt.date(2026, 1, 1), 0.5), (dt.date(2026, 1, 2), 1.25)], "DAY_DATE date, SOFTENER double")
    assert [tuple(r) for r in holiday_factors(cal).orderBy("DAY_DATE").collect()] == [
        (dt.date(2026, 1, 1), 0.5, 2.0), (dt.date(2026, 1, 2), 1.25, 0.8)]


def test_text_dates_round_trip(spark):
    from monthcast.operators.forecast import month_end_forecast, text_dates
    from monthcast.operators.holidays import empty_factors

    anchor = dt.date(2026, 3, 12)
    rows = [(anchor - dt.timedelta(days=i), "A", float(i)) for i in range(10) if i != 3]
    panel = spark.createDataFrame(rows, "CREATED_DAY date, SERIES string, M double")
    typed = month_end_forecast(panel, empty_factors(spark), anchor, ["SERIES"], ["M"])
    text = text_dates(typed)
    assert dict(text.dtypes)["DAY_DATE"] == "string" and dict(text.dtypes)["MAPPED_FROM"] == "string"
    back = text.select(
        F.to_date("DAY_DATE").alias("DAY_DATE"),
        F.when(F.col("MAPPED_FROM") != "", F.to_date("MAPPED_FROM")).alias("MAPPED_FROM"),
        "RECORD_TYPE", "SERIES", "M",
    )
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, typed.collect()), key=repr)
    assert text.where(F.col("MAPPED_FROM") == "").count() == typed.where(F.col("MAPPED_FROM").isNull()).count()
