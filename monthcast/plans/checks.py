"""Checks run before a forecast may be published, and reports that explain them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.dates import last_day_of_month, weekday
from monthcast.functions.measures import PANEL_MEASURES
from monthcast.operators.extract import PANEL_DIMENSIONS, anchor_day, daily_rollup, select_facts
from monthcast.operators.findings import FAIL, NO_BASELINE, PASS
from monthcast.operators.holidays import calendar_runway
from monthcast.operators.quality import (
    check_history,
    completeness_by_key,
    completeness_gate as gate,
    completeness_history as history_grades,
    gate_baseline_detail as baseline_detail,
    stale_anchor,
    validate_panel,
)
from monthcast.plans.common import holiday_calendar, materialize, run_day
from monthcast.sources.tables import read_facts, read_run_specs

# Columns the daily extract provides, by role.
PROVIDED_COLUMNS = {
    "date": ["CREATED_DAY"],
    "dimension": ["VERTICAL", "MEDIA_CHANNEL", "CAMPAIGN_ID"],
    "measure": PANEL_MEASURES,
}


def run_panel(spark: SparkSession, tables_dir: str, as_of=None, facts: DataFrame | None = None):
    """The checkpointed daily extract of a run, its anchor and the run day."""
    as_of = run_day(spark, tables_dir, as_of)
    facts = facts if facts is not None else read_facts(spark, tables_dir)
    panel = materialize(daily_rollup(select_facts(facts, as_of)))
    return panel, anchor_day(panel), as_of


def _no_anchor(spark: SparkSession, check: str, measures: list[str]) -> DataFrame:
    """Gate rows for an empty panel: there is nothing to compare against."""
    rows = [(check, m, NO_BASELINE, None) for m in measures]
    return spark.createDataFrame(rows, "check string, subject string, status string, value double")


def panel_validation_findings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Row floor, dimensions, measures and date parsing of the extract against its roles."""
    panel, _, _ = run_panel(spark, tables_dir, as_of)
    return validate_panel(panel, "CREATED_DAY", PANEL_DIMENSIONS, PANEL_MEASURES)


def history_sufficiency_check(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Enough distinct days for the anchor's month position before a forecast may be published."""
    panel, _, _ = run_panel(spark, tables_dir, as_of)
    return check_history(panel)


def completeness_gate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Partial-load gate on the newest day, holidays normalized."""
    panel, anchor, _ = run_panel(spark, tables_dir, as_of)
    if anchor is None:
        return _no_anchor(spark, "completeness", PANEL_MEASURES)
    return gate(panel, holiday_calendar(spark, tables_dir).factors, anchor, PANEL_MEASURES)


def completeness_gate_unnormalized(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The gate without holiday normalization: plain same-weekday totals."""
    panel, anchor, _ = run_panel(spark, tables_dir, as_of)
    if anchor is None:
        return _no_anchor(spark, "completeness_raw", PANEL_MEASURES)
    return gate(panel, None, anchor, PANEL_MEASURES, check="completeness_raw")


def gate_baseline_detail(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every baseline day's normalized total beside the newest day's, per measure."""
    panel, anchor, _ = run_panel(spark, tables_dir, as_of)
    if anchor is None:
        return spark.createDataFrame(
            [], "BASELINE_DAY date, MEASURE string, LATEST_TOTAL double, BASELINE_TOTAL double, DELTA double, "
            "COUNTED boolean, NEAREST boolean"
        )
    return baseline_detail(panel, holiday_calendar(spark, tables_dir).factors, anchor, PANEL_MEASURES)


def completeness_gate_by_vertical(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The gate per vertical, so a gap in one vertical is not hidden by the others."""
    panel, anchor, _ = run_panel(spark, tables_dir, as_of)
    if anchor is None:
        return spark.createDataFrame([], "VERTICAL string, MEASURE string, STATUS string, SHORTFALL double")
    return completeness_by_key(panel, holiday_calendar(spark, tables_dir).factors, anchor, PANEL_MEASURES)


def completeness_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of history graded as if it were the newest against the four weeks before it."""
    rows = select_facts(read_facts(spark, tables_dir))
    panel = daily_rollup(rows, [], PANEL_MEASURES)
    return history_grades(panel, holiday_calendar(spark, tables_dir).factors, PANEL_MEASURES)


def stale_anchor_warning(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Warns when the newest day of the extract is older than the day before the run."""
    as_of = run_day(spark, tables_dir, as_of)
    return stale_anchor(select_facts(read_facts(spark, tables_dir), as_of), as_of)


def calendar_runway_check(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Warns when the calendar's eighth-latest usable date is on or before the run day."""
    as_of = run_day(spark, tables_dir, as_of)
    return calendar_runway(holiday_calendar(spark, tables_dir).factors, as_of)


def load_holiday_calendar(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The usable calendar: one row per date with its softener and magnifier."""
    return holiday_calendar(spark, tables_dir, path).factors


def validate_run_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured spec's declared columns against the columns the extract provides."""
    specs = read_run_specs(spark, tables_dir)
    declared = (
        specs.select("spec_name", F.lit("date").alias("ROLE"), F.col("date_col").alias("COLUMN"))
        .unionByName(specs.select("spec_name", F.lit("dimension").alias("ROLE"), F.explode("dimensions").alias("COLUMN")))
        .unionByName(specs.select("spec_name", F.lit("measure").alias("ROLE"), F.explode("measures").alias("COLUMN")))
        .distinct()
    )
    ok = None
    for role, cols in PROVIDED_COLUMNS.items():
        cond = (F.col("ROLE") == F.lit(role)) & F.col("COLUMN").isin(*cols)
        ok = cond if ok is None else ok | cond
    return declared.select(
        "spec_name", "ROLE", "COLUMN", F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("STATUS")
    )


def series_coverage_gaps(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Series that will silently lose forecast days: no row on a source weekday of the last week."""
    panel, anchor, _ = run_panel(spark, tables_dir, as_of)
    schema = "VERTICAL string, MEDIA_CHANNEL string, WEEKDAY int, MISSING_DAYS int"
    if anchor is None:
        return spark.createDataFrame([], schema)
    future = [anchor + dt.timedelta(days=i) for i in range(1, (last_day_of_month(anchor) - anchor).days + 1)]
    if not future:
        return spark.createDataFrame([], schema)
    per_weekday: dict[int, int] = {}
    for d in future:
        per_weekday[d.weekday()] = per_weekday.get(d.weekday(), 0) + 1
    day = F.col("CREATED_DAY")
    week_start = anchor - dt.timedelta(days=6)
    dims = PANEL_DIMENSIONS
    series = panel.where((day >= F.lit(anchor.replace(day=1))) | (day >= F.lit(week_start))).select(*dims).distinct()
    present = panel.where(day >= F.lit(week_start)).select(*dims, weekday(day).alias("WEEKDAY")).distinct()
    counts = F.create_map(*[x for w, n in sorted(per_weekday.items()) for x in (F.lit(w), F.lit(n))])
    wanted = series.select(*dims, F.explode(F.array(*[F.lit(w) for w in sorted(per_weekday)])).alias("WEEKDAY"))
    gaps = wanted.join(present, [*dims, "WEEKDAY"], "left_anti")
    return gaps.select(*dims, "WEEKDAY", counts[F.col("WEEKDAY")].cast("int").alias("MISSING_DAYS"))


def run_findings(
    panel: DataFrame,
    anchor: dt.date | None,
    factors: DataFrame,
    as_of: dt.date,
    dimensions: list[str] = PANEL_DIMENSIONS,
    measures: list[str] = PANEL_MEASURES,
    day_col: str = "CREATED_DAY",
    validation: DataFrame | None = None,
) -> DataFrame:
    """All findings of a daily run: validation, history, completeness, staleness and runway.

    ``validation`` replaces the check of the panel's own columns, for a panel made from other columns."""
    spark = panel.sparkSession
    parts = [
        validation if validation is not None else validate_panel(panel, day_col, dimensions, measures),
        check_history(panel, day_col),
        gate(panel, factors, anchor, measures, day_col) if anchor else _no_anchor(spark, "completeness", measures),
        stale_anchor(panel, as_of, day_col),
        calendar_runway(factors, as_of),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def calendar_quarantine(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Calendar rows that cannot be used, each with its reason: ``bad_date``, ``bad_factor``
    (0 or below) or ``conflicting_factor`` (a date listed with different factors)."""
    return holiday_calendar(spark, tables_dir, path).quarantine


def daily_run_findings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every finding the daily run records: validation, history, completeness, staleness,
    calendar runway and one warning per calendar quarantine reason."""
    panel, anchor, as_of = run_panel(spark, tables_dir, as_of)
    calendar = holiday_calendar(spark, tables_dir)
    return run_findings(panel, anchor, calendar.factors, as_of).unionByName(calendar.findings())
