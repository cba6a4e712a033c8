"""The daily job and the jobs that repeat it: configured specs, backfills and replays.

``run_gated_forecast`` extracts the panel once (checkpointed), computes all findings, and only
when nothing blocks computes the forecast and replaces the run day's upload in the snapshot
table. Findings of every run are written to a findings table partitioned by run day.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.dates import first_run_day_seeing
from monthcast.functions.measures import MONEY, composite
from monthcast.operators.extract import (
    DAY,
    anchor_day,
    daily_rollup,
    label_columns,
    select_facts,
)
from monthcast.operators.findings import BLOCKING, FAIL, FINDINGS_SCHEMA
from monthcast.operators.forecast import forecast_schema, month_end_forecast, month_end_forecast_by
from monthcast.operators.holidays import HolidayCalendar, factors_between
from monthcast.operators.snapshots import (
    UPLOAD_DAY,
    read_snapshot_table,
    read_upload_day,
    replace_snapshot,
    stamp_snapshot,
    upload_day_of,
    uploaded_days,
)
from monthcast.plans.checks import PROVIDED_COLUMNS, run_findings
from monthcast.plans.common import (
    DEFAULT_SPEC,
    RUN_HOUR,
    ForecastSpec,
    holiday_calendar,
    materialize,
    run_day,
    run_time,
)
from monthcast.plans.daily import forecast_facts
from monthcast.plans.snapshots import days_between
from monthcast.sources.tables import read_facts, read_run_specs


@dataclass
class RunResult:
    """Outcome of one gated run."""

    run_day: dt.date
    anchor: dt.date | None
    findings: DataFrame
    published: bool
    snapshot: DataFrame


def write_findings(findings: DataFrame, path: str, run: dt.date, spec_name: str) -> DataFrame:
    """Replaces the findings of ``run`` for ``spec_name`` in the findings table and returns them."""
    folder = os.path.join(path, f"SPEC_NAME={spec_name}", f"RUN_DAY={run.isoformat()}")
    findings.coalesce(1).write.mode("overwrite").parquet(folder)
    return findings.sparkSession.read.schema(FINDINGS_SCHEMA).parquet(folder)


def publish_if_sound(
    panel: DataFrame,
    findings: DataFrame,
    calendar: HolidayCalendar,
    as_of: dt.date,
    run_ts: dt.datetime,
    snapshot_path: str,
    findings_path: str,
    spec: ForecastSpec,
    upload_day: dt.date | None = None,
    publish: bool | None = None,
    day_col: str = DAY,
) -> RunResult:
    """Stores the findings and, only if none of them blocks (FAIL or NO_BASELINE), forecasts from the
    panel and replaces the upload day. Warnings never block. ``publish=False`` is a dry run."""
    spark, upload_day = panel.sparkSession, upload_day or upload_day_of(run_ts)
    anchor = anchor_day(panel, day_col)
    stored = write_findings(findings.unionByName(calendar.findings()), findings_path, as_of, spec.name)
    if stored.where(F.col("status").isin(*BLOCKING)).limit(1).count():
        dimensions, measures = ([c for c in names if c in panel.columns] for names in (spec.dimensions, spec.measures))
        empty = spark.createDataFrame([], forecast_schema(panel, dimensions, measures))
        return RunResult(as_of, anchor, stored, False, stamp_snapshot(empty, run_ts, upload_day))
    forecast = month_end_forecast(panel, calendar.factors, anchor, spec.dimensions, spec.measures, day_col)
    stamped = stamp_snapshot(forecast, run_ts, upload_day)
    if not (spec.publish if publish is None else publish):
        return RunResult(as_of, anchor, stored, False, stamped)
    replace_snapshot(stamped, snapshot_path, upload_day)
    return RunResult(as_of, anchor, stored, True, read_upload_day(spark, snapshot_path, upload_day))


def usable_roles(spec: ForecastSpec) -> tuple[list[str], list[str]]:
    """The declared dimensions and measures that the extract provides under exactly that name."""
    return tuple([c for c in names if c in PROVIDED_COLUMNS[role]] for role, names in (("dimension", spec.dimensions), ("measure", spec.measures)))


def run_gated_panel(panel: DataFrame, calendar: HolidayCalendar, as_of: dt.date, run_ts: dt.datetime, snapshot_path: str,
                    findings_path: str, spec: ForecastSpec = DEFAULT_SPEC, **options) -> RunResult:
    """The gated run on a stored extract (``CREATED_DAY`` and the spec's usable columns)."""
    dimensions, measures = usable_roles(spec)
    # Every check runs for every spec; a declared name that is not exactly a provided column blocks.
    findings = run_findings(panel, anchor_day(panel), calendar.factors, as_of, dimensions, measures)
    wrong = [("dimension", d) for d in spec.dimensions if d not in dimensions]
    wrong += [("measure", m) for m in spec.measures if m not in measures]
    wrong += [("date", spec.date_col)] if spec.date_col != DAY else []
    if wrong:
        missing = panel.sparkSession.createDataFrame([(role, name, FAIL, None) for role, name in wrong], FINDINGS_SCHEMA)
        findings = missing.unionByName(findings)
    return publish_if_sound(panel, findings, calendar, as_of, run_ts, snapshot_path, findings_path, spec, **options)


def run_gated_forecast(
    spark: SparkSession,
    facts: DataFrame,
    calendar: HolidayCalendar,
    as_of: dt.date,
    run_ts: dt.datetime,
    snapshot_path: str,
    findings_path: str,
    spec: ForecastSpec = DEFAULT_SPEC,
    upload_day: dt.date | None = None,
    publish: bool | None = None,
) -> RunResult:
    """Extracts the panel of one run day from the facts, validates it, checks completeness and history,
    forecasts, and publishes only if nothing blocks."""
    rows = select_facts(facts, as_of, spec.window_days, spec.segment)
    panel = materialize(daily_rollup(rows, *usable_roles(spec)))
    return run_gated_panel(panel, calendar, as_of, run_ts, snapshot_path, findings_path, spec, upload_day=upload_day, publish=publish)


def gated_daily_run(
    spark: SparkSession,
    tables_dir: str,
    snapshot_path: str,
    findings_path: str,
    as_of=None,
    run_ts=None,
) -> RunResult:
    """The daily job on a warehouse folder, publishing into ``snapshot_path``."""
    as_of = run_day(spark, tables_dir, as_of)
    return run_gated_forecast(
        spark, read_facts(spark, tables_dir), holiday_calendar(spark, tables_dir), as_of,
        run_time(as_of, run_ts), snapshot_path, findings_path,
    )


def spec_from_row(row) -> ForecastSpec:
    return ForecastSpec(
        dimensions=list(row["dimensions"] or []),
        measures=list(row["measures"] or []),
        date_col=row["date_col"],
        window_days=int(row["window_days"]),
        segment=row["segment_text"],
        target_table=row["target_table"],
        publish=bool(row["publish"]),
        name=row["spec_name"],
    )


def _segment_flag(text: str) -> str:
    return f"IN_SEGMENT_{text.encode().hex()}"


def shared_rollup(facts: DataFrame, as_of: dt.date, specs: list[ForecastSpec]) -> DataFrame:
    """One roll-up that every spec's panel can be summed from: the longest window, all dimensions that any
    spec uses, a flag per segment text, and exact decimal sums."""
    roles = [usable_roles(s) for s in specs]
    dimensions, measures = (sorted({c for r in roles for c in r[k]}) for k in (0, 1))
    texts = sorted({s.segment for s in specs if s.segment is not None})
    rows = select_facts(facts, as_of, max((s.window_days for s in specs), default=0), None)
    flags = [F.coalesce(F.col("vertical").contains(t), F.lit(False)).alias(_segment_flag(t)) for t in texts]
    keys = [F.col(DAY).alias(DAY), *flags, *[e.alias(n) for n, e in label_columns(dimensions).items()]]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("ROWS"), *[F.sum(composite(m).cast(MONEY)).alias(m) for m in measures])


def panel_of_spec(shared: DataFrame, as_of: dt.date, spec: ForecastSpec) -> DataFrame:
    """The panel that ``spec`` would have extracted from the facts itself."""
    rows = shared.where(F.col(DAY) >= F.lit(as_of - dt.timedelta(days=spec.window_days)))
    if spec.segment is not None:
        rows = rows.where(F.col(_segment_flag(spec.segment)))
    dimensions, measures = usable_roles(spec)
    sums = [F.coalesce(F.sum(m).cast("double"), F.lit(0.0)).alias(m) for m in measures]
    return rows.groupBy(DAY, *dimensions).agg(F.sum("ROWS").alias("ROWS"), *sums).drop("ROWS")


def run_configured_specs(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str,
    as_of=None,
    run_ts=None,
) -> DataFrame:
    """Runs the gated forecast once per configured spec, each into its own target table under
    ``warehouse_dir``. The facts are read once for all specs. Returns one row per spec: whether it published, its anchor and row count,
    and the first blocking finding if any; all findings go to ``warehouse_dir/run_findings``."""
    as_of = run_day(spark, tables_dir, as_of)
    ts = run_time(as_of, run_ts)
    calendar = holiday_calendar(spark, tables_dir)
    specs = [spec_from_row(row) for row in read_run_specs(spark, tables_dir).orderBy("spec_name").collect()]
    shared = materialize(shared_rollup(read_facts(spark, tables_dir), as_of, specs), "shared_panel")
    summaries = []
    for spec in specs:
        result = run_gated_panel(
            materialize(panel_of_spec(shared, as_of, spec)), calendar, as_of, ts, os.path.join(warehouse_dir, spec.target_table),
            os.path.join(warehouse_dir, "run_findings"), spec,
        )
        block = result.findings.where(F.col("status").isin(*BLOCKING)).orderBy("check", "subject").limit(1).collect()
        summaries.append(
            (
                spec.name, spec.target_table, as_of, result.anchor, result.published,
                result.snapshot.count() if result.published else 0,
                f"{block[0]['check']}:{block[0]['subject']}:{block[0]['status']}" if block else None,
            )
        )
    return spark.createDataFrame(
        summaries,
        "SPEC_NAME string, TARGET_TABLE string, RUN_DAY date, ANCHOR date, PUBLISHED boolean, ROWS long, BLOCKED_BY string",
    )


def snapshot_backfill(
    spark: SparkSession,
    tables_dir: str,
    snapshot_path: str,
    findings_path: str,
    first=None,
    last=None,
) -> DataFrame:
    """Rebuilds gated snapshots for every run day in ``[first, last]`` that has no upload yet, each
    on the facts loaded before that day's run hour. The facts are read once for all days; each day is
    committed on its own, so a stopped backfill resumes where it stopped. Returns the rows published by this call."""
    last = run_day(spark, tables_dir, last)
    first = run_day(spark, tables_dir, first) if first is not None else last - dt.timedelta(days=6)
    calendar = holiday_calendar(spark, tables_dir)
    done = uploaded_days(read_snapshot_table(spark, snapshot_path), first, last)
    pending, published = [day for day in days_between(first, last) if day not in done], []
    if pending:
        panels = materialize(replay_panel(read_facts(spark, tables_dir), pending[0], pending[-1]).repartition("RUN_DAY"), "backfill")
    for day in pending:
        panel = panels.where(F.col("RUN_DAY") == F.lit(day)).drop("RUN_DAY")
        now = dt.datetime.now(dt.timezone.utc)
        if run_gated_panel(panel, calendar, day, now, snapshot_path, findings_path, upload_day=day).published:
            published.append(day)
    table = read_snapshot_table(spark, snapshot_path)
    return table.where(F.col(UPLOAD_DAY).isin(*published)) if published else table.limit(0)


def replay_panel(
    facts: DataFrame,
    first: dt.date,
    last: dt.date,
    spec: ForecastSpec = DEFAULT_SPEC,
    run_hour: int = RUN_HOUR,
) -> DataFrame:
    """The extract of every run day ``r`` in ``[first, last]`` at once, each on the rows loaded
    before ``r`` at ``run_hour`` UTC.

    Rows are first summed by day, series and the first run day that sees them; each partial sum
    then fans out to the at most ``window_days`` run days whose window holds its day, and sums
    are added again. Money stays decimal until the end, so every run day's panel equals the one
    its own run would have built.
    """
    w = spec.window_days
    lo = (first - dt.timedelta(days=w)).isoformat()
    hi = (last - dt.timedelta(days=1)).isoformat()
    rows = select_facts(facts.where((F.col("created_day") >= lo) & (F.col("created_day") <= hi)), segment=spec.segment)
    return run_panels(arrival_sums(rows, spec.dimensions, spec.measures, run_hour), first, last, w, spec.dimensions, spec.measures)


def arrival_sums(rows: DataFrame, dimensions: list[str], measures: list[str], run_hour: int = RUN_HOUR) -> DataFrame:
    """Exact sums per day, series and ``VISIBLE``, the first run day that sees the rows."""
    seen = first_run_day_seeing(F.col("loaded_at"), run_hour).alias("VISIBLE")
    labels = [e.alias(n) for n, e in label_columns(dimensions).items()]
    return rows.groupBy(F.col(DAY).alias(DAY), seen, *labels).agg(*[F.sum(composite(m).cast(MONEY)).alias(m) for m in measures])


def run_panels(sums: DataFrame, first: dt.date, last: dt.date, window_days: int, dimensions: list[str], measures: list[str]) -> DataFrame:
    """The panel of every run day in ``[first, last]`` from ``arrival_sums``, tagged ``RUN_DAY``."""
    start = F.greatest(F.col("VISIBLE"), F.date_add(F.col(DAY), 1), F.lit(first))
    end = F.least(F.date_add(F.col(DAY), window_days), F.lit(last))
    fanned = sums.where(start <= end).select(F.explode(F.sequence(start, end)).alias("RUN_DAY"), DAY, *dimensions, *measures)
    return fanned.groupBy("RUN_DAY", DAY, *dimensions).agg(*[F.sum(m).cast("double").alias(m) for m in measures])


def replay_forecasts(
    facts: DataFrame,
    factors: DataFrame,
    first: dt.date,
    last: dt.date,
    spec: ForecastSpec = DEFAULT_SPEC,
) -> DataFrame:
    """``month_end_forecast`` for every run day in ``[first, last]`` in one plan, tagged ``RUN_DAY``."""
    panel = materialize(replay_panel(facts, first, last, spec))
    anchors = panel.groupBy("RUN_DAY").agg(F.max(DAY).alias("ANCHOR"))
    bounded = factors_between(factors, first - dt.timedelta(days=spec.window_days + 7), last + dt.timedelta(days=31))
    return month_end_forecast_by(panel, anchors, bounded, ["RUN_DAY"], spec.dimensions, spec.measures)


def month_end_forecast_every_day(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """The month-end forecast replayed for every run day in a range (by default the three weeks
    up to the newest load day), each on the data loaded by that day's run hour. No gate."""
    last = run_day(spark, tables_dir, last)
    first = run_day(spark, tables_dir, first) if first is not None else last - dt.timedelta(days=20)
    return replay_forecasts(read_facts(spark, tables_dir), holiday_calendar(spark, tables_dir).factors, first, last)



def replace_daily_snapshot(spark: SparkSession, tables_dir: str, snapshot_path: str, as_of=None, run_ts=None) -> DataFrame:
    """Stamps the run day's forecast and replaces that upload day in the snapshot table at
    ``snapshot_path``, keeping every other upload. Returns the whole table after the write."""
    as_of = run_day(spark, tables_dir, as_of)
    ts = run_time(as_of, run_ts)
    forecast, _ = forecast_facts(read_facts(spark, tables_dir), holiday_calendar(spark, tables_dir).factors, as_of)
    day = upload_day_of(ts)
    replace_snapshot(stamp_snapshot(forecast, ts, day), snapshot_path, day)
    return read_snapshot_table(spark, snapshot_path)
