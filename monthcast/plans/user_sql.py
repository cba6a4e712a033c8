"""The gated forecast on the result of any SQL.

The caller says which columns of the result are the day, the dimensions and the measures; nothing else is
known about it. Result columns are upper-cased and declared names must then match exactly.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType

from monthcast.operators.extract import anchor_day, conform_columns
from monthcast.operators.forecast import HEAD_COLUMNS
from monthcast.operators.holidays import HolidayCalendar
from monthcast.operators.quality import validate_panel
from monthcast.operators.snapshots import STAMP, UPLOAD_DAY
from monthcast.plans.checks import run_findings
from monthcast.plans.common import ForecastSpec, holiday_calendar, materialize, run_time, scratch_dir, settled_run_day
from monthcast.plans.run import RunResult, publish_if_sound
from monthcast.sources.tables import read_facts, sql_source

# Sales, spend and margin per day and media channel over the 32 days before the run, every vertical included.
CHANNEL_MARGIN_SQL = """
WITH lines AS (
    SELECT CAST(created_day AS DATE) AS business_day, media_channel AS channel,
           coalesce(sh_click_net_revenue, 0) + coalesce(sh_cpa_revenue, 0) + coalesce(cpc_revenue, 0) + coalesce(dtsp_revenue, 0)
           + coalesce(sh_call_net_revenue, 0) + coalesce(call_center_revenue, 0) + coalesce(ld_rit_revenue, 0) AS sales,
           coalesce(sh_click_qs_media_cost, 0) + coalesce(sh_cpa_media_cost, 0) + coalesce(ppc_cost, 0) + coalesce(cpc_commission, 0)
           + coalesce(dtsp_commission, 0) + coalesce(sh_call_qs_media_cost, 0) + coalesce(call_center_commission, 0)
           + coalesce(ld_commission, 0) AS spend
    FROM (
        SELECT * EXCEPT (created_day), CASE WHEN created_day RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_cast(created_day AS DATE) END AS created_day
        FROM {exec_report}
        WHERE length(created_day) = 10
          AND created_day BETWEEN CAST(date_sub(:as_of, 32) AS STRING) AND CAST(date_sub(:as_of, 1) AS STRING)
    )
    WHERE created_day BETWEEN date_sub(:as_of, 32) AND date_sub(:as_of, 1)
), sums AS (
    SELECT business_day, channel, CAST(sum(CAST(sales AS DECIMAL(30, 8))) AS DOUBLE) AS sales,
           CAST(sum(CAST(spend AS DECIMAL(30, 8))) AS DOUBLE) AS spend
    FROM lines GROUP BY business_day, channel
)
SELECT business_day, channel, sales, spend, sales - spend AS margin FROM sums
"""
CHANNEL_MARGIN = ForecastSpec(
    dimensions=["CHANNEL"], measures=["SALES", "SPEND", "MARGIN"], date_col="BUSINESS_DAY", segment=None, target_table="channel_margin",
    name="channel_margin",
)


def declared_columns(result: DataFrame, spec: ForecastSpec) -> DataFrame:
    """The declared columns of a query result under their declared names. One that the upper-cased result
    lacks, or has twice, is left out."""
    declared = [spec.date_col, *spec.dimensions, *spec.measures]
    taken = {*HEAD_COLUMNS, UPLOAD_DAY, STAMP} & {*spec.dimensions, *spec.measures}
    if len(set(declared)) < len(declared) or taken:
        raise ValueError(f"a column has one role, and none of the forecast's own names: {', '.join(declared)}")
    names = [c.upper() for c in result.columns]
    numbered = result.toDF(*[f"_{i}" for i in range(len(names))])
    types = [f.dataType for f in result.schema.fields]
    found = {c: names.index(c) for c in declared if names.count(c) == 1}
    # A column of nothing but NULL has no type that a table could store.
    return numbered.select(*[(F.col(f"_{i}").cast("string") if isinstance(types[i], NullType) else F.col(f"_{i}")).alias(c) for c, i in found.items()])


def run_sql_forecast(
    result: DataFrame,
    spec: ForecastSpec,
    calendar: HolidayCalendar,
    as_of: dt.date,
    run_ts: dt.datetime,
    snapshot_path: str,
    findings_path: str,
) -> RunResult:
    """Checks a query result by the rules of the daily run, on the columns that ``spec`` declares, and
    forecasts and publishes only if nothing blocks. A missing column blocks; a measure that is not numeric
    and a dimension with nulls only warn. Text in such a measure counts as its number, or as 0."""
    stored = materialize(declared_columns(result, spec), "query_result")
    validation = validate_panel(stored, spec.date_col, spec.dimensions, spec.measures)
    dimensions, measures = ([c for c in names if c in stored.columns] for names in (spec.dimensions, spec.measures))
    panel = stored if spec.date_col in stored.columns else stored.withColumn(spec.date_col, F.lit(None).cast("date"))
    panel = panel.withColumns({m: F.col(m).cast("string").try_cast("double") for m in measures if not isinstance(stored.schema[m].dataType, NumericType)})
    panel = conform_columns(panel, spec.date_col, spec.date_col)
    anchor = anchor_day(panel, spec.date_col)
    findings = run_findings(panel, anchor, calendar.factors, as_of, dimensions, measures, spec.date_col, validation)
    return publish_if_sound(panel, findings, calendar, as_of, run_ts, snapshot_path, findings_path, spec, day_col=spec.date_col)


def forecast_from_user_sql(
    spark: SparkSession,
    tables_dir: str,
    sql: str = CHANNEL_MARGIN_SQL,
    spec: ForecastSpec = CHANNEL_MARGIN,
    as_of=None,
    run_ts=None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Runs ``sql`` on the warehouse's facts (``{exec_report}``, with ``:as_of`` as the run day), forecasts from
    its result and returns the forecast, which is empty if a check blocks.

    The stamped forecast goes to the spec's target table and all findings to ``run_findings``, both under
    ``warehouse_dir`` (by default a new folder in the cluster's checkpoint folder). By default the run is that
    of a week before the newest load."""
    as_of = settled_run_day(spark, tables_dir, as_of)
    warehouse_dir = warehouse_dir or scratch_dir(spark, "user_sql")
    result = run_sql_forecast(
        sql_source(spark, sql, {"as_of": as_of}, exec_report=read_facts(spark, tables_dir)), spec, holiday_calendar(spark, tables_dir),
        as_of, run_time(as_of, run_ts), os.path.join(warehouse_dir, spec.target_table), os.path.join(warehouse_dir, "run_findings"),
    )
    return result.snapshot.drop(UPLOAD_DAY, STAMP)
