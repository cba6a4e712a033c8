"""Reports that explain and judge the partial-load gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.operators.extract import DAY, select_facts
from monthcast.operators.quality import completeness_gate_by_run, shortfall_by_key
from monthcast.plans.common import ForecastSpec, holiday_calendar, materialize, run_day
from monthcast.plans.daily import stored_panel
from monthcast.plans.run import arrival_sums, run_panels
from monthcast.sources.tables import read_facts


def gate_shortfall_by_campaign(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """When the gate finds the newest day short: how much of the missing amount each campaign accounts
    for, per measure, so that the missing load can be chased. Campaigns that grew count negative."""
    as_of = run_day(spark, tables_dir, as_of)
    panel, anchor = stored_panel(read_facts(spark, tables_dir), as_of, ForecastSpec(dimensions=["CAMPAIGN_ID"]))
    factors = holiday_calendar(spark, tables_dir).factors
    # Without an anchor the panel is empty, and so is the result for any day.
    return shortfall_by_key(panel, factors, anchor or as_of, PANEL_MEASURES, "CAMPAIGN_ID")


def completeness_gate_replay(spark: SparkSession, tables_dir: str, window_days: int = 32) -> DataFrame:
    """What the gate said on every past run day, on the rows loaded by then, and what share of its newest
    day had really been loaded. The facts are read once for all run days."""
    last = run_day(spark, tables_dir)
    sums = materialize(arrival_sums(select_facts(read_facts(spark, tables_dir)), [], PANEL_MEASURES), "arrivals")
    oldest = sums.agg(F.min(DAY)).first()[0] or last
    panels = run_panels(sums, oldest + dt.timedelta(days=1), last, window_days, [], PANEL_MEASURES)
    graded = completeness_gate_by_run(panels, holiday_calendar(spark, tables_dir).factors, PANEL_MEASURES)
    final = sums.groupBy(F.col(DAY).alias("ANCHOR")).agg(*[F.sum(m).cast("double").alias(m) for m in PANEL_MEASURES])
    final = final.unpivot(["ANCHOR"], PANEL_MEASURES, "MEASURE", "FINAL_TOTAL")
    share = F.when(F.col("FINAL_TOTAL") != 0, F.col("LOADED_TOTAL") / F.col("FINAL_TOTAL"))
    return graded.join(final, ["ANCHOR", "MEASURE"]).select(
        "RUN_DAY", "MEASURE", "ANCHOR", "STATUS", "SHORTFALL", "LOADED_TOTAL", "FINAL_TOTAL", share.alias("LOADED_SHARE")
    )
