"""The daily extract and the month-end forecasts built on it.

Each job takes a Spark session and a warehouse folder and returns a lazy DataFrame. The run day
``as_of`` defaults to the UTC day of the newest fact load (see ``plans.common``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.dates import as_timestamp, last_day_of_month, utc_instant
from monthcast.functions.measures import PANEL_MEASURES, REVENUE_MEASURES, money_total, revenue, value_total
from monthcast.operators.extract import (
    anchor_day,
    daily_rollup,
    extract_panel,
    select_facts,
    sort_extract,
)
from monthcast.operators.forecast import (
    FORECAST,
    future_dates,
    month_end_forecast,
    text_dates,
    time_params,
)
from monthcast.operators.holidays import empty_factors, factor_lookup, factors_between
from monthcast.operators.versions import keep_current_versions
from monthcast.plans.common import (
    DEFAULT_SPEC,
    RUN_HOUR,
    ForecastSpec,
    facts_as_loaded,
    holiday_calendar,
    materialize,
    run_day,
)
from monthcast.sources.tables import FACT_SCHEMA, read_facts

PANEL_COLUMNS = ["CREATED_DAY", "VERTICAL", "MEDIA_CHANNEL", *PANEL_MEASURES]

# Forecast jobs that differ from the daily one only in their column roles and window.
CAMPAIGN_SPEC = ForecastSpec(dimensions=["CAMPAIGN_ID"], measures=["CLICK_REVENUE", "CALL_REVENUE", "LEAD_REVENUE"],
                             name="insurance_campaigns")
CHANNEL_SPEC = ForecastSpec(dimensions=["MEDIA_CHANNEL"], segment=None, name="all_channels")
TOTAL_SPEC = ForecastSpec(dimensions=[], measures=["LEAD_COST", "LEAD_REVENUE"], window_days=45, name="insurance_total")
VERTICAL_SPEC = ForecastSpec(dimensions=["VERTICAL"], measures=["CLICK_COST", "CLICK_REVENUE"], name="insurance_vertical")


def stored_panel(facts: DataFrame, as_of: dt.date, spec: ForecastSpec = DEFAULT_SPEC) -> tuple[DataFrame, dt.date | None]:
    """The daily panel of one run day, written once, and its last day."""
    rows = select_facts(facts, as_of, spec.window_days, spec.segment)
    panel = materialize(daily_rollup(rows, spec.dimensions, spec.measures))
    return panel, anchor_day(panel)


def forecast_facts(
    facts: DataFrame,
    factors: DataFrame,
    as_of: dt.date,
    spec: ForecastSpec = DEFAULT_SPEC,
    soften_anchor_day: bool = False,
) -> tuple[DataFrame, dt.date | None]:
    """Extract, anchor and forecast for one run day; returns the forecast and its anchor."""
    panel, anchor = stored_panel(facts, as_of, spec)
    out = month_end_forecast(panel, factors, anchor, spec.dimensions, spec.measures, "CREATED_DAY", soften_anchor_day)
    return out, anchor


def run_forecast(spark, tables_dir, as_of=None, spec=DEFAULT_SPEC, soften=False, plain=False, facts=None):
    """The forecast of one run day on a warehouse folder; returns the forecast and its anchor.

    ``plain`` ignores the holiday calendar; ``facts`` replaces the fact table (for instance its
    current versions)."""
    as_of = run_day(spark, tables_dir, as_of)
    facts = facts if facts is not None else read_facts(spark, tables_dir)
    factors = empty_factors(spark) if plain else holiday_calendar(spark, tables_dir).factors
    return forecast_facts(facts, factors, as_of, spec, soften)


def insurance_extract_panel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per day, cleaned vertical and channel, six composite measures over the 32 days before the
    run day, insurance verticals only; ordered by vertical, channel and day."""
    as_of = run_day(spark, tables_dir, as_of)
    panel = extract_panel(read_facts(spark, tables_dir), as_of)
    return sort_extract(panel).select(PANEL_COLUMNS)


def point_in_time_extract(spark: SparkSession, tables_dir: str, as_of=None, cutoff=None) -> DataFrame:
    """The daily extract exactly as a past run saw it: only rows loaded strictly before ``cutoff``.

    By default the run is the one a week before the newest load, at its nightly run hour.
    """
    if as_of is None:
        as_of = run_day(spark, tables_dir) - dt.timedelta(days=7)
    as_of = run_day(spark, tables_dir, as_of)
    cutoff = as_timestamp(cutoff) if cutoff is not None else utc_instant(as_of, RUN_HOUR)
    facts = facts_as_loaded(read_facts(spark, tables_dir), cutoff)
    return sort_extract(extract_panel(facts, as_of)).select(PANEL_COLUMNS)


def month_end_forecast_from_facts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-to-date actuals plus holiday-adjusted weekday repeats for every vertical and channel."""
    return run_forecast(spark, tables_dir, as_of)[0]


def forecast_as_written(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The forecast with the older treatment of a holiday anchor: the anchor day's actuals
    are also scaled by that day's factor."""
    return run_forecast(spark, tables_dir, as_of, soften=True)[0]


def forecast_text_dates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The forecast for a text-typed sink: ISO text dates, empty text for no source day."""
    return text_dates(run_forecast(spark, tables_dir, as_of)[0])


def plain_weekly_repeat(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The projection without holiday correction; the calendar is not read."""
    return run_forecast(spark, tables_dir, as_of, plain=True)[0]


def campaign_month_end_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every insurance campaign as its own series, with the three revenue measures."""
    return run_forecast(spark, tables_dir, as_of, CAMPAIGN_SPEC)[0]


def channel_month_end_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One series per media channel across all verticals, insurance or not."""
    return run_forecast(spark, tables_dir, as_of, CHANNEL_SPEC)[0]


def total_month_end_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Total insurance lead revenue and cost, no dimensions, over a 45-day window."""
    return run_forecast(spark, tables_dir, as_of, TOTAL_SPEC)[0]


def vertical_month_end_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Insurance click revenue and click cost per cleaned vertical, all channels together."""
    return run_forecast(spark, tables_dir, as_of, VERTICAL_SPEC)[0]


def month_end_forecast_current_versions(
    spark: SparkSession, tables_dir: str, as_of=None, current_path: str | None = None
) -> DataFrame:
    """The forecast on current fact versions only: reloaded copies and superseded restatements
    are removed before the extract.

    ``current_path`` names a current-version table kept by ``fact_version_dedup`` or the
    streaming dedup; reading it avoids looking up the newest load of every fact line in all
    history (a restatement may move a fact line out of the window).
    """
    if current_path is not None:
        facts = spark.read.schema(FACT_SCHEMA).parquet(current_path)
    else:
        facts = keep_current_versions(read_facts(spark, tables_dir))
    return run_forecast(spark, tables_dir, as_of, facts=facts)[0]


def month_projection_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per series and measure: actual to date, forecast for the rest of the month, projected total."""
    forecast, anchor = run_forecast(spark, tables_dir, as_of)
    dims = ["VERTICAL", "MEDIA_CHANNEL"]
    long = forecast.unpivot([*dims, "RECORD_TYPE"], PANEL_MEASURES, "MEASURE", "VALUE")
    is_forecast = F.col("RECORD_TYPE") == F.lit(FORECAST)
    out = long.groupBy(*dims, "MEASURE").agg(
        value_total(F.when(~is_forecast, F.col("VALUE"))).alias("ACTUAL_TO_DATE"),
        value_total(F.when(is_forecast, F.col("VALUE"))).alias("FORECAST_REST"),
    )
    elapsed = anchor.day if anchor else None
    left = (last_day_of_month(anchor) - anchor).days if anchor else None
    return out.select(
        *dims,
        "MEASURE",
        "ACTUAL_TO_DATE",
        "FORECAST_REST",
        (F.col("ACTUAL_TO_DATE") + F.col("FORECAST_REST")).alias("PROJECTED_TOTAL"),
        F.lit(anchor).cast("date").alias("ANCHOR"),
        F.lit(elapsed).cast("int").alias("DAYS_ELAPSED"),
        F.lit(left).cast("int").alias("DAYS_LEFT"),
    )


def projected_totals(forecast: DataFrame, key: str = "VERTICAL", measures: list[str] = PANEL_MEASURES) -> DataFrame:
    """Projected month total of each measure per key, actual and forecast rows together."""
    return forecast.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[value_total(F.col(m)).alias(m) for m in measures]
    )


def projected_month_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Projected month total of each measure per cleaned vertical, as used for reconciliation."""
    return projected_totals(run_forecast(spark, tables_dir, as_of)[0])


def forecast_time_params(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Anchor day, month position case, days in month, days elapsed and days left."""
    as_of = run_day(spark, tables_dir, as_of)
    return time_params(select_facts(read_facts(spark, tables_dir), as_of))


def forecast_holiday_effect(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """For each forecast day, the holiday factors that scale its weekly repeat and the projected
    revenue with and without them."""
    as_of = run_day(spark, tables_dir, as_of)
    factors = holiday_calendar(spark, tables_dir).factors
    panel, anchor = stored_panel(read_facts(spark, tables_dir), as_of)
    if anchor is None:
        return spark.createDataFrame(
            [], "DAY_DATE date, SOURCE_DAY date, TARGET_FACTOR double, SOURCE_FACTOR double, SCALE double, "
            "PLAIN_REVENUE double, ADJUSTED_REVENUE double"
        )
    adjusted, plain = (
        month_end_forecast(panel, f, anchor, DEFAULT_SPEC.dimensions, DEFAULT_SPEC.measures, "CREATED_DAY")
        for f in (factors, empty_factors(spark))
    )

    def day_revenue(df: DataFrame, name: str) -> DataFrame:
        total = sum((F.col(m) for m in REVENUE_MEASURES[1:]), F.col(REVENUE_MEASURES[0]))
        return df.where(F.col("RECORD_TYPE") == F.lit(FORECAST)).groupBy("DAY_DATE").agg(
            value_total(total).alias(name)
        )

    bounded = factors_between(factors, anchor - dt.timedelta(days=6), last_day_of_month(anchor))
    spine = factor_lookup(future_dates(spark, anchor), bounded, "DAY_DATE", "TARGET_FACTOR")
    spine = factor_lookup(spine, bounded, "MAPPED_FROM", "SOURCE_FACTOR")
    return (
        # One row per forecast day on every side (at most 31).
        spine.join(F.broadcast(day_revenue(plain, "PLAIN_REVENUE")), "DAY_DATE", "left")
        .join(F.broadcast(day_revenue(adjusted, "ADJUSTED_REVENUE")), "DAY_DATE", "left")
        .select(
            "DAY_DATE",
            F.col("MAPPED_FROM").alias("SOURCE_DAY"),
            "TARGET_FACTOR",
            "SOURCE_FACTOR",
            (F.col("TARGET_FACTOR") / F.col("SOURCE_FACTOR")).alias("SCALE"),
            F.coalesce("PLAIN_REVENUE", F.lit(0.0)).alias("PLAIN_REVENUE"),
            F.coalesce("ADJUSTED_REVENUE", F.lit(0.0)).alias("ADJUSTED_REVENUE"),
        )
    )


def top_campaigns_month_to_date(spark: SparkSession, tables_dir: str, as_of=None, k: int = 20) -> DataFrame:
    """Campaigns bringing the most insurance revenue so far in the anchor's month, with their
    share of the month's total. Ties at rank ``k`` are all kept."""
    as_of = run_day(spark, tables_dir, as_of)
    rows = select_facts(read_facts(spark, tables_dir), as_of)
    days = rows.groupBy("CREATED_DAY", F.col("campaign_id").alias("CAMPAIGN_ID")).agg(money_total(revenue()).alias("REVENUE"))
    days = materialize(days, "campaign_days")
    anchor = anchor_day(days)
    if anchor is None:
        return spark.createDataFrame([], "CAMPAIGN_ID bigint, REVENUE double, SHARE double, RANK int")
    month = days.where(F.col("CREATED_DAY") >= F.lit(anchor.replace(day=1)))
    per_campaign = month.groupBy("CAMPAIGN_ID").agg(money_total(F.col("REVENUE")).alias("REVENUE"))
    total = month.agg(money_total(F.col("REVENUE"))).first()[0]
    best = [r.REVENUE for r in per_campaign.select("REVENUE").orderBy(F.col("REVENUE").desc()).limit(k).collect()]
    # Tied campaigns take their rank from the k best values, however many they are.
    ranks = spark.createDataFrame([(v, best.index(v) + 1) for v in sorted(set(best))], "REVENUE double, RANK int")
    share = F.when(F.lit(total) != 0, F.col("REVENUE") / F.lit(total))
    return per_campaign.join(F.broadcast(ranks), "REVENUE").select("CAMPAIGN_ID", "REVENUE", share.cast("double").alias("SHARE"), "RANK")

