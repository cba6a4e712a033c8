"""Whole months forecast on their first day, for budgets.

The weekly repeat needs days of the month it forecasts. On the first day there are none, so a small model
takes its place: a vertical's daily revenue is its level times the weekday's share times the day's holiday
factor. Weekday shares are learned from all earlier days of all verticals, levels from each vertical's last
weeks. Both are medians, which a mistyped amount does not move. The newest days are left out, since many of
their rows are still to be loaded. The result is what a typical day brings; rare large amounts, which lift a
month's mean, are not foreseen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import first_run_day_seeing, weekday
from monthcast.functions.labels import clean_vertical
from monthcast.functions.measures import MONEY, revenue
from monthcast.operators.extract import DAY, select_facts
from monthcast.operators.holidays import factor_lookup
from monthcast.plans.common import RUN_HOUR, holiday_calendar, materialize
from monthcast.sources.tables import read_facts


def known_at_month_start(sums: DataFrame, months: DataFrame) -> DataFrame:
    """Daily revenue per vertical as a run on the first day (``START``) of each of ``months`` sees it."""
    # At most one row per month of history.
    seen = sums.join(F.broadcast(months), (F.col(DAY) < F.col("START")) & (F.col("VISIBLE") <= F.col("START")))
    return seen.groupBy("START", "VERTICAL", DAY).agg(F.sum("REVENUE").cast("double").alias("REVENUE"))


def fit_months(known: DataFrame, factors: DataFrame, weeks: int = 6, unsettled_days: int = 3) -> DataFrame:
    """One row per ``START``, ``VERTICAL`` and weekday ``DOW`` with the revenue of an ordinary day."""
    days = factor_lookup(known, factors, DAY, "H").select("START", "VERTICAL", DAY, weekday(F.col(DAY)).alias("DOW"), (F.col("REVENUE") / F.col("H")).alias("R"))
    settled = days.where(F.col(DAY) < F.date_sub("START", unsettled_days))
    totals = settled.groupBy("START", "DOW", DAY).agg(F.sum("R").alias("R"))
    typical = totals.groupBy("START", "DOW").agg(F.median("R").alias("TYPICAL"))
    week = known.select("START").distinct().select("START", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("DOW"))
    share = F.try_divide("TYPICAL", F.avg("TYPICAL").over(Window.partitionBy("START")))
    shares = week.join(typical, ["START", "DOW"], "left").select("START", "DOW", F.coalesce(share, F.lit(1.0)).alias("SHARE"))
    # The same days count for every vertical (at most ``7 * weeks``): one without rows brought nothing.
    recent = settled.where(F.col(DAY) >= F.date_sub("START", unsettled_days + 7 * weeks)).join(shares, ["START", "DOW"])
    span = settled.groupBy("START").agg(F.least(F.datediff("START", F.min(DAY)) - unsettled_days, F.lit(7 * weeks)).alias("DAYS"))
    values = recent.groupBy("START", "VERTICAL").agg(F.sort_array(F.collect_list(F.try_divide("R", "SHARE"))).alias("v")).join(span, "START")
    filled = F.sort_array(F.concat("v", F.array_repeat(F.lit(0.0), (F.col("DAYS") - F.size("v")).cast("int"))))
    middle = F.slice(filled, F.floor((F.size(filled) + 1) / 2).cast("int"), F.lit(2) - F.size(filled) % 2)
    level = F.aggregate(middle, F.lit(0.0), lambda a, x: a + x) / F.size(middle)
    levels = known.select("START", "VERTICAL").distinct().join(values.select("START", "VERTICAL", level.alias("LEVEL")), ["START", "VERTICAL"], "left")
    return levels.join(shares, "START").select("START", "VERTICAL", "DOW", (F.coalesce("LEVEL", F.lit(0.0)) * F.col("SHARE")).alias("ORDINARY"))


def month_start_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month but the two earliest, forecast day by day on its first day, beside the repeat of the week
    before and what the day really brought (null for days still to come)."""
    factors = holiday_calendar(spark, tables_dir).factors
    rows = select_facts(read_facts(spark, tables_dir))
    seen = first_run_day_seeing(F.col("loaded_at"), RUN_HOUR).alias("VISIBLE")
    sums = rows.groupBy(DAY, seen, clean_vertical(F.col("vertical")).alias("VERTICAL")).agg(F.sum(revenue().cast(MONEY)).alias("REVENUE"))
    sums = materialize(sums, "revenue_arrivals")
    newest = sums.agg(F.max(DAY)).first()[0]
    starts = sorted(r[0] for r in sums.select(F.trunc(DAY, "month")).distinct().collect())[2:]
    months = spark.createDataFrame([(s,) for s in starts], "START date")
    known = materialize(known_at_month_start(sums, months), "known")
    days = months.select("START", F.explode(F.sequence("START", F.last_day("START"))).alias("DAY_DATE")).withColumn("DOW", weekday(F.col("DAY_DATE")))
    days = factor_lookup(days, factors, "DAY_DATE", "H")
    wanted = fit_months(known, factors).join(days, ["START", "DOW"])
    week = factor_lookup(known.where(F.col(DAY) >= F.date_sub("START", 7)), factors, DAY, "H_SOURCE")
    week = week.select("START", "VERTICAL", weekday(F.col(DAY)).alias("DOW"), (F.col("REVENUE") / F.col("H_SOURCE")).alias("LAST"))
    actual = sums.groupBy(F.col(DAY).alias("DAY_DATE"), "VERTICAL").agg(F.sum("REVENUE").cast("double").alias("BROUGHT"))
    out = wanted.join(week, ["START", "VERTICAL", "DOW"], "left").join(actual, ["DAY_DATE", "VERTICAL"], "left")
    return out.select(
        "DAY_DATE", "VERTICAL", (F.col("ORDINARY") * F.col("H")).alias("FORECAST"), (F.coalesce("LAST", F.lit(0.0)) * F.col("H")).alias("REPEAT"),
        F.when(F.col("DAY_DATE") <= F.lit(newest), F.coalesce("BROUGHT", F.lit(0.0))).alias("ACTUAL"),
    )
