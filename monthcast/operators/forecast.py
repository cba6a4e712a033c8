"""Month-end projection: month-to-date actuals plus holiday-adjusted weekday repeats.

For the anchor ``T`` (latest day of the panel), each remaining day ``d`` of ``T``'s month takes
every panel row of its source day ``s`` (the day in ``[T-6, T]`` with ``d``'s weekday), scaled by
``h(d) / h(s)`` where ``h`` is the holiday factor (1 on ordinary days). A weekday absent from the
whole last week yields one row with null labels and zero measures.

Plan shape: the panel is read twice (month to date, last week) from one aggregate whose
exchange Spark reuses; the future-day spine (at most 31 rows per anchor) is broadcast and the
large side is joined to it on the source day, so the panel is never redistributed again. The
days of the week seen in the panel (at most 7 per anchor) drive a broadcast anti join for the
weekdays that have no source row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from monthcast.functions.dates import last_day_of_month, source_day
from monthcast.operators.holidays import factor_lookup, factors_between

ACTUAL, FORECAST = "Actual", "Forecast"
HEAD_COLUMNS = ["DAY_DATE", "MAPPED_FROM", "RECORD_TYPE"]


def month_case(anchor: Column) -> Column:
    """``EOM`` on the month's last day, ``first_7_days`` on days 2 to 7, else ``mid_month``."""
    dom = F.dayofmonth(anchor)
    return (
        F.when(anchor == F.last_day(anchor), F.lit("EOM"))
        .when(dom.between(2, 7), F.lit("first_7_days"))
        .otherwise(F.lit("mid_month"))
    )


def required_days(anchor: Column) -> Column:
    """Distinct days of history a forecast on ``anchor`` needs."""
    return (
        F.when(anchor == F.last_day(anchor), F.dayofmonth(F.last_day(anchor)))
        .when(F.dayofmonth(anchor).between(2, 7), F.lit(7))
        .otherwise(F.dayofmonth(anchor))
    )


def time_params(panel: DataFrame, day_col: str = "CREATED_DAY") -> DataFrame:
    """Anchor, month position case, days in month, days elapsed and days left; no row when empty."""
    a = F.col("ANCHOR")
    return (
        panel.agg(F.max(day_col).alias("ANCHOR"))
        .where(a.isNotNull())
        .select(
            a,
            month_case(a).alias("CASE"),
            F.dayofmonth(F.last_day(a)).alias("DAYS_IN_MONTH"),
            F.dayofmonth(a).alias("DAYS_ELAPSED"),
            (F.dayofmonth(F.last_day(a)) - F.dayofmonth(a)).alias("DAYS_LEFT"),
        )
    )


def future_dates(spark: SparkSession, anchor: dt.date) -> DataFrame:
    """One row per day from ``anchor + 1`` to month end with its source day; empty at month end."""
    n = (last_day_of_month(anchor) - anchor).days
    days = spark.range(1, n + 1, numPartitions=1).select(
        F.date_add(F.lit(anchor), F.col("id").cast("int")).alias("DAY_DATE")
    )
    return days.withColumn("MAPPED_FROM", source_day(F.col("DAY_DATE"), F.lit(anchor)))


def forecast_schema(panel: DataFrame, dimensions: list[str], measures: list[str], by: list[str] = ()) -> StructType:
    fields = [panel.schema[c] for c in by]
    fields += [StructField("DAY_DATE", DateType()), StructField("MAPPED_FROM", DateType()),
               StructField("RECORD_TYPE", StringType())]
    fields += [StructField(d, panel.schema[d].dataType) for d in dimensions]
    fields += [StructField(m, DoubleType()) for m in measures]
    return StructType(fields)


def _never_null(col: Column) -> Column:
    return F.coalesce(F.nanvl(col.cast("double"), F.lit(0.0)), F.lit(0.0))


def month_to_date(panel: DataFrame, anchor: dt.date, day_col: str = "DAY_DATE") -> DataFrame:
    """Rows of the anchor's year and month, up to the anchor."""
    return panel.where(F.col(day_col).between(F.lit(anchor.replace(day=1)), F.lit(anchor)))


def trailing_week(panel: DataFrame, anchor: dt.date, day_col: str = "DAY_DATE") -> DataFrame:
    """Rows of ``[anchor - 6, anchor]``, crossing the month boundary when needed."""
    return panel.where(F.col(day_col).between(F.lit(anchor - dt.timedelta(days=6)), F.lit(anchor)))


def join_target_factor(spine: DataFrame, factors: DataFrame) -> DataFrame:
    """``H_TARGET``: the factor of the day being forecast (1 when it is no holiday)."""
    return factor_lookup(spine, factors, "DAY_DATE", "H_TARGET")


def join_source_factor(spine: DataFrame, factors: DataFrame) -> DataFrame:
    """``H_SOURCE``: the factor of the source day, whose holiday dip the repeat undoes."""
    return factor_lookup(spine, factors, "MAPPED_FROM", "H_SOURCE")


def apply_holiday_multiplier(df: DataFrame, measures: list[str], factor: Column) -> DataFrame:
    """Multiplies every measure by ``factor``."""
    return df.withColumns({m: F.col(m) * factor for m in measures})


def carry_forward_by_weekday(
    week: DataFrame,
    spine: DataFrame,
    by: list[str],
    dimensions: list[str],
    measures: list[str],
    dim_types: dict,
) -> DataFrame:
    """Every future day of ``spine`` takes each ``week`` row of its source day (``MAPPED_FROM``),
    scaled by the spine's ``SCALE``. A source day without any row yields one row with null
    labels and zero measures.

    The spine (at most 31 days per run) and the days present in the week (at most 7 per run)
    are broadcast; the week rows stay where they are.
    """
    projected = week.join(F.broadcast(spine), [*by, "MAPPED_FROM"])
    projected = apply_holiday_multiplier(projected, measures, F.col("SCALE")).select(
        *by, "DAY_DATE", "MAPPED_FROM", F.lit(FORECAST).alias("RECORD_TYPE"), *dimensions, *measures
    )
    week_days = week.select(*by, "MAPPED_FROM").distinct()
    orphans = spine.join(F.broadcast(week_days), [*by, "MAPPED_FROM"], "left_anti").select(
        *by,
        "DAY_DATE",
        F.lit(None).cast("date").alias("MAPPED_FROM"),
        F.lit(FORECAST).alias("RECORD_TYPE"),
        *[F.lit(None).cast(dim_types[d]).alias(d) for d in dimensions],
        *[F.lit(0.0).alias(m) for m in measures],
    )
    return projected.unionByName(orphans)


def union_actual_forecast(actual: DataFrame, projected: DataFrame) -> DataFrame:
    """Actual rows (no source day) followed by the projected rows, matched by column name."""
    actual_rows = actual.withColumns(
        {"MAPPED_FROM": F.lit(None).cast("date"), "RECORD_TYPE": F.lit(ACTUAL)}
    ).drop("ANCHOR")
    return actual_rows.unionByName(projected, allowMissingColumns=True)


def _assemble(
    actual: DataFrame,
    week: DataFrame,
    spine: DataFrame,
    factors: DataFrame,
    by: list[str],
    dimensions: list[str],
    measures: list[str],
    dim_types: dict,
    soften_anchor_day: bool,
) -> DataFrame:
    """Scales the spine, carries the last week forward and appends the actuals.

    ``actual`` has ``by, DAY_DATE, ANCHOR``, dimensions, measures; ``week`` the same with the day
    named ``MAPPED_FROM``; ``spine`` has ``by, DAY_DATE, MAPPED_FROM``; ``factors`` is bounded.
    """
    scaled = join_source_factor(join_target_factor(spine, factors), factors)
    scaled = scaled.select(*by, "DAY_DATE", "MAPPED_FROM", (F.col("H_TARGET") / F.col("H_SOURCE")).alias("SCALE"))
    projected = carry_forward_by_weekday(week, scaled, by, dimensions, measures, dim_types)
    if soften_anchor_day:
        actual = factor_lookup(actual, factors, "DAY_DATE", "H_DAY")
        on_anchor = F.when(F.col("DAY_DATE") == F.col("ANCHOR"), F.col("H_DAY")).otherwise(F.lit(1.0))
        actual = apply_holiday_multiplier(actual, measures, on_anchor)
    out = union_actual_forecast(actual.select(*by, "DAY_DATE", "ANCHOR", *dimensions, *measures), projected)
    return out.select(*by, *HEAD_COLUMNS, *dimensions, *[_never_null(F.col(m)).alias(m) for m in measures])


def month_end_forecast(
    panel: DataFrame,
    factors: DataFrame,
    anchor: dt.date | None,
    dimensions: list[str],
    measures: list[str],
    day_col: str = "CREATED_DAY",
    soften_anchor_day: bool = False,
) -> DataFrame:
    """The full month for every series of ``panel``: actuals plus holiday-adjusted forecasts.

    ``anchor`` is the latest day of the panel (see ``extract.anchor_day``); with ``None`` (an
    empty panel) the result is empty. ``soften_anchor_day`` also scales the anchor day's
    actuals by that day's factor, an older treatment of a holiday anchor kept for comparison
    with snapshots built that way.
    """
    spark = panel.sparkSession
    dim_types = {d: panel.schema[d].dataType for d in dimensions}
    if anchor is None:
        return spark.createDataFrame([], forecast_schema(panel, dimensions, measures))
    month_end = last_day_of_month(anchor)
    p = panel.select(
        F.col(day_col).alias("DAY_DATE"), *dimensions, *[F.col(m).cast("double").alias(m) for m in measures]
    )
    actual = month_to_date(p, anchor).withColumn("ANCHOR", F.lit(anchor))
    week = trailing_week(p, anchor).withColumnRenamed("DAY_DATE", "MAPPED_FROM")
    spine = future_dates(spark, anchor)
    bounded = factors_between(factors, anchor - dt.timedelta(days=6), month_end)
    return _assemble(actual, week, spine, bounded, [], dimensions, measures, dim_types, soften_anchor_day)


def month_end_forecast_by(
    panel: DataFrame,
    anchors: DataFrame,
    factors: DataFrame,
    by: list[str],
    dimensions: list[str],
    measures: list[str],
    day_col: str = "CREATED_DAY",
    soften_anchor_day: bool = False,
) -> DataFrame:
    """``month_end_forecast`` for many runs at once, one per value of the ``by`` key.

    ``anchors`` holds one row per run (``by`` plus ``ANCHOR``); it is bounded by the number of
    runs requested and broadcast. ``factors`` should be limited to the days the runs can touch.
    """
    dim_types = {d: panel.schema[d].dataType for d in dimensions}
    a = F.col("ANCHOR")
    p = panel.select(
        *by, F.col(day_col).alias("DAY_DATE"), *dimensions, *[F.col(m).cast("double").alias(m) for m in measures]
    ).join(F.broadcast(anchors.select(*by, "ANCHOR")), list(by))
    actual = p.where((F.col("DAY_DATE") >= F.trunc(a, "month")) & (F.col("DAY_DATE") <= a))
    week = p.where((F.col("DAY_DATE") >= F.date_sub(a, 6)) & (F.col("DAY_DATE") <= a))
    week = week.drop("ANCHOR").withColumnRenamed("DAY_DATE", "MAPPED_FROM")
    spine = (
        anchors.select(*by, "ANCHOR", F.explode(F.sequence(a, F.last_day(a))).alias("DAY_DATE"))
        .where(F.col("DAY_DATE") > a)
        .select(*by, "DAY_DATE", source_day(F.col("DAY_DATE"), a).alias("MAPPED_FROM"))
    )
    return _assemble(actual, week, spine, factors, list(by), dimensions, measures, dim_types, soften_anchor_day)


def text_dates(forecast: DataFrame) -> DataFrame:
    """Dates as ``yyyy-MM-dd`` text and an empty string where there is no source day."""
    return forecast.withColumns(
        {
            "DAY_DATE": F.date_format("DAY_DATE", "yyyy-MM-dd"),
            "MAPPED_FROM": F.coalesce(F.date_format("MAPPED_FROM", "yyyy-MM-dd"), F.lit("")),
        }
    )
