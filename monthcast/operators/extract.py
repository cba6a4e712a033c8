"""From raw fact lines to the daily panel: window, segment, label cleaning and rollup.

The extract is the job's input: one row per business day and series (cleaned vertical and
channel) with six composite measures. Filters are written on the raw columns so that the day
window and the segment test reach the Parquet scan; the rollup is one hash aggregate with a
map-side partial step, so a hot series is collapsed before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.dates import parse_iso_day, weekday
from monthcast.functions.labels import INSURANCE_SEGMENT, clean_channel, clean_vertical
from monthcast.functions.measures import PANEL_MEASURES, composite, money_total

DAY = "CREATED_DAY"
PANEL_DIMENSIONS = ["VERTICAL", "MEDIA_CHANNEL"]


def trailing_window(facts: DataFrame, as_of: dt.date, days: int = 32) -> DataFrame:
    """Keeps rows whose text day lies in ``[as_of - days, as_of - 1]``; the run day is excluded.

    Valid ``yyyy-MM-dd`` text sorts like the date it names, so the bounds are applied to the
    raw column (pushed to the scan) and the day itself is parsed afterwards.
    """
    lo = (as_of - dt.timedelta(days=days)).isoformat()
    hi = (as_of - dt.timedelta(days=1)).isoformat()
    return facts.where((F.col("created_day") >= lo) & (F.col("created_day") <= hi))


def segment_filter(facts: DataFrame, text: str | None = INSURANCE_SEGMENT, col: str = "vertical") -> DataFrame:
    """Keeps rows whose raw label contains ``text`` (case-sensitive; nulls dropped)."""
    if text is None:
        return facts
    return facts.where(F.col(col).contains(text))


def with_valid_day(facts: DataFrame) -> DataFrame:
    """Parses the text day into ``CREATED_DAY`` and drops rows whose day is missing or invalid."""
    return facts.withColumn(DAY, parse_iso_day(F.col("created_day"))).where(F.col(DAY).isNotNull())


def select_facts(
    facts: DataFrame,
    as_of: dt.date | None = None,
    window_days: int = 32,
    segment: str | None = INSURANCE_SEGMENT,
) -> DataFrame:
    """Fact rows of the extract: valid day, inside the window before ``as_of`` (all history when
    ``as_of`` is None), raw vertical containing ``segment`` (all verticals when None)."""
    rows = facts
    if as_of is not None:
        rows = trailing_window(rows, as_of, window_days)
    rows = segment_filter(rows, segment)
    rows = with_valid_day(rows)
    if as_of is not None:
        lo = as_of - dt.timedelta(days=window_days)
        rows = rows.where(F.col(DAY).between(F.lit(lo), F.lit(as_of - dt.timedelta(days=1))))
    return rows


def composite_measures(facts: DataFrame, measures: list[str] = PANEL_MEASURES) -> DataFrame:
    """Adds each measure as the row-wise sum of its parts, null parts counting 0."""
    return facts.withColumns({m: composite(m) for m in measures})


def label_columns(dimensions: list[str] = PANEL_DIMENSIONS) -> dict[str, Column]:
    """Cleaned dimension expressions by output name."""
    exprs = {
        "VERTICAL": clean_vertical(F.col("vertical")),
        "MEDIA_CHANNEL": clean_channel(F.col("media_channel")),
        "CAMPAIGN_ID": F.col("campaign_id"),
    }
    return {d: exprs[d] for d in dimensions}


def daily_rollup(
    rows: DataFrame,
    dimensions: list[str] = PANEL_DIMENSIONS,
    measures: list[str] = PANEL_MEASURES,
    day_col: str = DAY,
) -> DataFrame:
    """Sums each composite measure by day and cleaned dimensions."""
    labelled = rows.select(
        F.col(day_col).alias(day_col),
        *[e.alias(n) for n, e in label_columns(dimensions).items()],
        *[composite(m).alias(m) for m in measures],
    )
    return labelled.groupBy(day_col, *dimensions).agg(*[money_total(F.col(m)).alias(m) for m in measures])


def extract_panel(
    facts: DataFrame,
    as_of: dt.date | None,
    window_days: int = 32,
    segment: str | None = INSURANCE_SEGMENT,
    dimensions: list[str] = PANEL_DIMENSIONS,
    measures: list[str] = PANEL_MEASURES,
) -> DataFrame:
    """The daily extract for a run on ``as_of``."""
    return daily_rollup(select_facts(facts, as_of, window_days, segment), dimensions, measures)


def anchor_day(rows: DataFrame, day_col: str = DAY) -> dt.date | None:
    """Latest day of an extract, read as one scalar (only the day column is scanned)."""
    return rows.agg(F.max(day_col)).first()[0]


def sort_extract(panel: DataFrame, dimensions: list[str] = PANEL_DIMENSIONS, day_col: str = DAY) -> DataFrame:
    """Orders the panel by dimensions, then day."""
    return panel.orderBy(*dimensions, day_col)


def conform_columns(df: DataFrame, date_col: str, new_name: str = "DAY_DATE") -> DataFrame:
    """Upper-cases column names, parses the date column to a day and renames it ``new_name``.

    A timestamp keeps its calendar day; text must be ``yyyy-MM-dd`` (anything else is null).
    """
    upper = df.toDF(*[c.upper() for c in df.columns])
    src = upper.schema[date_col.upper()].dataType.simpleString()
    col = F.col(date_col.upper())
    if src == "date":
        day = col
    elif src.startswith("timestamp"):
        day = F.to_date(col)
    else:
        day = parse_iso_day(col.cast("string"))
    return upper.withColumn(date_col.upper(), day).withColumnRenamed(date_col.upper(), new_name)


def with_weekday(df: DataFrame, day_col: str = "DAY_DATE") -> DataFrame:
    """Adds ``DOW``, Monday = 0 to Sunday = 6."""
    return df.withColumn("DOW", weekday(F.col(day_col)))


def quarantine_bad_days(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits fact rows whose day is missing or not a valid ``yyyy-MM-dd`` date from the rest.

    Returns ``(quarantined, clean)``: quarantined rows carry ``fact_id``, ``loaded_at``, the raw
    ``created_day`` and ``REASON`` (``null_day`` or ``bad_day``); clean rows pass on unchanged.
    """
    day = parse_iso_day(F.col("created_day"))
    quarantined = facts.where(day.isNull()).select(
        "fact_id",
        "loaded_at",
        "created_day",
        F.when(F.col("created_day").isNull(), F.lit("null_day")).otherwise(F.lit("bad_day")).alias("REASON"),
    )
    clean = facts.where(day.isNotNull())
    return quarantined, clean

