"""Holiday calendar: usable factors, quarantine, factor lookups and the runway check.

A calendar row gives a day's share of normal demand. Its ``softener`` scales a weekly repeat
down onto a holiday; its ``magnifier`` (``1 / softener``) restates a holiday as a normal day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.dates import parse_calendar_day
from monthcast.operators.findings import PASS, WARN, explode_findings, finding

CALENDAR_COLUMNS = ["DAY_DATE", "DAY_COMMENTS", "SOFTENER", "MAGNIFIER"]


@dataclass
class HolidayCalendar:
    """The usable calendar (one row per date) and the rows set aside, each with a reason."""

    factors: DataFrame
    quarantine: DataFrame

    def findings(self) -> DataFrame:
        """One WARN finding per quarantine reason, valued with its row count."""
        counts = self.quarantine.groupBy("REASON").agg(F.count(F.lit(1)).alias("n"))
        return counts.select(
            F.inline(F.array(finding("calendar_quarantine", F.col("REASON"), WARN, F.col("n"))))
        )


def load_holiday_calendar(raw: DataFrame) -> HolidayCalendar:
    """Parses dates, derives softener and magnifier factors, and quarantines unusable rows.

    Usable: the trimmed date parses as ``M/d/yyyy`` and the factor is null (counted as 1) or
    above 0. A date carrying two or more different factors is set aside entirely; repeats of
    one date with one factor collapse into a row.
    """
    parsed = raw.select(
        F.col("day_date").alias("RAW_DAY_DATE"),
        parse_calendar_day(F.col("day_date")).alias("DAY_DATE"),
        F.col("day_comments").alias("DAY_COMMENTS"),
        F.col("holiday_pct_modifier").cast("double").alias("FACTOR"),
    )
    reason = (
        F.when(F.col("DAY_DATE").isNull(), F.lit("bad_date"))
        .when((F.col("FACTOR") <= 0) | F.isnan("FACTOR"), F.lit("bad_factor"))
    )
    tagged = parsed.withColumn("REASON", reason).withColumn("SOFTENER", F.coalesce("FACTOR", F.lit(1.0)))
    usable = tagged.where(F.col("REASON").isNull())
    per_date = usable.groupBy("DAY_DATE").agg(
        F.count_distinct("SOFTENER").alias("N_FACTORS"),
        F.min("SOFTENER").alias("SOFTENER"),
        F.min("DAY_COMMENTS").alias("DAY_COMMENTS"),
    )
    factors = per_date.where(F.col("N_FACTORS") == 1).select(
        "DAY_DATE",
        "DAY_COMMENTS",
        "SOFTENER",
        (F.lit(1.0) / F.col("SOFTENER")).alias("MAGNIFIER"),
    )
    conflicting = usable.join(
        per_date.where(F.col("N_FACTORS") > 1).select("DAY_DATE"), "DAY_DATE", "left_semi"
    ).withColumn("REASON", F.lit("conflicting_factor"))
    quarantine_cols = ["RAW_DAY_DATE", "DAY_DATE", "DAY_COMMENTS", "FACTOR", "REASON"]
    quarantine = tagged.where(F.col("REASON").isNotNull()).select(quarantine_cols).unionByName(
        conflicting.select(quarantine_cols)
    )
    return HolidayCalendar(factors=factors, quarantine=quarantine)


def empty_factors(spark) -> DataFrame:
    """A calendar with no holidays: every factor is 1."""
    return spark.createDataFrame([], "DAY_DATE date, DAY_COMMENTS string, SOFTENER double, MAGNIFIER double")


def factors_between(factors: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Calendar rows for days in ``[first, last]``: at most one row per day by construction,
    so the result is bounded by the length of the range and safe to broadcast."""
    return F.broadcast(factors.where(F.col("DAY_DATE").between(F.lit(first), F.lit(last))))


def factor_lookup(df: DataFrame, factors: DataFrame, day_col: str, alias: str) -> DataFrame:
    """Left lookup of the softener of ``day_col`` as ``alias``; 1 where the day is no holiday."""
    lookup = factors.select(F.col("DAY_DATE").alias(f"_{alias}_day"), F.col("SOFTENER").alias(f"_{alias}"))
    joined = df.join(lookup, F.col(day_col) == F.col(f"_{alias}_day"), "left")
    return joined.withColumn(alias, F.coalesce(F.col(f"_{alias}"), F.lit(1.0))).drop(f"_{alias}_day", f"_{alias}")


def holiday_factors(calendar: DataFrame) -> DataFrame:
    """``softener = h`` and ``magnifier = 1 / h`` per date of an already usable calendar."""
    return calendar.select(
        "DAY_DATE", "SOFTENER", F.try_divide(F.lit(1.0), F.col("SOFTENER")).alias("MAGNIFIER")
    )


def calendar_runway(factors: DataFrame, as_of: dt.date, k: int = 8) -> DataFrame:
    """Warns when the calendar runs out: its ``k``-th latest usable date is on or before ``as_of``.

    value = days from ``as_of`` to that date; with fewer than ``k`` dates, null and WARN.
    """
    latest = factors.select("DAY_DATE").distinct().orderBy(F.col("DAY_DATE").desc()).limit(k)
    stats = latest.agg(F.min("DAY_DATE").alias("r"), F.count(F.lit(1)).alias("n"))
    enough = F.col("n") >= k
    value = F.when(enough, F.datediff(F.col("r"), F.lit(as_of)))
    status = F.when(~enough | (F.col("r") <= F.lit(as_of)), F.lit(WARN)).otherwise(F.lit(PASS))
    return explode_findings(stats, [finding("calendar_runway", "DAY_DATE", status, value)])
