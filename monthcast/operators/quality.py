"""Data-quality checks of the extract, as findings rows.

The completeness gate guards against publishing on a partly loaded day: it compares the newest
day's total of each measure with earlier days of the same weekday, restated as if there had been
no holiday, and grades the shortfall against the nearest larger one. All checks are aggregates
over the panel or over daily totals, which are bounded by the number of days, not by rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from monthcast.functions.dates import parse_iso_day, weekday
from monthcast.functions.measures import money_total
from monthcast.operators.findings import FAIL, NO_BASELINE, PASS, WARN, explode_findings, finding, graded
from monthcast.operators.forecast import required_days
from monthcast.operators.holidays import factor_lookup


def validate_panel(panel: DataFrame, date_col: str, dimensions: list[str], measures: list[str]) -> DataFrame:
    """Row floor, dimensions, measures and date parsing of a panel against its declared roles.

    Column names compare case-insensitively. One aggregate pass sizes every problem.
    """
    by_lower = {c.lower(): c for c in panel.columns}

    def present(name: str) -> str | None:
        return by_lower.get(name.lower())

    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    rows: list[Column] = []
    for i, d in enumerate(dimensions):
        col = present(d)
        if col is None:
            rows.append(finding("dimension", d, FAIL, None))
            continue
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"d{i}"))
        v = F.col(f"d{i}")
        rows.append(finding("dimension", d, F.when(v > 0, F.lit(WARN)).otherwise(F.lit(PASS)), v))
    for i, m in enumerate(measures):
        col = present(m)
        if col is None:
            rows.append(finding("measure", m, FAIL, None))
        elif isinstance(panel.schema[col].dataType, NumericType):
            rows.append(finding("measure", m, PASS, F.lit(0.0)))
        else:
            bad = F.col(col).isNotNull() & F.col(col).cast("string").try_cast("double").isNull()
            aggs.append(F.count_if(bad).alias(f"m{i}"))
            rows.append(finding("measure", m, WARN, F.col(f"m{i}")))
    date = present(date_col)
    if date is None:
        rows.append(finding("date", date_col, FAIL, None))
    else:
        kind = panel.schema[date].dataType.simpleString()
        if kind == "date" or kind.startswith("timestamp"):
            aggs.append(F.lit(0).alias("bad_dates"))
        else:
            c = F.col(date).cast("string")
            aggs.append(F.count_if(c.isNotNull() & parse_iso_day(c).isNull()).alias("bad_dates"))
        v = F.col("bad_dates")
        rows.append(finding("date", date_col, F.when(v > 0, F.lit(FAIL)).otherwise(F.lit(PASS)), v))
    n = F.col("rows")
    floor = finding("row_floor", "*", F.when(n <= 1, F.lit(FAIL)).otherwise(F.lit(PASS)), n)
    return explode_findings(panel.agg(*aggs), [floor, *rows])


def check_row_floor(panel: DataFrame) -> DataFrame:
    """Fails on 0 or 1 rows."""
    return _only(validate_panel(panel, "", [], []), "row_floor")


def check_dimensions(panel: DataFrame, dimensions: list[str]) -> DataFrame:
    """A missing dimension fails; a dimension with nulls warns."""
    return _only(validate_panel(panel, "", dimensions, []), "dimension")


def check_measures(panel: DataFrame, measures: list[str]) -> DataFrame:
    """A missing measure fails; a non-numeric one warns."""
    return _only(validate_panel(panel, "", [], measures), "measure")


def check_dates(panel: DataFrame, date_col: str) -> DataFrame:
    """Fails when the date column is missing or a value is not a valid day."""
    return _only(validate_panel(panel, date_col, [], []), "date")


def _only(findings: DataFrame, check: str) -> DataFrame:
    return findings.where(F.col("check") == F.lit(check))


def check_history(panel: DataFrame, day_col: str = "CREATED_DAY") -> DataFrame:
    """Distinct days must reach 7 (days 2-7), the month length (month end) or the day of month."""
    stats = panel.agg(F.count_distinct(day_col).alias("n"), F.max(day_col).alias("t"))
    ok = F.col("t").isNotNull() & (F.col("n") >= required_days(F.col("t")))
    status = F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))
    return explode_findings(stats, [finding("history", day_col, status, F.col("n"))])


def stale_anchor(panel: DataFrame, as_of: dt.date, day_col: str = "CREATED_DAY") -> DataFrame:
    """Warns when the newest day is older than the day before the run (a whole day is missing)."""
    stats = panel.agg(F.max(day_col).alias("t"))
    value = F.datediff(F.lit(as_of - dt.timedelta(days=1)), F.col("t"))
    status = F.when(value.isNull() | (value > 0), F.lit(WARN)).otherwise(F.lit(PASS))
    return explode_findings(stats, [finding("stale_anchor", day_col, status, value)])


def grade(latest: Column, delta: Column, has_baseline: Column) -> tuple[Column, Column]:
    """Status and shortfall from the latest total and the smallest positive baseline delta."""
    base = latest + delta
    value = F.when(has_baseline & delta.isNotNull() & (base != 0), F.abs(delta / base))
    status = (
        F.when(~has_baseline, F.lit(NO_BASELINE))
        .when(delta.isNull(), F.lit(PASS))
        .when(base == 0, F.lit(FAIL))
        .otherwise(graded(value))
    )
    return status, value


def same_weekday_history(panel: DataFrame, anchor: dt.date, day_col: str = "CREATED_DAY") -> DataFrame:
    """The anchor day and every earlier day with its weekday, tagged ``IS_LATEST``."""
    day = F.col(day_col)
    rows = panel.where((weekday(day) == F.lit(anchor.weekday())) & (day <= F.lit(anchor)))
    return rows.withColumn("IS_LATEST", day == F.lit(anchor))


def daily_totals(rows: DataFrame, measures: list[str], keys: list[str] = (), day_col: str = "CREATED_DAY") -> DataFrame:
    """Exact totals of each measure per key and day (``DAY``); a day of only nulls totals 0."""
    return rows.groupBy(*keys, F.col(day_col).alias("DAY")).agg(*[money_total(F.col(m)).alias(m) for m in measures])


def normalize_holidays(df: DataFrame, factors: DataFrame, measures: list[str], day_col: str = "DAY") -> DataFrame:
    """Restates each row as if its day had been no holiday: every measure divided by the day's
    factor (times its magnifier); days without a factor are unchanged."""
    scaled = factor_lookup(df, factors, day_col, "_H")
    return scaled.withColumns({m: F.col(m) / F.col("_H") for m in measures}).drop("_H")


def normalized_totals(
    rows: DataFrame,
    factors: DataFrame | None,
    measures: list[str],
    keys: list[str],
    day_col: str,
) -> DataFrame:
    """Exact totals per key and day, divided by the day's holiday factor, one row per measure.

    Output: ``keys, DAY, MEASURE, TOTAL``. With ``factors=None`` the totals are not normalized.
    """
    totals = daily_totals(rows, measures, keys, day_col)
    if factors is not None:
        totals = normalize_holidays(totals, factors, measures)
    return totals.select(*keys, "DAY", *measures).unpivot([*keys, "DAY"], measures, "MEASURE", "TOTAL")


def baseline_deltas(totals: DataFrame, anchor: dt.date) -> tuple[DataFrame, DataFrame]:
    """``(latest, baselines)`` from per-day totals (``DAY, MEASURE, TOTAL``): the anchor day's
    total per measure, and every earlier day's total with ``DELTA = BASELINE - LATEST``."""
    latest = totals.where(F.col("DAY") == F.lit(anchor)).select("MEASURE", F.col("TOTAL").alias("LATEST_TOTAL"))
    baselines = (
        totals.where(F.col("DAY") < F.lit(anchor))
        .join(F.broadcast(latest), "MEASURE")
        .select(
            F.col("DAY").alias("BASELINE_DAY"),
            "MEASURE",
            "LATEST_TOTAL",
            F.col("TOTAL").alias("BASELINE_TOTAL"),
            (F.col("TOTAL") - F.col("LATEST_TOTAL")).alias("DELTA"),
        )
    )
    return latest, baselines


def nearest_shortfall(baselines: DataFrame) -> DataFrame:
    """Per measure: number of baseline days and the smallest strictly positive delta ``D``."""
    return baselines.groupBy("MEASURE").agg(
        F.count(F.lit(1)).alias("N_BASE"),
        F.min(F.when(F.col("DELTA") > 0, F.col("DELTA"))).alias("D"),
    )


def gate_comparison(
    panel: DataFrame,
    factors: DataFrame | None,
    anchor: dt.date,
    measures: list[str],
    day_col: str = "CREATED_DAY",
) -> tuple[DataFrame, DataFrame]:
    """``(latest, baselines)``: the anchor day's normalized total per measure, and each earlier
    same-weekday day's total beside it with ``DELTA = BASELINE_TOTAL - LATEST_TOTAL``."""
    same_dow = same_weekday_history(panel, anchor, day_col)
    return baseline_deltas(normalized_totals(same_dow, factors, measures, [], day_col), anchor)


def completeness_gate(
    panel: DataFrame,
    factors: DataFrame | None,
    anchor: dt.date,
    measures: list[str],
    day_col: str = "CREATED_DAY",
    check: str = "completeness",
) -> DataFrame:
    """Grades each measure's shortfall on the anchor day (FAIL and NO_BASELINE block).

    ``factors=None`` compares plain totals, without holiday normalization.
    """
    latest, baselines = gate_comparison(panel, factors, anchor, measures, day_col)
    stats = nearest_shortfall(baselines)
    # Both sides hold one row per measure.
    joined = latest.join(F.broadcast(stats), "MEASURE", "left")
    status, value = grade(F.col("LATEST_TOTAL"), F.col("D"), F.coalesce(F.col("N_BASE"), F.lit(0)) > 0)
    return joined.select(
        F.lit(check).alias("check"), F.col("MEASURE").alias("subject"), status.alias("status"),
        value.cast("double").alias("value"),
    )


def gate_baseline_detail(
    panel: DataFrame,
    factors: DataFrame | None,
    anchor: dt.date,
    measures: list[str],
    day_col: str = "CREATED_DAY",
) -> DataFrame:
    """Every baseline day's normalized total beside the anchor day's, with the compared delta."""
    _, baselines = gate_comparison(panel, factors, anchor, measures, day_col)
    counted = F.col("DELTA") > 0
    nearest = F.min(F.when(counted, F.col("DELTA"))).over(Window.partitionBy("MEASURE"))
    return baselines.select(
        "BASELINE_DAY", "MEASURE", "LATEST_TOTAL", "BASELINE_TOTAL", "DELTA",
        counted.alias("COUNTED"),
        F.coalesce(counted & (F.col("DELTA") == nearest), F.lit(False)).alias("NEAREST"),
    )


def completeness_by_key(
    panel: DataFrame,
    factors: DataFrame | None,
    anchor: dt.date,
    measures: list[str],
    key: str = "VERTICAL",
    day_col: str = "CREATED_DAY",
) -> DataFrame:
    """The gate per value of ``key``; the anchor and baseline days stay global.

    A key with no row on a day totals 0 there. Instead of pairing every key with every baseline
    day, days where a key is absent are counted and contribute the delta ``0 - L`` once.
    """
    same_dow = same_weekday_history(panel, anchor, day_col).drop("IS_LATEST")
    n_base = same_dow.where(F.col(day_col) < F.lit(anchor)).select(day_col).distinct().count()
    totals = normalized_totals(same_dow, factors, measures, [key], day_col)
    keys = panel.select(key).distinct().select(key, F.explode(F.array(*[F.lit(m) for m in measures])).alias("MEASURE"))
    latest = keys.join(
        totals.where(F.col("DAY") == F.lit(anchor)).select(key, "MEASURE", F.col("TOTAL").alias("L")),
        [key, "MEASURE"],
        "left",
    ).select(key, "MEASURE", F.coalesce(F.col("L"), F.lit(0.0)).alias("L"))
    present = (
        totals.where(F.col("DAY") < F.lit(anchor))
        .join(latest, [key, "MEASURE"])
        .groupBy(key, "MEASURE")
        .agg(
            F.count(F.lit(1)).alias("N_PRESENT"),
            F.min(F.when(F.col("TOTAL") - F.col("L") > 0, F.col("TOTAL") - F.col("L"))).alias("D_PRESENT"),
        )
    )
    joined = latest.join(present, [key, "MEASURE"], "left")
    missing = F.lit(n_base) - F.coalesce(F.col("N_PRESENT"), F.lit(0))
    absent_delta = F.when((missing > 0) & (-F.col("L") > 0), -F.col("L"))
    delta = F.least(F.col("D_PRESENT"), absent_delta)
    status, value = grade(F.col("L"), delta, F.lit(n_base > 0))
    return joined.select(key, "MEASURE", status.alias("STATUS"), value.cast("double").alias("SHORTFALL"))


def shortfall_by_key(
    panel: DataFrame,
    factors: DataFrame,
    anchor: dt.date,
    measures: list[str],
    key: str,
    day_col: str = "CREATED_DAY",
) -> DataFrame:
    """Splits what the gate finds missing on the anchor day among the values of ``key``.

    For every measure graded WARN or FAIL, the anchor day is set beside the baseline day that the gate
    compared it with (the latest one if several are equally near). Each key with a row on either day gets
    the difference of its holiday-normalized totals; they add up to the measure's shortfall."""
    _, baselines = gate_comparison(panel, factors, anchor, measures, day_col)
    nearest = baselines.where(F.col("DELTA") > 0).groupBy("MEASURE").agg(
        F.min(F.struct("DELTA", (-F.unix_date("BASELINE_DAY")).alias("age"), "BASELINE_DAY", "LATEST_TOTAL")).alias("b")
    )
    status, _ = grade(F.col("b.LATEST_TOTAL"), F.col("b.DELTA"), F.lit(True))
    short = nearest.where(status != F.lit(PASS)).select("MEASURE", "b.BASELINE_DAY", F.col("b.DELTA").alias("SHORT"))
    same_dow = same_weekday_history(panel, anchor, day_col)
    values = normalized_totals(same_dow, factors, measures, [key], day_col)
    # One row per short measure.
    beside = values.join(F.broadcast(short), "MEASURE").where((F.col("DAY") == F.lit(anchor)) | (F.col("DAY") == F.col("BASELINE_DAY")))
    latest = F.col("DAY") == F.lit(anchor)
    out = beside.groupBy("MEASURE", key, "BASELINE_DAY", "SHORT").agg(
        F.sum(F.when(latest, 0.0).otherwise(F.col("TOTAL"))).alias("BASELINE_VALUE"),
        F.sum(F.when(latest, F.col("TOTAL")).otherwise(0.0)).alias("LATEST_VALUE"),
    )
    missing = F.col("BASELINE_VALUE") - F.col("LATEST_VALUE")
    return out.select(
        "MEASURE", key, "BASELINE_DAY", "BASELINE_VALUE", "LATEST_VALUE", missing.alias("MISSING"), (missing / F.col("SHORT")).alias("SHARE")
    )


def completeness_gate_by_run(
    panels: DataFrame, factors: DataFrame, measures: list[str], run_col: str = "RUN_DAY", day_col: str = "CREATED_DAY"
) -> DataFrame:
    """``completeness_gate`` for many runs at once. ``panels`` holds the daily totals that each run saw.

    One row per run and measure: ``ANCHOR``, ``STATUS``, ``SHORTFALL`` and ``LOADED_TOTAL``, the anchor day's
    total before holidays are taken out. A run's days (at most its extract window) meet in one row."""
    days = factor_lookup(panels, factors, day_col, "H").select(
        run_col, F.col(day_col).alias("DAY"), "H", *measures
    ).unpivot([run_col, "DAY", "H"], measures, "MEASURE", "LOADED")
    runs = days.groupBy(run_col, "MEASURE").agg(
        F.max(F.struct("DAY", "LOADED", "H")).alias("a"), F.collect_list(F.struct("DAY", (F.col("LOADED") / F.col("H")).alias("TOTAL"))).alias("days")
    )
    anchor, latest = F.col("a.DAY"), F.col("a.LOADED") / F.col("a.H")
    baselines = F.filter("days", lambda d: (d["DAY"] < anchor) & (weekday(d["DAY"]) == weekday(anchor)))
    deltas = F.transform("baselines", lambda d: d["TOTAL"] - latest)
    runs = runs.withColumn("baselines", baselines).withColumn("delta", F.array_min(F.filter(deltas, lambda x: x > 0)))
    status, value = grade(latest, F.col("delta"), F.size("baselines") > 0)
    return runs.select(
        run_col, "MEASURE", anchor.alias("ANCHOR"), status.alias("STATUS"), value.cast("double").alias("SHORTFALL"), F.col("a.LOADED").alias("LOADED_TOTAL")
    )


def completeness_history(
    rows: DataFrame,
    factors: DataFrame | None,
    measures: list[str],
    day_col: str = "CREATED_DAY",
    weeks: int = 4,
) -> DataFrame:
    """Grades every day as if it were the newest, against the same weekday 1 to ``weeks`` weeks back."""
    totals = normalized_totals(rows, factors, measures, [], day_col)
    shifted = totals.select(
        F.explode(F.array(*[F.lit(7 * k) for k in range(1, weeks + 1)])).alias("LAG"), "DAY", "MEASURE", "TOTAL"
    ).select(
        F.date_add(F.col("DAY"), F.col("LAG")).alias("DAY"), "MEASURE", F.col("TOTAL").alias("BASE")
    )
    paired = totals.join(shifted, ["DAY", "MEASURE"], "left")
    stats = paired.groupBy("DAY", "MEASURE", F.col("TOTAL").alias("L")).agg(
        F.count("BASE").alias("N_BASE"),
        F.min(F.when(F.col("BASE") - F.col("TOTAL") > 0, F.col("BASE") - F.col("TOTAL"))).alias("D"),
    )
    status, value = grade(F.col("L"), F.col("D"), F.col("N_BASE") > 0)
    return stats.select("DAY", "MEASURE", status.alias("STATUS"), value.cast("double").alias("SHORTFALL"))
