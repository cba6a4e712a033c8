"""Reports over published snapshots: the current view, backtests, drift and integrity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthcast.functions.dates import weekday
from monthcast.functions.measures import PANEL_MEASURES, value_sum, value_total
from monthcast.operators.snapshots import STAMP, UPLOAD_DAY
from monthcast.plans.common import run_day
from monthcast.plans.daily import run_forecast
from monthcast.sources.tables import SNAPSHOT_COLUMNS, read_snapshots, table_path

KEY = ["DAY_DATE", "VERTICAL", "MEDIA_CHANNEL"]


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(tables_dir, "forecast_snapshots"))


def latest_stamps(snap: DataFrame) -> DataFrame:
    """Only the rows with the greatest upload time of each upload day."""
    newest = snap.groupBy(UPLOAD_DAY).agg(F.max(STAMP).alias(STAMP))
    return snap.join(newest, [UPLOAD_DAY, STAMP], "left_semi")


def _measure_rows(pairs: dict[str, tuple[Column, ...]], names: list[str]) -> Column:
    """Explodes one struct per measure: ``MEASURE`` plus the given value columns."""
    return F.explode(
        F.array(*[F.struct(F.lit(m).alias("MEASURE"), *[c.alias(n) for c, n in zip(pairs[m], names)]) for m in pairs])
    )


def latest_published(snap: DataFrame) -> DataFrame:
    """Rows of the newest upload day with its newest upload time, repeated rows kept."""
    newest = snap.agg(F.max(F.struct(UPLOAD_DAY, STAMP)).alias("m")).first()["m"]
    if newest is None:
        return snap.limit(0)
    return snap.where((F.col(UPLOAD_DAY) == F.lit(newest[0])) & (F.col(STAMP) == F.lit(newest[1])))


def latest_published_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The currently published month view: the rows of the newest upload."""
    return latest_published(snapshots(spark, tables_dir)).select(SNAPSHOT_COLUMNS)


def pending_upload_days(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Run days in ``[first, last]`` without a stored upload; by default the month to date of
    the newest load day."""
    last = run_day(spark, tables_dir, last)
    first = run_day(spark, tables_dir, first) if first is not None else last.replace(day=1)
    days = spark.range(0, (last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("RUN_DAY"))
    stored = snapshots(spark, tables_dir).select(F.col(UPLOAD_DAY).alias("RUN_DAY")).distinct()
    return days.join(stored, "RUN_DAY", "left_anti")


def _mean(m: str) -> Column:
    return (value_sum(F.col(m)) / F.count(F.lit(1))).alias(m)


def forecast_error_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest: each published forecast against the actuals published later, by days ahead."""
    snap = latest_stamps(snapshots(spark, tables_dir))
    actual = snap.where(F.col("RECORD_TYPE") == "Actual")
    last_upload = actual.groupBy(*KEY).agg(F.max(UPLOAD_DAY).alias(UPLOAD_DAY))
    truth = actual.join(last_upload, [*KEY, UPLOAD_DAY]).groupBy(*KEY).agg(
        *[_mean(m) for m in PANEL_MEASURES]
    ).select(*KEY, *[F.col(m).alias(f"T_{m}") for m in PANEL_MEASURES])
    forecast = snap.where(F.col("RECORD_TYPE") == "Forecast")
    scored = forecast.join(truth, KEY).select(
        F.datediff("DAY_DATE", UPLOAD_DAY).alias("HORIZON"),
        _measure_rows({m: (F.col(m), F.col(f"T_{m}")) for m in PANEL_MEASURES}, ["F", "T"]).alias("v"),
    )
    f, t = F.col("v.F"), F.col("v.T")
    out = scored.groupBy("HORIZON", F.col("v.MEASURE").alias("MEASURE")).agg(
        F.count(F.lit(1)).alias("N"),
        value_total(f).alias("FORECAST_SUM"),
        value_total(t).alias("ACTUAL_SUM"),
        value_total(F.abs(f - t)).alias("ABS_ERROR_SUM"),
        value_total(F.abs(t)).alias("ABS_TRUTH"),
    )
    wape = F.when(F.col("ABS_TRUTH") != 0, F.col("ABS_ERROR_SUM") / F.col("ABS_TRUTH"))
    return out.select("HORIZON", "MEASURE", "N", "FORECAST_SUM", "ACTUAL_SUM", "ABS_ERROR_SUM", wape.alias("WAPE"))


def snapshot_forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each vertical's projected month total moved from one upload to the next."""
    snap = latest_stamps(snapshots(spark, tables_dir)).where(F.col("VERTICAL").isNotNull())
    keys = [UPLOAD_DAY, "MONTH", "VERTICAL"]
    totals = snap.groupBy(UPLOAD_DAY, F.date_format("DAY_DATE", "yyyy-MM").alias("MONTH"), "VERTICAL").agg(
        *[value_total(F.col(m)).alias(m) for m in PANEL_MEASURES]
    ).unpivot(keys, PANEL_MEASURES, "MEASURE", "PROJECTED_TOTAL")
    prev = F.lag("PROJECTED_TOTAL").over(Window.partitionBy("MONTH", "VERTICAL", "MEASURE").orderBy(UPLOAD_DAY))
    return totals.select(*keys, "MEASURE", "PROJECTED_TOTAL", (F.col("PROJECTED_TOTAL") - prev).alias("CHANGE"))


def row_follows_rules() -> Column:
    """A snapshot row is well formed: known record type; actuals have no source day; forecasts
    have a source day 1 to 36 days earlier on the same weekday, or are a null-label filler row."""
    rt, src, day = F.col("RECORD_TYPE"), F.col("MAPPED_FROM"), F.col("DAY_DATE")
    actual_ok = (rt == "Actual") & src.isNull()
    filler = src.isNull() & F.col("VERTICAL").isNull() & F.col("MEDIA_CHANNEL").isNull()
    lag = F.datediff(day, src)
    sourced = lag.between(1, 36) & (weekday(day) == weekday(src))
    forecast_ok = (rt == "Forecast") & (filler | sourced)
    return F.coalesce(actual_ok | forecast_ok, F.lit(False))


def snapshot_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload day: rows, upload times, repeated keys, rows breaking the rules and months."""
    snap = snapshots(spark, tables_dir)
    per_day = snap.groupBy(UPLOAD_DAY).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_distinct(STAMP).alias("STAMPS"),
        F.count_if(~row_follows_rules()).alias("BAD_ROWS"),
        F.count_distinct(F.date_format("DAY_DATE", "yyyy-MM")).alias("MONTHS"),
    )
    dup = (
        snap.groupBy(UPLOAD_DAY, STAMP, *KEY).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy(UPLOAD_DAY).agg(F.count(F.lit(1)).alias("DUPLICATE_KEYS"))
    )
    out = per_day.join(dup, UPLOAD_DAY, "left")
    return out.select(
        UPLOAD_DAY, "ROWS", F.col("STAMPS").cast("long").alias("STAMPS"),
        F.coalesce(F.col("DUPLICATE_KEYS"), F.lit(0)).cast("long").alias("DUPLICATE_KEYS"),
        F.col("BAD_ROWS").cast("long").alias("BAD_ROWS"), F.col("MONTHS").cast("long").alias("MONTHS"),
    )


def actual_restatement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much published actuals changed between their first and last publication."""
    snap = latest_stamps(snapshots(spark, tables_dir)).where(F.col("RECORD_TYPE") == "Actual")
    per_upload = snap.groupBy(*KEY, UPLOAD_DAY).agg(*[_mean(m) for m in PANEL_MEASURES])
    values = F.struct(*[F.col(m) for m in PANEL_MEASURES])
    per_key = per_upload.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("N"),
        F.min(UPLOAD_DAY).alias("FIRST_UPLOAD"),
        F.max(UPLOAD_DAY).alias("LAST_UPLOAD"),
        F.min_by(values, F.col(UPLOAD_DAY)).alias("first"),
        F.max_by(values, F.col(UPLOAD_DAY)).alias("last"),
    ).where(F.col("N") >= 2)
    long = per_key.select(
        *KEY, "FIRST_UPLOAD", "LAST_UPLOAD",
        _measure_rows({m: (F.col(f"first.{m}"), F.col(f"last.{m}")) for m in PANEL_MEASURES}, ["A", "B"]).alias("v"),
    )
    a, b = F.col("v.A"), F.col("v.B")
    return long.select(
        *KEY, F.col("v.MEASURE").alias("MEASURE"), "FIRST_UPLOAD", "LAST_UPLOAD",
        a.alias("FIRST_VALUE"), b.alias("LAST_VALUE"), F.when(a != 0, (b - a) / a).alias("CHANGE_RATIO"),
    )


def change_preview(new: DataFrame, old: DataFrame, measures: list[str] = PANEL_MEASURES, rel_tol: float = 1e-9) -> DataFrame:
    """Per key and measure, what ``new`` would change relative to ``old`` (nulls match nulls)."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*KEY).agg(*[value_total(F.col(m)).alias(f"{tag}_{m}") for m in measures]).select(
            *[F.col(k).alias(f"{tag}_{k}") for k in KEY], F.lit(True).alias(f"{tag}_present"),
            *[f"{tag}_{m}" for m in measures],
        )

    n, o = side(new, "N"), side(old, "O")
    cond = [F.col(f"N_{k}").eqNullSafe(F.col(f"O_{k}")) for k in KEY]
    joined = n.join(o, cond, "full_outer")
    has_n = F.coalesce(F.col("N_present"), F.lit(False))
    has_o = F.coalesce(F.col("O_present"), F.lit(False))
    long = joined.select(
        *[F.when(has_n, F.col(f"N_{k}")).otherwise(F.col(f"O_{k}")).alias(k) for k in KEY],
        has_n.alias("HN"), has_o.alias("HO"),
        _measure_rows({m: (F.col(f"O_{m}"), F.col(f"N_{m}")) for m in measures}, ["OLD_VALUE", "NEW_VALUE"]).alias("v"),
    )
    ov, nv = F.col("v.OLD_VALUE"), F.col("v.NEW_VALUE")
    differs = F.abs(nv - ov) > F.lit(rel_tol) * F.greatest(F.abs(nv), F.abs(ov))
    change = (
        F.when(F.col("HN") & ~F.col("HO"), F.lit("added"))
        .when(~F.col("HN") & F.col("HO"), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return long.select(
        *KEY, F.col("v.MEASURE").alias("MEASURE"), change.alias("CHANGE"),
        F.when(F.col("HO"), ov).alias("OLD_VALUE"), F.when(F.col("HN"), nv).alias("NEW_VALUE"),
    ).where(F.col("CHANGE").isNotNull())


def snapshot_change_preview(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """What today's forecast would change relative to the newest published upload."""
    new, _ = run_forecast(spark, tables_dir, as_of)
    old = latest_published(snapshots(spark, tables_dir))
    return change_preview(new, old)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
