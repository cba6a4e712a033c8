"""Structured Streaming versions of the panel, dedup, completeness and forecast jobs.

Facts arrive as Parquet files in load order. The jobs that add up keep their sums in Spark's state
store (a streaming aggregation in update mode, no watermark, because a late row of any age must
still count) and hand each micro-batch to ``foreachBatch``. The batch holds the full current
value of every key it touched, so writing it is an idempotent upsert: a batch replayed after a
restart rewrites the same values and nothing is counted twice. Progress lives in the checkpoint
folder; runs use the available-now trigger, so a scheduled run drains what has arrived and stops.

State size is one entry per key (day and series for the panel, one per day for the monitor); on a
cluster use the RocksDB state store provider. The dedup compares each batch with its stored table
instead and keeps no state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.dates import utc_date
from monthcast.functions.measures import PANEL_MEASURES, composite, money_total
from monthcast.operators.extract import PANEL_DIMENSIONS, anchor_day, daily_rollup, select_facts
from monthcast.operators.forecast import forecast_schema, month_end_forecast
from monthcast.operators.quality import completeness_history
from monthcast.operators.tables import CommittedTable
from monthcast.operators.versions import restated_facts
from monthcast.sources.tables import FACT_SCHEMA

PANEL_KEYS = ["CREATED_DAY", *PANEL_DIMENSIONS]


def fact_stream(spark: SparkSession, source_dir: str, batch_bytes: int = 16 * 1024**3) -> DataFrame:
    """Fact files as a stream, oldest file first, with the declared fact schema.

    A batch takes all files that have arrived, up to ``batch_bytes``: a batch has a fixed cost, and a
    load has as many files as its writer had tasks."""
    return (
        spark.readStream.schema(FACT_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _drain(df: DataFrame, handler, checkpoint: str, name: str, mode: str = "update") -> None:
    query = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _by_month(rows: DataFrame, day: str = "CREATED_DAY") -> DataFrame:
    """Adds the partition of the stored day tables. They have few rows a day, so a month is one small file."""
    return rows.withColumn("MONTH", F.date_format(day, "yyyy-MM"))


def run_daily_rollup(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Keeps the all-vertical daily panel current in ``out_dir/panel`` (partitioned by month)."""
    panel = CommittedTable(stream.sparkSession, os.path.join(out_dir, "panel"), "MONTH")
    rollup = _by_month(daily_rollup(select_facts(stream, None, segment=None)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        panel.upsert(batch, PANEL_KEYS)

    _drain(rollup, handle, checkpoint, "daily_rollup")
    return panel.read().select(*PANEL_KEYS, *PANEL_MEASURES)


def run_fact_dedup(stream: DataFrame, out_dir: str, checkpoint: str, rows_per_file: int = 250_000) -> DataFrame:
    """Keeps the current version of every fact line in ``out_dir/current``, one row per ``fact_id``.

    The table is partitioned by the week of the load. A batch writes its own weeks and rewrites those that hold a
    row it supersedes; of all other weeks only ``fact_id`` and ``loaded_at`` are read. A batch that is replayed
    changes nothing, and the stream itself needs no state. Weeks in which a batch has more than ``rows_per_file``
    rows are dealt over several tasks."""
    current = CommittedTable(stream.sparkSession, os.path.join(out_dir, "current"), "LOAD_WEEK")

    def week(loaded_at: Column) -> Column:
        return F.to_date(F.date_trunc("week", utc_date(loaded_at)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("LOAD_WEEK", week(F.col("loaded_at")))
        loads = {r[0]: r[1] for r in batch.groupBy("LOAD_WEEK").count().collect()}
        if not loads:
            return
        stored = current.read() if current.exists() else batch.limit(0)
        restated = restated_facts(stored, batch).persist()
        try:
            outdated = restated.where(F.col("STORED") < F.col("NEWEST")).select(week(F.col("STORED"))).distinct()
            weeks = sorted({*loads, *(r[0] for r in outdated.collect())})
            rows = (current.read(weeks) if current.exists() else stored).unionByName(batch)
            older = rows["fact_id"].eqNullSafe(restated["FACT"]) & (rows["loaded_at"] < restated["NEWEST"])
            slices = -(-max(loads.values()) // rows_per_file)
            rows = rows.join(restated, older, "left_anti").withColumn("SLICE", F.pmod(F.hash("fact_id"), F.lit(slices)))
            # Copies have the same week and slice, so they meet in the task that writes them.
            rows = rows.repartition(len(weeks) * slices, "LOAD_WEEK", "SLICE")
            rows = rows.dropDuplicates(["LOAD_WEEK", "SLICE", "fact_id", "loaded_at"]).drop("SLICE")
            current.replace(rows, emptied=weeks)
        finally:
            restated.unpersist()

    _drain(stream, handle, checkpoint, "fact_dedup", "append")
    return current.read().drop("LOAD_WEEK") if current.exists() else stream.sparkSession.createDataFrame([], FACT_SCHEMA)


def run_completeness_monitor(stream: DataFrame, factors: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Regrades load completeness as insurance rows arrive. Daily totals (one row per day) are
    upserted each batch; then every day whose rows or baselines changed (a touched day and the
    same weekday one to four weeks later) is regraded from the stored totals and its grades are
    upserted. Both tables are partitioned by month."""
    spark = stream.sparkSession
    daily, grades = (CommittedTable(spark, os.path.join(out_dir, name), "MONTH") for name in ("daily_totals", "grades"))
    rows = select_facts(stream, None)
    totals = rows.groupBy("CREATED_DAY").agg(*[money_total(composite(m)).alias(m) for m in PANEL_MEASURES])

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = _by_month(batch).persist()
        try:
            days = [r[0] for r in keyed.select("CREATED_DAY").distinct().collect()]
            if not days:
                return
            daily.upsert(keyed, ["CREATED_DAY"])
        finally:
            keyed.unpersist()
        affected = sorted({d + dt.timedelta(days=7 * k) for d in days for k in range(5)})
        lo, hi = affected[0] - dt.timedelta(days=28), affected[-1]
        stored = daily.read().where(F.col("CREATED_DAY").between(F.lit(lo), F.lit(hi)))
        graded = completeness_history(stored.select("CREATED_DAY", *PANEL_MEASURES), factors, PANEL_MEASURES)
        grades.upsert(_by_month(graded.where(F.col("DAY").isin(*affected)), "DAY"), ["DAY", "MEASURE"])

    _drain(totals, handle, checkpoint, "completeness_monitor")
    if not grades.exists():
        return spark.createDataFrame([], "DAY date, MEASURE string, STATUS string, SHORTFALL double")
    return grades.read().select("DAY", "MEASURE", "STATUS", "SHORTFALL")


def run_month_end_forecast(
    stream: DataFrame, factors: DataFrame, as_of: dt.date, out_dir: str, checkpoint: str, window_days: int = 32
) -> DataFrame:
    """Refreshes the month-end projection after every batch: the panel of all days is upserted, then
    the forecast is recomputed from the extract window of ``as_of`` in the stored panel (small:
    days by series) and replaces the previous one. The window never filters the stream, so rows
    that arrive before or after their run day count in later runs on the same checkpoint."""
    spark = stream.sparkSession
    stored = CommittedTable(spark, os.path.join(out_dir, "panel"), "MONTH")
    published = CommittedTable(spark, os.path.join(out_dir, "forecast"), "RUN_DAY")
    rollup = _by_month(daily_rollup(select_facts(stream)))
    refreshed = []

    def refresh() -> None:
        first, last = as_of - dt.timedelta(days=window_days), as_of - dt.timedelta(days=1)
        panel = stored.read().select(*PANEL_KEYS, *PANEL_MEASURES)
        panel = panel.where(F.col("CREATED_DAY").between(F.lit(first), F.lit(last)))
        anchor = anchor_day(panel)
        if anchor is None:
            return
        forecast = month_end_forecast(panel, factors, anchor, PANEL_DIMENSIONS, PANEL_MEASURES)
        published.replace(forecast.withColumn("RUN_DAY", F.lit(as_of)), emptied=[as_of])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if stored.upsert(batch, PANEL_KEYS):
            refresh()
            refreshed.append(batch_id)

    _drain(rollup, handle, checkpoint, "month_end_forecast")
    if stored.exists() and not refreshed:
        refresh()  # the run day may have moved on without new rows
    if not published.exists():
        empty = spark.createDataFrame([], "CREATED_DAY date, VERTICAL string, MEDIA_CHANNEL string")
        return spark.createDataFrame([], forecast_schema(empty, PANEL_DIMENSIONS, PANEL_MEASURES))
    return published.read().where(F.col("RUN_DAY") == F.lit(as_of)).drop("RUN_DAY")
