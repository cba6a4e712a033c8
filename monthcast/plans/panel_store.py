"""A stored daily panel kept current from newly loaded fact rows, with a load-time watermark.

Layout under the store folder: ``panel/`` (partitioned by ``CREATED_DAY``; every row carries
``APPLIED_UPTO``, the watermark of the step that last wrote its day) and ``watermark/`` (one row).
A step reads only rows loaded after the stored watermark and up to the new one, sums them per
day and series, and merges them into the days they touch. A day tagged later than the stored watermark was
written by an interrupted step; only rows loaded after its own tag are added to it, so resuming with
the same or a later watermark never counts a row twice. The watermark moves last.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.dates import as_timestamp
from monthcast.functions.measures import MONEY, PANEL_MEASURES
from monthcast.operators.extract import PANEL_DIMENSIONS
from monthcast.operators.tables import CommittedTable
from monthcast.plans.history import PANEL_COLUMNS, history_panel
from monthcast.sources.tables import read_facts

KEYS = ["CREATED_DAY", *PANEL_DIMENSIONS]
# Watermarks are stored as microseconds since the epoch, so they compare exactly in any time zone.
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(value) -> int:
    if isinstance(value, int):
        return value
    return (as_timestamp(value) - EPOCH) // dt.timedelta(microseconds=1)


def _instant(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=micros)


def _loaded_after(micros: int):
    """Filter on ``loaded_at`` against a timestamp literal, so it reaches the Parquet scan."""
    return F.col("loaded_at") > F.lit(_instant(micros))


def _loaded_upto(micros: int):
    return F.col("loaded_at") <= F.lit(_instant(micros))


def _panel(spark: SparkSession, store: str) -> CommittedTable:
    return CommittedTable(spark, os.path.join(store, "panel"), "CREATED_DAY")


def _watermarks(spark: SparkSession, store: str) -> CommittedTable:
    return CommittedTable(spark, os.path.join(store, "watermark"), "STORE")


def stored_watermark(spark: SparkSession, store: str) -> int | None:
    table = _watermarks(spark, store)
    return table.read().agg(F.max("WATERMARK")).first()[0] if table.exists() else None


def _write_watermark(spark: SparkSession, store: str, watermark: int) -> None:
    _watermarks(spark, store).replace(spark.createDataFrame([(watermark, "panel")], "WATERMARK long, STORE string").coalesce(1))


def init_panel_store(facts: DataFrame, store: str, watermark) -> None:
    """Creates the store from every fact row loaded at or before ``watermark``."""
    spark = facts.sparkSession
    wm = to_micros(watermark)
    if _panel(spark, store).exists():
        raise FileExistsError(f"there is a panel store at {store}")
    rows = history_panel(facts.where(_loaded_upto(wm))).withColumn("APPLIED_UPTO", F.lit(wm))
    _panel(spark, store).replace(rows.repartition("CREATED_DAY"))
    _write_watermark(spark, store, wm)


def upsert_panel(facts: DataFrame, store: str, watermark) -> int:
    """Merges the rows loaded after the stored watermark and up to ``watermark`` into the
    stored panel, then stores the new watermark. Returns the watermark now stored (epoch
    microseconds)."""
    spark = facts.sparkSession
    new_wm = to_micros(watermark)
    old_wm = stored_watermark(spark, store)
    if old_wm is None:
        raise ValueError(f"no panel store at {store}; create it with init_panel_store")
    if new_wm <= old_wm:
        return old_wm
    panel = _panel(spark, store)
    loaded = facts.where(_loaded_after(old_wm) & _loaded_upto(new_wm))
    ahead = panel.read().where(F.col("APPLIED_UPTO") > F.lit(old_wm)).select("CREATED_DAY", "APPLIED_UPTO")
    applied: dict[int, list[str]] = {}
    for day, upto in ahead.distinct().collect():  # days of interrupted steps only
        applied.setdefault(upto, []).append(day.isoformat())
    for upto, done in applied.items():
        loaded = loaded.where(~F.coalesce(F.col("created_day").isin(*done), F.lit(False)) | _loaded_after(upto))

    def added(stored: DataFrame, batch: DataFrame) -> DataFrame:
        rows = stored.unionByName(batch).groupBy(*KEYS)
        return rows.agg(*[F.sum(F.col(m).cast(MONEY)).cast("double").alias(m) for m in PANEL_MEASURES], F.lit(new_wm).alias("APPLIED_UPTO"))

    panel.merge(history_panel(loaded).withColumn("APPLIED_UPTO", F.lit(new_wm)), added)
    _write_watermark(spark, store, new_wm)
    return new_wm


def read_panel_store(spark: SparkSession, store: str) -> DataFrame:
    return _panel(spark, store).read().select(PANEL_COLUMNS)


def incremental_panel_upsert(spark: SparkSession, tables_dir: str, store: str, watermark=None) -> DataFrame:
    """Brings the panel store up to ``watermark`` (by default the newest load) and returns it."""
    facts = read_facts(spark, tables_dir)
    wm = watermark if watermark is not None else facts.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    upsert_panel(facts, store, wm)
    return read_panel_store(spark, store)
