"""Shared inputs of the jobs: the run day, the calendar, the fact tables and spec roles.

Every job reads a warehouse folder (``tables_dir``) holding one Parquet dataset per table. When
no run day is given, a job runs as of the UTC day of the newest fact load, the way the nightly
run sees the data right after the load; results then follow from the tables alone.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.dates import as_date, as_timestamp, utc_date, utc_instant
from monthcast.functions.labels import INSURANCE_SEGMENT
from monthcast.functions.measures import PANEL_MEASURES
from monthcast.operators.extract import PANEL_DIMENSIONS
from monthcast.operators.holidays import HolidayCalendar, load_holiday_calendar
from monthcast.sources.calendar import read_holiday_calendar
from monthcast.sources.tables import read_facts, table_path

# Hour (UTC) of the nightly run: a run on day r sees the rows loaded before r at this hour.
RUN_HOUR = 6


@dataclass(frozen=True)
class ForecastSpec:
    """Column roles and extract settings of one forecast job."""

    dimensions: list[str] = field(default_factory=lambda: list(PANEL_DIMENSIONS))
    measures: list[str] = field(default_factory=lambda: list(PANEL_MEASURES))
    date_col: str = "CREATED_DAY"
    window_days: int = 32
    segment: str | None = INSURANCE_SEGMENT
    target_table: str = "forecast_snapshots"
    publish: bool = True
    name: str = "insurance_vertical_channel"


DEFAULT_SPEC = ForecastSpec()


def newest_load_day(facts: DataFrame) -> dt.date:
    """UTC day of the newest fact load (one scalar aggregate over ``loaded_at``)."""
    return facts.agg(utc_date(F.max("loaded_at"))).first()[0]


def run_day(spark: SparkSession, tables_dir: str, as_of=None) -> dt.date:
    if as_of is not None:
        return as_date(as_of)
    return newest_load_day(read_facts(spark, tables_dir))


def settled_run_day(spark: SparkSession, tables_dir: str, as_of=None) -> dt.date:
    """``as_of``, by default a week before the newest fact load, when that run's days have mostly arrived."""
    return as_date(as_of) if as_of is not None else run_day(spark, tables_dir) - dt.timedelta(days=7)


def run_time(as_of: dt.date, run_ts=None) -> dt.datetime:
    """The run's timestamp; by default the nightly run hour on the run day."""
    return as_timestamp(run_ts) if run_ts is not None else utc_instant(as_of, RUN_HOUR)


def facts_as_loaded(facts: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Fact rows loaded strictly before ``cutoff`` (all rows when None)."""
    return facts if cutoff is None else facts.where(F.col("loaded_at") < F.lit(cutoff))


def holiday_calendar(spark: SparkSession, tables_dir: str, path: str | None = None) -> HolidayCalendar:
    return load_holiday_calendar(read_holiday_calendar(spark, path or table_path(tables_dir, "holiday_calendar")))


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own tables under the shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` is visible to every executor. Only a local
    session may run without one; it then gets a folder under the system temporary directory.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthcast-"))
        base = sc.getCheckpointDir()
    return os.path.join(base, "monthcast", f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str = "panel") -> DataFrame:
    """Writes a small intermediate (such as the daily panel) as a Parquet table in the shared
    checkpoint folder and reads it back: the branches that use it share one scan of the facts,
    the lineage is cut, and the table survives the loss of an executor. One pass, unlike
    ``checkpoint()``, which computes its input twice unless it is cached."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
