"""Reader for the hand-kept holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.sources.tables import CALENDAR_SCHEMA


def read_holiday_calendar(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """Loads a headed calendar: ``.txt`` is tab-separated, ``.csv`` comma-separated, and a
    ``.parquet`` path is the calendar kept as a warehouse table. Other file types are rejected.

    Columns are ``day_date`` (month/day/year text), ``day_comments`` and ``holiday_pct_modifier``,
    NaN where a text file holds something that is not a number.
    """
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".parquet"):
        df = spark.read.parquet(path)
        lower = {c.lower(): c for c in df.columns}
        return df.select(
            [F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in CALENDAR_SCHEMA.fields]
        )
    if lowered.endswith(".txt"):
        default_sep = "\t"
    elif lowered.endswith(".csv"):
        default_sep = ","
    else:
        raise ValueError(f"holiday calendar must be a .txt or .csv file: {path}")
    text = spark.read.csv(
        path,
        header=True,
        sep=sep or default_sep,
        schema=", ".join(f"{name} string" for name in CALENDAR_SCHEMA.fieldNames()),
        enforceSchema=False,
        mode="PERMISSIVE",
    )
    factor = F.trim(F.col("holiday_pct_modifier"))
    number = F.when(factor != "", F.coalesce(factor.try_cast("double"), F.lit(float("nan"))))
    return text.withColumn("holiday_pct_modifier", number)
