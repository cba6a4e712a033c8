"""Declared schemas and readers for the warehouse tables the job works on.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``. Facts are
always read with a declared schema, so a drifting upstream file fails loudly instead of
changing types under the forecast.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from monthcast.functions.measures import COMPOSITE_MEASURES, PANEL_MEASURES

AMOUNT_COLUMNS = [c for parts in COMPOSITE_MEASURES.values() for c in parts]

FACT_SCHEMA = StructType(
    [
        StructField("fact_id", LongType()),
        StructField("created_day", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("media_channel", StringType()),
        StructField("vertical", StringType()),
        StructField("campaign_id", LongType()),
    ]
    + [
        StructField(c, DoubleType())
        for c in [
            "sh_click_net_revenue", "sh_cpa_revenue", "cpc_revenue", "dtsp_revenue",
            "sh_click_qs_media_cost", "sh_cpa_media_cost", "ppc_cost", "cpc_commission", "dtsp_commission",
            "sh_call_net_revenue", "call_center_revenue", "sh_call_qs_media_cost", "call_center_commission",
            "ld_rit_revenue", "ld_commission",
        ]
    ]
    + [StructField("loaded_at", TimestampType())]
)

CALENDAR_SCHEMA = StructType(
    [
        StructField("day_date", StringType()),
        StructField("day_comments", StringType()),
        StructField("holiday_pct_modifier", DoubleType()),
    ]
)

TARGET_SCHEMA = StructType(
    [StructField("target_month", StringType()), StructField("vertical", StringType())]
    + [StructField(m.lower(), DoubleType()) for m in PANEL_MEASURES]
)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("FORECAST_UPLOAD_TRUNC_DATE", DateType()),
        StructField("UPDATED_DATETIME", TimestampType()),
        StructField("DAY_DATE", DateType()),
        StructField("MAPPED_FROM", DateType()),
        StructField("RECORD_TYPE", StringType()),
        StructField("VERTICAL", StringType()),
        StructField("MEDIA_CHANNEL", StringType()),
    ]
    + [StructField(m, DoubleType()) for m in PANEL_MEASURES]
)

RUN_SPEC_SCHEMA = StructType(
    [
        StructField("spec_name", StringType()),
        StructField("dimensions", ArrayType(StringType())),
        StructField("measures", ArrayType(StringType())),
        StructField("date_col", StringType()),
        StructField("target_table", StringType()),
        StructField("segment_text", StringType()),
        StructField("window_days", IntegerType()),
        StructField("publish", BooleanType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_facts(spark: SparkSession, tables_dir: str, name: str = "exec_report") -> DataFrame:
    """Raw fact lines with the declared fact schema."""
    return spark.read.schema(FACT_SCHEMA).parquet(table_path(tables_dir, name))


def read_control_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed comma-separated file read by column name into the declared ``schema``.

    The file's columns may come in any order, and columns that are not declared are ignored. A declared
    column that the file lacks is an error, and so is a value that is not of its type (when the rows are
    read); an empty field is null."""
    named = spark.read.csv(path, header=True)
    missing = [f.name for f in schema.fields if f.name.lower() not in {c.lower() for c in named.columns}]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; it has {', '.join(named.columns)}")

    def typed(field: StructField) -> Column:
        value = F.col(f"`{field.name}`").try_cast(field.dataType)
        wrong = F.col(f"`{field.name}`").isNotNull() & value.isNull()
        message = F.concat(F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), F.col(f"`{field.name}`"))
        return F.when(wrong, F.raise_error(message).cast(field.dataType)).otherwise(value).alias(field.name)

    return named.select(*map(typed, schema.fields))


def read_control_totals(spark: SparkSession, path: str) -> DataFrame:
    """Control totals per month and vertical, from a Parquet table or a headed CSV file."""
    if path.endswith(".csv"):
        return read_control_file(spark, path, TARGET_SCHEMA)
    return spark.read.schema(TARGET_SCHEMA).parquet(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot table with upper-case column names, whatever case it was stored in."""
    df = spark.read.parquet(path)
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        [F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in SNAPSHOT_SCHEMA.fields]
    )


def read_run_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RUN_SPEC_SCHEMA).parquet(table_path(tables_dir, "run_specs"))


def sql_source(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """The result of user SQL, the input panel of a forecast. The SQL reads catalog tables and views by name
    and the given ``tables`` as ``{name}``; ``args`` fills in its ``:name`` markers."""
    return spark.sql(sql, args=args or None, **tables)
