"""Snapshot sinks: stamp a forecast, replace one upload day, publish to a warehouse over JDBC.

The snapshot table is partitioned by ``FORECAST_UPLOAD_TRUNC_DATE`` and changes by commits (see
``operators.tables``): replacing an upload day keeps all others, a stop at any point leaves the old or the
new upload readable, an empty forecast clears the day, and a rerun with the same arguments leaves the same
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast.functions.dates import as_timestamp
from monthcast.operators.tables import CommittedTable
from monthcast.sources.tables import SNAPSHOT_SCHEMA

UPLOAD_DAY = "FORECAST_UPLOAD_TRUNC_DATE"
STAMP = "UPDATED_DATETIME"


def upload_day_of(run_ts: dt.datetime) -> dt.date:
    """UTC calendar day of the run time."""
    return as_timestamp(run_ts).astimezone(dt.timezone.utc).date()


def stamp_snapshot(df: DataFrame, run_ts, upload_day: dt.date | None = None) -> DataFrame:
    """Prepends the upload day (UTC day of ``run_ts`` unless given) and the upload time."""
    ts = as_timestamp(run_ts)
    day = upload_day or upload_day_of(ts)
    return df.select(F.lit(day).alias(UPLOAD_DAY), F.lit(ts).alias(STAMP), *df.columns)


def snapshot_table(spark: SparkSession, table_path: str) -> CommittedTable:
    return CommittedTable(spark, table_path, UPLOAD_DAY)


def replace_snapshot(stamped: DataFrame, table_path: str, upload_day: dt.date) -> None:
    """Replaces the rows of ``upload_day`` in the snapshot table and keeps all other uploads."""
    rows = stamped.where(F.col(UPLOAD_DAY) == F.lit(upload_day))
    snapshot_table(stamped.sparkSession, table_path).replace(rows, emptied=[upload_day])


def create_snapshot_table(rows: DataFrame, table_path: str) -> None:
    """Creates a snapshot table from existing rows, partitioned by upload day."""
    table = snapshot_table(rows.sparkSession, table_path)
    if table.exists():
        raise FileExistsError(f"there is a table at {table_path}")
    table.replace(rows.repartition(UPLOAD_DAY))


def read_snapshot_table(spark: SparkSession, table_path: str, schema: StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """The current rows of the snapshot table in the columns of ``schema``."""
    return snapshot_table(spark, table_path).read().select(*schema.fieldNames())


def read_upload_day(spark: SparkSession, table_path: str, upload_day: dt.date) -> DataFrame:
    """The rows of one upload day as written by ``replace_snapshot``."""
    return snapshot_table(spark, table_path).read().where(F.col(UPLOAD_DAY) == F.lit(upload_day))


def uploaded_days(snapshots: DataFrame, first: dt.date, last: dt.date) -> set[dt.date]:
    """Upload days in ``[first, last]`` that have at least one stored row (bounded by the range)."""
    rows = snapshots.where(F.col(UPLOAD_DAY).between(F.lit(first), F.lit(last))).select(UPLOAD_DAY).distinct().collect()
    return {r[0] for r in rows}


def publish_jdbc(
    stamped: DataFrame,
    url: str,
    table: str,
    upload_day: dt.date,
    batch_size: int = 500,
    properties: dict | None = None,
) -> int:
    """Publishes the stamped snapshot to a relational table: the rows are written in parallel to
    a staging table in batches of ``batch_size``, then one transaction on the driver deletes the
    upload day from ``table`` and inserts the staged rows, so readers see the old or the new day.

    Returns the number of rows inserted.
    """
    spark = stamped.sparkSession
    props = dict(properties or {})
    staging = f"{table}_STAGING"
    writer = stamped.write.format("jdbc").option("url", url).option("batchsize", str(batch_size))
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.option("dbtable", staging).option("truncate", "true").mode("overwrite").save()
    empty = spark.createDataFrame([], stamped.schema).write.format("jdbc").option("url", url)
    for key, value in props.items():
        empty = empty.option(key, value)
    empty.option("dbtable", table).mode("append").save()

    jvm = spark.sparkContext._jvm
    if "driver" in props:
        # Drivers loaded with the job's jars are visible to DriverManager only once registered.
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(props["driver"])
    jprops = jvm.java.util.Properties()
    for key, value in props.items():
        jprops.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        delete = conn.prepareStatement(f"DELETE FROM {table} WHERE {UPLOAD_DAY} = ?")
        delete.setDate(1, jvm.java.sql.Date.valueOf(upload_day.isoformat()))
        delete.executeUpdate()
        cols = ", ".join(stamped.columns)
        inserted = conn.createStatement().executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
        return int(inserted)
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
