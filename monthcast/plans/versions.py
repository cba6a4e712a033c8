"""Jobs on fact versions: the current-version table, quarantine and reload reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.measures import money_total, revenue
from monthcast.operators.extract import quarantine_bad_days, select_facts
from monthcast.operators.versions import current_versions, keep_current_versions, reload_duplicates, restatements
from monthcast.plans.common import scratch_dir
from monthcast.sources.tables import FACT_SCHEMA, read_facts


def fact_version_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the current version of every fact line (copies and superseded restatements
    dropped) as a table and returns it. Rows are sorted by day within each file, so readers that
    filter on the day skip whole row groups."""
    path = out_dir or scratch_dir(spark, "fact_current")
    current = current_versions(read_facts(spark, tables_dir)).sortWithinPartitions("created_day")
    current.write.mode("errorifexists").parquet(path)
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def quarantine_bad_fact_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the fact rows whose business day is missing or invalid, with a reason, and returns
    them. The remaining rows pass on unchanged through ``operators.quality.quarantine_bad_days``."""
    path = out_dir or scratch_dir(spark, "fact_quarantine")
    quarantined, _ = quarantine_bad_days(read_facts(spark, tables_dir))
    quarantined.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fact_restatement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines restated after their first load: versions and first and last revenue."""
    return restatements(read_facts(spark, tables_dir))


def reload_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows, distinct rows and exact copies."""
    return reload_duplicates(read_facts(spark, tables_dir))


def dedup_impact_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the insurance revenue that reloaded copies and superseded restatements add."""
    facts = read_facts(spark, tables_dir)

    def per_day(rows: DataFrame, prefix: str) -> DataFrame:
        return select_facts(rows).groupBy(F.col("CREATED_DAY").alias("DAY")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_ROWS"), money_total(revenue()).alias(f"{prefix}_REVENUE")
        )

    raw = per_day(facts, "RAW")
    cur = per_day(keep_current_versions(facts), "CURRENT")
    out = raw.join(cur, "DAY", "left")
    cur_rows = F.coalesce(F.col("CURRENT_ROWS"), F.lit(0)).cast("long")
    cur_rev = F.coalesce(F.col("CURRENT_REVENUE"), F.lit(0.0))
    return out.select(
        "DAY", "RAW_ROWS", "RAW_REVENUE", cur_rows.alias("CURRENT_ROWS"), cur_rev.alias("CURRENT_REVENUE"),
        (F.col("RAW_REVENUE") - cur_rev).alias("EXCESS_REVENUE"),
    )
