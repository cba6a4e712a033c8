"""Fact versions: reloaded copies and restatements.

A fact line may be loaded more than once. Rows equal in ``fact_id`` and ``loaded_at`` are exact
copies; a later ``loaded_at`` for the same ``fact_id`` is a restatement that supersedes it.
Every operator here shuffles on ``fact_id`` (or the load day) with a map-side partial
aggregate, so copies collapse before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.dates import utc_date
from monthcast.functions.measures import revenue

ROWS_PER_TASK = 500_000


def current_versions(facts: DataFrame) -> DataFrame:
    """One row per ``fact_id``: its row with the greatest ``loaded_at``, all columns unchanged."""
    cols = facts.columns
    # Ids rarely repeat, so a partial aggregate would only sort the rows once more before the shuffle.
    latest = facts.repartition("fact_id").groupBy("fact_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("loaded_at")).alias("row")
    )
    return latest.select([F.col("row")[c].alias(c) for c in cols])


def keep_current_versions(facts: DataFrame) -> DataFrame:
    """The rows of ``current_versions``, for readers of a few days or columns.

    Only ``fact_id`` and ``loaded_at`` are read from all history. Copies are equal in every column,
    so the day and the vertical can be part of their key, which lets filters on them reach the scan."""
    newest = facts.groupBy("fact_id").agg(F.max("loaded_at").alias("loaded_at"))
    kept = facts.join(newest, ["fact_id", "loaded_at"], "left_semi")
    return kept.dropDuplicates(["fact_id", "created_day", "vertical"]).select(*facts.columns)


def dealt_by_fact(facts: DataFrame) -> DataFrame:
    """Brings the rows of each fact line together, about ``ROWS_PER_TASK`` rows to a task, so that a task needs
    the same memory however many rows there are. Counting the rows of stored tables reads only their footers."""
    return facts.repartition(1 + facts.count() // ROWS_PER_TASK, "fact_id")


def restated_facts(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Fact lines with more than one version in ``stored`` (one row a fact line) and ``loaded`` together: ``FACT``,
    its ``NEWEST`` load and the load of its ``STORED`` row. Reads only ``fact_id`` and ``loaded_at``."""
    def keys(rows: DataFrame, held: bool) -> DataFrame:
        return rows.select("fact_id", "loaded_at", F.lit(held).alias("HELD"))

    per_fact = dealt_by_fact(keys(stored, True).unionByName(keys(loaded, False))).groupBy(F.col("fact_id").alias("FACT")).agg(
        F.min("loaded_at").alias("OLDEST"), F.max("loaded_at").alias("NEWEST"),
        F.max(F.when(F.col("HELD"), F.col("loaded_at"))).alias("STORED"))
    return per_fact.where(F.col("OLDEST") < F.col("NEWEST")).drop("OLDEST")


def restatements(facts: DataFrame) -> DataFrame:
    """Fact lines with two or more versions (distinct ``loaded_at``), with first and last revenue."""
    rows = dealt_by_fact(facts.select("fact_id", "loaded_at", revenue().alias("REVENUE")))
    versions = rows.dropDuplicates(["fact_id", "loaded_at"])
    per_fact = versions.groupBy("fact_id").agg(
        F.count(F.lit(1)).alias("VERSIONS"),
        F.min("loaded_at").alias("FIRST_LOADED"),
        F.max("loaded_at").alias("LAST_LOADED"),
        F.min_by("REVENUE", "loaded_at").alias("FIRST_REVENUE"),
        F.max_by("REVENUE", "loaded_at").alias("LAST_REVENUE"),
    )
    return per_fact.where(F.col("VERSIONS") >= 2)


def reload_duplicates(facts: DataFrame) -> DataFrame:
    """Per UTC load day: rows, distinct rows and copies.

    Rows equal in ``fact_id`` and ``loaded_at`` are equal in every column, so distinct rows are
    counted on that pair; only two columns are shuffled instead of whole rows.
    """
    keyed = facts.select(utc_date(F.col("loaded_at")).alias("LOAD_DAY"), "fact_id", "loaded_at")
    per_key = keyed.groupBy("LOAD_DAY", "fact_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_key.groupBy("LOAD_DAY").agg(
        F.sum("n").alias("ROWS"), F.count(F.lit(1)).alias("DISTINCT_ROWS")
    )
    return per_day.select(
        "LOAD_DAY",
        F.col("ROWS").cast("long").alias("ROWS"),
        F.col("DISTINCT_ROWS").cast("long").alias("DISTINCT_ROWS"),
        (F.col("ROWS") - F.col("DISTINCT_ROWS")).cast("long").alias("COPIES"),
        ((F.col("ROWS") - F.col("DISTINCT_ROWS")) / F.col("ROWS")).alias("COPY_SHARE"),
    )
