"""Findings: the rows every check produces, ``(check, subject, status, value)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

FINDINGS_SCHEMA = StructType(
    [
        StructField("check", StringType()),
        StructField("subject", StringType()),
        StructField("status", StringType()),
        StructField("value", DoubleType()),
    ]
)

PASS, WARN, FAIL, NO_BASELINE = "PASS", "WARN", "FAIL", "NO_BASELINE"

# Statuses that stop a run from publishing.
BLOCKING = (FAIL, NO_BASELINE)


def finding(check: str | Column, subject: str | Column, status: Column | str, value: Column | None) -> Column:
    """One findings row as a struct, for use inside ``array(...)`` and ``inline``."""

    def lit(x):
        return x if isinstance(x, Column) else F.lit(x)

    return F.struct(
        lit(check).cast("string").alias("check"),
        lit(subject).cast("string").alias("subject"),
        lit(status).cast("string").alias("status"),
        (F.lit(None) if value is None else value).cast("double").alias("value"),
    )


def explode_findings(df: DataFrame, rows: list[Column]) -> DataFrame:
    """Turns each input row into the given findings rows."""
    return df.select(F.inline(F.array(*rows)))


def graded(value: Column, warn: float = 0.40, fail: float = 0.60) -> Column:
    """Status of a shortfall ratio; both bounds are inclusive."""
    return F.when(value >= fail, F.lit(FAIL)).when(value >= warn, F.lit(WARN)).otherwise(F.lit(PASS))


def blocking(findings: DataFrame) -> Column:
    return F.col("status").isin(*BLOCKING)
