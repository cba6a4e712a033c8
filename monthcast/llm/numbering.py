"""Running totals over a distributed table, without one task that sees all rows.

The table must come from a written table whose rows carry the number of the partition that wrote
them. Totals run inside each partition first; the partitions' totals then give each its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(table: DataFrame, name: str, value: Column, part: str, order: list[str], group: list[str] = ()) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all earlier rows of the same ``group``, in the order
    of ``part`` and, within a part, of ``order``. Only one row per group and part is summed up
    across partitions."""
    keys = [*group, part]
    value_col, start_col = f"__{name}_value", f"__{name}_start"
    valued = table.withColumn(value_col, value.cast("long"))
    totals = valued.groupBy(*keys).agg(F.sum(value_col).alias(start_col))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn(start_col, F.coalesce(F.sum(start_col).over(earlier), F.lit(0)))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = valued.withColumn(name, F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    return inside.join(starts, keys).withColumn(name, F.col(name) + F.col(start_col)).drop(value_col, start_col)
