"""Running totals over groups of any size.

A window over a hot group would bring all its rows into one task. Here the
order is cut into slices: slice totals are summed first (a table with one row
per slice), and a window runs within each slice only.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_total(rows: DataFrame, group: list[str], slice_: Column, order: list, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` up to and including this one.

    ``slice_`` must not decrease along ``order`` within a group. Null group
    values form a group. Rows that tie in ``order`` are taken one after the other.
    """
    rows = rows.withColumn("_slice", slice_).withColumn("_value", value)
    keys = [*group, "_slice"]
    sums = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(k).alias(f"_of{k}") for k in keys],
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in keys])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(offsets, same).withColumn(name, F.col("_before") + F.sum("_value").over(within)).drop(
        "_value", "_before", "_slice", *[f"_of{k}" for k in keys])
