"""Dense, ordered surrogate ids and global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Both operators here split the ordering key into bounded groups instead:

* ``dense_positions`` numbers rows ordered by (file, line) with a running
  count over slices of consecutive line numbers. A slice never holds more
  rows than its width, so no task grows with the data, and the ids depend
  only on the data, not on how Spark split it: a recomputed partition gets
  the same ids.
* ``global_rank`` ranks by a value: rows are range-partitioned on it (equal
  values land in one partition), ranked within each partition, and shifted
  by the number of rows in earlier partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campuslake.operators.running import running_total

SLICE_WIDTH = 1 << 16


def dense_positions(df: DataFrame, group: str, seq: str, name: str, start: int = 0,
                    width: int = SLICE_WIDTH) -> DataFrame:
    """Add ``name`` = start + 1-based position of each row ordered by (``group``, ``seq``); no gaps.

    (``group``, ``seq``) must identify rows: a file and a line number.
    """
    placed = running_total(df, [group], F.floor(F.col(seq) / F.lit(width)), [seq], F.lit(1), "_place")
    # One row per file.
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).select(
        group, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), group).withColumn(
        name, (F.lit(start) + F.col("_offset") + F.col("_place")).cast("bigint")).drop("_offset", "_place")


def global_rank(df: DataFrame, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = SQL ``rank()`` over the whole frame in ``order`` (ties share the lowest rank)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(max(1, n), *order)
        .withColumn("_pid", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += cnt
    offset = F.element_at(F.create_map(*offsets), F.col("_pid")) if offsets else F.lit(0)
    local = F.rank().over(Window.partitionBy("_pid").orderBy(*order))
    return ranged.withColumn(name, (offset + local).cast("int")).drop("_pid")
