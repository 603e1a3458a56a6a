"""Exact sets of whole-number ids, kept as bitmaps.

Ids are cut into parts of 32,768 and each part is one bitmap of 4 KB, so a set
takes a bit per id of a dense range. Sets of single deliveries are united by
or-ing their bitmaps: adding a delivery never reads or rewrites the ids of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 1 << 15
BITMAP_TYPES = {"part": "bigint", "bits": "binary"}


def id_bitmaps(ids: DataFrame, name: str) -> DataFrame:
    """The set of the values of one column: (part, bits). Nulls are left out, and repeated values count once."""
    return ids.where(F.col(name).isNotNull()).groupBy(F.floor(F.col(name) / WIDTH).alias("part")).agg(
        F.bitmap_construct_agg(F.pmod(F.col(name), F.lit(WIDTH))).alias("bits"))


def united(bitmaps: DataFrame) -> DataFrame:
    """One set of all ids in any of the sets stacked in ``bitmaps``."""
    return bitmaps.groupBy("part").agg(F.bitmap_or_agg("bits").alias("bits"))


def held_in(rows: DataFrame, name: str, bitmaps: DataFrame) -> DataFrame:
    """The rows whose id ``name`` is in the set, which has one bitmap per part."""
    at = F.pmod(F.col(name), F.lit(WIDTH)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(bitmaps, F.floor(F.col(name) / WIDTH) == F.col("part")).where(F.getbit(byte, at % 8) == 1).select(*rows.columns)
