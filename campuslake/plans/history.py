"""Versioned history of the institution dimension.

Every delivery writes the dimension rows it created or changed (ignoring
the updated date) with the delivery's arrival as ``valid_from``. A version
ends when the next version of the same campus starts; the window that finds
it is partitioned by campus, so each partition holds one campus's few
versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HISTORY_COLUMNS = ["unitid", "valid_from", "valid_to", "is_current", "opeid", "instnm", "control", "region",
                   "latitude", "longitud", "c21basic"]


def change_history(history: DataFrame) -> DataFrame:
    """One row per version of each campus: its values, when it started and when it was replaced."""
    w = Window.partitionBy("unitid").orderBy("valid_from", "delivery_seq")
    valid_to = F.lead("valid_from").over(w)
    return history.select("*", valid_to.alias("valid_to")).select(
        "unitid", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "opeid", "instnm", "control", "region", "latitude", "longitud", "c21basic")
