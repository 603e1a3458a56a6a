"""Keep-first deduplication.

The loaders keep the first row in file order per conflict key. A window
partitioned by the key would send every row of a hot key (one campus chain's
federal aid id covers a large share of all rows) to one task, so this is an
aggregation instead: ``min`` over a struct led by the ordering columns picks
the first row, and Spark combines it map-side before the shuffle, so at most
one row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values.

    Rows whose key is null form their own group per distinct null key, as in
    a GROUP BY. ``order`` columns must identify a row within its key, so the
    result never depends on how rows are stored or split. With ``count_as``
    the result also carries how many rows the key had.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in [*order, *rest]]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*df.columns, *([count_as] if count_as else []))


def dedupe_keep_first(clean_scorecard: DataFrame) -> DataFrame:
    """First cleaned Scorecard row per (file, arrival, federal aid id), by line number."""
    slim = clean_scorecard.select("source_file", "arrived_at", "opeid", "line_no", "unitid", "instnm")
    return keep_first(slim, ["source_file", "arrived_at", "opeid"], ["line_no"])
