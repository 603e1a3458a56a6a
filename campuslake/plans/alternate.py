"""The IPEDS loader's alternative write paths.

``upsert_by_opeid`` is the row-by-row merge keyed by federal aid id instead
of campus id; ``append_available_columns`` is the tolerant append to a table
that writes only the columns a file carries and never the Carnegie codes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.functions import cleaning as C
from campuslake.operators import merge as M
from campuslake.plans import clean as CL
from campuslake.plans import warehouse as WH
from campuslake.sources import ipeds_lines as IL


def upsert_by_opeid(spark: SparkSession, ipeds_rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Apply every IPEDS delivery in arrival order to a table keyed by federal aid id, from empty.

    ``ipeds_rows`` are cleaned rows with the ``row_rules`` each breaks.

    Each delivery's result is written as a new version (and its rejected
    rows beside it) under ``folder``, a fresh run folder under the session's
    checkpoint folder by default; the last version is returned.
    """
    folder = folder or f"{WH.warehouse_root(spark)}/campuslake/by-opeid-{uuid.uuid4().hex[:12]}"
    arrivals = [r["arrived_at"] for r in ipeds_rows.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    types = M.BY_OPEID_TYPES
    snapshot = spark.createDataFrame([], S.struct_of(types))
    for i, arrived in enumerate(arrivals, start=1):
        rows = ipeds_rows.where(F.col("arrived_at") == F.lit(arrived)).select(
            *S.LINEAGE, "unitid", "opeid", *M.BY_OPEID_OVERWRITE, "row_rules")
        load_date = C.load_date(F.lit(arrived).cast("timestamp"))
        new, rejected = M.upsert_by_opeid_delivery(snapshot, rows, load_date)
        new.write.mode("overwrite").parquet(f"{folder}/v={i}")
        rejected.write.mode("overwrite").parquet(f"{folder}/quarantine/v={i}")
        snapshot = spark.read.parquet(f"{folder}/v={i}")
    return snapshot.select(*types)


# The yearly directory table that IPEDS rows are appended to unless a caller names another.
DIRECTORY_TYPES = {"source_file": "string", "arrived_at": "timestamp", "line_no": "bigint", "year": "int", **S.IPEDS_TYPES}


def available_columns(lines: DataFrame, target: dict[str, str]) -> DataFrame:
    """Cleaned IPEDS rows in the columns of a target table (name to type).

    A column is filled where the row's file carries it and null elsewhere.
    Carnegie codes are never written, whatever the file holds.
    """
    rows = CL.ipeds_kept(CL.ipeds_staged(lines)).join(
        IL.file_profiles(lines).select("source_file", "header"), "source_file")

    def value(c: str) -> Column:
        if c in (*S.LINEAGE, "year"):
            return F.col(c)
        if c in S.IPEDS_COLUMNS and c not in S.CARNEGIE_COLUMNS:
            return F.when(F.array_contains("header", c.upper()), F.col(c))
        return F.lit(None)

    return rows.select(*[value(c).cast(t).alias(c) for c, t in target.items()])


def append_available_columns(lines: DataFrame, path: str) -> DataFrame:
    """Append IPEDS rows to the Parquet table at ``path`` and return the table.

    Stored rows stay as they are, and appending the same files again adds
    their rows again. A missing table starts empty as a yearly directory.
    """
    spark = lines.sparkSession
    stored = WH._exists(spark, path)
    target = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema} if stored else DIRECTORY_TYPES
    available_columns(lines, target).write.mode("append").parquet(path)
    return spark.read.parquet(path)
