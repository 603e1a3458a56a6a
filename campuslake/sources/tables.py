"""Readers for the landed feed tables.

Deliveries land as Parquet tables in one folder: ``scorecard_extract``
(one row per data line of a Scorecard CSV file, every field as text),
``ipeds_lines`` (one row per raw line of an IPEDS CSV file, as bytes) and
``watch_list`` (ids a report user follows). Scorecard files kept as delivered
are ``scorecard_lines``, in the form of ``ipeds_lines``. Readers only bind the files; all
projection and filtering is left to Catalyst so that column pruning and
predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def scorecard_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scorecard_extract")


def ipeds_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ipeds_lines")


def scorecard_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scorecard_lines")


def watch_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_list")
