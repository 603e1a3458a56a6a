"""Constraint validation as data-quality operators.

Parquet tables enforce no keys, checks or lengths, so the warehouse's
constraints become row predicates that name the rules a row breaks. Rules
that need only the row itself are evaluated in the same projection that
cleans it; rules that need the stored snapshot (a federal aid id held by
another campus, a referenced id changing) are added by the merges.

Rule names: ``not_null``, ``domain``, ``flag``, ``length``, ``range``,
``opeid_taken``, ``opeid_in_use``, ``orphan``, ``missing_key``, ``no_year``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.functions import cleaning as C

SCORECARD_DIMENSION_INTS = ["control", "region", "numbranch", "preddeg", "highdeg"]


def rule_array(pairs: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition holds, in the order given."""
    return C.entries([(cond, F.lit(name)) for name, cond in pairs], "string")


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def scorecard_row_rules(staged: DataFrame) -> Column:
    """Rules a staged Scorecard row breaks on its own, before it may enter the dimension."""
    length = [F.length(F.col(c)) > n for c, n in S.TEXT_LIMITS.items()]
    return rule_array([
        ("not_null", F.col("unitid").isNull() | F.col("instnm").isNull()),
        ("domain", _any([C.domain_invalid(F.col(c), lo, hi) for c, (lo, hi) in S.DOMAINS.items()])),
        ("flag", C.flag_invalid(F.col("t_main"), F.col("d_main"))),
        ("length", _any(length)),
        ("range", _any([C.outside_int32(F.col(c)) for c in SCORECARD_DIMENSION_INTS])),
    ])


def ipeds_row_rules(staged: DataFrame) -> Column:
    """Rules a staged IPEDS row breaks on its own."""
    return rule_array([
        ("not_null", F.col("instnm").isNull()),
        ("length", F.coalesce(F.length("instnm") > S.TEXT_LIMITS["instnm"], F.lit(False))),
        ("range", _any([C.outside_int32(F.col(c)) for c in S.IPEDS_INT_COLUMNS])),
    ])


def _feed_rows(feed: str, df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), *S.LINEAGE, *cols)


def domain_entries() -> Column:
    """Per staged Scorecard row: (column_name, raw_value) of each coded cell outside its allowed values."""
    checks = [(c, C.domain_invalid(F.col(c), lo, hi)) for c, (lo, hi) in S.DOMAINS.items()]
    checks.append(("main", C.flag_invalid(F.col("t_main"), F.col("d_main"))))
    # A cell that breaks its rule is present and no null token, so its token-cleaned text is its raw text.
    return C.entries([(cond, F.struct(F.lit(c).alias("column_name"), F.col(f"t_{c}").alias("raw_value")))
                      for c, cond in checks], "struct<column_name:string,raw_value:string>")


def scorecard_bounds_entries() -> Column:
    """Per staged Scorecard row: (column_name, detail) of each value the warehouse types cannot hold."""
    return _bounds_entries(list(S.TEXT_LIMITS), S.SCORECARD_INT_COLUMNS)


def ipeds_bounds_entries() -> Column:
    return _bounds_entries(["instnm"], S.IPEDS_INT_COLUMNS)


def required_entries() -> Column:
    return rule_array([("unitid", F.col("unitid").isNull()), ("instnm", F.col("instnm").isNull())])


def explode_entries(df: DataFrame, keep: list[str], column: str, fields: list[str]) -> DataFrame:
    """One row per entry of an array-of-struct column."""
    return df.select(*keep, F.explode(column).alias("_e")).select(*keep, *[F.col(f"_e.{f}").alias(f) for f in fields])


def _bounds_entries(text_cols: list[str], int_cols: list[str]) -> Column:
    entries = []
    for c in text_cols:
        n = S.TEXT_LIMITS[c]
        entries.append((F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).cast("string").alias("detail"))))
    for c in int_cols:
        entries.append((C.outside_int32(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("detail"))))
    return C.entries(entries, "struct<column_name:string,detail:string>")


def check_unique_keys(scorecard_clean: DataFrame, ipeds_clean: DataFrame) -> DataFrame:
    """Keys (unitid, opeid) that repeat within one delivered file, with their row counts."""
    rows = _feed_rows("scorecard", scorecard_clean, ["unitid", "opeid"]).unionByName(
        _feed_rows("ipeds", ipeds_clean, ["unitid", "opeid"])
    )
    keyed = rows.select(
        "feed", "source_file", "arrived_at",
        F.explode(F.array(
            F.struct(F.lit("unitid").alias("key_column"), F.col("unitid").alias("key_value")),
            F.struct(F.lit("opeid").alias("key_column"), F.col("opeid").alias("key_value")),
        )).alias("_k"),
    ).select("feed", "source_file", "arrived_at", "_k.key_column", "_k.key_value")
    return (
        keyed.where(F.col("key_value").isNotNull())
        .groupBy("feed", "source_file", "arrived_at", "key_column", "key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
