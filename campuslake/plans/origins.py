"""Which delivered line set each stored value of the institution dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.operators.dedupe import keep_first
from campuslake.plans import warehouse as WH

UNTRACED = ("unitid", "created_at", "updated_at")


def _merged_lines(wh: WH.Warehouse) -> DataFrame:
    """Every line that a merge accepted: its campus, its place in loading order and the Carnegie codes it carries."""
    applied = F.broadcast(wh.progress().where("status = 'applied'").select("delivery"))
    set_aside = wh.quarantine().where("target_table = 'institution'").select(*S.LINEAGE)
    codes = list(S.CARNEGIE_COLUMNS)

    scorecard = wh.staged_scorecard().where("year IS NOT NULL AND opeid IS NOT NULL").select("delivery", "opeid", "unitid", *S.LINEAGE)
    ipeds = wh.staged_ipeds().where("year IS NOT NULL AND opeid IS NOT NULL AND unitid IS NOT NULL") \
        .select("delivery", "unitid", *S.LINEAGE, *[F.col(c).isNotNull().alias(c) for c in codes])
    kept = {"scorecard": keep_first(scorecard, ["delivery", "opeid"], ["line_no"]).select("*", *[F.lit(False).alias(c) for c in codes]),
            "ipeds": keep_first(ipeds, ["delivery", "unitid"], ["source_file", "line_no"])}
    both = [rows.select(F.lit(feed).alias("feed"), "delivery", "unitid", *S.LINEAGE, *codes) for feed, rows in kept.items()]
    return both[0].unionByName(both[1]).join(applied, "delivery", "left_semi").join(set_aside, S.LINEAGE, "left_anti")


def institution_value_origins(wh: WH.Warehouse) -> DataFrame:
    """One row per institution and column that holds a value, with the line that last wrote it.

    A line counts as writing a column even if the value stays equal. The federal aid id of a campus comes from the
    last IPEDS line, or else from the very first line, since Scorecard lines never change it.
    """
    line = F.struct("delivery", "line_no", "feed", "source_file", "arrived_at")
    from_ipeds = F.col("feed") == "ipeds"

    def last(wrote: Column) -> Column:
        return F.max(F.when(wrote, line))

    writers = _merged_lines(wh).groupBy("unitid").agg(
        F.min(line).alias("first_line"), F.max(line).alias("last_line"),
        last(~from_ipeds).alias("last_scorecard"), last(from_ipeds).alias("last_ipeds"),
        *[last(F.col(c)).alias(f"last_{c}") for c in S.CARNEGIE_COLUMNS])

    def origin(column: str) -> Column:
        if column == "opeid":
            return F.coalesce("last_ipeds", "first_line")
        if column == "instnm":
            return F.col("last_line")
        if column in S.CARNEGIE_COLUMNS:
            return F.col(f"last_{column}")
        return F.col("last_scorecard" if column in S.SCORECARD_DIMENSION_COLUMNS else "last_ipeds")

    values = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), origin(c).alias("line")))
                       for c in S.INSTITUTION_COLUMNS if c not in UNTRACED])
    return wh.institution().join(writers, "unitid").select("unitid", F.explode(F.array_compact(values)).alias("value")) \
        .select("unitid", "value.column_name", "value.line.feed", *[f"value.line.{c}" for c in S.LINEAGE])
