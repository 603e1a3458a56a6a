"""Finding the missing id of lines that loads set aside for lacking it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.functions import cleaning as C
from campuslake.plans import warehouse as WH


def _name() -> Column:
    return F.lower(C.stripped("instnm")).alias("name")


def _candidates(pairs: DataFrame, keys: list[str], found: str) -> DataFrame:
    return pairs.groupBy(*keys).agg(F.array_sort(F.collect_set(found)).alias("candidates"))


def recover_missing_ids(wh: WH.Warehouse) -> DataFrame:
    """Candidates for the missing campus id or federal aid id of each cleaned line that lacks exactly one.

    A federal aid id is sought among all rows of the line's campus, in either feed and any year. A campus id is
    sought among rows with the line's federal aid id and name, since campuses share federal aid ids.
    ``recovered_id`` is the only candidate, or null if there are none or several.
    """
    sides = {"scorecard": wh.staged_scorecard(), "ipeds": wh.staged_ipeds()}
    columns = ["unitid", "opeid", "instnm"]
    evidence = wh.clean_scorecard().select(*columns).unionByName(wh.clean_ipeds().select(*columns)) \
        .where("unitid >= 0 AND opeid >= 0").select("unitid", "opeid", _name()).distinct()
    lines = None
    for feed, staged in sides.items():
        lacking = staged.where(F.col("year").isNotNull() & (F.col("unitid").isNull() != F.col("opeid").isNull())).select(
            F.lit(feed).alias("feed"), *S.LINEAGE, "unitid", "opeid", _name())
        lines = lacking if lines is None else lines.unionByName(lacking)
    no_opeid = lines.where("opeid IS NULL").join(_candidates(evidence, ["unitid"], "opeid"), "unitid", "left") \
        .withColumn("missing", F.lit("opeid"))
    no_unitid = lines.where("unitid IS NULL").join(_candidates(evidence, ["opeid", "name"], "unitid"), ["opeid", "name"], "left") \
        .withColumn("missing", F.lit("unitid"))
    found = F.coalesce("candidates", F.array().cast("array<bigint>"))
    return no_opeid.unionByName(no_unitid).select("feed", *S.LINEAGE, "missing", found.alias("candidates"),
                                                  F.when(F.size(found) == 1, found[0]).alias("recovered_id"))
