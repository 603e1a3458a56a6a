"""Dimension merges (upserts) as joins.

Parquet has no MERGE, so an upsert is ``snapshot FULL OUTER JOIN delivery``
on the conflict key plus one projection that applies a policy per column:
overwrite, overwrite unless the new value is null, insert-only, or untouched.
The result is written as a new snapshot version; the version being read is
never overwritten.

Every join here pairs a delivery with at most one snapshot row per key, so
no join multiplies rows. A hot key on the delivery side (a federal aid id
shared by a campus chain) is handled by adaptive skew-join splitting, and
the per-key aggregations are combined map-side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.operators.components import connected_components
from campuslake.operators.dedupe import keep_first

# Columns compared to decide whether a merge changed a dimension row.
VERSIONED_COLUMNS = [c for c in S.INSTITUTION_COLUMNS if c != "updated_at"]


def _row_struct(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in VERSIONED_COLUMNS])


def _with_prefix(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def _merge_output(joined: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Snapshot columns plus merge bookkeeping: whether the row was inserted, updated or changed."""
    new = joined.select(
        *[values[c].cast(S.INSTITUTION_TYPES[c]).alias(c) for c in S.INSTITUTION_COLUMNS],
        F.col("_in_s"), F.col("_in_d"),
        *[F.col(f"o_{c}") for c in VERSIONED_COLUMNS],
    )
    changed = ~F.col("_in_s") | ~(_row_struct("o_").eqNullSafe(F.struct(*[F.col(c) for c in VERSIONED_COLUMNS])))
    return new.select(
        *S.INSTITUTION_COLUMNS,
        (F.col("_in_d") & ~F.col("_in_s")).alias("_inserted"),
        (F.col("_in_d") & F.col("_in_s")).alias("_updated"),
        (F.col("_in_d") & changed).alias("_changed"),
    )


# ---------------------------------------------------------------------------
# Scorecard: upsert by campus id, descriptive columns overwritten
# ---------------------------------------------------------------------------

def judge_scorecard(snapshot: DataFrame, kept: DataFrame) -> DataFrame:
    """Add the snapshot rule to kept Scorecard rows: ``rules`` lists every rule broken.

    ``kept`` holds one row per federal aid id (the first by line number) with
    its row-local rules in ``row_rules``. A row whose federal aid id is held
    in the snapshot by another campus breaks ``opeid_taken``.
    """
    holders = snapshot.select(F.col("opeid").alias("_h_opeid"), F.col("unitid").alias("_holder"))
    j = kept.join(holders, kept["opeid"] == holders["_h_opeid"], "left")
    taken = F.col("_holder").isNotNull() & ~F.col("_holder").eqNullSafe(F.col("unitid"))
    rules = F.array_compact(F.concat(F.col("row_rules"), F.array(F.when(taken, F.lit("opeid_taken")))))
    return j.withColumn("rules", rules).drop("_h_opeid", "_holder")


def merge_scorecard(snapshot: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply accepted Scorecard rows to a snapshot, keyed by campus id.

    Several accepted rows may share a campus id (they carry different federal
    aid ids): the first by line number supplies the insert-only federal aid id
    of a new campus, the last supplies the descriptive columns. A known
    campus keeps its federal aid id, IPEDS columns and dates; its Scorecard
    columns are overwritten, even with null.
    """
    sc_cols = S.SCORECARD_DIMENSION_COLUMNS
    per_campus = accepted.groupBy("unitid").agg(
        F.min(F.struct("line_no", "opeid")).alias("_first"),
        F.max(F.struct("line_no", *sc_cols)).alias("_last"),
    ).select(
        F.col("unitid").alias("n_unitid"),
        F.col("_first.opeid").alias("n_opeid"),
        *[F.col(f"_last.{c}").alias(f"n_{c}") for c in sc_cols],
        F.lit(True).alias("_in_d"),
    )
    old = _with_prefix(snapshot, "o_", S.INSTITUTION_COLUMNS).withColumn("_in_s", F.lit(True))
    j = old.join(per_campus, old["o_unitid"] == per_campus["n_unitid"], "full_outer").select(
        "*",
        F.coalesce(F.col("_in_s"), F.lit(False)).alias("_s"),
        F.coalesce(F.col("_in_d"), F.lit(False)).alias("_d"),
    ).drop("_in_s", "_in_d").withColumnRenamed("_s", "_in_s").withColumnRenamed("_d", "_in_d")
    values: dict[str, Column] = {}
    for c in S.INSTITUTION_COLUMNS:
        if c == "unitid":
            values[c] = F.coalesce(F.col("o_unitid"), F.col("n_unitid"))
        elif c == "opeid":
            values[c] = F.when(F.col("_in_s"), F.col("o_opeid")).otherwise(F.col("n_opeid"))
        elif c in sc_cols:
            values[c] = F.when(F.col("_in_d"), F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))
        else:
            values[c] = F.col(f"o_{c}")
    return _merge_output(j, values)


# ---------------------------------------------------------------------------
# IPEDS: upsert by campus id, geography overwritten, Carnegie codes kept when null
# ---------------------------------------------------------------------------

def keep_first_ipeds(delivery_rows: DataFrame) -> DataFrame:
    """First row per campus id by (file, line); ``_rows`` counts the campus's rows in the delivery."""
    return keep_first(delivery_rows, ["unitid"], ["source_file", "line_no"], count_as="_rows")


def judge_ipeds(snapshot: DataFrame, referenced: DataFrame, kept: DataFrame) -> DataFrame:
    """Add the snapshot rules to kept IPEDS rows: ``rules`` lists every rule broken.

    ``opeid_taken``: the federal aid id is held in the snapshot by another
    campus, or claimed by an earlier accepted row of this delivery; a rejected
    row claims nothing.
    ``opeid_in_use``: the row would change its campus's federal aid id while
    stored facts reference the old one. ``referenced`` has one column, opeid.
    """
    holders = snapshot.select(F.col("opeid").alias("_h_opeid"), F.col("unitid").alias("_holder"))
    current = snapshot.select(F.col("unitid").alias("_c_unitid"), F.col("opeid").alias("_c_opeid"))
    refs = referenced.select(F.col("opeid").alias("_r_opeid"), F.lit(True).alias("_referenced"))
    j = (
        kept.join(holders, F.col("opeid") == F.col("_h_opeid"), "left")
        .join(current, F.col("unitid") == F.col("_c_unitid"), "left")
        .join(refs, F.col("_c_opeid") == F.col("_r_opeid"), "left")
    )
    held = F.col("_holder").isNotNull() & ~F.col("_holder").eqNullSafe(F.col("unitid"))
    in_use = (
        F.col("_c_opeid").isNotNull()
        & ~F.col("_c_opeid").eqNullSafe(F.col("opeid"))
        & F.coalesce(F.col("_referenced"), F.lit(False))
    )
    j = j.withColumn("_held", held).withColumn("_in_use", in_use)
    position = F.struct("source_file", "line_no")
    claims = j.where((F.size("row_rules") == 0) & ~F.col("_held") & ~F.col("_in_use")).groupBy("opeid").agg(
        F.min(position).alias("_claim"))
    j = j.join(claims, "opeid", "left")
    taken = F.col("_held") | F.coalesce(position > F.col("_claim"), F.lit(False))
    rules = F.array_compact(F.concat(
        F.col("row_rules"),
        F.array(F.when(taken, F.lit("opeid_taken")), F.when(F.col("_in_use"), F.lit("opeid_in_use"))),
    ))
    return j.withColumn("rules", rules).drop(
        "_claim", "_held", "_in_use", "_h_opeid", "_holder", "_c_unitid", "_c_opeid", "_r_opeid", "_referenced")


def merge_ipeds(snapshot: DataFrame, accepted: DataFrame, load_date: Column) -> DataFrame:
    """Apply accepted IPEDS rows (one per campus id) to a snapshot.

    New campus: IPEDS columns, created and updated on the load date, Scorecard
    columns null. Known campus: federal aid id, name and geography from the
    row even when null; each Carnegie code from the row unless null; updated
    on the load date; created date and Scorecard columns kept.
    """
    ip_cols = [c for c in S.IPEDS_COLUMNS if c != "unitid"]
    new = accepted.select(
        F.col("unitid").alias("n_unitid"),
        *[F.col(c).alias(f"n_{c}") for c in ip_cols],
        F.lit(True).alias("_in_d"),
    )
    old = _with_prefix(snapshot, "o_", S.INSTITUTION_COLUMNS).withColumn("_in_s", F.lit(True))
    j = old.join(new, old["o_unitid"] == new["n_unitid"], "full_outer").select(
        "*",
        F.coalesce(F.col("_in_s"), F.lit(False)).alias("_s"),
        F.coalesce(F.col("_in_d"), F.lit(False)).alias("_d"),
    ).drop("_in_s", "_in_d").withColumnRenamed("_s", "_in_s").withColumnRenamed("_d", "_in_d")
    values: dict[str, Column] = {}
    for c in S.INSTITUTION_COLUMNS:
        if c == "unitid":
            values[c] = F.coalesce(F.col("o_unitid"), F.col("n_unitid"))
        elif c in S.IPEDS_OVERWRITE_COLUMNS:
            values[c] = F.when(F.col("_in_d"), F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))
        elif c in S.CARNEGIE_COLUMNS:
            values[c] = F.when(F.col("_in_d"), F.coalesce(F.col(f"n_{c}"), F.col(f"o_{c}"))).otherwise(
                F.col(f"o_{c}"))
        elif c == "created_at":
            values[c] = F.when(F.col("_in_s"), F.col("o_created_at")).otherwise(load_date)
        elif c == "updated_at":
            values[c] = F.when(F.col("_in_d"), load_date).otherwise(F.col("o_updated_at"))
        else:
            values[c] = F.col(f"o_{c}")
    return _merge_output(j, values)


# ---------------------------------------------------------------------------
# Alternative merge keyed by federal aid id
# ---------------------------------------------------------------------------

BY_OPEID_TYPES: dict[str, str] = {
    "opeid": "bigint", "unitid": "bigint", "instnm": "string",
    "latitude": "decimal(20,10)", "longitud": "decimal(20,10)",
    "fips": "int", "cbsa": "int", "cbsatype": "int", "csa": "int",
    **{c: "int" for c in S.CARNEGIE_COLUMNS},
    "created_at": "date", "updated_at": "date",
}
BY_OPEID_OVERWRITE = ["instnm", "latitude", "longitud", "fips", "cbsa", "cbsatype", "csa", *S.CARNEGIE_COLUMNS]


def _settled_in_order(pairs: DataFrame) -> DataFrame:
    """The inserting pairs, found by taking the pairs of each connected group of ids one after the other."""
    campus, opeid = F.concat(F.lit("campus "), "unitid"), F.concat(F.lit("id "), "opeid")
    groups = connected_components(pairs.select(campus.alias("src"), opeid.alias("dst")))
    columns = pairs.columns

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, campuses, ids = None, set(), set()
        for batch in batches:
            inserts = []
            for group, campus, opeid in zip(*(batch.column(c).to_pylist() for c in ("component", "unitid", "opeid"))):
                if group != component:
                    component, campuses, ids = group, set(), set()
                inserts.append(campus not in campuses and opeid not in ids)
                if inserts[-1]:
                    campuses.add(campus)
                    ids.add(opeid)
            yield batch.select(columns).filter(pa.array(inserts, pa.bool_()))

    return pairs.withColumn("node", campus).join(groups, "node").drop("node").repartition("component") \
        .sortWithinPartitions("component", "_pos").mapInArrow(settle, pairs.schema)


def _inserting_pairs(pairs: DataFrame) -> DataFrame:
    """The (campus id, federal aid id) pairs that insert when pairs apply by ``_pos`` and each id can insert once.

    A pair that comes first for both its ids inserts and rules out the other
    pairs of either. A pass finds all such pairs at once. Passes go on while
    each settles half of the pairs or more, which leaves chains of id changes:
    these are settled group by group.
    """
    inserting = pairs.limit(0)
    pairs = pairs.checkpoint()
    left = pairs.count()
    while left:
        first_of_campus = pairs.groupBy("unitid").agg(F.min("_pos").alias("_pos"))
        first_of_id = pairs.groupBy("opeid").agg(F.min("_pos").alias("_pos"))
        first = pairs.join(first_of_campus, ["unitid", "_pos"], "left_semi").join(
            first_of_id, ["opeid", "_pos"], "left_semi").select(*pairs.columns)
        inserting = inserting.unionByName(first).checkpoint()
        pairs = pairs.join(inserting, "unitid", "left_anti").join(inserting, "opeid", "left_anti").select(*pairs.columns).checkpoint()
        before, left = left, pairs.count()
        if 2 * left > before:
            return inserting.unionByName(_settled_in_order(pairs)).checkpoint()
    return inserting


def upsert_by_opeid_delivery(snapshot: DataFrame, rows: DataFrame, load_date: Column) -> tuple[DataFrame, DataFrame]:
    """Row-by-row merge of one IPEDS delivery into a table keyed by federal aid id.

    Rows apply in (file, line) order without dedupe; those with ``row_rules``
    are rejected. A row whose federal aid id is stored overwrites the 13
    descriptive columns there, so the last valid row per id gives them. A new
    id is inserted with its row's campus id, unless that campus is stored
    already: then the row is rejected.

    Returns (new snapshot, rejected rows).
    """
    placed = rows.withColumn("_pos", F.struct("source_file", "line_no"))
    valid = placed.where(F.size("row_rules") == 0)
    new_pairs = valid.groupBy("unitid", "opeid").agg(F.min("_pos").alias("_pos")) \
        .join(snapshot, "opeid", "left_anti").join(snapshot, "unitid", "left_anti")
    inserted = _inserting_pairs(new_pairs).select("opeid", F.col("unitid").alias("n_unitid"), F.col("_pos").alias("_from"))
    last = valid.groupBy("opeid").agg(F.max(F.struct("_pos", *BY_OPEID_OVERWRITE)).alias("_last"))
    per_id = last.join(inserted, "opeid", "left").join(
        snapshot.select("opeid", F.lit(True).alias("_stored")), "opeid", "left",
    ).where(F.col("_stored") | F.col("n_unitid").isNotNull()).select(
        F.col("opeid").alias("n_opeid"), "n_unitid",
        *[F.col(f"_last.{c}").alias(f"n_{c}") for c in BY_OPEID_OVERWRITE],
        F.lit(True).alias("_in_d"),
    )
    applied = valid.join(snapshot, "opeid", "left_semi").select("_pos").unionByName(
        valid.join(inserted, "opeid").where(F.col("_pos") >= F.col("_from")).select("_pos"))
    rejected_rows = placed.join(applied, "_pos", "left_anti").select(*S.LINEAGE, "unitid", "opeid")
    old = snapshot.select(*[F.col(c).alias(f"o_{c}") for c in BY_OPEID_TYPES], F.lit(True).alias("_in_s"))
    j = old.join(per_id, old["o_opeid"] == per_id["n_opeid"], "full_outer")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_d = F.coalesce(F.col("_in_d"), F.lit(False))
    out = []
    for c, t in BY_OPEID_TYPES.items():
        if c == "opeid":
            v = F.coalesce(F.col("o_opeid"), F.col("n_opeid"))
        elif c == "unitid":
            v = F.when(in_s, F.col("o_unitid")).otherwise(F.col("n_unitid"))
        elif c in BY_OPEID_OVERWRITE:
            v = F.when(in_d, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))
        elif c == "created_at":
            v = F.when(in_s, F.col("o_created_at")).otherwise(load_date)
        else:
            v = F.when(in_d, load_date).otherwise(F.col("o_updated_at"))
        out.append(v.try_cast(t).alias(c))
    return j.select(*out), rejected_rows
