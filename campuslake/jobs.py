"""Job entry points: each takes a SparkSession and the folder holding the landed tables.

Jobs over the warehouse share one warehouse per landing folder (see
``warehouse.built_warehouse``): a job first applies the deliveries that landed
since the last one ran, then reads the stored tables. Jobs on cleaned rows
alone wait for cleaning only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.operators import dedupe, quality
from campuslake.plans import analytics as A
from campuslake.plans import catalog as K
from campuslake.plans import dashboard as D
from campuslake.plans import origins as O
from campuslake.plans import profiling as P
from campuslake.plans import reports as R
from campuslake.plans import warehouse as WH
from campuslake.sources import csv_files as CF
from campuslake.sources import ipeds_lines as IL
from campuslake.sources import tables as T


def _wh(spark: SparkSession, folder: str) -> WH.Warehouse:
    return WH.built_warehouse(spark, folder)


def _staged(spark: SparkSession, folder: str) -> WH.Warehouse:
    return WH.staged_warehouse(spark, folder)


def _facts(wh: WH.Warehouse, lineage: bool = False) -> dict[str, DataFrame]:
    return {t: wh.fact(t, lineage) for t in S.FACT_NAMES}


# -- cleaning and parsing ----------------------------------------------------

def clean_scorecard_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned Scorecard rows, as stored by the warehouse's staging pass."""
    return _staged(spark, folder).clean_scorecard()


def clean_ipeds_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned IPEDS rows, as stored by the warehouse's staging pass."""
    return _staged(spark, folder).clean_ipeds()


def parse_ipeds_lines(spark: SparkSession, folder: str) -> DataFrame:
    return IL.parse_lines(T.ipeds_lines(spark, folder))


def detect_file_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return IL.detect_file_encoding(T.ipeds_lines(spark, folder))


def ipeds_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    return IL.header_drift(T.ipeds_lines(spark, folder))


def file_year_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return P.file_year_resolution(T.scorecard_extract(spark, folder), T.ipeds_lines(spark, folder))


def sat_composite_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder).staged_scorecard().where(F.col("year").isNotNull() & F.col("opeid").isNotNull()) \
        .select(*S.LINEAGE, "opeid", "year", "satcmmid", "parts_present")


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_keep_first(clean_scorecard_rows(spark, folder))


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    wh = _staged(spark, folder)
    return P.load_profile(wh.staged_scorecard(), wh.staged_ipeds())


def null_cause_profile(spark: SparkSession, folder: str) -> DataFrame:
    wh = _staged(spark, folder)
    return P.null_cause_profile(wh.staged_scorecard(), wh.staged_ipeds())


def duplicate_delivery_detection(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_delivery_detection(T.scorecard_extract(spark, folder), T.ipeds_lines(spark, folder))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return P.feed_coverage(clean_scorecard_rows(spark, folder), clean_ipeds_rows(spark, folder))


def cross_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return P.cross_feed_reconciliation(clean_scorecard_rows(spark, folder), clean_ipeds_rows(spark, folder))


def distinct_campuses_per_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_campuses_per_year_approx(clean_scorecard_rows(spark, folder), clean_ipeds_rows(spark, folder))


def late_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_revision_impact(clean_scorecard_rows(spark, folder))


def scorecard_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted columns that delivered Scorecard files lack, and extra ones they carry."""
    return IL.header_drift(T.scorecard_lines(spark, folder), S.SCORECARD_COLUMNS)


def land_scorecard_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land delivered Scorecard files in a new folder, with the refused files beside them; returns the landed rows."""
    landing = f"{WH.warehouse_root(spark)}/campuslake/landed-{uuid.uuid4().hex}"
    refused = CF.land_scorecard(T.scorecard_lines(spark, folder), landing)
    refused.write.parquet(f"{landing}/refused_files.parquet")
    return T.scorecard_extract(spark, landing)


# -- validation --------------------------------------------------------------

def _kept(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows that cleaning keeps, with their precomputed checks."""
    wh = _staged(spark, folder)
    sc = wh.staged_scorecard().where(F.col("year").isNotNull() & F.col("opeid").isNotNull())
    ip = wh.staged_ipeds().where(F.col("year").isNotNull() & F.col("unitid").isNotNull()
                                 & F.col("opeid").isNotNull())
    return sc.withColumn("feed", F.lit("scorecard")), ip.withColumn("feed", F.lit("ipeds"))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(clean_scorecard_rows(spark, folder), clean_ipeds_rows(spark, folder))


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    sc, ip = _kept(spark, folder)
    keep = ["feed", *S.LINEAGE]
    return sc.select(*keep, F.explode("required_bad").alias("column_name")).unionByName(
        ip.select(*keep, F.explode("required_bad").alias("column_name")))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    sc, _ = _kept(spark, folder)
    return quality.explode_entries(sc, list(S.LINEAGE), "domain_bad", ["column_name", "raw_value"])


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    sc, ip = _kept(spark, folder)
    keep = ["feed", *S.LINEAGE]
    return quality.explode_entries(sc, keep, "bounds_bad", ["column_name", "detail"]).unionByName(
        quality.explode_entries(ip, keep, "bounds_bad", ["column_name", "detail"]))


def check_orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    q = _wh(spark, folder).quarantine().where((F.col("rule") == "orphan") & (F.col("target_table") == "tuition"))
    sc = clean_scorecard_rows(spark, folder).select(*S.LINEAGE, "opeid", "year")
    return sc.join(q.select(*S.LINEAGE), S.LINEAGE, "left_semi").groupBy("opeid", "year").agg(
        F.count(F.lit(1)).alias("rows"))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).quarantine()


# -- warehouse ---------------------------------------------------------------

def build_institution_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).institution()


def dimension_as_of(spark: SparkSession, folder: str,
                    as_of: dt.datetime = dt.datetime(2022, 12, 31, tzinfo=dt.timezone.utc)) -> DataFrame:
    return _wh(spark, folder).institution_as_of(as_of)


def _fact_job(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _wh(spark, folder).fact(table, lineage=True)
    job.__name__ = f"load_{table}_facts"
    job.__doc__ = f"The {table} fact table with lineage: one row per accepted Scorecard line."
    return job


load_tuition_facts = _fact_job("tuition")
load_loan_facts = _fact_job("loan")
load_admission_facts = _fact_job("admission")
load_graduation_facts = _fact_job("graduation")
load_faculty_facts = _fact_job("faculty")


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact("tuition").select(*S.LINEAGE, "tuition_id")


def _latest(wh: WH.Warehouse, feed: str):
    rows = (wh.progress().where((F.col("feed") == feed) & (F.col("status") == "applied"))
            .orderBy(F.col("delivery").desc()).limit(1).collect())
    return rows[0] if rows else None


def upsert_scorecard_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot after the latest loadable Scorecard delivery merged into the one before it."""
    wh = _wh(spark, folder)
    return wh.snapshot(_latest(wh, "scorecard"))


def upsert_ipeds_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot after the latest IPEDS delivery merged into the one before it."""
    wh = _wh(spark, folder)
    return wh.snapshot(_latest(wh, "ipeds"))


def load_scorecard_delivery(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    """What each table receives when one delivered Scorecard file is loaded (default: the latest loadable one).

    The load goes on from the current dimension in a warehouse of its own, so
    the shared one keeps to the landed tables.
    """
    wh = WH.branch(_wh(spark, folder), f"{WH.warehouse_root(spark)}/campuslake/load-{uuid.uuid4().hex}")
    r = WH.load_scorecard_file(wh, T.scorecard_lines(spark, folder), source_file)
    # Institution: kept rows (first per federal aid id) that were accepted, and those rejected.
    data = [("institution", r["rows_kept"] - r["rows_rejected"], r["rows_rejected"])]
    data += [(t, r["facts_written"], r["orphans"]) for t in S.FACT_NAMES]
    return spark.createDataFrame(data, "table_name STRING, rows_written BIGINT, rows_rejected BIGINT")


def load_ipeds_delivery(spark: SparkSession, folder: str, arrived_at: dt.datetime | None = None) -> DataFrame:
    """Inserts, updates and rejections of one IPEDS delivery (default: the latest)."""
    wh = _wh(spark, folder)
    prog = wh.progress().where(F.col("feed") == "ipeds")
    if arrived_at is None:
        prog = prog.orderBy(F.col("delivery").desc()).limit(1)
    else:
        prog = prog.where(F.col("arrived_at") == F.lit(arrived_at))
    return prog.select("arrived_at", F.col("lines").alias("rows_read"), "rows_kept", "rows_inserted",
                       "rows_updated", "rows_rejected", "rows_superseded")


def institution_change_history(spark: SparkSession, folder: str) -> DataFrame:
    from campuslake.plans import history
    return history.change_history(_wh(spark, folder).history())


def institution_value_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered line behind each stored institution value."""
    return O.institution_value_origins(_wh(spark, folder))


def upsert_by_opeid(spark: SparkSession, folder: str) -> DataFrame:
    from campuslake.plans import alternate
    return alternate.upsert_by_opeid(spark, _kept(spark, folder)[1])


def reload_year_replace(spark: SparkSession, folder: str, table: str = "tuition") -> DataFrame:
    from campuslake.plans import replace
    return replace.reload_year_replace(_wh(spark, folder), table)


def append_available_columns(spark: SparkSession, folder: str) -> DataFrame:
    """A new yearly directory table after every IPEDS file was appended to it."""
    from campuslake.plans import alternate
    path = f"{WH.warehouse_root(spark)}/campuslake/directory-{uuid.uuid4().hex}"
    return alternate.append_available_columns(T.ipeds_lines(spark, folder), path)


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the folder's warehouse, load every delivery afresh and report each table's columns and rows."""
    return K.rebuild(spark, folder)


def withdraw_delivery(spark: SparkSession, folder: str, feed: str = "scorecard", arrived_at: dt.datetime | None = None,
                      root: str | None = None) -> DataFrame:
    """What each table loses and gains when one delivery (default: the feed's earliest) is taken back out.

    The delivery leaves the warehouse under ``root``, by default a new one, so the shared warehouse keeps it.
    """
    before = _wh(spark, folder)
    if arrived_at is None:
        arrived_at = before.deliveries().where(F.col("feed") == feed).agg(F.min("arrived_at")).first()[0]
    root = root or f"{WH.warehouse_root(spark)}/campuslake/without-{uuid.uuid4().hex}"
    return K.table_changes(before, WH.withdraw(spark, folder, feed, arrived_at, root))


def recover_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for the campus id or federal aid id that delivered lines lack."""
    from campuslake.plans import repair
    return repair.recover_missing_ids(_staged(spark, folder))


# -- reports -----------------------------------------------------------------

def institution_overview(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return R.institution_overview(wh.institution(), wh.fact("tuition", False), wh.fact("admission", False),
                                  wh.fact("graduation", False), T.watch_list(spark, folder), year)


def find_institutions(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR, controls: tuple[int, ...] = (1, 2),
                      regions: tuple[int, ...] = (), max_fee: float | None = 20000, name_part: str = "college") -> DataFrame:
    """Institutions by control type, region, in-state fee and part of the name, the cheapest first."""
    return K.find_institutions(_wh(spark, folder), year, controls, regions, max_fee, name_part)


def institutions_by_control(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return R.institutions_by_control(wh.institution(), wh.fact("tuition", False), year)


def institutions_by_region(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return R.institutions_by_region(wh.institution(), wh.fact("tuition", False), year)


def tuition_by_region_class(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return R.tuition_by_region_class(wh.institution(), wh.fact("tuition", False), year)


def best_loan_repayment(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return R.best_loan_repayment(wh.institution(), wh.fact("tuition", False), wh.fact("loan", False), year)


def worst_loan_repayment(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return R.worst_loan_repayment(wh.institution(), wh.fact("tuition", False), wh.fact("loan", False), year)


def admission_and_students(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return R.admission_and_students(wh.institution(), wh.fact("admission", False), wh.fact("graduation", False))


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return R.yearly_trend(wh.fact("tuition", False), wh.fact("loan", False))


def most_expensive_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return R.most_expensive_trend(wh.institution(), wh.fact("tuition", False), wh.fact("loan", False))


def tuition_map_in_state(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return R.tuition_map_in_state(wh.institution(), wh.fact("tuition", False), year)


def tuition_map_out_of_state(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return R.tuition_map_out_of_state(wh.institution(), wh.fact("tuition", False), year)


def faculty_salary_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return R.faculty_salary_trend(wh.institution(), wh.fact("faculty", False), T.watch_list(spark, folder))


def faculty_salary_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.faculty_salary_series(faculty_salary_trend(spark, folder))


# -- analytics ---------------------------------------------------------------

def median_tuition_by_region_control(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.median_tuition_by_region_control(wh.institution(), wh.fact("tuition", False))


def tuition_percentiles_by_control(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.tuition_percentiles_by_control(wh.institution(), wh.fact("tuition", False))


def top_tuition_per_region(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.top_tuition_per_region(wh.institution(), wh.fact("tuition", False))


def admission_policy_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.admission_policy_counts(_wh(spark, folder).fact("admission", False))


def tuition_change_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.tuition_change_year_over_year(_wh(spark, folder).fact("tuition", False))


def earnings_to_cost_ratio(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return A.earnings_to_cost_ratio(wh.institution(), wh.fact("graduation", False), wh.fact("tuition", False), year)


def admission_selectivity_bands(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.admission_selectivity_bands(wh.institution(), wh.fact("admission", False))


def faculty_salary_by_control_region(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.faculty_salary_by_control_region(wh.institution(), wh.fact("faculty", False))


def default_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.default_rate_trend(wh.institution(), wh.fact("loan", False))


def institution_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.institution_year_panel(wh.institution(), _facts(wh))


def fact_key_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    return A.fact_key_multiplicity(_facts(_wh(spark, folder)))


def watch_list_trend(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.watch_list_trend(wh.institution(), _facts(wh), T.watch_list(spark, folder))


def peer_group_standing(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.peer_group_standing(wh.institution(), wh.fact("tuition", False), wh.fact("graduation", False),
                                 wh.fact("loan", False))


def similar_institutions(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.similar_institutions(wh.institution(), *[wh.fact(t, False) for t in ("tuition", "graduation", "faculty")])


def dashboard_year_views(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored dashboard views of all years; returns the rows stored per view and year."""
    return D.refresh(_wh(spark, folder), T.watch_list(spark, folder))


def tuition_map_density(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.tuition_map_density(wh.institution(), wh.fact("tuition", False))


def same_year_loan_repayment(spark: SparkSession, folder: str, year: int = R.DEFAULT_YEAR) -> DataFrame:
    wh = _wh(spark, folder)
    return A.same_year_loan_repayment(wh.institution(), wh.fact("tuition", False), wh.fact("loan", False), year)


def yearly_trend_confidence_band(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return A.yearly_trend_confidence_band(wh.fact("tuition", False), wh.fact("loan", False))


def decode_code_labels(spark: SparkSession, folder: str) -> DataFrame:
    return A.decode_code_labels(_wh(spark, folder).institution())


def institution_geo_points(spark: SparkSession, folder: str) -> DataFrame:
    return A.institution_geo_points(_wh(spark, folder).institution())


def watch_list_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return A.watch_list_resolution(_wh(spark, folder).institution(), T.watch_list(spark, folder))


def campus_groups(spark: SparkSession, folder: str) -> DataFrame:
    return P.campus_groups(clean_scorecard_rows(spark, folder), _wh(spark, folder).institution())


def opeid_lineage_components(spark: SparkSession, folder: str) -> DataFrame:
    from campuslake.plans import lineage
    return lineage.opeid_lineage_components(clean_scorecard_rows(spark, folder), clean_ipeds_rows(spark, folder))


def incremental_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    from campuslake.streaming import incremental
    return incremental.incremental_load_restart(spark, folder)


def export_to_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    from campuslake.sources import jdbc
    return jdbc.export_warehouse(_wh(spark, folder))
