"""Jobs run as users run them, over a small landing folder whose answers are worked out by hand.

All institutions and figures are made up for the tests.
"""

import datetime as dt

import pytest

from campuslake import jobs
from campuslake import schemas as S
from campuslake.plans import warehouse as WH
from campuslake.sources import tables as T

JAN, FEB, MAR, APR = (dt.datetime(2020, month, 1) for month in (1, 2, 3, 4))
FIRST, NEXT = "landing/scorecard/MERGED2018_19_PP.csv", "landing/scorecard/MERGED2019_20_PP.csv"
DIRECTORY = "landing/ipeds/2020-02-01/shard-000/HD_2019.csv"

COLUMNS = ["line_no", "unitid", "opeid", "instnm", "control", "region", "main", "tuitionfee_in", "costt4_a", "adm_rate",
           "admcon7", "satvrmid", "md_earn_wne_4yr", "avgfacsal", "cdr2", "dbrr5_fed_ug_rt"]
ALDER = (2, "1", "00100", "Alder", "1", "1", "1", "1000", "4000", "0.5", "1", "500", "8000", "700", "0.1", "0.5")
BIRCH = (3, "2", "00200", "Birch", "2", "1", "1", "3000", "6000", "0.2", "5", "NULL", "9000", "900", "0.2", "0.7")
WEST = (4, "3", "00100", "Alder West", "1", "1", "0", "2000", "-999", "1", "1", "600", "", "0", "PrivacySuppressed", "0")
NAMELESS = (5, "4", "00400", None, "1", "12", "1", "3000000000", "1", "0.3", "1", "1", "1", "1", "0.3", "0.3")
REVISED = (2, "1", "00100", "Alder", "1", "1", "1", "1500", "4000", "0.5", "1", "500", "8000", "700", "0.1", "0.5")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    deliveries = [(FIRST, JAN, [ALDER, BIRCH, WEST, NAMELESS]), (FIRST, MAR, [REVISED]), (FIRST, APR, [REVISED]),
                  (NEXT, APR, [ALDER, BIRCH])]
    rows = [{"source_file": f, "arrived_at": at, **dict(zip(COLUMNS, r))} for f, at, lines in deliveries for r in lines]
    spark.createDataFrame(rows, S.SCORECARD_EXTRACT_SCHEMA).write.parquet(T.table_path(path, "scorecard_extract"))
    lines = [b"UNITID,OPEID,INSTNM,LATITUDE,LONGITUD,C21BASIC", b"1,100,Alder,42.5,-71.25,15", b"2,201,Birch,41,-72,15",
             b"5,500,Elm,40,-70,-2", b"6,,No id,40,-70,-2"]
    spark.createDataFrame([(DIRECTORY, FEB, i, bytearray(line)) for i, line in enumerate(lines, 1)],
                          S.IPEDS_LINES_SCHEMA).write.parquet(T.table_path(path, "ipeds_lines"))
    spark.createDataFrame([(1, "00000100\t"), (2, "00009900")], "list_position INT, opeid STRING").write.parquet(
        T.table_path(path, "watch_list"))
    root = str(tmp_path_factory.mktemp("root"))
    with WH.session_settings(spark, {WH.ROOT_SETTING: root}):
        yield path


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_checks_name_the_nameless_row(spark, folder):
    assert _rows(jobs.check_unique_keys(spark, folder), "feed", "key_column", "key_value", "rows") == [
        ("scorecard", "opeid", 100, 2)]
    assert _rows(jobs.check_required(spark, folder), "line_no", "column_name") == [(5, "instnm")]
    assert _rows(jobs.check_domains(spark, folder), "line_no", "column_name", "raw_value") == [(5, "region", "12")]
    assert _rows(jobs.check_type_bounds(spark, folder), "line_no", "column_name", "detail") == [
        (5, "tuitionfee_in", "3000000000")]
    assert _rows(jobs.check_orphan_facts(spark, folder), "opeid", "year", "rows") == [(400, 2019, 1)]
    rules = _rows(jobs.quarantine_report(spark, folder).where("target_table = 'institution'"), "feed", "line_no", "rule")
    assert rules == [("ipeds", 3, "opeid_in_use"), ("ipeds", 5, "missing_key"), ("scorecard", 5, "domain"),
                     ("scorecard", 5, "not_null")]


def test_deliveries_are_profiled_and_compared(spark, folder):
    assert _rows(jobs.duplicate_delivery_detection(spark, folder), "arrived_at", "first_arrived_at") == [(APR, MAR)]
    assert _rows(jobs.late_revision_impact(spark, folder), "arrived_at", "unitid", "columns_changed",
                 "old_tuitionfee_in", "new_tuitionfee_in") == [(MAR, 1, 1, 1000, 1500), (APR, 1, 1, 1000, 1500)]
    assert _rows(jobs.load_profile(spark, folder), "feed", "data_year", "lines_read", "rows_kept") == [
        ("ipeds", 2019, 4, 3), ("scorecard", 2019, 1, 1), ("scorecard", 2019, 1, 1), ("scorecard", 2019, 4, 4),
        ("scorecard", 2020, 2, 2)]
    assert _rows(jobs.cross_feed_reconciliation(spark, folder), "unitid", "scorecard_opeid", "ipeds_opeid",
                 "mismatch") == [(2, 200, 201, "opeid")]
    assert _rows(jobs.feed_coverage(spark, folder), "year", "coverage", "campuses") == [
        (2019, "both", 2), (2019, "ipeds_only", 1), (2019, "scorecard_only", 2), (2020, "scorecard_only", 2)]
    assert _rows(jobs.distinct_campuses_per_year_approx(spark, folder), "feed", "year", "rows", "campuses", "opeids") == [
        ("ipeds", 2019, 3, 3, 3), ("scorecard", 2019, 6, 4, 3), ("scorecard", 2020, 2, 2, 2)]


def test_ids_are_followed_and_versions_kept(spark, folder):
    assert _rows(jobs.opeid_lineage_components(spark, folder), "unitid", "component_id", "opeids", "unitids") == [
        (1, 1, [100], 2), (2, 2, [200, 201], 1), (3, 1, [100], 2), (4, 4, [400], 1), (5, 5, [500], 1)]
    assert _rows(jobs.campus_groups(spark, folder), "opeid", "year", "campuses", "rows", "kept_unitid") == [
        (100, 2019, 2, 4, 1)]
    assert _rows(jobs.institution_change_history(spark, folder), "unitid", "valid_from", "valid_to", "c21basic") == [
        (1, JAN, FEB, None), (1, FEB, None, 15), (2, JAN, None, None), (5, FEB, None, -2)]


def test_figures_by_group(spark, folder):
    assert _rows(jobs.median_tuition_by_region_control(spark, folder), "year", "region", "control", "rows",
                 "median_tuition_in") == [(2019, 1, 1, 4, 1500), (2019, 1, 2, 1, 3000), (2020, 1, 1, 1, 1000),
                                          (2020, 1, 2, 1, 3000)]
    assert _rows(jobs.tuition_percentiles_by_control(spark, folder).where("year = 2019 AND control = 1"),
                 "p10", "p50", "p90") == [(1000, 1500, 2000)]
    assert _rows(jobs.admission_policy_counts(spark, folder), "year", "admcon7", "rows", "mean_adm_rate") == [
        (2019, "1", 4, 0.625), (2019, "5", 1, 0.2), (2020, "1", 1, 0.5), (2020, "5", 1, 0.2)]
    assert _rows(jobs.earnings_to_cost_ratio(spark, folder), "opeid", "ratio", "rank_in_year") == [
        (100, 2.0, 1), (200, 1.5, 2)]
    assert _rows(jobs.faculty_salary_by_control_region(spark, folder).where("year = 2019"), "control", "rows",
                 "mean_salary", "stddev_salary") == [(1, 3, 700.0, 0.0), (2, 1, 900.0, None)]
    for r in jobs.yearly_trend_confidence_band(spark, folder).collect():
        assert r.tuition_low <= r.avg_in_state_tuition <= r.tuition_high


def test_loads_report_what_each_table_received(spark, folder):
    assert _rows(jobs.reload_year_replace(spark, folder), "year", "arrived_at", "opeid", "tuitionfee_in") == [
        (2019, APR, 100, 1500), (2020, APR, 100, 1000), (2020, APR, 200, 3000)]
    assert _rows(jobs.load_ipeds_delivery(spark, folder), "rows_read", "rows_kept", "rows_inserted", "rows_updated",
                 "rows_rejected") == [(4, 3, 1, 1, 1)]
    assert _rows(jobs.export_to_jdbc(spark, folder), "table_name", "rows_written", "rows_read_back")[4:] == [
        ("loan", 7, 7), ("tuition", 7, 7)]


def test_a_delivered_file_loads_on_top_of_the_dimension(spark, folder):
    header = ",".join(S.SCORECARD_COLUMNS).encode()
    known, new, orphan = (b"1,150,Alder,,1", b"7,700,Fir,,2", b"8,800,,,2")
    files = {"a/MERGED2020_21_PP.csv": [header, b"1,100,Alder,,1", new, orphan], "b/MERGED2021_22_PP.csv": [header[8:], known],
             "c/MERGED_latest_PP.csv": [header, known]}
    lines = spark.createDataFrame([(f, APR, i, bytearray(line)) for f, texts in files.items()
                                   for i, line in enumerate(texts, 1)], S.IPEDS_LINES_SCHEMA)
    lines.write.parquet(T.table_path(folder, "scorecard_lines"))
    received = _rows(jobs.load_scorecard_delivery(spark, folder), "table_name", "rows_written", "rows_rejected")
    assert received == [(t, 2, 1) for t in sorted(["institution", *S.FACT_NAMES])]
    for refused in ("b/MERGED2021_22_PP.csv", "c/MERGED_latest_PP.csv"):
        with pytest.raises(WH.RejectedRows, match=refused):
            jobs.load_scorecard_delivery(spark, folder, refused)
    assert jobs.load_tuition_facts(spark, folder).count() == 7
