"""Reports on a tiny warehouse whose answers are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.plans import analytics as A
from campuslake.plans import reports as R


def _table(spark, types, cols, rows):
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(c) for c in types))
    return spark.createDataFrame(full, S.struct_of(types))


def _fact(spark, table, cols, rows):
    id_col, measures = S.FACT_TABLES[table]
    types = {id_col: "bigint", "opeid": "bigint", "year": "int", **measures}
    rows = [(i + 1, *r) for i, r in enumerate(rows)]
    return _table(spark, types, [id_col, *cols], rows)


@pytest.fixture(scope="module")
def wh(spark):
    from decimal import Decimal as D
    inst = _table(spark, S.INSTITUTION_TYPES,
                  ["unitid", "opeid", "instnm", "control", "region", "c21basic", "latitude", "longitud"], [
                      (1, 100, "Alder", 1, 1, 15, D("42.5"), D("-71.25")),
                      (2, 200, "Birch", 2, 1, 15, D("41.0"), None),
                      (3, 300, "Cedar", 3, 8, None, D("34.0"), D("-118.5")),
                      (4, 400, "Cedar", None, None, None, None, None),
                  ])
    tuition = _fact(spark, "tuition", ["opeid", "year", "tuitionfee_in", "tuitionfee_out", "costt4_a"], [
        (100, 2019, 10000, 20000, 25000), (100, 2019, 0, 0, 0), (100, 2020, 12000, 22000, 27000),
        (200, 2019, 50000, 52000, 70000), (300, 2019, 15000, 15000, 30000), (400, 2019, None, None, None)])
    loan = _fact(spark, "loan", ["opeid", "year", "dbrr5_fed_ug_rt"], [
        (100, 2019, 0.5), (100, 2020, 0.75), (200, 2019, 0.875), (200, 2020, 0.0), (300, 2019, 0.25),
        (300, 2020, None), (400, 2019, 0.5)])
    admission = _fact(spark, "admission", ["opeid", "year", "adm_rate", "satvrmid"], [
        (100, 2019, 0.5, 600), (100, 2020, 0.625, 610), (200, 2019, 1.0, 0), (300, 2019, None, 0)])
    graduation = _fact(spark, "graduation", ["opeid", "year", "ugnonds", "grads"], [
        (100, 2019, 10, 200), (100, 2020, 5, 210), (200, 2019, 3, 50), (300, 2019, 0, 40)])
    faculty = _fact(spark, "faculty", ["opeid", "year", "avgfacsal"], [
        (100, 2019, 8000), (100, 2019, 0), (100, 2020, 8500), (200, 2019, 12000)])
    # A typed watch list with padding, a repeat and an id that matches nothing (made up for the test).
    watch = spark.createDataFrame([(1, "00000100"), (2, "00000200 "), (3, "00000100"), (4, "00009900")],
                                  "list_position INT, opeid STRING")
    return dict(inst=inst, tuition=tuition, loan=loan, admission=admission, graduation=graduation,
                faculty=faculty, watch=watch)


def test_institution_overview(wh):
    rows = R.institution_overview(wh["inst"], wh["tuition"], wh["admission"], wh["graduation"], wh["watch"]).collect()
    assert sorted(r.instnm for r in rows) == ["Alder", "Alder", "Birch"]
    assert len(rows[0]) == 33


def test_counts_by_code_in_code_order(wh):
    assert [tuple(r) for r in R.institutions_by_control(wh["inst"], wh["tuition"]).collect()] == [
        ("Public", 2), ("Private Nonprofit", 1), ("Private For-Profit", 1)]
    assert [tuple(r) for r in R.institutions_by_region(wh["inst"], wh["tuition"]).collect()] == [
        ("New England", 3), ("Far West", 1)]


def test_tuition_by_region_class(wh):
    assert [tuple(r) for r in R.tuition_by_region_class(wh["inst"], wh["tuition"]).collect()] == [
        (1, 15, 20000.0, 24000.0), (8, None, 15000.0, 15000.0), (None, None, None, None)]


def test_loan_repayment_rankings(wh):
    best = [(r.institution_name, r.avg_loan_repayment_rate) for r in
            R.best_loan_repayment(wh["inst"], wh["tuition"], wh["loan"]).collect()]
    assert best == [("Birch", 0.875), ("Alder", 0.625), ("Cedar", 0.375)]
    worst = [r.institution_name for r in R.worst_loan_repayment(wh["inst"], wh["tuition"], wh["loan"]).collect()]
    assert worst == ["Cedar", "Alder", "Birch"]


def test_admission_and_students(wh):
    rows = [tuple(r) for r in R.admission_and_students(wh["inst"], wh["admission"], wh["graduation"]).collect()]
    assert rows == [("Alder", 0.625, 610, 2020, 5, 210), ("Alder", 0.5, 600, 2019, 10, 200)]


def test_yearly_trend_weights_pairs(wh):
    rows = [tuple(r) for r in R.yearly_trend(wh["tuition"], wh["loan"]).collect()]
    assert rows == [(2019, 18750.0, 0.525), (2020, 12000.0, 0.75)]


def test_most_expensive_trend_ranks_null_mean_first(wh):
    rows = [tuple(r) for r in R.most_expensive_trend(wh["inst"], wh["tuition"], wh["loan"], k=2).collect()]
    assert rows == [(2019, 200, "Birch", 50000, 52000, 0.875), (2019, 400, "Cedar", None, None, 0.5)]


def test_maps_keep_located_rows(wh):
    for fn in (R.tuition_map_in_state, R.tuition_map_out_of_state):
        names = sorted(r.instnm for r in fn(wh["inst"], wh["tuition"]).collect())
        assert names == ["Alder", "Alder", "Cedar"]


def test_faculty_salary_trend_and_series(wh):
    trend = R.faculty_salary_trend(wh["inst"], wh["faculty"], wh["watch"])
    assert trend.count() == 4
    series = [tuple(r) for r in R.faculty_salary_series(trend).collect()]
    assert series == [("Alder", 2019, 4000.0, 2), ("Alder", 2020, 8500.0, 1), ("Birch", 2019, 12000.0, 1)]


def test_same_year_repayment_groups_by_id(wh):
    rows = A.same_year_loan_repayment(wh["inst"], wh["tuition"], wh["loan"]).collect()
    best = [(r.opeid, r.avg_loan_repayment_rate) for r in rows if r.performance_category == "Best Performing"]
    assert best == [(200, 0.875), (100, 0.5), (400, 0.5), (300, 0.25)]


def test_watch_list_resolution(wh):
    rows = {r.list_position: (r.opeid_value, r.unitid, r.matched)
            for r in A.watch_list_resolution(wh["inst"], wh["watch"]).collect()}
    assert rows == {1: (100, 1, True), 2: (200, 2, True), 3: (100, 1, True), 4: (9900, None, False)}


def test_institution_year_panel_has_no_blowup(wh):
    facts = {t: wh[t] for t in S.FACT_NAMES}
    rows = {(r.opeid, r.year): r for r in A.institution_year_panel(wh["inst"], facts).collect()}
    r = rows[(100, 2019)]
    assert (r.mean_tuitionfee_in, r.mean_repayment_rate, r.mean_avgfacsal, r.fact_rows) == (5000.0, 0.5, 4000.0, 7)


def test_tuition_change_skips_zero_fees(wh):
    rows = {(r.opeid, r.year): r for r in A.tuition_change_year_over_year(wh["tuition"]).collect()}
    first, second = rows[(100, 2019)], rows[(100, 2020)]
    assert (first.mean_tuition_in, first.prev_year, first.change_abs) == (10000.0, None, None)
    assert (second.prev_year, second.change_abs, second.change_pct) == (2019, 2000.0, 20.0)
    assert (400, 2019) not in rows


def test_top_tuition_per_region(wh):
    rows = [(r.year, r.region, r.rank, r.opeid) for r in A.top_tuition_per_region(wh["inst"], wh["tuition"]).collect()]
    assert sorted(rows, key=repr) == sorted([(2019, 1, 1, 200), (2019, 1, 2, 100), (2019, 8, 1, 300),
                                             (2019, None, 1, 400), (2020, 1, 1, 100)], key=repr)


def test_admission_selectivity_bands(wh):
    rows = {(r.year, r.control, r.band): (r.rows, r.mean_satvrmid)
            for r in A.admission_selectivity_bands(wh["inst"], wh["admission"]).collect()}
    assert rows == {(2019, 1, "50_to_75"): (1, 600.0), (2020, 1, "50_to_75"): (1, 610.0),
                    (2019, 2, "open"): (1, None)}


def test_default_rate_trend_counts_rows_without_rates(wh):
    rows = [(r.year, r.control, r.rows, r.mean_cdr2, r.rows_cdr3)
            for r in A.default_rate_trend(wh["inst"], wh["loan"]).collect()]
    assert rows == [(2019, 1, 1, None, 0), (2019, 2, 1, None, 0), (2019, 3, 1, None, 0), (2019, None, 1, None, 0),
                    (2020, 1, 1, None, 0), (2020, 2, 1, None, 0), (2020, 3, 1, None, 0)]


def test_fact_key_multiplicity_shows_repeated_keys(wh):
    facts = {t: wh[t] for t in S.FACT_NAMES}
    rows = {(r.table_name, r.year, r.rows_per_key): r.keys for r in A.fact_key_multiplicity(facts).collect()}
    assert rows[("tuition", 2019, 2)] == 1 and rows[("tuition", 2019, 1)] == 3
    assert rows[("faculty", 2019, 2)] == 1


def test_labels_and_geo_points(wh):
    labels = {r.unitid: (r.control_label, r.region_label) for r in A.decode_code_labels(wh["inst"]).collect()}
    assert labels == {1: ("Public", "New England"), 2: ("Private Nonprofit", "New England"),
                      3: ("Private For-Profit", "Far West"), 4: (None, None)}
    points = {r.unitid: (r.latitude, r.longitude) for r in A.institution_geo_points(wh["inst"]).collect()}
    assert points == {1: (42.5, -71.25), 3: (34.0, -118.5)}


def test_map_density_cells(wh):
    cells = {(r.year, r.cell_lat, r.cell_lon): (r.rows, r.mean_tuition_in)
             for r in A.tuition_map_density(wh["inst"], wh["tuition"]).collect()}
    assert cells == {(2019, 42, -72): (2, 5000.0), (2020, 42, -72): (1, 12000.0), (2019, 34, -119): (1, 15000.0)}


def test_views_of_all_years_equal_the_chosen_year(wh):
    inst, tuition, loan = wh["inst"], wh["tuition"], wh["loan"]
    reports = {
        "overview": lambda y: R.institution_overview(inst, tuition, wh["admission"], wh["graduation"], wh["watch"], y),
        "control": lambda y: R.institutions_by_control(inst, tuition, y),
        "region": lambda y: R.institutions_by_region(inst, tuition, y),
        "class": lambda y: R.tuition_by_region_class(inst, tuition, y),
        "best": lambda y: R.best_loan_repayment(inst, tuition, loan, y, k=2),
        "worst": lambda y: R.worst_loan_repayment(inst, tuition, loan, y, k=2),
        "map_in": lambda y: R.tuition_map_in_state(inst, tuition, y),
        "map_out": lambda y: R.tuition_map_out_of_state(inst, tuition, y),
    }
    for name, report in reports.items():
        every = report(None).collect()
        for year in (2019, 2020):
            chosen = [tuple(r) for r in report(year).collect()]
            assert sorted(map(str, chosen)) == sorted(str(tuple(r)[1:]) for r in every if r.report_year == year), name


def test_watch_list_trend_keeps_tables_apart(wh):
    rows = A.watch_list_trend(wh["inst"], wh, wh["watch"]).orderBy("opeid", "year").collect()
    assert [tuple(r) for r in rows] == [
        (100, 2019, "Alder", 5000.0, 10000.0, 0.5, 4000.0), (100, 2020, "Alder", 12000.0, 22000.0, 0.75, 8500.0),
        (200, 2019, "Birch", 50000.0, 52000.0, 0.875, 12000.0), (200, 2020, "Birch", None, None, 0.0, None)]


def test_peer_group_standing_equals_brute_force(spark):
    import random
    import statistics

    draw = random.Random(5)
    ids = range(1, 90)
    inst = _table(spark, S.INSTITUTION_TYPES, ["unitid", "opeid", "instnm", "control", "c21basic"],
                  [(i, i, f"School {i}", draw.choice([1, 2, None]), draw.choice([15, 15, -2, None])) for i in ids])
    fees = [(draw.choice(ids), 2019, draw.choice([0, None, 900, 1000, 1000, 64000])) for _ in range(250)]
    # Sums of 0.1 and 0.2 in either order differ in the last bit: such values tie.
    rates = [(i, 2019, r) for i in ids for r in draw.choice([(0.1, 0.2, 0.3), (0.3, 0.2, 0.1), (0.2,), (0.9,)])]
    tuition = _fact(spark, "tuition", ["opeid", "year", "tuitionfee_in"], fees)
    loan = _fact(spark, "loan", ["opeid", "year", "dbrr5_fed_ug_rt"], rates)
    graduation = _fact(spark, "graduation", ["opeid", "year", "md_earn_wne_4yr"], [])
    got = {(r.opeid, r.measure): r for r in A.peer_group_standing(inst, tuition, graduation, loan).collect()}

    classes = {r.opeid: (r.control, r.c21basic) for r in inst.collect() if r.control and (r.c21basic or 0) > 0}
    expected = 0
    for measure, rows in (("tuition", fees), ("repayment", rates)):
        values = {}
        for i, _, v in rows:
            if v and i in classes:
                values.setdefault(i, []).append(v)
        values = {i: sum(v) / len(v) for i, v in values.items()}
        expected += len(values)
        for i, v in values.items():
            peers = [w for j, w in values.items() if classes[j] == classes[i]]
            r = got[i, measure]
            assert (r.peers, r.control, r.c21basic) == (len(peers), *classes[i])
            assert r.value == pytest.approx(v) and r.peer_median == pytest.approx(statistics.median(peers))
            assert r.share_below == pytest.approx(sum(w <= v - 1e-9 for w in peers) / len(peers))
    assert len(got) == expected > 50
