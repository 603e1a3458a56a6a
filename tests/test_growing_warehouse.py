"""A warehouse follows its landing folder. All deliveries are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.plans import warehouse as WH
from campuslake.sources import tables as T

FILES = {day: f"landing/scorecard/2024-01-0{day}/MERGED20{17 + day}_{18 + day}_PP.csv" for day in (1, 2, 3)}


def _land(spark, folder, day, campuses, first_line=2, arrived=None):
    """One Scorecard delivery per day, with a row per (campus id, federal aid id); a file can arrive again."""
    rows = [{"source_file": FILES[day], "arrived_at": dt.datetime(2024, 1, arrived or day), "line_no": first_line + i,
             "unitid": str(u), "opeid": str(o), "instnm": f"Campus {u}", "control": "1", "region": "1", "main": "1",
             "tuitionfee_in": str(100 * day)} for i, (u, o) in enumerate(campuses)]
    spark.createDataFrame(rows, S.SCORECARD_EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(
        T.table_path(folder, "scorecard_extract"))


@pytest.fixture
def folder(spark, tmp_path):
    path = str(tmp_path / "landed")
    spark.createDataFrame([], S.IPEDS_LINES_SCHEMA).write.parquet(T.table_path(path, "ipeds_lines"))
    _land(spark, path, 1, [(1, 100), (2, 200)])
    return path


def test_a_new_delivery_extends_the_warehouse(spark, folder, tmp_path, monkeypatch):
    root = str(tmp_path / "root")
    applied = []
    apply = WH.apply_scorecard
    monkeypatch.setattr(WH, "apply_scorecard", lambda wh, d, *rest: applied.append(d["delivery"]) or apply(wh, d, *rest))
    first = WH.built_warehouse(spark, folder, root)
    _land(spark, folder, 2, [(1, 100), (3, 300)])
    assert WH.staged_warehouse(spark, folder, root).clean_scorecard().count() == 4
    assert applied == [1]
    second = WH.built_warehouse(spark, folder, root)
    assert WH.built_warehouse(spark, folder, root).path == second.path == first.path
    assert applied == [1, 2]
    assert second.fact("tuition").count() == 4 and second.institution().count() == 3


def test_lines_landing_late_are_loaded_completely(spark, folder, tmp_path):
    root = str(tmp_path / "root")
    first = WH.built_warehouse(spark, folder, root)
    _land(spark, folder, 1, [(4, 400)], first_line=10)
    with pytest.raises(WH.ChangedDeliveries, match="had 2 lines when it was staged and has 3 now"):
        WH.run_pending(first, T.scorecard_extract(spark, folder), T.ipeds_lines(spark, folder))
    again = WH.built_warehouse(spark, folder, root)
    assert again.path != first.path
    assert sorted(r.opeid for r in again.fact("tuition").collect()) == [100, 200, 400]


def test_a_replaced_file_starts_a_new_build(spark, folder, tmp_path):
    root = str(tmp_path / "root")
    WH.built_warehouse(spark, folder, root)
    changed = T.scorecard_extract(spark, folder).withColumn("tuitionfee_in", F.lit("7")).collect()
    spark.createDataFrame(changed, S.SCORECARD_EXTRACT_SCHEMA).write.mode("overwrite").parquet(
        T.table_path(folder, "scorecard_extract"))
    again = WH.built_warehouse(spark, folder, root)
    assert [r.tuitionfee_in for r in again.fact("tuition").collect()] == [7, 7]


def test_fail_fast_stops_at_a_known_campus_under_a_new_id(spark, folder, tmp_path):
    wh = WH.Warehouse(spark, str(tmp_path / "strict"))
    _land(spark, folder, 2, [(1, 150)])
    with pytest.raises(WH.RejectedRows):
        WH.run_pending(wh, T.scorecard_extract(spark, folder), T.ipeds_lines(spark, folder), on_error="raise")
    assert wh.progress().count() == 1
    assert not WH._exists(spark, wh.p("institution", "v=2"))
    assert wh.fact("tuition").count() == 2


def test_readers_keep_the_last_finished_delivery_while_the_next_is_written(spark, folder, tmp_path, monkeypatch):
    def state(wh):
        tables = [wh.institution(), wh.quarantine(), wh.history(), *[wh.fact(t) for t in S.FACT_NAMES]]
        return [sorted(map(repr, t.collect())) for t in tables]

    def tables():
        return T.scorecard_extract(spark, folder), T.ipeds_lines(spark, folder)

    wh = WH.Warehouse(spark, str(tmp_path / "stopped"))
    WH.run_pending(wh, *tables())
    before = state(wh)
    _land(spark, folder, 2, [(1, 100), (3, 300), (4, 300)])
    write = WH._write

    def stopped(df, path, *rest):
        if path.endswith("facts/loan"):
            raise OSError("stopped for the test")
        write(df, path, *rest)

    monkeypatch.setattr(WH, "_write", stopped)
    with pytest.raises(OSError):
        WH.run_pending(wh, *tables())
    assert spark.read.parquet(wh.p("facts", "tuition")).count() == 5
    assert state(wh) == before
    monkeypatch.setattr(WH, "_write", write)
    assert WH.run_pending(wh, *tables()) == 1
    assert wh.fact("tuition").count() == wh.fact("loan").count() == 5


def test_a_delivery_rewrites_only_buckets_that_hold_its_campuses(spark, folder, tmp_path):
    _land(spark, folder, 1, [(u, 100 * u) for u in range(3, 200)], first_line=10)
    _land(spark, folder, 2, [(7, 700)])
    wh = WH.built_warehouse(spark, folder, str(tmp_path / "root"))
    first, second = (r.buckets for r in wh.progress().orderBy("delivery").collect())
    assert set(first) == {1} and sorted(second) == [1] * (WH.BUCKETS - 1) + [2]
    assert wh.institution().count() == 199
    assert spark.read.parquet(wh.p("institution", "v=2")).count() < 30
