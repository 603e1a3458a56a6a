"""Tables by name, search terms, resets, withdrawn deliveries and missing ids. All deliveries are made up for the tests."""

import datetime as dt
import re

import pytest

from campuslake import schemas as S
from campuslake.plans import repair
from campuslake.plans import warehouse as WH
from campuslake.sources import tables as T


def _delivery(day, year, campuses):
    return [{"source_file": f"landing/scorecard/2024-01-0{day}/MERGED{year - 1}_{year % 100}_PP.csv", "arrived_at": dt.datetime(2024, 1, day),
             "line_no": i, "unitid": u, "opeid": o, "instnm": name, "control": "1", "region": r, "main": "1", "tuitionfee_in": fee}
            for i, (u, o, name, r, fee) in enumerate(campuses, start=2)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    rows = _delivery(1, 2019, [("1", "100", "Alder College", "1", "900"), ("2", "200", "100%_'Birch' COLLEGE", "2", "700"),
                               ("3", "300", "Cedar Institute", None, "500"), (None, "300", " cedar INSTITUTE ", "1", "1"), ("1", None, "Alder", "1", "1")])
    rows += _delivery(2, 2020, [("9", "100", "Elder College", "1", "50"), ("1", "100", "Alder College", "1", "950")])
    spark.createDataFrame(rows, S.SCORECARD_EXTRACT_SCHEMA).write.parquet(T.table_path(path, "scorecard_extract"))
    lines = [("landing/ipeds/2024-01-03/HD_2020.csv", dt.datetime(2024, 1, 3), i, bytearray(line))
             for i, line in enumerate([b"UNITID,OPEID,INSTNM", b"1,100,Alder College"], start=1)]
    spark.createDataFrame(lines, S.IPEDS_LINES_SCHEMA).write.parquet(T.table_path(path, "ipeds_lines"))
    return path


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("root"))


def test_missing_ids_are_found_in_other_rows(spark, folder, root):
    found = repair.recover_missing_ids(WH.built_warehouse(spark, folder, root)).orderBy("line_no").collect()
    assert [(r.line_no, r.missing, r.candidates, r.recovered_id) for r in found] == [(5, "unitid", [3], 3), (6, "opeid", [100], 100)]
