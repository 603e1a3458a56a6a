"""End-to-end loads of the smallest landed tables: laws the warehouse must keep."""

import os

import pytest
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.plans import warehouse as WH
from campuslake.sources import tables as T
from campuslake.streaming import incremental as INC


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    wh = WH.Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    WH.run_pending(wh, T.scorecard_extract(spark, sf0001), T.ipeds_lines(spark, sf0001))
    return wh


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dimension_keys_are_unique(built):
    inst = built.institution()
    assert inst.count() == inst.select("unitid").distinct().count()
    held = inst.where(F.col("opeid").isNotNull())
    assert held.count() == held.select("opeid").distinct().count()
    assert inst.where(F.col("instnm").isNull()).count() == 0


def test_fact_ids_follow_delivery_and_file_order(built):
    t = built.fact("tuition")
    ids = [r.tuition_id for r in t.orderBy("arrived_at", "source_file", "line_no").collect()]
    assert ids == list(range(1, len(ids) + 1))
    for table in S.FACT_NAMES:
        assert built.fact(table).count() == len(ids)


def test_facts_reference_the_dimension(built):
    inst = built.institution().select("opeid")
    assert built.fact("tuition").join(inst, "opeid", "left_anti").count() == 0


def _replayed(wh):
    """Every cleaned row applied one after the other in plain Python: dimension, versions per delivery and fact keys."""
    staged = {"scorecard": wh.staged_scorecard().collect(), "ipeds": wh.staged_ipeds().collect()}
    campuses, versions, facts = {}, set(), []
    for d in wh.deliveries().orderBy("delivery").collect():
        rows = sorted((r for r in staged[d.feed] if r.delivery == d.delivery and r.year is not None and r.opeid is not None),
                      key=lambda r: (r.source_file, r.line_no))
        before = {u: dict(c) for u, c in campuses.items()}
        holders = {c["opeid"]: u for u, c in campuses.items() if c["opeid"] is not None}
        referenced = {f[1] for f in facts}
        key = "opeid" if d.feed == "scorecard" else "unitid"
        seen = set()
        for r in rows:
            if r[key] is None or r[key] in seen:
                continue
            seen.add(r[key])
            known = campuses.get(r.unitid)
            if r.row_rules or holders.get(r.opeid, r.unitid) != r.unitid:
                continue
            if d.feed == "ipeds" and known and known["opeid"] not in (None, r.opeid) and known["opeid"] in referenced:
                continue
            if not known:
                known = campuses[r.unitid] = {**dict.fromkeys(S.INSTITUTION_COLUMNS), "unitid": r.unitid, "opeid": r.opeid}
                if d.feed == "ipeds":
                    known["created_at"] = r.created_at
            if d.feed == "scorecard":
                known.update({c: r[c] for c in S.SCORECARD_DIMENSION_COLUMNS})
            else:
                holders[r.opeid] = r.unitid
                known.update({c: r[c] for c in (*S.IPEDS_OVERWRITE_COLUMNS, "updated_at")})
                known.update({c: r[c] for c in S.CARNEGIE_COLUMNS if r[c] is not None})
        for u, c in campuses.items():
            if any(c[x] != before.get(u, {}).get(x) for x in c if x != "updated_at"):
                versions.add((d.delivery, u))
        if d.feed == "scorecard":
            held = {c["opeid"] for c in campuses.values()}
            for r in rows:
                if r.opeid in held:
                    facts.append((len(facts) + 1, r.opeid, r.year, r.tuitionfee_in, r.source_file, r.line_no))
    return campuses, versions, facts


def test_loads_equal_rows_applied_one_by_one(built):
    campuses, versions, facts = _replayed(built)
    assert {r.unitid: r.asDict() for r in built.institution().collect()} == campuses
    assert {(r.delivery_seq, r.unitid) for r in built.history().collect()} == versions
    stored = built.fact("tuition").select("tuition_id", "opeid", "year", "tuitionfee_in", "source_file", "line_no")
    assert sorted(tuple(r) for r in stored.collect()) == facts


def test_every_line_is_accounted_for(spark, built, sf0001):
    # Each distinct cleaned Scorecard line either became facts or was quarantined as an orphan.
    clean = built.clean_scorecard().count()
    orphans = built.quarantine().where((F.col("rule") == "orphan") & (F.col("target_table") == "tuition")).count()
    assert built.fact("tuition").count() + orphans == clean


def test_stopped_and_resumed_build_equals_uninterrupted(spark, built, sf0001, tmp_path):
    out = INC.incremental_load_restart(spark, sf0001, stops=(2, 5), path=str(tmp_path / "inc"))
    resumed = WH.Warehouse(spark, str(tmp_path / "inc"))
    assert out.count() == built.progress().count()
    assert _rows(resumed.institution()) == _rows(built.institution())
    for table in S.FACT_NAMES:
        assert _rows(resumed.fact(table)) == _rows(built.fact(table))
    assert _rows(resumed.quarantine()) == _rows(built.quarantine())


def test_rebuilding_from_empty_gives_the_same_dimension(spark, built, sf0001, tmp_path):
    again = WH.Warehouse(spark, str(tmp_path / "again"))
    WH.run_pending(again, T.scorecard_extract(spark, sf0001), T.ipeds_lines(spark, sf0001))
    assert _rows(again.institution()) == _rows(built.institution())


def test_as_of_before_first_delivery_is_empty(built):
    import datetime as dt
    assert built.institution_as_of(dt.datetime(2000, 1, 1)).count() == 0
    assert _rows(built.institution_as_of(dt.datetime(2100, 1, 1))) == _rows(built.institution())


def test_fail_fast_mode_stops_before_writing(spark, sf0001, tmp_path):
    wh = WH.Warehouse(spark, str(tmp_path / "strict"))
    with pytest.raises(WH.RejectedRows):
        WH.run_pending(wh, T.scorecard_extract(spark, sf0001), T.ipeds_lines(spark, sf0001), on_error="raise")
    applied = wh.progress().count()
    # The failing delivery wrote no progress row, snapshot or facts of its own.
    assert not WH._exists(spark, wh.p("institution", f"v={applied + 1}"))
