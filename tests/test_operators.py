import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.operators import id_sets as IDS
from campuslake.operators import merge as M
from campuslake.operators.dedupe import keep_first
from campuslake.operators.surrogate import dense_positions, global_rank


def _snapshot(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in S.INSTITUTION_COLUMNS) for r in rows],
                                 S.INSTITUTION_SCHEMA)


def _sc_kept(spark, rows):
    types = {"opeid": "bigint", "line_no": "bigint", "source_file": "string", "arrived_at": "timestamp",
             "unitid": "bigint", **{c: S.INSTITUTION_TYPES[c] for c in S.SCORECARD_DIMENSION_COLUMNS}}
    df = spark.createDataFrame([tuple(r.get(c) for c in types) for r in rows], S.struct_of(types))
    return df.withColumn("row_rules", F.array().cast("array<string>"))


def test_scorecard_merge_keeps_opeid_and_ipeds_columns(spark):
    snap = _snapshot(spark, [{"unitid": 1, "opeid": 100, "instnm": "Alder", "city": "Old", "latitude": D("42.5"),
                              "created_at": dt.date(2020, 1, 1)},
                             {"unitid": 2, "opeid": 200, "instnm": "Birch"}])
    kept = _sc_kept(spark, [
        {"opeid": 101, "line_no": 2, "unitid": 1, "instnm": "Alder New", "city": None},
        {"opeid": 200, "line_no": 3, "unitid": 9, "instnm": "Thief"},
        {"opeid": 900, "line_no": 4, "unitid": 5, "instnm": "Elm"},
    ])
    judged = M.judge_scorecard(snap, kept)
    rules = {r.unitid: r.rules for r in judged.collect()}
    assert rules == {1: [], 9: ["opeid_taken"], 5: []}
    merged = {r.unitid: r for r in M.merge_scorecard(snap, judged.where(F.size("rules") == 0)).collect()}
    a = merged[1]
    assert (a.opeid, a.instnm, a.city, float(a.latitude), a.created_at) == (100, "Alder New", None, 42.5,
                                                                          dt.date(2020, 1, 1))
    assert a._updated and a._changed and not a._inserted
    assert merged[5].opeid == 900 and merged[5]._inserted and merged[5].created_at is None
    assert 9 not in merged and not merged[2]._changed


def test_ipeds_merge_keeps_carnegie_codes_and_guards_ids(spark):
    load = F.lit(dt.date(2023, 10, 3))
    snap = _snapshot(spark, [
        {"unitid": 1, "opeid": 100, "instnm": "Alder", "c21basic": 15, "latitude": D("42.5"), "control": 1,
         "created_at": dt.date(2020, 9, 30), "updated_at": dt.date(2020, 9, 30)},
        {"unitid": 2, "opeid": 200, "instnm": "Birch"},
    ])
    types = {"source_file": "string", "arrived_at": "timestamp", "line_no": "bigint", "year": "int",
             **S.IPEDS_TYPES, "created_at": "date", "updated_at": "date"}
    rows = [
        {"source_file": "f", "line_no": 2, "unitid": 1, "opeid": 100, "instnm": "Alder", "c21basic": None},
        {"source_file": "f", "line_no": 3, "unitid": 2, "opeid": 201, "instnm": "Birch"},
        {"source_file": "f", "line_no": 4, "unitid": 3, "opeid": 300, "instnm": "Cedar"},
        {"source_file": "f", "line_no": 5, "unitid": 4, "opeid": 300, "instnm": "Cedar Branch"},
        {"source_file": "f", "line_no": 6, "unitid": 3, "opeid": 300, "instnm": "Cedar Again"},
    ]
    df = spark.createDataFrame([tuple(r.get(c) for c in types) for r in rows], S.struct_of(types)) \
        .withColumn("row_rules", F.array().cast("array<string>"))
    kept = M.keep_first_ipeds(df)
    refs = spark.createDataFrame([(200,)], "opeid BIGINT")
    judged = {r.unitid: (r.rules, r._rows) for r in M.judge_ipeds(snap, refs, kept).collect()}
    assert judged == {1: ([], 1), 2: (["opeid_in_use"], 1), 3: ([], 2), 4: (["opeid_taken"], 1)}
    accepted = M.judge_ipeds(snap, refs, kept).where(F.size("rules") == 0)
    merged = {r.unitid: r for r in M.merge_ipeds(snap, accepted, load).collect()}
    a = merged[1]
    assert (a.c21basic, a.latitude, a.control, a.created_at, a.updated_at) == (
        15, None, 1, dt.date(2020, 9, 30), dt.date(2023, 10, 3))
    assert merged[3].created_at == dt.date(2023, 10, 3) and merged[3].instnm == "Cedar"
    assert merged[2].opeid == 200


def test_upsert_by_opeid_first_sets_id_last_wins(spark):
    load = F.lit(dt.date(2023, 1, 1))
    snap = spark.createDataFrame([], S.struct_of(M.BY_OPEID_TYPES))
    rows = spark.createDataFrame(
        [("f", dt.datetime(2023, 1, 1), 2, 1, 100, "A"), ("f", dt.datetime(2023, 1, 1), 3, 2, 100, "B")],
        "source_file STRING, arrived_at TIMESTAMP, line_no BIGINT, unitid BIGINT, opeid BIGINT, instnm STRING")
    for c in M.BY_OPEID_OVERWRITE:
        if c != "instnm":
            rows = rows.withColumn(c, F.lit(None).cast(M.BY_OPEID_TYPES[c]))
    rows = rows.withColumn("row_rules", F.array().cast("array<string>"))
    new, rejected = M.upsert_by_opeid_delivery(snap, rows, load)
    assert [(r.opeid, r.unitid, r.instnm) for r in new.collect()] == [(100, 1, "B")]
    assert rejected.count() == 0


def test_a_long_chain_of_id_changes_settles_like_row_by_row(spark):
    chain = [(c, c + step) for c in range(2000) for step in (0, 1)]
    pairs = spark.createDataFrame([(c, o, ("f", i)) for i, (c, o) in enumerate(reversed(chain))],
                                  "unitid BIGINT, opeid BIGINT, _pos STRUCT<source_file: STRING, line_no: BIGINT>")
    campuses, ids = {}, set()
    for c, o in reversed(chain):
        if c not in campuses and o not in ids:
            campuses[c] = o
            ids.add(o)
    assert {r.unitid: r.opeid for r in M._inserting_pairs(pairs).collect()} == campuses


def test_keep_first_does_not_depend_on_partitioning(spark):
    # One hot key holding most rows, plus odd rows with a null key.
    data = [(7 if i % 4 else i, i, f"n{i}") for i in range(2000)] + [(None, 5000, "x"), (None, 5001, "y")]
    df = spark.createDataFrame(data, "k BIGINT, pos BIGINT, v STRING")
    def key(r):
        return (r.k is None, r.k or 0, r.pos)

    a = sorted(keep_first(df.repartition(1), ["k"], ["pos"]).collect(), key=key)
    b = sorted(keep_first(df.repartition(16), ["k"], ["pos"]).collect(), key=key)
    assert a == b
    assert [r for r in a if r.k == 7][0].pos == 1
    assert [r.pos for r in a if r.k is None] == [5000]


def test_dense_positions_are_gap_free_and_ordered(spark):
    # Line numbers with gaps across two files and bucket boundaries.
    data = [("b.csv", n) for n in range(2, 300, 3)] + [("a.csv", n) for n in range(2, 200000, 997)]
    df = spark.createDataFrame(data, "source_file STRING, line_no BIGINT")
    numbered = dense_positions(df.repartition(7), "source_file", "line_no", "id", start=10, width=1024)
    got = sorted((r.source_file, r.line_no, r.id) for r in numbered.collect())
    assert [g[2] for g in got] == list(range(11, 11 + len(data)))


def test_global_rank_matches_sql_rank(spark):
    data = [(i, float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(data, "id INT, v DOUBLE")
    got = {r.id: r.rk for r in global_rank(df, [F.col("v").desc()], "rk", partitions=5).collect()}
    expected = {}
    values = sorted((v for _, v in data), reverse=True)
    for i, v in data:
        expected[i] = values.index(v) + 1
    assert got == expected


def test_upsert_by_opeid_equals_applying_row_by_row(spark):
    import random

    draw = random.Random(3)
    chain = [(c, 100 + c + step) for c in range(1, 8) for step in (-1, 0)]
    rows = chain + [(draw.randrange(20, 40), draw.randrange(120, 140)) for _ in range(120)]
    invalid = {i for i in range(len(chain), len(rows)) if draw.random() < 0.2}
    lines = [("f", dt.datetime(2022, 1, 1), i, c, o, f"row {i}", ["length"] if i in invalid else [])
             for i, (c, o) in enumerate(rows)]
    df = spark.createDataFrame(lines, "source_file STRING, arrived_at TIMESTAMP, line_no BIGINT, unitid BIGINT, "
                                      "opeid BIGINT, instnm STRING, row_rules ARRAY<STRING>")
    for c in M.BY_OPEID_OVERWRITE:
        if c != "instnm":
            df = df.withColumn(c, F.lit(None).cast(M.BY_OPEID_TYPES[c]))
    held = {125: (30, "held"), 126: (90, "held")}
    snapshot = spark.createDataFrame([tuple({"opeid": o, "unitid": c, "instnm": n}.get(k) for k in M.BY_OPEID_TYPES)
                                      for o, (c, n) in held.items()], S.struct_of(M.BY_OPEID_TYPES))
    new, rejected = M.upsert_by_opeid_delivery(snapshot, df, F.current_date())
    lost = set()
    for i, (campus, opeid) in enumerate(rows):
        if i in invalid or (opeid not in held and campus in {c for c, _ in held.values()}):
            lost.add(i)
        else:
            held[opeid] = (held.get(opeid, (campus,))[0], f"row {i}")
    assert held[106][0] == 7  # the end of the chain
    assert {r.opeid: (r.unitid, r.instnm) for r in new.collect()} == held
    assert {r.line_no for r in rejected.collect()} == lost


def test_id_bitmaps_hold_exactly_the_ids_added(spark):
    first = spark.createDataFrame([(i,) for i in (0, 7, 8, 32767, 32768, -2, 7)] + [(None,)], "id BIGINT")
    second = spark.createDataFrame([(i,) for i in (9, 10 ** 12)], "id BIGINT")
    ids = IDS.united(IDS.id_bitmaps(first, "id").unionByName(IDS.id_bitmaps(second, "id")))
    asked = spark.createDataFrame([(i, "x") for i in (-3, -2, -1, 0, 1, 7, 8, 9, 10, 32766, 32767, 32768, 32769, 10 ** 12, None)], "id BIGINT, v STRING")
    assert sorted(r.id for r in IDS.held_in(asked, "id", ids).collect()) == [-2, 0, 7, 8, 9, 32767, 32768, 10 ** 12]
