import datetime as dt

from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.functions import cleaning as C
from campuslake.plans import clean as CL


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("r")).collect()]


def test_year_from_academic_name(spark):
    names = ["landing/scorecard/2022-10-17/MERGED2021_22_PP.csv", "MERGED_2021_22_PP.csv", "data.csv",
             "landing/2024/MERGED_latest_PP.csv", "x/MERGED1999_00_PP.csv"]
    assert _one(spark, C.year_from_academic_name, names) == [2022, 2022, None, None, 2000]


def test_year_from_calendar_name_ignores_folders(spark):
    names = ["/in/2024/HD_2019.csv", "landing/ipeds/2020-09-30/shard-000/HD_2019.csv", "landing/2021/hd.csv"]
    assert _one(spark, C.year_from_calendar_name, names) == [2019, 2019, None]


def test_null_tokens_keep_other_text_verbatim(spark):
    values = ["", " ", "  ", "PrivacySuppressed", "NULL", "n/a", "#N/A", "Café", " lead", None]
    assert _one(spark, C.clean_text, values) == [None, None, "  ", None, None, None, None, "Café", " lead", None]


def test_numeric_rules(spark):
    assert _one(spark, C.clean_double, ["12d", "0.5F", "0x1p3", "1e2", " .5 ", "+3."]) == [None, None, None, 100.0, 0.5, 3.0]
    values = ["-999", "-999.0", "-2", "inf", "-inf", "abc", "1e19", "0.25", "00123400", None]
    got = _one(spark, lambda c: C.clean_double(C.clean_text(c)), values)
    assert got == [None, None, -2.0, None, None, None, None, 0.25, 123400.0, None]


def test_null_causes(spark):
    values = ["", "PrivacySuppressed", "NA", "-999", "inf", "12d", "1e19", "12"]
    causes = _one(spark, lambda c: F.coalesce(C.text_null_cause(c, True), C.numeric_null_cause(c)), values)
    assert causes == ["blank", "suppressed", "token", "sentinel", "non_finite", "unparseable", "out_of_range", None]


def test_ids_drop_leading_zeros_exactly(spark):
    got = _one(spark, lambda c: C.clean_long(C.clean_text(c)), ["00123400", "9007199254740993", "2.9", "-2.9"])
    assert got == [123400, 9007199254740993, 2, -2]


def test_zero_fill_truncates_toward_zero(spark):
    got = _one(spark, lambda c: C.zero_filled_long(C.clean_text(c)), ["", "-999", "2.9", "-2.9", None, "PrivacySuppressed"])
    assert got == [0, 0, 2, -2, 0, 0]


def test_flag(spark):
    assert _one(spark, lambda c: C.flag_value(C.clean_text(c)), ["1", "0", "", "2", "1.0"]) == [True, False, None, None, True]
    assert _one(spark, lambda c: C.flag_invalid(C.clean_text(c)), ["1", "0", "", "2", "abc"]) == [False, False, False, True, True]


def test_load_date_is_utc(spark):
    ts = dt.datetime(2024, 3, 4, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(C.load_date("t")).first()[0] == dt.date(2024, 3, 4)


def _extract(spark, rows):
    cols = {c: None for c in S.SCORECARD_COLUMNS}
    data = []
    for r in rows:
        full = {**cols, **r}
        data.append(tuple(full[c] for c in ["source_file", "arrived_at", "line_no", *S.SCORECARD_COLUMNS]))
    return spark.createDataFrame(data, S.SCORECARD_EXTRACT_SCHEMA)


def test_clean_scorecard_rows_end_to_end(spark):
    # Made-up Scorecard lines, including a copy, a line without an id and a delivery without a year.
    t = dt.datetime(2020, 10, 5, 6, 12)
    f = "landing/scorecard/2020-10-05/MERGED2018_19_PP.csv"
    rows = [
        {"source_file": f, "arrived_at": t, "line_no": 2, "unitid": "100", "opeid": "00123400", "instnm": " Alder ",
         "main": "1", "zip": "01002", "city": "  ", "satvrmid": "600", "satmtmid": "650", "satwrmid": "",
         "tuitionfee_in": "2.9", "adm_rate": "PrivacySuppressed", "cdr2": "0.125", "actcmmid": "21.5"},
        {"source_file": f, "arrived_at": t, "line_no": 2, "unitid": "100", "opeid": "00123400", "instnm": " Alder ",
         "main": "1", "zip": "01002", "city": "  ", "satvrmid": "600", "satmtmid": "650", "satwrmid": "",
         "tuitionfee_in": "2.9", "adm_rate": "PrivacySuppressed", "cdr2": "0.125", "actcmmid": "21.5"},
        {"source_file": f, "arrived_at": t, "line_no": 3, "unitid": "101", "opeid": "NULL", "instnm": "Birch"},
        {"source_file": "landing/scorecard/2024-03-04/MERGED_latest_PP.csv", "arrived_at": t, "line_no": 2,
         "unitid": "102", "opeid": "555"},
    ]
    out = CL.clean_scorecard_rows(_extract(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.year, r.unitid, r.opeid, r.instnm, r.zip, r.city) == (2019, 100, 123400, " Alder ", "01002", "  ")
    assert (r.main, r.satcmmid, r.tuitionfee_in, r.adm_rate, r.actcmmid) == (True, 1250, 2, None, 21.0)
    assert float(r.cdr2) == 0.125
    assert r.ugnonds == 0 and r.avgfacsal == 0


def test_largest_whole_number_is_kept_and_larger_ones_are_null(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("-9223372036854775808",)], "t string")
    assert [r[0] for r in df.select(C.clean_long("t")).collect()] == [2**63 - 1, None, -2**63]


def test_white_space_of_any_kind_is_stripped_from_typed_ids(spark):
    df = spark.createDataFrame([("\t00100200 ",), ("  7\n",), ("1 2",)], "t string")
    assert [r[0] for r in df.select(C.opeid_from_typed("t")).collect()] == [100200, 7, None]


def test_row_hashes_notice_a_value_moved_to_an_empty_column(spark):
    df = spark.createDataFrame([(None, "5"), ("5", None)], "a string, b string")
    first, second = df.select(*C.row_hashes("a", "b")).collect()
    assert first[0] != second[0] and first[1] != second[1]


def test_entries_keep_values_whose_condition_holds(spark):
    conditions = [(F.col("a") > 1, F.lit("large")), (F.col("a").isNull(), F.lit("missing")), (F.lit(True), F.lit("always"))]
    rows = spark.createDataFrame([(1,), (2,), (None,)], "a INT").select(C.entries(conditions, "string").alias("found"))
    assert [r.found for r in rows.collect()] == [["always"], ["large", "always"], ["missing", "always"]]
