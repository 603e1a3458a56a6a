import csv
import datetime as dt

from pyspark.sql import functions as F

from campuslake.plans import clean as CL
from campuslake.sources import ipeds_lines as IL
from campuslake import schemas as S

T = dt.datetime(2022, 10, 4, 14, 0)


def _lines(spark, files):
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((path, T, i, bytearray(line)))
    return spark.createDataFrame(rows, S.IPEDS_LINES_SCHEMA)


def test_encoding_bom_quotes_and_header_binding(spark):
    # Made-up directory files: one Latin-1, one UTF-8 with a byte-order mark and different column order.
    files = {
        "landing/ipeds/2022-10-04/shard-000/HD_2021.csv": [
            b"UNITID,OPEID,INSTNM,latitude,LONGITUD,CITY",
            b'1,00100100,"Caf\xe9, ""The"" School",42.5,-71.25,Town',
            b"2,,Empty Opeid,,,",
        ],
        "landing/ipeds/2022-10-04/shard-001/HD_2021.csv": [
            b"\xef\xbb\xbfINSTNM,UNITID,OPEID,CSA",
            "Café".encode() + b",3,00300300,-2",
            "Café".encode() + b",3,00300300,-2",
        ],
    }
    lines = _lines(spark, files)
    enc = {r.source_file.split("/")[3]: (r.encoding, r.has_bom, r.invalid_lines)
           for r in IL.detect_file_encoding(lines).collect()}
    assert enc == {"shard-000": ("ISO-8859-1", False, 1), "shard-001": ("UTF-8", True, 0)}

    parsed = {(r.source_file.split("/")[3], r.line_no): r for r in IL.parse_lines(lines).collect()}
    a = parsed[("shard-000", 2)]
    assert (a.unitid, a.opeid, a.instnm, a.latitude, a.csa) == ("1", "00100100", 'Café, "The" School', "42.5", None)
    assert parsed[("shard-000", 3)].opeid == ""
    b = parsed[("shard-001", 2)]
    assert (b.unitid, b.instnm, b.csa, b.latitude) == ("3", "Café", "-2", None)
    assert ("shard-001", 3) in parsed  # a repeated line gives its own row

    drift = {r.source_file.split("/")[3]: r for r in IL.header_drift(lines).collect()}
    assert drift["shard-000"].columns == 6 and drift["shard-000"].extra == ["CITY"]
    assert "CSA" in drift["shard-000"].missing and "LATITUDE" not in drift["shard-000"].missing

    clean = {(r.source_file.split("/")[3], r.line_no): r for r in CL.clean_ipeds_rows(lines).collect()}
    assert ("shard-000", 3) not in clean  # no federal aid id
    c = clean[("shard-000", 2)]
    assert (c.year, c.opeid, float(c.latitude), c.created_at) == (2021, 100100, 42.5, dt.date(2022, 10, 4))
    assert clean[("shard-001", 2)].csa == -2


def test_append_available_columns_fills_only_carried_columns(spark, tmp_path):
    from campuslake.plans import alternate

    # Made-up files: the first lacks CSA, the second carries a Carnegie code that must never be written.
    files = {
        "landing/ipeds/2022-10-04/shard-000/HD_2021.csv": [b"UNITID,OPEID,INSTNM,CBSA", b"1,100,Alder,123"],
        "landing/ipeds/2022-10-04/shard-001/HD_2021.csv": [b"UNITID,OPEID,INSTNM,CSA,C21BASIC", b"2,200,Birch,7,15"],
    }
    table = alternate.append_available_columns(_lines(spark, files), str(tmp_path / "directory"))
    rows = {r.unitid: r for r in table.collect()}
    assert (rows[1].cbsa, rows[1].csa, rows[1].c21basic) == (123, None, None)
    assert (rows[2].cbsa, rows[2].csa, rows[2].c21basic) == (None, 7, None)
    assert rows[1].year == 2021
    assert alternate.append_available_columns(_lines(spark, files), str(tmp_path / "directory")).count() == 4
    # A caller's table keeps its rows; columns that no file carries stay null.
    spark.createDataFrame([(9, "kept", "x")], "unitid INT, instnm STRING, note STRING").write.parquet(str(tmp_path / "own"))
    own = alternate.append_available_columns(_lines(spark, files), str(tmp_path / "own")).orderBy("unitid").collect()
    assert [tuple(r) for r in own] == [(1, "Alder", None), (2, "Birch", None), (9, "kept", "x")]


def test_empty_first_fields_keep_their_place(spark):
    # Made-up lines that start with an empty field, plain and before a quoted one.
    path = "landing/ipeds/2022-10-04/shard-000/HD_2021.csv"
    files = {path: [b"INSTNM,UNITID,OPEID,CSA", b",3,00300300,1234", b',"3",00300300,', b",,,", b'"a, ""b""",3,,']}
    got = IL.parse_lines(_lines(spark, files)).orderBy("line_no").collect()
    assert [(r.instnm, r.unitid, r.opeid, r.csa) for r in got] == [
        ("", "3", "00300300", "1234"), ("", "3", "00300300", ""), ("", "", "", ""), ('a, "b"', "3", "", "")]


def test_fields_equal_the_csv_module_on_every_landed_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/ipeds_lines.parquet").select(
        F.decode("line", "ISO-8859-1").alias("text")).withColumn("fields", IL.split_fields(F.col("text"))).collect()
    assert [r.fields for r in lines] == [next(csv.reader([r.text])) for r in lines]
