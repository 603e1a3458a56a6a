from pyspark.sql import functions as F

from campuslake.operators.running import running_total


def test_running_total_equals_a_plain_sum_in_every_group(spark):
    rows = [(g, i, i % 7) for g in ("a", "b", None) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(5)
    got = running_total(df, ["g"], F.floor(F.col("i") / 9), ["i"], F.col("v"), "total")
    assert got.columns == ["g", "i", "v", "total"]
    assert {(r.g, r.i): r.total for r in got.collect()} == {(g, i): sum(x % 7 for x in range(i + 1)) for g, i, _ in rows}


def test_running_total_without_groups_or_rows(spark):
    df = spark.createDataFrame([(3, 1), (1, 5)], "i long, v long")
    assert sorted(map(tuple, running_total(df, [], F.col("i"), ["i"], F.col("v"), "t").collect())) == [(1, 5, 5), (3, 1, 6)]
    assert running_total(df.limit(0), [], F.col("i"), ["i"], F.col("v"), "t").count() == 0
