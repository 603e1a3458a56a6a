from functools import reduce

from pyspark.sql import functions as F

from campuslake import jobs
from campuslake import schemas as S
from campuslake.plans import origins


def test_every_stored_value_is_that_of_its_line(spark, sf0001):
    wh = jobs._wh(spark, sf0001)
    found = jobs.institution_value_origins(spark, sf0001).cache()
    columns = [c for c in S.INSTITUTION_COLUMNS if c not in origins.UNTRACED]

    def cells(rows, *keys):
        held = [c for c in columns if c in rows.columns]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).try_cast(S.INSTITUTION_TYPES[c]).cast("string").alias("v")) for c in held])
        return rows.select(*keys, F.explode(pairs).alias("c")).select(*keys, "c.*")

    stored = cells(wh.institution(), "unitid").where("v IS NOT NULL")
    assert found.count() == stored.count() == found.select("unitid", "column_name").distinct().count()
    lines = reduce(lambda a, b: a.unionByName(b), [cells(t, "unitid", *S.LINEAGE) for t in (wh.clean_scorecard(), wh.clean_ipeds())])
    traced = found.join(lines.withColumnRenamed("v", "cell"), ["unitid", "column_name", *S.LINEAGE]).join(stored, ["unitid", "column_name"])
    assert traced.count() == found.count()
    assert traced.where("NOT cell <=> v").count() == 0
    assert {r.feed for r in found.select("feed").distinct().collect()} == {"scorecard", "ipeds"}
