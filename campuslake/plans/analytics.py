"""Analytics over the warehouse beyond the dashboard's fixed reports.

Distributions use Spark's approximate percentiles (a mergeable sketch per
group, so a hot group never gathers its values in one place); counts of
distinct ids use HyperLogLog++; bootstrap bands resample per-key aggregates
with Poisson weights instead of materializing resampled rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campuslake import schemas as S
from campuslake.functions import cleaning as C
from campuslake.operators.nearest import nearest_points
from campuslake.operators.running import running_total
from campuslake.operators.surrogate import global_rank
from campuslake.plans import reports as R

# Relative rank error of the percentile sketches: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def _codes(inst: DataFrame, *cols: str | Column) -> DataFrame:
    return inst.where(F.col("opeid").isNotNull()).select("opeid", *cols)


def median_tuition_by_region_control(inst: DataFrame, tuition: DataFrame) -> DataFrame:
    """Approximate median in-state fee (fees > 0) per year, region and control."""
    t = tuition.where(F.col("tuitionfee_in") > 0).join(_codes(inst, "region", "control"), "opeid", "left")
    return t.groupBy("year", "region", "control").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("tuitionfee_in", 0.5, PERCENTILE_ACCURACY).cast("int").alias("median_tuition_in"),
    )


def tuition_percentiles_by_control(inst: DataFrame, tuition: DataFrame) -> DataFrame:
    """Approximate 10th, 25th, 50th, 75th and 90th percentile in-state fee per year and control."""
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    t = tuition.where(F.col("tuitionfee_in") > 0).join(_codes(inst, "control"), "opeid", "left")
    g = t.groupBy("year", "control").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("tuitionfee_in", qs, PERCENTILE_ACCURACY).alias("_p"),
    )
    return g.select("year", "control", "rows",
                    *[F.col("_p")[i].cast("int").alias(f"p{int(q * 100)}") for i, q in enumerate(qs)])


def top_tuition_per_region(inst: DataFrame, tuition: DataFrame, k: int = 3) -> DataFrame:
    """The k ids with the highest mean in-state fee per (year, region); ties by id."""
    per_id = tuition.groupBy("year", "opeid").agg(F.avg("tuitionfee_in").alias("mean_tuition_in"))
    coded = per_id.join(_codes(inst, "region", "instnm"), "opeid", "left")
    w = Window.partitionBy("year", "region").orderBy(F.col("mean_tuition_in").desc_nulls_first(),
                                                    F.col("opeid").asc_nulls_last())
    # rank <= k lets Spark cut each window partition to k rows before the shuffle.
    ranked = coded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "region", F.col("rank").cast("int"), "opeid", "instnm",
                         F.col("mean_tuition_in").cast("double"))


def admission_policy_counts(admission: DataFrame) -> DataFrame:
    """Admission rows per year and test-score policy code, with the mean admission rate."""
    return (
        admission.where(F.col("admcon7").isNotNull())
        .groupBy("year", "admcon7")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("adm_rate").cast("double").alias("mean_adm_rate"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("admcon7").asc_nulls_last())
    )


def tuition_change_year_over_year(tuition: DataFrame) -> DataFrame:
    """Mean in-state fee (fees > 0) per id and year, and its change from the id's previous year."""
    per = tuition.where(F.col("tuitionfee_in") > 0).groupBy("opeid", "year").agg(
        F.avg("tuitionfee_in").alias("mean_tuition_in"))
    # One row per (id, year): each window partition holds one id's few years.
    w = Window.partitionBy("opeid").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_mean = F.lag("mean_tuition_in").over(w)
    out = per.select("opeid", "year", F.col("mean_tuition_in").cast("double"),
                     prev_year.cast("int").alias("prev_year"), prev_mean.alias("_prev"))
    change = F.col("mean_tuition_in") - F.col("_prev")
    return out.select("opeid", "year", "mean_tuition_in", "prev_year", change.alias("change_abs"),
                      (change / F.col("_prev") * 100).alias("change_pct"))


def earnings_to_cost_ratio(inst: DataFrame, graduation: DataFrame, tuition: DataFrame,
                           year: int = R.DEFAULT_YEAR) -> DataFrame:
    """Ids ranked within a year by mean median earnings over mean cost of attendance (both > 0)."""
    e = graduation.where((F.col("year") == year) & (F.col("md_earn_wne_4yr") > 0)) \
        .groupBy("opeid").agg(F.avg("md_earn_wne_4yr").alias("mean_earnings"))
    c = tuition.where((F.col("year") == year) & (F.col("costt4_a") > 0)) \
        .groupBy("opeid").agg(F.avg("costt4_a").alias("mean_cost"))
    j = e.join(c, "opeid").withColumn("ratio", F.col("mean_earnings") / F.col("mean_cost"))
    named = j.join(R._names(inst), "opeid", "left")
    ranked = global_rank(named, [F.col("ratio").desc_nulls_first()], "rank_in_year")
    return ranked.select("opeid", "institution_name", F.col("mean_earnings").cast("double"),
                         F.col("mean_cost").cast("double"), F.col("ratio").cast("double"), "rank_in_year")


def admission_band(rate) -> "F.Column":
    return (
        F.when((rate < 0) | (rate > 1), F.lit("invalid"))
        .when(rate < 0.25, F.lit("under_25"))
        .when(rate < 0.5, F.lit("25_to_50"))
        .when(rate < 0.75, F.lit("50_to_75"))
        .when(rate < 1, F.lit("under_100"))
        .otherwise(F.lit("open"))
    )


def admission_selectivity_bands(inst: DataFrame, admission: DataFrame) -> DataFrame:
    """Admission rows and mean SAT reading midpoint (> 0) per year, control and rate band."""
    a = admission.where(F.col("adm_rate").isNotNull()).join(_codes(inst, "control"), "opeid", "left")
    return a.groupBy("year", "control", admission_band(F.col("adm_rate")).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col("satvrmid") > 0, F.col("satvrmid"))).cast("double").alias("mean_satvrmid"),
    )


def faculty_salary_by_control_region(inst: DataFrame, faculty: DataFrame) -> DataFrame:
    """Mean, range and sample spread of average faculty salary (> 0) per year, control and region."""
    f = faculty.where(F.col("avgfacsal") > 0).join(_codes(inst, "control", "region"), "opeid", "left")
    return f.groupBy("year", "control", "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("avgfacsal").cast("double").alias("mean_salary"),
        F.min("avgfacsal").cast("int").alias("min_salary"),
        F.max("avgfacsal").cast("int").alias("max_salary"),
        F.stddev_samp("avgfacsal").cast("double").alias("stddev_salary"),
    )


def default_rate_trend(inst: DataFrame, loan: DataFrame) -> DataFrame:
    """Mean two- and three-year default rates per year and control."""
    ln = loan.join(_codes(inst, "control"), "opeid", "left")
    return ln.groupBy("year", "control").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("cdr2").cast("double")).alias("mean_cdr2"),
        F.avg(F.col("cdr3").cast("double")).alias("mean_cdr3"),
        F.count("cdr3").alias("rows_cdr3"),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("control").asc_nulls_last())


def yearly_means(facts: dict[str, DataFrame], measures: dict[str, dict[str, str]]) -> DataFrame:
    """One row per (id, year) of any listed fact table: means of each table's measures, and ``fact_rows``.

    ``measures`` maps a table to {output column: measure}. The tables are stacked
    and grouped once; a row is null in the columns of other tables, so several
    rows in one table never weight the means of another.
    """
    stacked = [facts[table].select("opeid", "year", *[F.col(m).cast("double").alias(out) for out, m in cols.items()])
               for table, cols in measures.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stacked)
    return rows.groupBy("opeid", "year").agg(
        *[F.avg(out).alias(out) for cols in measures.values() for out in cols], F.count(F.lit(1)).alias("fact_rows"))


def institution_year_panel(inst: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """One row per (id, year) of any fact table with the means of the main measures."""
    measures = {
        "tuition": {"mean_tuitionfee_in": "tuitionfee_in", "mean_tuitionfee_out": "tuitionfee_out",
                    "mean_costt4_a": "costt4_a"},
        "loan": {"mean_repayment_rate": "dbrr5_fed_ug_rt"},
        "admission": {"mean_adm_rate": "adm_rate"},
        "graduation": {"mean_grads": "grads", "mean_earnings": "md_earn_wne_4yr"},
        "faculty": {"mean_avgfacsal": "avgfacsal"},
    }
    return yearly_means(facts, measures).join(R._names(inst), "opeid", "left").select(
        "opeid", "year", "institution_name", *[out for cols in measures.values() for out in cols], "fact_rows")


def watch_list_trend(inst: DataFrame, facts: dict[str, DataFrame], watch_list: DataFrame) -> DataFrame:
    """Yearly mean fees, repayment rate and faculty salary of each watched institution."""
    measures = {
        "tuition": {"mean_tuitionfee_in": "tuitionfee_in", "mean_tuitionfee_out": "tuitionfee_out"},
        "loan": {"mean_repayment_rate": "dbrr5_fed_ug_rt"},
        "faculty": {"mean_faculty_salary": "avgfacsal"},
    }
    ids = R.watch_ids(watch_list)
    watched = {table: facts[table].join(ids, "opeid", "left_semi") for table in measures}
    return yearly_means(watched, measures).join(R._names(inst), "opeid", "left").select(
        "opeid", "year", "institution_name", *[out for cols in measures.values() for out in cols])


# Values closer than this are equal when institutions are compared with their peers.
VALUE_TOLERANCE = 1e-9


def peer_group_standing(inst: DataFrame, tuition: DataFrame, graduation: DataFrame, loan: DataFrame) -> DataFrame:
    """Each institution among those of the same control type and basic Carnegie class, per year and measure.

    An institution's value is its mean over rows above 0. Ranks come from a
    running count over slices of the value range, not from one window over a
    whole group: every institution counts once at its value and asks once, just
    below its value, how many were counted so far.
    """
    def values(fact: DataFrame, column: str, measure: str) -> DataFrame:
        return fact.where(F.col(column) > 0).groupBy("opeid", "year").agg(
            F.avg(column).cast("double").alias("value")).withColumn("measure", F.lit(measure))

    every = values(tuition, "tuitionfee_in", "tuition") \
        .unionByName(values(graduation, "md_earn_wne_4yr", "earnings")) \
        .unionByName(values(loan, "dbrr5_fed_ug_rt", "repayment"))
    classed = _codes(inst, F.col("instnm").alias("institution_name"), "control", "c21basic").where(
        F.col("control").isNotNull() & (F.col("c21basic") > 0))
    group = ["control", "c21basic", "year", "measure"]
    asks = F.explode(F.array(F.lit(False), F.lit(True))).alias("asks")
    points = every.join(classed, "opeid").select("*", asks).withColumn(
        "at", F.col("value") - F.when(F.col("asks"), VALUE_TOLERANCE).otherwise(0.0))
    # Slices are 1/64 of a doubling of the value wide.
    slices = F.floor(F.log2(F.greatest(F.col("at"), F.lit(VALUE_TOLERANCE))) * 64)
    counted = running_total(points, group, slices, ["at", "asks", "opeid"], F.when(F.col("asks"), 0).otherwise(1),
                            "counted")
    sizes = every.join(classed, "opeid").groupBy(*group).agg(F.count(F.lit(1)).alias("peers"))
    placed = counted.join(sizes, group)
    middle = F.col("counted").isin(F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1)
    medians = placed.where(~F.col("asks") & middle).groupBy(*group).agg(F.avg("value").alias("peer_median"))
    return placed.where("asks").join(medians, group).select(
        "opeid", "year", "measure", "institution_name", "control", "c21basic", "value", "peers", "peer_median",
        (F.col("counted") / F.col("peers")).alias("share_below"))


def fact_key_multiplicity(facts: dict[str, DataFrame]) -> DataFrame:
    """How many ids have each row count per (table, year): the duplication behind join blowup."""
    out = None
    for table, df in facts.items():
        per = df.groupBy("year", "opeid").agg(F.count(F.lit(1)).alias("rows_per_key"))
        g = per.groupBy("year", "rows_per_key").agg(F.count(F.lit(1)).alias("keys")) \
            .select(F.lit(table).alias("table_name"), "year", "rows_per_key", "keys")
        out = g if out is None else out.unionByName(g)
    return out


def tuition_map_density(inst: DataFrame, tuition: DataFrame) -> DataFrame:
    """Located tuition rows per year and one-degree cell, with their mean fees."""
    pts = tuition.join(R._located(inst), "opeid")
    return pts.groupBy(
        "year",
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("tuitionfee_in").cast("double").alias("mean_tuition_in"),
        F.avg("tuitionfee_out").cast("double").alias("mean_tuition_out"),
    )


def same_year_loan_repayment(inst: DataFrame, tuition: DataFrame, loan: DataFrame,
                             year: int = R.DEFAULT_YEAR, k: int = R.DEFAULT_K) -> DataFrame:
    """Top and bottom k ids by mean positive repayment rate, pairing tuition rows of the year only
    with loan rows of the same year; an id can be in both lists."""
    t = tuition.where(F.col("year") == year).groupBy("opeid").agg(F.count(F.lit(1)).alias("_n"))
    ln = loan.where((F.col("year") == year) & (F.col("dbrr5_fed_ug_rt") > 0)).groupBy("opeid").agg(
        F.sum("dbrr5_fed_ug_rt").alias("_s"), F.count(F.lit(1)).alias("_c"))
    per_id = t.join(ln, "opeid").select(
        "opeid", ((F.col("_n") * F.col("_s")) / (F.col("_n") * F.col("_c"))).alias("avg_loan_repayment_rate"))
    named = per_id.join(R._names(inst), "opeid", "left")
    out = None
    for label, order in (("Best Performing", F.col("avg_loan_repayment_rate").desc_nulls_first()),
                         ("Worst Performing", F.col("avg_loan_repayment_rate").asc_nulls_last())):
        top = named.orderBy(order, F.col("opeid").asc_nulls_last()).limit(k)
        # At most k rows: numbering them in one partition is bounded by the report's parameter.
        w = Window.orderBy(order, F.col("opeid").asc_nulls_last())
        part = top.select(F.lit(label).alias("performance_category"),
                          F.row_number().over(w).cast("int").alias("rank_in_category"),
                          "opeid", "institution_name", "avg_loan_repayment_rate")
        out = part if out is None else out.unionByName(part)
    return out


def yearly_trend_confidence_band(tuition: DataFrame, loan: DataFrame, replicates: int = 200,
                                 seed: int = 7, level: float = 0.95) -> DataFrame:
    """Bootstrap band around each yearly mean of the tuition and repayment trend.

    Resampling unit: an (id, year) key with all its tuition-loan pairs, so
    repeated rows of one institution move together. Each replicate weights
    every key by a Poisson(1) draw derived from a hash of (key, replicate,
    seed), which is the streaming-friendly form of resampling with
    replacement; replicate means are ratios of weighted pair sums. The band
    is the central ``level`` interval of the replicate means.
    """
    keys = R.trend_keys(tuition, loan)
    b = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b")
    rep = keys.select("*", b)
    u = (F.abs(F.xxhash64("opeid", "year", "b", F.lit(seed))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    # Poisson(1) by inverse CDF: cumulative probabilities of 0..7 (the tail beyond is < 1e-5).
    cdf, acc, p = [], 0.0, 0.36787944117144233
    for i in range(8):
        acc += p
        cdf.append(acc)
        p /= i + 1
    w = F.lit(8)
    for i in reversed(range(8)):
        w = F.when(F.col("_u") < F.lit(cdf[i]), F.lit(i)).otherwise(w)
    weighted = rep.withColumn("_u", u).withColumn("_w", w)
    per_rep = weighted.groupBy("year", "b").agg(
        # A replicate that draws no key of a year has no mean.
        F.try_divide(F.sum(F.col("_w") * F.col("sum_in")), F.sum(F.col("_w") * F.col("in_pairs"))).alias("_mi"),
        F.try_divide(F.sum(F.col("_w") * F.col("sum_rate")), F.sum(F.col("_w") * F.col("rate_pairs"))).alias("_mr"),
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    band = per_rep.groupBy("year").agg(
        F.percentile("_mi", [lo, hi]).alias("_bi"),
        F.percentile("_mr", [lo, hi]).alias("_br"),
        F.count(F.lit(1)).alias("replicates"),
    )
    point = R.yearly_trend_from_keys(keys)
    return point.join(band, "year", "left").select(
        "year", "avg_in_state_tuition",
        F.col("_bi")[0].alias("tuition_low"), F.col("_bi")[1].alias("tuition_high"),
        "avg_loan_repayment_rate",
        F.col("_br")[0].alias("repayment_low"), F.col("_br")[1].alias("repayment_high"),
        F.col("replicates").cast("int"),
    ).orderBy(F.col("year").asc_nulls_last())


def decode_code_labels(inst: DataFrame) -> DataFrame:
    """The dimension with control and region codes replaced by their published labels."""
    return inst.select("unitid", "instnm",
                       C.decode_label("control", S.CONTROL_LABELS).alias("control_label"),
                       C.decode_label("region", S.REGION_LABELS).alias("region_label"))


def institution_geo_points(inst: DataFrame) -> DataFrame:
    """Located institutions as double coordinates; those lacking either coordinate are left out."""
    return inst.where(F.col("latitude").isNotNull() & F.col("longitud").isNotNull()).select(
        "unitid", "instnm", F.col("latitude").cast("double").alias("latitude"),
        F.col("longitud").cast("double").alias("longitude"), "control", "region")


def watch_list_resolution(inst: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Each watch-list entry resolved to the institution holding its id, or to nothing."""
    w = watch_list.select("list_position", C.opeid_from_typed("opeid").alias("opeid_value"))
    held = inst.where(F.col("opeid").isNotNull()).select(F.col("opeid").alias("_o"), "unitid", "instnm")
    return w.join(held, w["opeid_value"] == held["_o"], "left").select(
        "list_position", "opeid_value", "unitid", "instnm", F.col("unitid").isNotNull().alias("matched"))


def similar_institutions(inst: DataFrame, tuition: DataFrame, graduation: DataFrame, faculty: DataFrame, k: int = 10) -> DataFrame:
    """The k ids most like each id in a year, by mean in-state fee, undergraduates and faculty salary.

    Values above 0 count, and only ids with all three measures take part. Measures are scaled to mean 0 and
    deviation 1 within the year, and ids compared by Euclidean distance.
    """
    measures = {"tuitionfee_in": tuition, "ugnonds": graduation, "avgfacsal": faculty}
    means = [fact.where(F.col(m) > 0).groupBy("year", "opeid").agg(F.avg(m).alias(m)) for m, fact in measures.items()]
    ids = reduce(lambda a, b: a.join(b, ["year", "opeid"]), means)
    # One row per year.
    years = ids.groupBy("year").agg(*[F.struct(F.avg(m).alias("mean"), F.stddev_pop(m).alias("spread"), (F.min(m) == F.max(m)).alias("equal"))
                                      .alias(f"{m}_all") for m in measures])
    scaled = F.array(*[F.when(F.col(f"{m}_all.equal"), 0.0).otherwise((F.col(m) - F.col(f"{m}_all.mean")) / F.col(f"{m}_all.spread"))
                       for m in measures])
    points = ids.join(F.broadcast(years), "year").select(F.col("year").alias("within"), F.col("opeid").alias("id"), scaled.alias("at")).checkpoint()
    names = R._names(inst).select(F.col("opeid").alias("other"), F.col("institution_name").alias("similar_name"))
    return nearest_points(points, k).join(names, "other", "left").select(
        F.col("within").alias("year"), F.col("id").alias("opeid"), "rank", F.col("other").alias("similar_opeid"), "similar_name", "distance")
