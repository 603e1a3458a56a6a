"""Dashboard reports over the warehouse.

Each report takes the institution dimension and the fact tables as
DataFrames and returns a DataFrame; nothing is collected. Reports that
average over fact-to-fact pairs (tuition rows paired with loan rows of the
same federal aid id) never materialize the pairs: per key they aggregate
counts and sums on each side, which Spark combines map-side, and the pair
totals follow from products of those per-key figures. That keeps a hot key
(one campus chain holds a large share of all rows) from turning into a
quadratic join. Reports whose output is one row per pair do join row by row.

Null ordering is always spelled out: ascending sorts put nulls last and
descending sorts put them first, as the dashboard's database does.

Reports on one chosen year also take ``year=None``: they then cover every
year at once and start with a ``report_year`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campuslake import schemas as S
from campuslake.functions import cleaning as C

DEFAULT_YEAR = 2019
DEFAULT_K = 5


def watch_ids(watch_list: DataFrame) -> DataFrame:
    """Distinct federal aid ids of a typed watch list (spaces trimmed, leading zeros dropped)."""
    return watch_list.select(C.opeid_from_typed("opeid").alias("opeid")).where("opeid IS NOT NULL").distinct()


def _names(inst: DataFrame) -> DataFrame:
    """Institution name per federal aid id (the dimension holds each id at most once)."""
    return inst.where(F.col("opeid").isNotNull()).select("opeid", F.col("instnm").alias("institution_name"))


def _of_year(fact: DataFrame, year: int | None) -> DataFrame:
    return fact if year is None else fact.where(F.col("year") == year)


def _report_year(year: int | None) -> list[Column]:
    """The column that tells the years apart when a report covers all of them."""
    return [F.col("year").alias("report_year")] if year is None else []


def institution_overview(inst: DataFrame, tuition: DataFrame, admission: DataFrame, graduation: DataFrame,
                         watch_list: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Watched institutions with the year's tuition rows, each paired with that year's admission
    and graduation rows of the same id (none gives nulls)."""
    # Every side is cut to the watched ids before the joins, so no fact table is shuffled whole.
    ids = watch_ids(watch_list)
    dim = inst.join(ids, "opeid", "left_semi")
    t = _of_year(tuition, year).join(ids, "opeid", "left_semi") \
        .select("opeid", "year", "tuitionfee_in", "tuitionfee_out")
    a = _of_year(admission, year).join(ids, "opeid", "left_semi").select("opeid", "year", "adm_rate")
    g = _of_year(graduation, year).join(ids, "opeid", "left_semi") \
        .select("opeid", "year", "ugnonds", "grads")
    return (
        dim.join(t, "opeid")
        .join(a, ["opeid", "year"], "left")
        .join(g, ["opeid", "year"], "left")
        .select(*_report_year(year), *S.INSTITUTION_COLUMNS, "year", "tuitionfee_in", "tuitionfee_out", "adm_rate", "ugnonds", "grads")
    )


def _tuition_rows_per_id(tuition: DataFrame, year: int | None) -> DataFrame:
    return _of_year(tuition, year).groupBy("year", "opeid").agg(F.count(F.lit(1)).alias("_n"))


def _count_by_code(inst: DataFrame, tuition: DataFrame, year: int | None, code: str, labels: dict[int, str]) -> DataFrame:
    per_id = _tuition_rows_per_id(tuition, year)
    coded = per_id.join(inst.select("opeid", code), "opeid").where(F.col(code).isNotNull())
    counts = coded.groupBy("year", code).agg(F.sum("_n").cast("bigint").alias("number_of_institutions"))
    return counts.orderBy("year", F.col(code).asc_nulls_last()).select(
        *_report_year(year), C.decode_label(code, labels).alias(code), "number_of_institutions")


def institutions_by_control(inst: DataFrame, tuition: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """The year's tuition rows per control type, labelled, in code order; null codes not counted."""
    return _count_by_code(inst, tuition, year, "control", S.CONTROL_LABELS)


def institutions_by_region(inst: DataFrame, tuition: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """The year's tuition rows per region, labelled, in code order; null regions not counted."""
    return _count_by_code(inst, tuition, year, "region", S.REGION_LABELS)


def tuition_by_region_class(inst: DataFrame, tuition: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Mean in-state and out-of-state fees per (region, basic Carnegie class) for one year."""
    per_id = _of_year(tuition, year).groupBy("year", "opeid").agg(
        F.sum("tuitionfee_in").alias("_s_in"), F.count("tuitionfee_in").alias("_n_in"),
        F.sum("tuitionfee_out").alias("_s_out"), F.count("tuitionfee_out").alias("_n_out"),
    )
    coded = per_id.join(inst.select("opeid", "region", "c21basic"), "opeid", "left")
    g = coded.groupBy("year", "region", "c21basic").agg(
        (F.sum("_s_in") / F.sum("_n_in")).alias("avg_in_state_tuition"),
        (F.sum("_s_out") / F.sum("_n_out")).alias("avg_out_of_state_tuition"),
    )
    return g.orderBy("year", F.col("region").asc_nulls_last(), F.col("c21basic").asc_nulls_last()).select(
        *_report_year(year), F.col("region").alias("state"), F.col("c21basic").alias("carnegie_classification"),
        F.col("avg_in_state_tuition").cast("double"), F.col("avg_out_of_state_tuition").cast("double"))


def _repayment_by_name(inst: DataFrame, tuition: DataFrame, loan: DataFrame, year: int | None) -> DataFrame:
    """Mean positive repayment rate per year and institution name over (tuition row of the year, loan row of any
    year) pairs of the same id: sum over ids of n_tuition * sum_rate / n_tuition * n_rate."""
    t = _tuition_rows_per_id(tuition, year)
    rates = loan.where(F.col("dbrr5_fed_ug_rt") > 0).groupBy("opeid").agg(
        F.sum("dbrr5_fed_ug_rt").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    pairs = t.join(rates, "opeid").join(_names(inst), "opeid", "left")
    return pairs.groupBy("year", "institution_name").agg(
        (F.sum(F.col("_n") * F.col("_sum")) / F.sum(F.col("_n") * F.col("_cnt"))).alias("avg_loan_repayment_rate"))


def _first_names(rates: DataFrame, order: Column, year: int | None, k: int, category: str) -> DataFrame:
    """The first k institution names of each year in ``order``; ties by name."""
    ranking = Window.partitionBy("year").orderBy(order, F.col("institution_name").asc_nulls_last())
    # A bounded row number lets Spark cut each year to k rows before the shuffle.
    first = rates.withColumn("_rank", F.row_number().over(ranking)).where(F.col("_rank") <= k)
    return first.orderBy("year", "_rank").select(*_report_year(year), "institution_name", "avg_loan_repayment_rate",
                                                 F.lit(category).alias("performance_category"))


def best_loan_repayment(inst: DataFrame, tuition: DataFrame, loan: DataFrame, year: int | None = DEFAULT_YEAR,
                        k: int = DEFAULT_K) -> DataFrame:
    """The k institution names with the highest mean positive repayment rate (any loan year)."""
    return _first_names(_repayment_by_name(inst, tuition, loan, year),
                        F.col("avg_loan_repayment_rate").desc_nulls_first(), year, k, "Best Performing")


def worst_loan_repayment(inst: DataFrame, tuition: DataFrame, loan: DataFrame, year: int | None = DEFAULT_YEAR,
                         k: int = DEFAULT_K) -> DataFrame:
    """The k institution names with the lowest mean positive repayment rate (any loan year)."""
    return _first_names(_repayment_by_name(inst, tuition, loan, year),
                        F.col("avg_loan_repayment_rate").asc_nulls_last(), year, k, "Worst Performing")


def admission_and_students(inst: DataFrame, admission: DataFrame, graduation: DataFrame,
                           year: int | None = None) -> DataFrame:
    """Admission rows with a rate below 1 paired with same-year graduation rows with positive
    headcounts, most open first; all years unless ``year`` is given."""
    a = admission.where(F.col("adm_rate").isNotNull() & (F.col("adm_rate") < 1))
    g = graduation.where((F.col("grads") > 0) & (F.col("ugnonds") > 0))
    if year is not None:
        a, g = a.where(F.col("year") == year), g.where(F.col("year") == year)
    pairs = a.select("opeid", "year", "adm_rate", "satvrmid").join(
        g.select("opeid", "year", "ugnonds", "grads"), ["opeid", "year"])
    return (
        pairs.join(_names(inst), "opeid", "left")
        .select("institution_name", "adm_rate", "satvrmid", "year", "ugnonds", "grads")
        .orderBy(F.col("adm_rate").desc_nulls_first())
    )


def trend_keys(tuition: DataFrame, loan: DataFrame) -> DataFrame:
    """Per (id, year) with tuition rows: the figures that the tuition-loan pairs of that key add up to.

    ``pairs`` = n_tuition * max(n_loan, 1) (a tuition row without loan rows stays once),
    ``sum_in`` = sum of tuitionfee_in over those pairs, ``rate_pairs`` = pairs with a rate,
    ``sum_rate`` = sum of the rates over the pairs.
    """
    t = tuition.groupBy("opeid", "year").agg(F.count(F.lit(1)).alias("_nt"), F.sum("tuitionfee_in").alias("_st"),
                                             F.count("tuitionfee_in").alias("_ct"))
    ln = loan.groupBy("opeid", "year").agg(F.count(F.lit(1)).alias("_nl"), F.count("dbrr5_fed_ug_rt").alias("_cl"),
                                           F.sum("dbrr5_fed_ug_rt").alias("_sl"))
    j = t.join(ln, ["opeid", "year"], "left")
    nl = F.greatest(F.coalesce(F.col("_nl"), F.lit(0)), F.lit(1))
    return j.select(
        "opeid", "year",
        (F.col("_ct") * nl).alias("in_pairs"),
        (F.coalesce(F.col("_st"), F.lit(0)) * nl).alias("sum_in"),
        (F.col("_nt") * F.coalesce(F.col("_cl"), F.lit(0))).alias("rate_pairs"),
        (F.col("_nt") * F.coalesce(F.col("_sl"), F.lit(0.0))).alias("sum_rate"),
    )


def yearly_trend_from_keys(keys: DataFrame) -> DataFrame:
    g = keys.groupBy("year").agg(
        F.sum("sum_in").alias("_si"), F.sum("in_pairs").alias("_ni"),
        F.sum("sum_rate").alias("_sr"), F.sum("rate_pairs").alias("_nr"))
    return g.select(
        "year",
        F.when(F.col("_ni") > 0, F.col("_si") / F.col("_ni")).cast("double").alias("avg_in_state_tuition"),
        F.when(F.col("_nr") > 0, F.col("_sr") / F.col("_nr")).cast("double").alias("avg_loan_repayment_rate"),
    ).orderBy(F.col("year").asc_nulls_last())


def yearly_trend(tuition: DataFrame, loan: DataFrame) -> DataFrame:
    """Mean in-state fee and repayment rate per year over tuition rows paired with same-year loan rows."""
    return yearly_trend_from_keys(trend_keys(tuition, loan))


def most_expensive_trend(inst: DataFrame, tuition: DataFrame, loan: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Every tuition row of the k ids with the highest all-years mean in-state fee, paired with that
    year's loan rows (none gives a null rate); ordered by year, then id."""
    means = tuition.groupBy("opeid").agg(F.avg("tuitionfee_in").alias("_m"))
    top = means.orderBy(F.col("_m").desc_nulls_first(), F.col("opeid").asc_nulls_last()).limit(k).select("opeid")
    # ``top`` holds k rows, so broadcasting it is bounded by the report's own parameter.
    t = tuition.join(F.broadcast(top), "opeid", "left_semi")
    ln = loan.join(F.broadcast(top), "opeid", "left_semi").select("opeid", "year", "dbrr5_fed_ug_rt")
    return (
        t.join(ln, ["opeid", "year"], "left")
        .join(_names(inst), "opeid", "left")
        .select("year", "opeid", "institution_name", F.col("tuitionfee_in").alias("in_state_tuition"),
                F.col("tuitionfee_out").alias("out_of_state_tuition"),
                F.col("dbrr5_fed_ug_rt").alias("loan_repayment_rate"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("opeid").asc_nulls_last())
    )


def _located(inst: DataFrame) -> DataFrame:
    return inst.where(F.col("latitude").isNotNull() & F.col("longitud").isNotNull() & F.col("opeid").isNotNull()) \
        .select("opeid", "instnm", "control", "region",
                F.col("latitude").cast("double").alias("latitude"),
                F.col("longitud").cast("double").alias("longitude"))


def tuition_map(inst: DataFrame, tuition: DataFrame, fee: str, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """One point per located tuition row."""
    return _of_year(tuition, year).join(_located(inst), "opeid").select(
        *_report_year(year), "instnm", "control", "region", "latitude", "longitude", fee, "costt4_a", "year")


def tuition_map_in_state(inst: DataFrame, tuition: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    return tuition_map(inst, tuition, "tuitionfee_in", year)


def tuition_map_out_of_state(inst: DataFrame, tuition: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    return tuition_map(inst, tuition, "tuitionfee_out", year)


def faculty_salary_trend(inst: DataFrame, faculty: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Stored salary rows of the watched institutions, all years, ordered by year then name."""
    f = faculty.join(watch_ids(watch_list), "opeid", "left_semi")
    return (
        f.join(_names(inst), "opeid", "left")
        .select("year", F.col("avgfacsal").alias("avg_faculty_salary"), "institution_name")
        .orderBy(F.col("year").asc_nulls_last(), F.col("institution_name").asc_nulls_last())
    )


def faculty_salary_series(trend: DataFrame) -> DataFrame:
    """The salary chart's series: mean stored salary per (institution name, year); incomplete rows left out."""
    rows = trend.dropna(subset=["year", "avg_faculty_salary", "institution_name"])
    return rows.groupBy("institution_name", "year").agg(
        F.avg("avg_faculty_salary").cast("double").alias("mean_salary"),
        F.count(F.lit(1)).alias("rows"),
    ).orderBy(F.col("institution_name").asc_nulls_last(), F.col("year").asc_nulls_last())
