"""Cleaning plans: raw feed rows to typed, cleaned rows with their data year.

Both plans are narrow projections plus one filter (and, for Scorecard, one
duplicate-removal aggregation on the line's identity), so they run as a few
code-generated stages per input split with no data-dependent fan-in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake import schemas as S
from campuslake.functions import cleaning as C
from campuslake.sources import ipeds_lines as IL

SCORECARD_OUT = [*S.LINEAGE, "year", *S.SCORECARD_TYPES]
IPEDS_OUT = [*S.LINEAGE, "year", *S.IPEDS_TYPES, "created_at", "updated_at"]
SAT_PARTS = ("satvrmid", "satmtmid", "satwrmid")


def distinct_scorecard_lines(extract: DataFrame) -> DataFrame:
    """Landed lines with copies removed: a line is identified by file, arrival and line number."""
    return extract.dropDuplicates(S.LINEAGE)


def _typed_value(c: str, typ: str, text: str, parsed: str) -> Column:
    t, d = F.col(text), F.col(parsed)
    if c == "main":
        return C.flag_value(t, d)
    if c in S.ZERO_FILLED:
        return C.zero_filled_long(t, d)
    if typ in ("int", "bigint"):
        return C.clean_long(t, d)
    if typ == "double":
        return C.clean_double(t, d)
    return C.clean_decimal(t, typ, d)


def staged_values(df: DataFrame, keep: list, columns: dict[str, str], text_columns: list[str],
                  suppressed: bool, extra: tuple = ()) -> DataFrame:
    """Token-clean, parse and type raw text columns in three projections.

    Each step is its own projection so that the token-cleaned text and the
    parsed number are computed once per cell; Catalyst keeps the projections
    apart because their outputs are used several times.
    Output: ``keep``, ``t_<c>`` (token-cleaned text), ``d_<c>`` (parsed number,
    numeric columns only), then the typed value under the column's own name.
    Integer values are BIGINT here, so range checks still see values an INT
    column could not hold. ``null_causes`` lists, per row, each cell that
    cleaning turns into null with the first rule that does it (``missing``
    for a cell absent from the raw row).
    """
    numeric = [c for c in columns if c not in text_columns]
    step1 = df.select(
        *keep,
        *[C.clean_text(c, suppressed).alias(f"t_{c}") for c in columns],
        *[F.when(F.col(c).isNull(), F.lit("missing")).otherwise(C.text_null_cause(c, suppressed)).alias(f"n_{c}")
          for c in columns],
    )
    step2 = step1.select(*step1.columns, *[C.parsed_double(f"t_{c}").alias(f"d_{c}") for c in numeric])
    values, causes = [], []
    for c, typ in columns.items():
        if c in text_columns:
            values.append(F.col(f"t_{c}").alias(c))
            cause = F.col(f"n_{c}")
        else:
            values.append(_typed_value(c, typ, f"t_{c}", f"d_{c}").alias(c))
            cause = F.coalesce(F.col(f"n_{c}"), C.numeric_null_cause(F.col(f"t_{c}"), F.col(f"d_{c}")))
        causes.append((cause.isNotNull(), F.struct(F.lit(c).alias("column_name"), cause.alias("cause"))))
    null_causes = C.entries(causes, "struct<column_name:string,cause:string>").alias("null_causes")
    return step2.select(*step2.columns, *values, null_causes, *extra)


def scorecard_staged(extract: DataFrame) -> DataFrame:
    """Distinct Scorecard lines with year and wide values, before any row is dropped."""
    df = distinct_scorecard_lines(extract)
    keep = [*S.LINEAGE, C.year_from_academic_name("source_file").alias("year")]
    cols = {c: S.SCORECARD_TYPES[c] for c in S.SCORECARD_COLUMNS}
    return staged_values(df, keep, cols, S.SCORECARD_TEXT, suppressed=True)


def scorecard_kept(staged: DataFrame) -> DataFrame:
    """Staged rows that cleaning keeps: the delivery has a year and the row a federal aid id."""
    return staged.where(F.col("year").isNotNull() & F.col("opeid").isNotNull())


def finish_scorecard(staged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Final typed columns of a cleaned Scorecard row (plus any ``carry`` columns)."""
    out = [*S.LINEAGE, "year"]
    for c, typ in S.SCORECARD_TYPES.items():
        if c == "satcmmid":
            v = F.col("satvrmid") + F.col("satmtmid") + F.col("satwrmid")
            out.append(C.to_int32(v).alias(c))
        elif c == "actcmmid":
            out.append(F.col(c).cast("double").alias(c))
        elif typ == "int":
            out.append(C.to_int32(F.col(c)).alias(c))
        else:
            out.append(F.col(c).cast(typ).alias(c))
    return staged.select(*out, *carry)


def clean_scorecard_rows(extract: DataFrame) -> DataFrame:
    """Typed, cleaned Scorecard rows with their data year.

    Copies of a line count once. Deliveries whose file name has no data year
    give no rows; nor do rows whose federal aid id is missing after cleaning.
    """
    return finish_scorecard(scorecard_kept(scorecard_staged(extract)))


def ipeds_staged(lines: DataFrame) -> DataFrame:
    """Parsed IPEDS rows with year, load dates and typed values, before any row is dropped."""
    parsed = IL.parse_lines(lines)
    d = C.load_date("arrived_at")
    keep = [*S.LINEAGE, C.year_from_calendar_name("source_file").alias("year")]
    return staged_values(parsed, keep, S.IPEDS_TYPES, ["instnm"], suppressed=False,
                         extra=(d.alias("created_at"), d.alias("updated_at")))


def ipeds_kept(staged: DataFrame) -> DataFrame:
    keep = F.col("year").isNotNull() & F.col("unitid").isNotNull() & F.col("opeid").isNotNull()
    return staged.where(keep)


def clean_ipeds_rows(lines: DataFrame) -> DataFrame:
    """Typed, cleaned IPEDS rows with their data year; rows lacking either id are dropped."""
    return ipeds_kept(ipeds_staged(lines)).select(*IPEDS_OUT)


def sat_parts_present() -> Column:
    """How many of the three raw SAT midpoints of a staged row survive cleaning (0-3)."""
    return sum(C.clean_double(f"t_{c}", F.col(f"d_{c}")).isNotNull().cast("int") for c in SAT_PARTS).cast("int")
