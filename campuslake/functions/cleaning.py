"""Column expressions that clean raw feed text.

Every function here maps a raw text column to a typed column with built-in
Spark expressions only, so cleaning runs inside whole-stage code generation
and never leaves the JVM.

Order of the null rules, which is also the order of causes reported by the
null-cause profile: blank (empty or one space), suppressed
(``PrivacySuppressed``, Scorecard only), token (another pandas default null
token), then for numeric columns sentinel (-999), non_finite (infinity or NaN
written as a number), unparseable and out_of_range (outside signed 64 bits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslake import schemas as S

_SCORECARD_YEAR = r"MERGED_?(\d{4})_\d{2}_"
_CALENDAR_YEAR = r"(\d{4})"
# A decimal number, or infinity or NaN written out. Casts also take hexadecimal numbers and type suffixes, which no feed means.
_NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def year_from_academic_name(path: str | Column) -> Column:
    """Data year of a Scorecard file: ``MERGEDyyyy_yy_`` (or ``MERGED_yyyy_yy_``) gives yyyy + 1.

    Only the file name counts, never folder names. No match gives null.
    """
    start = F.regexp_extract(file_name(path), _SCORECARD_YEAR, 1)
    return (F.nullif(start, F.lit("")).try_cast("int") + F.lit(1)).cast("int")


def year_from_calendar_name(path: str | Column) -> Column:
    """Data year of an IPEDS file: the first four consecutive digits of its file name."""
    digits = F.regexp_extract(file_name(path), _CALENDAR_YEAR, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def load_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def text_null_cause(raw: str | Column, suppressed: bool) -> Column:
    """Why the null-token rules turn this text into null, or null when they keep it."""
    c = _col(raw)
    cause = F.when(c.isin(*S.BLANK_TOKENS), F.lit("blank"))
    if suppressed:
        cause = cause.when(c == F.lit(S.SUPPRESSED_TOKEN), F.lit("suppressed"))
    return cause.when(c.isin(*S.PANDAS_NULL_TOKENS), F.lit("token"))


def clean_text(raw: str | Column, suppressed: bool = True) -> Column:
    """Text with null tokens turned into null; everything else verbatim."""
    c = _col(raw)
    return F.when(text_null_cause(c, suppressed).isNull(), c)


def parsed_double(text: str | Column) -> Column:
    """The decimal number a token-cleaned text spells, before the numeric null rules."""
    return F.when(_col(text).rlike(_NUMBER), _col(text).try_cast("double"))


def _usable(text: Column, d: Column) -> Column:
    # Finite, inside signed 64-bit range and not the -999 sentinel. NaN compares above every number in
    # Spark, so the upper bound also rules it out. The largest whole numbers round up to that bound as doubles.
    limit = F.lit(S.INT64_LIMIT_F)
    below = (d < limit) | ((d == limit) & F.trim(text).try_cast("bigint").isNotNull())
    return (d >= F.lit(S.INT64_MIN_F)) & below & (d != F.lit(S.NUMERIC_SENTINEL))


def numeric_null_cause(text: str | Column, parsed: Column | None = None) -> Column:
    """Why the numeric rules turn token-cleaned text into null, or null when it survives.

    ``parsed`` may pass in an already computed ``parsed_double(text)``.
    """
    c = _col(text)
    d = parsed_double(c) if parsed is None else parsed
    return (
        F.when(c.isNull() | _usable(c, d), F.lit(None).cast("string"))
        .when(d.isNull(), F.lit("unparseable"))
        .when(d == F.lit(S.NUMERIC_SENTINEL), F.lit("sentinel"))
        .when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit("non_finite"))
        .otherwise(F.lit("out_of_range"))
    )


def clean_double(text: str | Column, parsed: Column | None = None) -> Column:
    """A finite number in signed 64-bit range other than -999, else null."""
    c = _col(text)
    d = parsed_double(c) if parsed is None else parsed
    return F.when(_usable(c, d), d)


def clean_long(text: str | Column, parsed: Column | None = None) -> Column:
    """Whole-number value as BIGINT: exact for integer text (leading zeros dropped), else truncated."""
    c = _col(text)
    d = parsed_double(c) if parsed is None else parsed
    return F.when(_usable(c, d), F.coalesce(F.trim(c).try_cast("bigint"), d.try_cast("bigint")))


def clean_decimal(text: str | Column, dtype: str = "decimal(20,10)", parsed: Column | None = None) -> Column:
    """The decimal value of the text, when it passes the numeric rules."""
    c = _col(text)
    d = parsed_double(c) if parsed is None else parsed
    return F.when(_usable(c, d), F.trim(c).try_cast(dtype))


def zero_filled_long(text: str | Column, parsed: Column | None = None) -> Column:
    """Missing becomes 0, then the value is truncated toward zero."""
    c = _col(text)
    d = parsed_double(c) if parsed is None else parsed
    return F.when(_usable(c, d), d).otherwise(F.lit(0.0)).try_cast("bigint")


def to_int32(value: Column) -> Column:
    """A BIGINT narrowed to INT, null when it does not fit."""
    return value.try_cast("int")


def outside_int32(value: Column) -> Column:
    return (value < F.lit(S.INT32_MIN)) | (value > F.lit(S.INT32_MAX))


def flag_value(text: str | Column, parsed: Column | None = None) -> Column:
    """1 -> true, 0 -> false, anything else null."""
    d = parsed_double(text) if parsed is None else parsed
    return F.when(d == 1.0, F.lit(True)).when(d == 0.0, F.lit(False))


def flag_invalid(text: str | Column, parsed: Column | None = None) -> Column:
    """True when present text is neither 1 nor 0 numerically."""
    c = _col(text)
    d = parsed_double(c) if parsed is None else parsed
    return c.isNotNull() & ~F.coalesce(d.isin(0.0, 1.0), F.lit(False))


def domain_invalid(value: Column, lo: int, hi: int) -> Column:
    """True when a present code lies outside [lo, hi]; null passes."""
    return F.coalesce(~value.between(lo, hi), F.lit(False))


def decode_label(code: str | Column, labels: dict[int, str]) -> Column:
    """Code -> published label; unknown or null codes give null."""
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(code).cast("int"))


def entries(found: list[tuple[Column, Column]], kind: str) -> Column:
    """The values whose condition holds, in the order given, as an array of ``kind``.

    Lists are joined rather than one list filtered, since Spark compiles the former and interprets the latter.
    """
    none = F.array().cast(f"array<{kind}>")
    return F.concat(none, *[F.when(condition, F.array(value)).otherwise(none) for condition, value in found])


def stripped(text: str | Column) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def row_hashes(*columns: str) -> tuple[Column, Column]:
    """Two hashes of a row that tell a null from a value moved to the next column."""
    marked = [*columns, *[F.col(c).isNull() for c in columns]]
    return F.xxhash64(*marked), F.hash(*marked)


def opeid_from_typed(text: str | Column) -> Column:
    """A typed federal aid id (zero-padded, maybe with stray spaces) as an integer."""
    t = stripped(text)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))
