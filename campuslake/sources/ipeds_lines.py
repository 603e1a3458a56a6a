"""Decode and split raw CSV lines: IPEDS directory files, and Scorecard files kept as delivered.

An IPEDS delivery is one or more CSV shard files, each landed line by line as
bytes with its own header line. Files differ in encoding (UTF-8 or
ISO-8859-1, sometimes with a byte-order mark), in column order and case, and
in which columns they carry. This module reads them the way a tolerant CSV
scan would, but as one distributed job over all files at once:

1. one aggregation per file decides the encoding from the bytes and captures
   the header line (a tiny result: one row per file);
2. every data line is decoded with its file's encoding and split into fields
   with a regular expression that honours double-quoted fields and doubled
   quotes;
3. fields bind to the wanted columns by header name, ignoring case.

All steps use built-in expressions and higher-order functions, so the lines
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake import schemas as S

BOM_HEX = "EFBBBF"
# One CSV field and the comma before it: either a quoted field (with "" standing
# for one quote) or a run of non-comma characters. Each match takes a comma, so
# an empty field is never stepped over.
_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def _strip_bom(line: Column, line_no: Column) -> Column:
    has_bom = (line_no == 1) & (F.hex(F.substring(line, 1, 3)) == F.lit(BOM_HEX))
    return F.when(has_bom, line.substr(F.lit(4), F.length(line))).otherwise(line)


def decode_line(line: Column, encoding: Column) -> Column:
    """Bytes to text with the file's encoding."""
    return F.when(encoding == F.lit("UTF-8"), F.decode(line, "UTF-8")).otherwise(
        F.decode(line, "ISO-8859-1")
    )


def split_fields(text: Column) -> Column:
    """CSV line -> array of field texts with enclosing quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def file_profiles(lines: DataFrame) -> DataFrame:
    """One row per file: encoding decision, byte-order mark and upper-case header fields.

    Columns: source_file, arrived_at, encoding, invalid_lines, has_bom, header.
    The aggregation is partial per task, so only one small row per file and
    task crosses the shuffle.
    """
    line, line_no = F.col("line"), F.col("line_no")
    per_file = lines.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.sum(F.when(~F.is_valid_utf8(line.cast("string")), 1).otherwise(0)).cast("bigint").alias("invalid_lines"),
        F.coalesce(
            F.max(F.when(line_no == 1, F.hex(F.substring(line, 1, 3)) == F.lit(BOM_HEX))), F.lit(False)
        ).alias("has_bom"),
    )
    # Headers are read on their own: as part of the aggregation, their bytes would make it sort all lines.
    headers = lines.where(line_no == 1).select("source_file", _strip_bom(line, line_no).alias("header_bytes"))
    per_file = per_file.join(F.broadcast(headers), "source_file", "left")
    encoding = F.when(F.col("invalid_lines") == 0, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))
    return per_file.select(
        "source_file",
        "arrived_at",
        encoding.alias("encoding"),
        "invalid_lines",
        "has_bom",
        F.transform(split_fields(decode_line(F.col("header_bytes"), encoding)), lambda f: F.upper(f)).alias(
            "header"
        ),
    )


def detect_file_encoding(lines: DataFrame) -> DataFrame:
    """Per file: 'UTF-8' when every line is valid UTF-8, else 'ISO-8859-1'; BOM on line 1."""
    return file_profiles(lines).select("source_file", "encoding", "invalid_lines", "has_bom")


def header_drift(lines: DataFrame, wanted: list[str] = S.IPEDS_COLUMNS) -> DataFrame:
    """Per file: wanted columns its header lacks and extra columns it carries (upper case, sorted)."""
    wanted_arr = F.array(*[F.lit(c.upper()) for c in wanted])
    h = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return file_profiles(lines).select(
        "source_file",
        F.size(h).cast("int").alias("columns"),
        F.array_sort(F.array_distinct(F.array_except(wanted_arr, h))).alias("missing"),
        F.array_sort(F.array_distinct(F.array_except(h, wanted_arr))).alias("extra"),
    )


def parse_lines(lines: DataFrame, wanted: list[str] = S.IPEDS_COLUMNS,
                complete_files_only: bool = False, carry: list[str] = []) -> DataFrame:
    """Data lines split and bound to the wanted columns by header name, as text.

    Columns: source_file, arrived_at, line_no, then one STRING per wanted
    column. Empty fields stay empty strings; a column absent from the file's
    header is null for all its rows; extra columns are dropped. With
    ``complete_files_only``, files that lack a wanted column give no rows.
    ``carry`` names further columns of ``lines`` to keep.
    """
    profiles = file_profiles(lines)
    if complete_files_only:
        lacking = F.array_except(F.array(*[F.lit(c.upper()) for c in wanted]), F.col("header"))
        profiles = profiles.where(F.size(lacking) == 0)
    profiles = profiles.select(
        "source_file",
        "encoding",
        *[F.array_position(F.col("header"), c.upper()).cast("int").alias(f"_pos_{c}") for c in wanted],
    )
    data = lines.where(F.col("line_no") > 1).select("source_file", "arrived_at", "line_no", "line", *carry)
    # One row per file. Without the broadcast, Spark would bring each file's lines into one task.
    joined = data.join(F.broadcast(profiles), "source_file")
    fields = split_fields(decode_line(F.col("line"), F.col("encoding")))
    staged = joined.select("source_file", "arrived_at", "line_no", *carry, fields.alias("_fields"),
                           *[f"_pos_{c}" for c in wanted])
    return staged.select(
        "source_file",
        "arrived_at",
        "line_no",
        *carry,
        *[
            F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}"))).alias(c)
            for c in wanted
        ],
    )
