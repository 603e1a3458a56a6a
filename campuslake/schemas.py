"""Table types, feed descriptions and code labels.

Everything the loaders and reports need to know about the two feeds and the
six warehouse tables lives here as plain data, so operators can take column
names and rules as arguments instead of hard-coding them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Raw feeds
# ---------------------------------------------------------------------------

# Columns of a Scorecard delivery, in the order the extract stores them.
SCORECARD_COLUMNS = [
    "unitid", "opeid", "instnm", "accredagency", "control", "region", "main",
    "numbranch", "preddeg", "highdeg", "zip", "city", "addr",
    "cdr2", "cdr3", "dbrr5_fed_ug_rt",
    "ugnonds", "grads", "md_earn_wne_4yr",
    "avgfacsal",
    "adm_rate", "admcon7", "satvrmid", "satmtmid", "satwrmid", "actcmmid",
    "tuitionfee_in", "tuitionfee_out", "tuitionfee_prog", "tuitfte",
    "costt4_a", "costt4_p",
]

# Wanted IPEDS directory columns, as named in the file headers.
IPEDS_COLUMNS = [
    "unitid", "opeid", "instnm", "latitude", "longitud", "fips", "cbsa",
    "cbsatype", "csa", "c21basic", "c21ipug", "c21ipgrd", "c21ugprf",
    "c21enprf", "c21szset",
]

CARNEGIE_COLUMNS = ["c21basic", "c21ipug", "c21ipgrd", "c21ugprf", "c21enprf", "c21szset"]

# Lineage columns carried by every cleaned row.
LINEAGE = ["source_file", "arrived_at", "line_no"]

# Typed output of Scorecard cleaning (value columns, after the lineage and year).
SCORECARD_TYPES: dict[str, str] = {
    "unitid": "bigint", "opeid": "bigint", "instnm": "string", "accredagency": "string",
    "control": "int", "region": "int", "main": "boolean", "numbranch": "int",
    "preddeg": "int", "highdeg": "int", "zip": "string", "city": "string", "addr": "string",
    "cdr2": "decimal(20,10)", "cdr3": "decimal(20,10)", "dbrr5_fed_ug_rt": "double",
    "ugnonds": "int", "grads": "int", "md_earn_wne_4yr": "int", "avgfacsal": "int",
    "adm_rate": "double", "admcon7": "string",
    "satvrmid": "int", "satmtmid": "int", "satwrmid": "int", "actcmmid": "double",
    "satcmmid": "int",
    "tuitionfee_in": "int", "tuitionfee_out": "int", "tuitionfee_prog": "int",
    "tuitfte": "int", "costt4_a": "int", "costt4_p": "int",
}

# The fourteen measures whose missing values the Scorecard load turns into 0.
ZERO_FILLED = [
    "satvrmid", "satmtmid", "satwrmid", "actcmmid", "costt4_a", "costt4_p",
    "tuitionfee_in", "tuitionfee_out", "tuitionfee_prog", "tuitfte",
    "avgfacsal", "ugnonds", "grads", "md_earn_wne_4yr",
]

# Scorecard columns kept as text (never parsed as numbers).
SCORECARD_TEXT = ["instnm", "accredagency", "zip", "city", "addr", "admcon7"]

# Typed output of IPEDS cleaning.
IPEDS_TYPES: dict[str, str] = {
    "unitid": "bigint", "opeid": "bigint", "instnm": "string",
    "latitude": "decimal(20,10)", "longitud": "decimal(20,10)",
    "fips": "bigint", "cbsa": "bigint", "cbsatype": "bigint", "csa": "bigint",
    "c21basic": "bigint", "c21ipug": "bigint", "c21ipgrd": "bigint",
    "c21ugprf": "bigint", "c21enprf": "bigint", "c21szset": "bigint",
}

# Null tokens pandas' CSV reader recognises by default (as of pandas 2.x),
# which both loaders inherit. The empty string and one space are handled
# separately as "blank".
PANDAS_NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]
SUPPRESSED_TOKEN = "PrivacySuppressed"
BLANK_TOKENS = ["", " "]
NUMERIC_SENTINEL = -999.0

# ---------------------------------------------------------------------------
# Warehouse
# ---------------------------------------------------------------------------

INSTITUTION_TYPES: dict[str, str] = {
    "unitid": "bigint", "opeid": "bigint", "instnm": "string", "accredagency": "string",
    "control": "int", "region": "int", "main": "boolean", "numbranch": "int",
    "preddeg": "int", "highdeg": "int", "zip": "string", "city": "string", "addr": "string",
    "latitude": "decimal(20,10)", "longitud": "decimal(20,10)",
    "fips": "int", "cbsa": "int", "cbsatype": "int", "csa": "int",
    "c21basic": "int", "c21ipug": "int", "c21ipgrd": "int", "c21ugprf": "int",
    "c21enprf": "int", "c21szset": "int",
    "created_at": "date", "updated_at": "date",
}
INSTITUTION_COLUMNS = list(INSTITUTION_TYPES)

# Dimension columns each feed owns. A merge never touches the other feed's columns.
SCORECARD_DIMENSION_COLUMNS = [
    "instnm", "accredagency", "control", "region", "main", "numbranch",
    "zip", "city", "addr", "preddeg", "highdeg",
]
IPEDS_OVERWRITE_COLUMNS = ["opeid", "instnm", "latitude", "longitud", "fips", "cbsa", "cbsatype", "csa"]

# Fact tables: name -> (surrogate id column, measure columns with types).
FACT_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "tuition": ("tuition_id", {
        "tuitionfee_in": "int", "tuitionfee_out": "int", "tuitionfee_prog": "int",
        "tuitfte": "int", "costt4_a": "int", "costt4_p": "int",
    }),
    "loan": ("loan_id", {
        "cdr2": "decimal(20,10)", "cdr3": "decimal(20,10)", "dbrr5_fed_ug_rt": "double",
    }),
    "admission": ("admission_id", {
        "adm_rate": "double", "satvrmid": "int", "satmtmid": "int", "satwrmid": "int",
        "actcmmid": "double", "admcon7": "string",
    }),
    "graduation": ("graduation_id", {
        "ugnonds": "int", "grads": "int", "md_earn_wne_4yr": "int",
    }),
    "faculty": ("faculty_id", {"avgfacsal": "int"}),
}
FACT_NAMES = list(FACT_TABLES)


def fact_columns(table: str, lineage: bool = True) -> list[str]:
    """Column order of a stored fact table."""
    id_col, measures = FACT_TABLES[table]
    cols = [id_col, "opeid", "year", *measures]
    return cols + LINEAGE if lineage else cols


# Storage limits of the institution table.
TEXT_LIMITS = {"instnm": 255, "accredagency": 255, "zip": 10, "city": 30, "addr": 100}
INT32_MIN, INT32_MAX = -2147483648, 2147483647
INT64_MIN_F, INT64_LIMIT_F = -9223372036854775808.0, 9223372036854775808.0

# Allowed code values of the institution table (null passes).
DOMAINS = {"control": (1, 3), "region": (0, 9), "preddeg": (0, 4), "highdeg": (0, 4)}

# Scorecard columns stored as INT somewhere in the warehouse.
SCORECARD_INT_COLUMNS = [c for c, t in SCORECARD_TYPES.items() if t == "int" and c != "satcmmid"]
IPEDS_INT_COLUMNS = ["fips", "cbsa", "cbsatype", "csa", *CARNEGIE_COLUMNS]

# Published code labels.
CONTROL_LABELS = {1: "Public", 2: "Private Nonprofit", 3: "Private For-Profit"}
REGION_LABELS = {
    0: "US Service Schools", 1: "New England", 2: "Mid East", 3: "Great Lakes",
    4: "Plains", 5: "Southeast", 6: "Southwest", 7: "Rocky Mountains",
    8: "Far West", 9: "Outlying Areas",
}


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "binary": T.BinaryType(), "array<int>": T.ArrayType(T.IntegerType()),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type of a type name used in this module (``decimal(p,s)`` included)."""
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[name]


def struct_of(types: dict[str, str]) -> T.StructType:
    """A nullable StructType from a name -> type name mapping."""
    return T.StructType([T.StructField(c, spark_type(t), True) for c, t in types.items()])


INSTITUTION_SCHEMA = struct_of(INSTITUTION_TYPES)


# Landed tables, as a stream source needs them declared up front.
SCORECARD_EXTRACT_SCHEMA = struct_of({"source_file": "string", "arrived_at": "timestamp", "line_no": "bigint",
                                      **{c: "string" for c in SCORECARD_COLUMNS}})
IPEDS_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True), T.StructField("arrived_at", T.TimestampType(), True),
    T.StructField("line_no", T.LongType(), True), T.StructField("line", T.BinaryType(), True),
])
