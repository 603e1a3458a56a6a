"""The warehouse: staging, delivery-by-delivery loading and table readers.

Layout under one warehouse folder::

    staging/scorecard/delivery=<n>/   cleaned Scorecard rows, row-local rules
    staging/ipeds/delivery=<n>/       cleaned IPEDS rows, row-local rules
    deliveries/                       ordered delivery list (one row each)
    institution/v=<n>/bucket=<b>/     dimension buckets that delivery n changed
    referenced/load=<n>/              federal aid ids that delivery n's facts reference
    facts/<table>/year=<y>/load=<n>/  five fact tables, by year then delivery
    quarantine/delivery=<n>/          rows set aside, with target and rule
    history/delivery=<n>/             dimension rows a delivery created or changed
    progress/delivery=<n>/            one row per applied delivery, written last

Deliveries are applied one at a time in arrival order, as repeated loader
runs would, because whether a row is accepted depends on the snapshot the
previous delivery left. Each delivery's work is a set of distributed joins
and aggregations over that delivery's rows and the snapshot; the loop itself
only walks the delivery list (a few rows per year of data).

Every write of a delivery goes to paths owned by that delivery and replaces
them, and the progress row is written last, so a job stopped at any point
resumes by re-applying the first delivery without a progress row; nothing is
loaded twice or skipped. Readers go by the progress rows too: they see all
tables as the last finished delivery left them, while the next one is written.

The dimension is cut into buckets by campus id. A delivery rewrites the buckets
that hold its campuses and no others, and its progress row names the delivery
that last wrote each bucket.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campuslake import schemas as S
from campuslake.functions import cleaning as C
from campuslake.operators import id_sets as IDS
from campuslake.operators import merge as M
from campuslake.operators import quality as Q
from campuslake.operators.dedupe import keep_first
from campuslake.operators.surrogate import dense_positions
from campuslake.plans import clean as CL
from campuslake.sources import csv_files as CF
from campuslake.sources import ipeds_lines as IL
from campuslake.sources import tables

PROGRESS_SCHEMA = S.struct_of({
    "delivery": "int", "feed": "string", "arrived_at": "timestamp", "source_file": "string", "data_year": "int",
    "status": "string", "lines": "bigint", "rows_kept": "bigint", "rows_inserted": "bigint",
    "rows_updated": "bigint", "rows_rejected": "bigint", "rows_superseded": "bigint", "facts_written": "bigint",
    "orphans": "bigint", "next_id": "bigint", "buckets": "array<int>",
})
BUCKETS = 32
QUARANTINE_COLUMNS = ["feed", *S.LINEAGE, "target_table", "rule"]


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


ROOT_SETTING = "campuslake.warehouse.root"


def warehouse_root(spark: SparkSession) -> str:
    """Where warehouses are built: the session's ``campuslake.warehouse.root`` if set, else the shared
    folder the cluster names for checkpoints."""
    root = (spark.conf.get(ROOT_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        raise ValueError("set spark.checkpoint.dir (a folder every executor can reach) or pass a folder")
    return root.rstrip("/")


@dataclass
class Warehouse:
    spark: SparkSession
    path: str

    def p(self, *parts: str) -> str:
        return "/".join([self.path.rstrip("/"), *parts])

    # -- readers ---------------------------------------------------------
    def progress(self) -> DataFrame:
        if not _exists(self.spark, self.p("progress")):
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)
        return self.spark.read.parquet(self.p("progress")).select(*PROGRESS_SCHEMA.names)

    def deliveries(self) -> DataFrame:
        return self.spark.read.parquet(self.p("deliveries"))

    def snapshot(self, at: Row | None, buckets: list[int] | None = None) -> DataFrame:
        """The dimension after the delivery with progress row ``at``, or only some of its buckets."""
        versions = list(enumerate(at["buckets"] if at else []))
        paths = [self.p("institution", f"v={v}", f"bucket={b}") for b, v in versions if v and (buckets is None or b in buckets)]
        if not paths:
            return self.spark.createDataFrame([], S.INSTITUTION_SCHEMA)
        return self.spark.read.schema(S.INSTITUTION_SCHEMA).parquet(*paths)

    def referenced(self, at: Row | None) -> DataFrame:
        """Federal aid ids that facts reference after the delivery with progress row ``at``, as bitmaps."""
        if not at or not _exists(self.spark, self.p("referenced")):
            return self.spark.createDataFrame([], S.struct_of(IDS.BITMAP_TYPES))
        return IDS.united(self.spark.read.parquet(self.p("referenced")).where(F.col("load") <= at["delivery"]))

    def _last_progress(self):
        rows = self.progress().orderBy(F.col("delivery").desc()).limit(1).collect()
        return rows[0] if rows else None

    def institution(self) -> DataFrame:
        """The current dimension: one row per campus id, 27 columns."""
        return self.snapshot(self._last_progress())

    def institution_as_of(self, as_of: dt.datetime) -> DataFrame:
        """The dimension as it stood after every delivery that arrived at or before ``as_of``."""
        rows = (
            self.progress().where(F.col("arrived_at") <= F.lit(as_of))
            .orderBy(F.col("delivery").desc()).limit(1).collect()
        )
        return self.snapshot(rows[0] if rows else None)

    def _finished(self, name: str, delivery: str = "delivery") -> DataFrame:
        """A stored table without rows of a delivery that is still being applied."""
        last = self._last_progress()
        return self.spark.read.parquet(self.p(name)).where(F.col(delivery) <= (last["delivery"] if last else 0))

    def fact(self, table: str, lineage: bool = True) -> DataFrame:
        """A fact table in its stored column order (with or without lineage columns)."""
        if not _exists(self.spark, self.p("facts", table)):
            empty = S.struct_of({c: t for c, t in self._fact_types(table).items()})
            return self.spark.createDataFrame([], empty).select(*S.fact_columns(table, lineage))
        return self._finished(f"facts/{table}", "load").select(*S.fact_columns(table, lineage))

    @staticmethod
    def _fact_types(table: str) -> dict[str, str]:
        id_col, measures = S.FACT_TABLES[table]
        return {id_col: "bigint", "opeid": "bigint", "year": "int", **measures,
                "source_file": "string", "arrived_at": "timestamp", "line_no": "bigint"}

    def quarantine(self) -> DataFrame:
        if not _exists(self.spark, self.p("quarantine")):
            return self.spark.createDataFrame(
                [], "feed STRING, source_file STRING, arrived_at TIMESTAMP, line_no BIGINT, "
                    "target_table STRING, rule STRING")
        return self._finished("quarantine").select(*QUARANTINE_COLUMNS)

    def history(self) -> DataFrame:
        return self._finished("history").drop("delivery")

    # -- cleaned rows, stored once by the staging pass -----------------------
    def staged_scorecard(self) -> DataFrame:
        """Every distinct Scorecard line, cleaned, with its delivery and precomputed checks."""
        return self.spark.read.parquet(self.p("staging", "scorecard"))

    def staged_ipeds(self) -> DataFrame:
        """Every IPEDS data line, parsed and cleaned, with its delivery and precomputed checks."""
        return self.spark.read.parquet(self.p("staging", "ipeds"))

    def clean_scorecard(self) -> DataFrame:
        """Rows of the Scorecard cleaning: deliveries with a data year, rows with a federal aid id."""
        return self.staged_scorecard().where(F.col("year").isNotNull() & F.col("opeid").isNotNull()) \
            .select(*CL.SCORECARD_OUT)

    def clean_ipeds(self) -> DataFrame:
        """Rows of the IPEDS cleaning: files with a data year, rows with both ids."""
        keep = F.col("year").isNotNull() & F.col("unitid").isNotNull() & F.col("opeid").isNotNull()
        return self.staged_ipeds().where(keep).select(*CL.IPEDS_OUT)


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

def delivery_list(extract: DataFrame, lines: DataFrame) -> DataFrame:
    """Ordered deliveries: a Scorecard delivery is one file at one arrival, an IPEDS delivery
    every shard file of one arrival. Ordered by arrival, Scorecard first on ties, then file."""
    sc = (
        extract.groupBy("source_file", "arrived_at")
        .agg(F.count_distinct("line_no").alias("lines"))
        .select(F.lit("scorecard").alias("feed"), "arrived_at", "source_file",
                C.year_from_academic_name("source_file").alias("data_year"), "lines")
    )
    ip = (
        lines.where(F.col("line_no") > 1)
        .groupBy("arrived_at")
        .agg(F.count_distinct("source_file", "line_no").alias("lines"),
             F.min("source_file").alias("source_file"),
             F.min(C.year_from_calendar_name("source_file")).alias("data_year"))
        .select(F.lit("ipeds").alias("feed"), "arrived_at", "source_file", "data_year", "lines")
    )
    both = sc.unionByName(ip).withColumn(
        "_rank", F.when(F.col("feed") == "scorecard", 0).otherwise(1))
    # The delivery list holds one row per landed delivery: small by construction.
    w = Window.orderBy("arrived_at", "_rank", "source_file")
    return both.withColumn("delivery", F.row_number().over(w).cast("int")).select(
        "feed", "arrived_at", "source_file", F.col("data_year").cast("int"), F.col("lines").cast("bigint"),
        "delivery")


def _delivery_keys(deliveries: DataFrame, feed: str) -> DataFrame:
    d = deliveries.where(F.col("feed") == feed)
    if feed == "scorecard":
        return d.select("delivery", "source_file", "arrived_at")
    return d.select("delivery", "arrived_at")


class ChangedDeliveries(ValueError):
    """Raised when landed deliveries do not extend those already staged, so applying only new ones would lose rows."""


def _require_extension(before: list, listed: list) -> None:
    """The staged deliveries must still lead the landed ones, each with as many lines as when it was staged."""
    if len(before) > len(listed):
        raise ChangedDeliveries(f"{len(before)} deliveries are staged but only {len(listed)} are landed")
    for old, now in zip(before, listed):
        if any(old[c] != now[c] for c in ("feed", "arrived_at", "source_file")):
            raise ChangedDeliveries(f"{now['source_file']} landed with an arrival before deliveries already staged")
        if old["lines"] != now["lines"]:
            raise ChangedDeliveries(f"{now['source_file']}, arrived {now['arrived_at']}, had {old['lines']} lines "
                                    f"when it was staged and has {now['lines']} now")


def _appended(before: list, landed: list) -> list:
    """The staged deliveries followed by those of new files, which must all come later: none may add to a staged one."""
    def place(d) -> tuple:
        # An IPEDS delivery is every file of one arrival, whatever their names.
        return d["arrived_at"], d["feed"] == "ipeds", "" if d["feed"] == "ipeds" else d["source_file"]

    if before and landed and place(landed[0]) <= place(before[-1]):
        raise ChangedDeliveries(f"{landed[0]['source_file']}, arrived {landed[0]['arrived_at']}, landed after it or "
                                "later deliveries were staged")
    return before + [Row(**{**d.asDict(), "delivery": len(before) + d["delivery"]}) for d in landed]


def _scorecard_staging(extract: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Cleaned rows of the given deliveries with the results of every row-local check."""
    keys = F.broadcast(_delivery_keys(deliveries, "scorecard"))
    landed = extract.join(keys.drop("delivery"), ["source_file", "arrived_at"], "left_semi")
    sc = CL.scorecard_staged(landed).join(keys, ["source_file", "arrived_at"])
    checks = sc.select(
        "*",
        Q.scorecard_row_rules(sc).alias("row_rules"),
        Q.domain_entries().alias("domain_bad"),
        Q.scorecard_bounds_entries().alias("bounds_bad"),
        Q.required_entries().alias("required_bad"),
        CL.sat_parts_present().alias("parts_present"),
    )
    return CL.finish_scorecard(
        checks,
        carry=("row_rules", "domain_bad", "bounds_bad", "required_bad", "parts_present", "null_causes", "delivery"))


def _listed(wh: Warehouse) -> list:
    """Staged deliveries in order, one driver-side row each."""
    return wh.deliveries().orderBy("delivery").collect() if _exists(wh.spark, wh.p("deliveries")) else []


def stage(wh: Warehouse, extract: DataFrame, lines: DataFrame, complete: bool = True) -> list:
    """Clean the deliveries not staged yet and store them partitioned by delivery.

    Returns the ordered delivery list as driver-side rows (one per delivery).
    The tables hold all landed rows, or with ``complete=False`` only those of
    files not read before. Deliveries land in arrival order, so new ones
    extend the list; only their rows are cleaned. Anything else, such as
    lines that landed after their delivery was staged, stops the job with
    ``ChangedDeliveries``.
    """
    spark = wh.spark
    absent = [c for c in S.SCORECARD_COLUMNS if c not in extract.columns]
    if absent:
        raise ValueError(f"Scorecard deliveries lack wanted columns: {', '.join(absent)}")
    listed = delivery_list(extract, lines).orderBy("delivery").collect()
    before = _listed(wh)
    if complete:
        _require_extension(before, listed)
    else:
        listed = _appended(before, listed)
    new = listed[len(before):]
    if not new:
        return listed
    first_new = min(d["arrived_at"] for d in new)
    # One row per new delivery, so broadcasting the keys is bounded by the number of deliveries.
    keys = spark.createDataFrame([r.asDict() for r in new], schema=_delivery_schema())

    sc_final = _scorecard_staging(extract.where(F.col("arrived_at") >= F.lit(first_new)), keys)

    ip_new = lines.where(F.col("arrived_at") >= F.lit(first_new)).join(
        F.broadcast(_delivery_keys(keys, "ipeds").select("arrived_at")), ["arrived_at"], "left_semi")
    ip = CL.ipeds_staged(ip_new).join(F.broadcast(_delivery_keys(keys, "ipeds")), ["arrived_at"])
    ip_final = ip.select(*CL.IPEDS_OUT, Q.ipeds_row_rules(ip).alias("row_rules"),
                         Q.ipeds_bounds_entries().alias("bounds_bad"), Q.required_entries().alias("required_bad"),
                         "null_causes", "delivery")
    _write_all([(sc_final, wh.p("staging", "scorecard"), ["delivery"]),
                (ip_final, wh.p("staging", "ipeds"), ["delivery"])])
    # Written last: a stop before this point re-stages the same deliveries, replacing their partitions.
    spark.createDataFrame([r.asDict() for r in listed], schema=_delivery_schema()) \
        .write.mode("overwrite").parquet(wh.p("deliveries"))
    return listed


def _delivery_schema():
    return S.struct_of({"feed": "string", "arrived_at": "timestamp", "source_file": "string",
                        "data_year": "int", "lines": "bigint", "delivery": "int"})


# ---------------------------------------------------------------------------
# Applying one delivery
# ---------------------------------------------------------------------------

def _write_all(writes: list[tuple]) -> None:
    """Run independent writes of one delivery as concurrent Spark jobs.

    They read frames persisted just before, so running them side by side
    only overlaps job scheduling and file commits; any failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        for f in [pool.submit(_write, *w) for w in writes]:
            f.result()


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def _progress_row(wh: Warehouse, values: dict) -> None:
    row = {n: values.get(n) for n in PROGRESS_SCHEMA.names}
    df = wh.spark.createDataFrame([row], PROGRESS_SCHEMA)
    df.write.mode("overwrite").parquet(wh.p("progress", f"delivery={values['delivery']}"))


def _quarantine_rows(df: DataFrame, feed: str, target: str, rule) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), *S.LINEAGE, F.lit(target).alias("target_table"),
                     (rule if not isinstance(rule, str) else F.lit(rule)).alias("rule"))


def _store_buckets(wh: Warehouse, merged: DataFrame, n: int, prev, touched: list[int]) -> list[int]:
    """Write the merged buckets as delivery ``n``'s; returns which delivery now holds each bucket."""
    # One file per bucket. A stop leaves a folder without a progress row, which the next attempt replaces.
    merged.select(*S.INSTITUTION_COLUMNS, _bucket().alias("bucket")).repartition("bucket") \
        .write.mode("overwrite").partitionBy("bucket").parquet(wh.p("institution", f"v={n}"))
    held = list(prev["buckets"]) if prev else [0] * BUCKETS
    return [n if b in touched else v for b, v in enumerate(held)]


def _bucket() -> Column:
    return F.pmod(F.xxhash64("unitid"), F.lit(BUCKETS)).cast("int")


def _touched(accepted: DataFrame) -> list[int]:
    """Buckets that hold campuses of the accepted rows: at most ``BUCKETS`` numbers."""
    return [r[0] for r in accepted.select(_bucket()).distinct().collect()]


def _history_rows(merged: DataFrame, arrived_at: dt.datetime, delivery: int) -> DataFrame:
    return merged.where("_changed").select(
        F.lit(delivery).alias("delivery_seq"), F.lit(arrived_at).cast("timestamp").alias("valid_from"),
        *S.INSTITUTION_COLUMNS)


class RejectedRows(ValueError):
    """Raised in fail-fast mode when a delivery holds rows the warehouse would set aside."""


def _fail_fast(judged: DataFrame, orphans: DataFrame | None, n: int) -> None:
    bad = judged.where(F.size("rules") > 0).select(*S.LINEAGE, "rules").limit(5).collect()
    if bad:
        raise RejectedRows(f"delivery {n}: rows break rules, e.g. {[(r.line_no, r.rules) for r in bad]}")
    if orphans is not None and orphans.limit(1).count():
        raise RejectedRows(f"delivery {n}: fact rows reference federal aid ids the dimension does not hold")


def apply_scorecard(wh: Warehouse, d, prev, on_error: str = "quarantine") -> dict:
    """Merge one Scorecard delivery into the dimension, then append its facts.

    ``on_error='quarantine'`` sets bad rows aside and loads the rest;
    ``'raise'`` checks first and writes nothing when any row would be set aside.
    """
    spark = wh.spark
    n = d["delivery"]
    next_id = prev["next_id"] if prev else 0
    base = dict(delivery=n, feed="scorecard", arrived_at=d["arrived_at"], source_file=d["source_file"],
                data_year=d["data_year"], lines=d["lines"])
    staged = spark.read.parquet(wh.p("staging", "scorecard")).where(F.col("delivery") == n)
    if d["data_year"] is None:
        if on_error == "raise":
            raise RejectedRows(f"{d['source_file']}: the file name carries no data year")
        q = _quarantine_rows(staged, "scorecard", "all", "no_year")
        _write(q, wh.p("quarantine", f"delivery={n}"))
        result = {**base, "status": "rejected", "rows_kept": 0, "rows_inserted": 0, "rows_updated": 0,
                  "rows_rejected": 0, "rows_superseded": 0, "facts_written": 0, "orphans": 0,
                  "next_id": next_id, "buckets": prev["buckets"] if prev else [0] * BUCKETS}
        _progress_row(wh, result)
        return result

    snapshot = wh.snapshot(prev)
    rows = staged.where(F.col("opeid").isNotNull()).drop("delivery").persist(StorageLevel.MEMORY_AND_DISK)
    kept_cols = ["opeid", "line_no", *S.LINEAGE[:2], "unitid", *S.SCORECARD_DIMENSION_COLUMNS, "row_rules"]
    kept = keep_first(rows.select(*dict.fromkeys(kept_cols)), ["opeid"], ["line_no"])
    judged = M.judge_scorecard(snapshot, kept).persist(StorageLevel.MEMORY_AND_DISK)
    if on_error == "raise":
        # Orphans are judged against the snapshot this delivery would leave: a known campus keeps its
        # stored id, so a new id it arrives under is not held.
        would_hold = M.merge_scorecard(snapshot, judged.where(F.size("rules") == 0)).select("opeid")
        _fail_fast(judged, rows.join(would_hold, "opeid", "left_anti"), n)
    judged_obs = Observation(f"judged_{n}")
    accepted = judged.observe(judged_obs, F.count(F.lit(1)).alias("kept"),
                              F.count_if(F.size("rules") > 0).alias("rejected")).where(F.size("rules") == 0)

    touched = _touched(accepted)
    merged = M.merge_scorecard(wh.snapshot(prev, touched), accepted).persist(StorageLevel.MEMORY_AND_DISK)
    obs = Observation(f"merge_{n}")
    buckets = _store_buckets(wh, merged.observe(obs, F.count_if("_inserted").alias("ins"), F.count_if("_updated").alias("upd")),
                             n, prev, touched)
    merge_counts, stats = obs.get, judged_obs.get
    history = (_history_rows(merged, d["arrived_at"], n), wh.p("history", f"delivery={n}"))

    held = wh.snapshot(Row(buckets=buckets)).select("opeid").where(F.col("opeid").isNotNull())
    facts = rows.join(held, "opeid", "left_semi")
    orphans = rows.join(held, "opeid", "left_anti")
    numbered = dense_positions(facts, "source_file", "line_no", "_fact_id", start=next_id) \
        .withColumn("load", F.lit(n)).persist(StorageLevel.MEMORY_AND_DISK)
    facts_written = numbered.count()
    writes = [history]
    for table, (id_col, measures) in S.FACT_TABLES.items():
        out = numbered.select(F.col("_fact_id").alias(id_col), "opeid", "year", *measures, *S.LINEAGE, "load")
        writes.append((out, wh.p("facts", table), ["year", "load"]))
    writes.append((IDS.id_bitmaps(numbered, "opeid"), wh.p("referenced", f"load={n}")))

    missing = staged.where(F.col("opeid").isNull())
    rejected = judged.where(F.size("rules") > 0).select(*S.LINEAGE, F.explode("rules").alias("_rule"))
    oobs = Observation(f"orphans_{n}")
    orphan_rows = orphans.observe(oobs, F.count(F.lit(1)).alias("rows")).select(*S.LINEAGE)
    q = (
        _quarantine_rows(missing, "scorecard", "all", "missing_key")
        .unionByName(_quarantine_rows(rejected, "scorecard", "institution", F.col("_rule")))
        .unionByName(
            orphan_rows.select(F.lit("scorecard").alias("feed"), *S.LINEAGE,
                               F.explode(F.array(*[F.lit(t) for t in S.FACT_NAMES])).alias("target_table"),
                               F.lit("orphan").alias("rule"))
        )
    )
    writes.append((q, wh.p("quarantine", f"delivery={n}")))
    _write_all(writes)
    orphan_count = oobs.get["rows"]
    numbered.unpersist()
    merged.unpersist()
    judged.unpersist()
    rows.unpersist()
    result = {**base, "status": "applied", "rows_kept": stats["kept"], "rows_inserted": merge_counts["ins"],
              "rows_updated": merge_counts["upd"], "rows_rejected": stats["rejected"], "rows_superseded": 0,
              "facts_written": facts_written, "orphans": orphan_count, "next_id": next_id + facts_written,
              "buckets": buckets}
    _progress_row(wh, result)
    return result


def apply_ipeds(wh: Warehouse, d, prev, on_error: str = "quarantine") -> dict:
    """Merge one IPEDS delivery (every shard of one arrival) into the dimension."""
    spark = wh.spark
    n = d["delivery"]
    next_id = prev["next_id"] if prev else 0
    base = dict(delivery=n, feed="ipeds", arrived_at=d["arrived_at"], source_file=d["source_file"],
                data_year=d["data_year"], lines=d["lines"], next_id=next_id,
                facts_written=0, orphans=0)
    staged = spark.read.parquet(wh.p("staging", "ipeds")).where(F.col("delivery") == n).drop("delivery")
    with_year = staged.where(F.col("year").isNotNull())
    rows = with_year.where(F.col("unitid").isNotNull() & F.col("opeid").isNotNull())
    snapshot = wh.snapshot(prev)
    referenced = IDS.held_in(snapshot.select("opeid"), "opeid", wh.referenced(prev))
    kept = M.keep_first_ipeds(rows.select(*CL.IPEDS_OUT, "row_rules"))
    judged = M.judge_ipeds(snapshot, referenced, kept).persist(StorageLevel.MEMORY_AND_DISK)
    if on_error == "raise":
        _fail_fast(judged, None, n)
    judged_obs = Observation(f"judged_{n}")
    accepted = judged.observe(
        judged_obs, F.count(F.lit(1)).alias("kept"), F.sum("_rows").alias("rows"),
        F.count_if(F.size("rules") > 0).alias("rejected"),
    ).where(F.size("rules") == 0)
    load_date = C.load_date(F.lit(d["arrived_at"]).cast("timestamp"))
    touched = _touched(accepted)
    merged = M.merge_ipeds(wh.snapshot(prev, touched), accepted, load_date).persist(StorageLevel.MEMORY_AND_DISK)
    obs = Observation(f"merge_{n}")
    buckets = _store_buckets(wh, merged.observe(obs, F.count_if("_inserted").alias("ins"), F.count_if("_updated").alias("upd")),
                             n, prev, touched)
    merge_counts, stats = obs.get, judged_obs.get

    missing = with_year.where(F.col("unitid").isNull() | F.col("opeid").isNull())
    rejected = judged.where(F.size("rules") > 0).select(*S.LINEAGE, F.explode("rules").alias("_rule"))
    q = _quarantine_rows(missing, "ipeds", "institution", "missing_key").unionByName(
        _quarantine_rows(rejected, "ipeds", "institution", F.col("_rule")))
    _write_all([(q, wh.p("quarantine", f"delivery={n}")),
                (_history_rows(merged, d["arrived_at"], n), wh.p("history", f"delivery={n}"))])
    merged.unpersist()
    judged.unpersist()
    kept_n, rows_n = stats["kept"], stats["rows"] or 0
    result = {**base, "status": "applied", "rows_kept": rows_n, "rows_inserted": merge_counts["ins"],
              "rows_updated": merge_counts["upd"], "rows_rejected": stats["rejected"],
              "rows_superseded": rows_n - kept_n, "buckets": buckets}
    _progress_row(wh, result)
    return result


def branch(wh: Warehouse, path: str) -> Warehouse:
    """A warehouse at ``path`` that goes on from another's dimension, without its facts."""
    new = Warehouse(wh.spark, path)
    last = wh._last_progress()
    if last:
        n = last["delivery"]
        buckets = _store_buckets(new, wh.snapshot(last), n, last, [b for b, v in enumerate(last["buckets"]) if v])
        _write(wh.referenced(last), new.p("referenced", f"load={n}"))
        _progress_row(new, {**last.asDict(), "buckets": buckets})
    return new


def load_scorecard_file(wh: Warehouse, lines: DataFrame, source_file: str | None = None) -> dict:
    """Load one delivered Scorecard CSV file: merge the dimension, then append its facts.

    ``lines`` holds files line by line; the default is the latest that can be
    loaded. A file that lacks a wanted column or whose name has no data year
    raises ``RejectedRows`` before anything is written. Returns the progress row.
    """
    files = IL.header_drift(lines, S.SCORECARD_COLUMNS).withColumn("year", C.year_from_academic_name("source_file")).join(
        lines.groupBy("source_file").agg(F.max("arrived_at").alias("arrived_at")), "source_file")
    if source_file is None:
        files = files.where(F.col("year").isNotNull() & (F.size("missing") == 0)) \
            .orderBy(F.col("arrived_at").desc(), F.col("source_file").desc())
    else:
        files = files.where(F.col("source_file") == source_file)
    file = files.first()
    if file is None:
        raise RejectedRows(f"no such Scorecard file to load: {source_file or 'none is complete and has a data year'}")
    if file["missing"]:
        raise RejectedRows(f"{source_file}: wanted columns are missing: {', '.join(file['missing'])}")
    if file["year"] is None:
        raise RejectedRows(f"{source_file}: the file name carries no data year")
    prev = wh._last_progress()
    landed = CF.scorecard_rows(lines.where(F.col("source_file") == file["source_file"]))
    delivery = {"feed": "scorecard", "arrived_at": file["arrived_at"], "source_file": file["source_file"],
                "data_year": file["year"], "lines": landed.count(), "delivery": prev["delivery"] + 1 if prev else 1}
    with session_settings(wh.spark, LOAD_SETTINGS):
        keys = wh.spark.createDataFrame([delivery], _delivery_schema())
        _write(_scorecard_staging(landed, keys), wh.p("staging", "scorecard"), ["delivery"])
        return apply_scorecard(wh, delivery, prev)


# The loader persists a delivery's intermediate frames and reads them in several writes. Letting
# adaptive execution coalesce their partitions keeps those writes from running one task per
# configured shuffle partition when a delivery is small.
# Cleaning has so many columns that Spark would put it into methods longer than the 8,000 bytes that
# Java compiles; with the limit it splits them.
LOAD_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true", "spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block and restore the caller's values after it."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_pending(wh: Warehouse, extract: DataFrame, lines: DataFrame, stop_after: int | None = None,
                on_error: str = "quarantine") -> int:
    """Apply every landed delivery without a progress row, in arrival order.

    ``stop_after`` applies at most that many deliveries, as a stopped job
    would. ``on_error='raise'`` stops at the first delivery holding a row that
    would be set aside, before that delivery writes anything. Returns how
    many deliveries were applied.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    with session_settings(wh.spark, LOAD_SETTINGS):
        return _apply_pending(wh, stage(wh, extract, lines), stop_after, on_error)


def _apply_pending(wh: Warehouse, listed: list, stop_after: int | None = None, on_error: str = "quarantine") -> int:
    done = {r["delivery"]: r for r in wh.progress().collect()}
    prev = None
    applied = 0
    for d in listed:
        n = d["delivery"]
        if n in done:
            prev = done[n]
            continue
        if stop_after is not None and applied >= stop_after:
            break
        prev = (apply_scorecard if d["feed"] == "scorecard" else apply_ipeds)(wh, d, prev, on_error)
        applied += 1
    return applied


# ---------------------------------------------------------------------------
# One warehouse per landing folder
# ---------------------------------------------------------------------------

# Raise this when cleaning, validation or merging changes what is stored: warehouses are then built anew.
RULES_VERSION = 2


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, size and modification time of every file of the landed feed tables; contents are not read."""
    paths = [tables.table_path(folder, name) for name in ("scorecard_extract", "ipeds_lines")]
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths) \
        .select(F.col("_metadata.file_path").alias("path"), "length", "modificationTime")


def _identity(files: DataFrame) -> str:
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{row[1]}"


def _base(spark: SparkSession, folder: str, root: str | None) -> str:
    """Where the builds of a landing folder's warehouse are kept."""
    key = hashlib.sha256(f"{RULES_VERSION}|{folder.rstrip('/')}".encode()).hexdigest()[:24]
    return f"{(root or warehouse_root(spark)).rstrip('/')}/campuslake/{key}"


def _latest_build(spark: SparkSession, base: str) -> int:
    return spark.read.parquet(f"{base}/log").agg(F.max("build")).first()[0] if _exists(spark, f"{base}/log") else 1


def _log_build(spark: SparkSession, base: str, build: int, identity: str, loaded: bool) -> None:
    spark.createDataFrame([(build, identity, loaded)], "build INT, files STRING, loaded BOOLEAN") \
        .write.mode("append").parquet(f"{base}/log")


def reset_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """Start the folder's warehouse anew: returns it empty, and the next job loads every landed delivery into it.

    No reader goes back to an earlier build. Its files stay, for whoever runs the storage to remove:
    ``superseded_builds`` names them.
    """
    base = _base(spark, folder, root)
    # Named by the time, so that no leftover of a build that never finished is taken up again.
    build = max(_latest_build(spark, base) + 1, int(time.time()))
    _log_build(spark, base, build, "", False)
    return Warehouse(spark, f"{base}/build-{build}")


def superseded_builds(spark: SparkSession, folder: str, root: str | None = None) -> list[str]:
    """Folders of earlier finished builds, which no job reads any more."""
    base = _base(spark, folder, root)
    if not _exists(spark, f"{base}/log"):
        return []
    log = spark.read.parquet(f"{base}/log").where("files <> ''").select("build").distinct()
    latest = _latest_build(spark, base)
    return sorted(f"{base}/build-{r.build}" for r in log.collect() if r.build < latest)


def withdraw(spark: SparkSession, folder: str, feed: str, arrived_at: dt.datetime, root: str | None = None) -> Warehouse:
    """Take a delivery out of the folder's warehouse, as if it had never landed.

    Rows were accepted or set aside by what the delivery left behind, so all others are loaded anew. Later loads
    leave the delivery out, too.
    """
    base = _base(spark, folder, root)
    spark.createDataFrame([(feed, arrived_at)], "feed STRING, arrived_at TIMESTAMP").write.mode("append").parquet(f"{base}/withdrawn")
    reset_warehouse(spark, folder, root)
    return built_warehouse(spark, folder, root)


def _not_withdrawn(rows: DataFrame, base: str, feed: str) -> DataFrame:
    if not _exists(rows.sparkSession, f"{base}/withdrawn"):
        return rows
    # One row per withdrawn delivery.
    withdrawn = rows.sparkSession.read.parquet(f"{base}/withdrawn").where(F.col("feed") == feed).select("arrived_at")
    return rows.join(F.broadcast(withdrawn), "arrived_at", "left_anti").select(*rows.columns)


def _current(spark: SparkSession, folder: str, root: str | None, loaded: bool) -> Warehouse:
    """The folder's warehouse, brought up to date with its landed files.

    New files extend the warehouse: only they are read, their deliveries cleaned
    and applied, and a job stopped part-way goes on from the progress log. Where a
    file read before has changed or gone, or lines landed late, the next build
    starts beside the old one and loads everything. ``log`` records which
    files each finished update covered, so jobs over unchanged files start
    with a file listing only.
    """
    base = _base(spark, folder, root)
    files = landed_files(spark, folder)
    identity = _identity(files)
    latest = _latest_build(spark, base)
    if _exists(spark, f"{base}/log"):
        log = spark.read.parquet(f"{base}/log")
        known = log.where((F.col("build") == latest) & (F.col("files") == identity))
        if not (known.where("loaded") if loaded else known).isEmpty():
            return Warehouse(spark, f"{base}/build-{latest}")
    for build in itertools.count(latest):
        wh = Warehouse(spark, f"{base}/build-{build}")
        extract, lines = tables.scorecard_extract(spark, folder), tables.ipeds_lines(spark, folder)
        complete = not _exists(spark, wh.p("landed"))
        new_files = files
        if not complete:
            seen = spark.read.parquet(wh.p("landed"))
            if not seen.join(files, files.columns, "left_anti").isEmpty():
                continue
            new_files = files.join(seen, files.columns, "left_anti")
            # The names of the files landed since the last update; Spark then opens no other file.
            is_new = F.col("_metadata.file_path").isin([r.path for r in new_files.select("path").collect()])
            extract, lines = extract.where(is_new), lines.where(is_new)
        try:
            if complete or not new_files.isEmpty():
                with session_settings(spark, LOAD_SETTINGS):
                    stage(wh, _not_withdrawn(extract, base, "scorecard"), _not_withdrawn(lines, base, "ipeds"), complete)
                # Written after staging: files of a staging that was stopped count as new again.
                new_files.write.mode("append").parquet(wh.p("landed"))
        except ChangedDeliveries:
            continue
        if loaded:
            with session_settings(spark, LOAD_SETTINGS):
                _apply_pending(wh, _listed(wh))
        _log_build(spark, base, build, identity, loaded)
        return wh


def built_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """The warehouse holding every delivery landed in ``folder``; pending ones are applied first."""
    return _current(spark, folder, root, loaded=True)


def staged_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """The warehouse with every landed delivery cleaned, for jobs that read cleaned rows only."""
    return _current(spark, folder, root, loaded=False)
