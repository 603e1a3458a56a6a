"""Keeping the warehouse current as deliveries land.

Two ways to run the loader continuously:

* ``incremental_load`` is a restartable batch job: every run applies the
  landed deliveries that have no progress row yet, in arrival order, and
  can be stopped after any delivery. The progress log is the only state.
* ``run_trend_stream`` is a Structured Streaming job over landing folders:
  each micro-batch applies the deliveries it completed and folds their new
  tuition and loan rows into a per-(id, year) aggregate state, from which
  the yearly trend is read. No watermark applies: a late revision of an
  earlier year simply adds to that year's keys. A restarted stream resumes
  from its checkpoint, and a re-run micro-batch finds its deliveries
  already in the progress log, so nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campuslake import schemas as S
from campuslake.plans import reports as R
from campuslake.plans import warehouse as WH
from campuslake.sources import tables as T

STATE_TYPES = {"opeid": "bigint", "year": "int", "nt": "bigint", "st": "bigint", "ct": "bigint",
               "nl": "bigint", "cl": "bigint", "sl": "double"}


def incremental_load(wh: WH.Warehouse, extract: DataFrame, lines: DataFrame,
                     stop_after: int | None = None) -> int:
    """Apply the pending deliveries (at most ``stop_after``); returns how many were applied."""
    return WH.run_pending(wh, extract, lines, stop_after=stop_after)


def delivery_status(wh: WH.Warehouse) -> DataFrame:
    """One row per applied delivery: feed, arrival, 'applied' or 'rejected' (no data year), distinct lines."""
    return wh.progress().select("feed", "arrived_at", "status", "lines").orderBy("arrived_at", "feed")


def incremental_load_restart(spark: SparkSession, folder: str, stops: tuple[int, ...] = (4, 3),
                             path: str | None = None) -> DataFrame:
    """Load every landed delivery in runs that stop after ``stops`` deliveries each, then a final run.

    Each run starts from nothing but the progress log, as a restarted job
    would; the warehouse left behind equals one uninterrupted build.
    """
    path = path or f"{WH.warehouse_root(spark)}/campuslake/incremental-{uuid.uuid4().hex[:12]}"
    wh = WH.Warehouse(spark, path)
    for stop in (*stops, None):
        incremental_load(wh, T.scorecard_extract(spark, folder), T.ipeds_lines(spark, folder), stop)
    return delivery_status(wh)


# ---------------------------------------------------------------------------
# Trend state
# ---------------------------------------------------------------------------

def trend_increment(tuition: DataFrame, loan: DataFrame) -> DataFrame:
    """Per (id, year): counts and sums of new tuition and loan rows, the additive trend state."""
    t = tuition.groupBy("opeid", "year").agg(
        F.count(F.lit(1)).alias("nt"), F.sum("tuitionfee_in").alias("st"), F.count("tuitionfee_in").alias("ct"))
    ln = loan.groupBy("opeid", "year").agg(
        F.count(F.lit(1)).alias("nl"), F.count("dbrr5_fed_ug_rt").alias("cl"), F.sum("dbrr5_fed_ug_rt").alias("sl"))
    return t.join(ln, ["opeid", "year"], "full_outer")


def merge_state(state: DataFrame, inc: DataFrame) -> DataFrame:
    """Add an increment to the state key by key."""
    j = state.alias("s").join(inc.alias("i"), ["opeid", "year"], "full_outer")
    cols = [F.col("opeid"), F.col("year")]
    for c, t in STATE_TYPES.items():
        if c in ("opeid", "year"):
            continue
        zero = F.lit(0.0) if t == "double" else F.lit(0)
        total = F.coalesce(F.col(f"s.{c}"), zero) + F.coalesce(F.col(f"i.{c}"), zero)
        cols.append(total.cast(t).alias(c))
    return j.select(*cols)


def trend_from_state(state: DataFrame) -> DataFrame:
    """The yearly trend from the per-key state: identical to ``reports.yearly_trend`` over the same rows."""
    nl = F.greatest(F.col("nl"), F.lit(1))
    keys = state.where(F.col("nt") > 0).select(
        "opeid", "year",
        (F.col("ct") * nl).alias("in_pairs"), (F.col("st") * nl).alias("sum_in"),
        (F.col("nt") * F.col("cl")).alias("rate_pairs"), (F.col("nt") * F.col("sl")).alias("sum_rate"))
    return R.yearly_trend_from_keys(keys)


class TrendStream:
    """Applies landed deliveries per micro-batch and maintains the trend state under ``path``."""

    def __init__(self, spark: SparkSession, landing_scorecard: str, landing_ipeds: str, path: str):
        self.spark = spark
        self.landing_scorecard = landing_scorecard
        self.landing_ipeds = landing_ipeds
        self.wh = WH.Warehouse(spark, f"{path}/warehouse")
        self.state_path = f"{path}/trend_state"

    def state(self) -> DataFrame:
        v = self._folded()
        if not v:
            return self.spark.createDataFrame([], S.struct_of(STATE_TYPES))
        return self.spark.read.parquet(f"{self.state_path}/v={v}")

    def _folded(self) -> int:
        if not WH._exists(self.spark, f"{self.state_path}/_folded"):
            return 0
        return self.spark.read.parquet(f"{self.state_path}/_folded").agg(F.max("v")).collect()[0][0] or 0

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: apply every landed delivery still pending, then fold their facts in."""
        if batch.limit(1).count() == 0:
            return
        spark = self.spark
        extract = spark.read.schema(S.SCORECARD_EXTRACT_SCHEMA).parquet(self.landing_scorecard)
        lines = spark.read.schema(S.IPEDS_LINES_SCHEMA).parquet(self.landing_ipeds)
        WH.run_pending(self.wh, extract, lines)
        folded = self._folded()
        applied = [r["delivery"] for r in self.wh.progress()
                   .where((F.col("feed") == "scorecard") & (F.col("status") == "applied")
                          & (F.col("delivery") > folded)).orderBy("delivery").collect()]
        if not applied:
            return
        state = self.state()
        t = spark.read.parquet(self.wh.p("facts", "tuition")).where(F.col("load").isin(applied))
        ln = spark.read.parquet(self.wh.p("facts", "loan")).where(F.col("load").isin(applied))
        new_state = merge_state(state, trend_increment(t, ln))
        last = max(applied)
        new_state.write.mode("overwrite").parquet(f"{self.state_path}/v={last}")
        spark.createDataFrame([(last,)], "v INT").write.mode("append").parquet(f"{self.state_path}/_folded")

    def trend(self) -> DataFrame:
        return trend_from_state(self.state())


def run_trend_stream(spark: SparkSession, landing_scorecard: str, landing_ipeds: str, path: str,
                     available_now: bool = True) -> tuple[TrendStream, StreamingQuery]:
    """Start the stream over both landing folders; with ``available_now`` it stops when caught up."""
    job = TrendStream(spark, landing_scorecard, landing_ipeds, path)
    sc = spark.readStream.schema(S.SCORECARD_EXTRACT_SCHEMA).parquet(landing_scorecard) \
        .select(F.lit("scorecard").alias("feed"), "source_file", "arrived_at")
    ip = spark.readStream.schema(S.IPEDS_LINES_SCHEMA).parquet(landing_ipeds) \
        .select(F.lit("ipeds").alias("feed"), "source_file", "arrived_at")
    writer = sc.unionByName(ip).writeStream.foreachBatch(job.process) \
        .option("checkpointLocation", f"{path}/stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return job, writer.start()
