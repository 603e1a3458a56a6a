"""The trie of shared conversation beginnings.

Each sequence of first turns is a node, and its members are the conversations
that start with it. A sequence is known by a digest: a sum of hashes, one per
turn, of the turn's place, role and text. Sums grow along a conversation, however long, in slices.

Most conversations soon leave all others. A count-min sketch of the digests
proves this: where any of its counters of a digest stands at one, no other
conversation has that beginning. Such nodes are put out where they are. Only
beginnings that may be shared go through a shuffle and are grouped exactly, so a
sketch that is too small costs time, never a result.

Sums over a node's subtree are sums over its members: every node is counted by
its smallest member alone, and a running total from a conversation's end says
what lies below each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campuslake.operators.running import running_total

#: Counters that each digest has, and the most counters a row of the sketch may have (a bit each, sent to all tasks).
ROWS, MOST_COUNTERS = 2, 1 << 27
#: Turns, or identifiers, that one task takes of a conversation or node at a time.
SLICE = 1 << 16


def _along(turns: DataFrame, values: dict[str, Column], from_end: bool = False) -> DataFrame:
    """Replace columns by running totals over each conversation, in order of depth or from its end."""
    order = -F.col("depth") if from_end else F.col("depth")
    turns = turns.withColumns(values).withColumn("slice", F.floor(order / SLICE))
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = turns.groupBy("conv_id", "slice").agg(*[F.sum(v).alias(f"sum_{v}") for v in values])
    offsets = sums.select("conv_id", "slice", *[F.coalesce(F.sum(f"sum_{v}").over(before), F.lit(0)).alias(f"before_{v}") for v in values])
    kind = {v: turns.schema[v].dataType for v in values}
    return turns.join(offsets, ["conv_id", "slice"]).withColumns(
        {v: (F.col(f"before_{v}") + F.sum(v).over(within)).cast(kind[v]) for v in values}).drop("slice", *[f"before_{v}" for v in values])


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included: (conv_id, depth, key, above, words, last).

    ``key`` is the digest of the first ``depth`` turns and ``above`` that of one turn less; ``last`` marks the whole conversation.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    slim = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.hash(role, text).alias("b"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = running_total(slim, ["conv_id"], F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-1 << 62)),
                           [F.col("turn").asc_nulls_first(), "a", "b"], F.lit(1), "depth").drop("turn")
    # 96 bits of hash in one number: sums of them fit for a thousand million turns.
    digest = F.xxhash64("depth", "a", "b").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.hash("depth", "b", "a").cast("decimal(10,0)")
    summed = _along(placed.withColumn("own", digest.cast("decimal(38,0)")), {"key": F.col("own")})
    turned = summed.select("conv_id", "depth", "key", (F.col("key") - F.col("own")).cast("decimal(38,0)").alias("above"), "words")
    length = turned.groupBy("conv_id").agg(F.max("depth").alias("length"))
    empty = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("decimal(38,0)").alias("key"), F.lit(None).cast("decimal(38,0)").alias("above"), F.lit(0).cast("long").alias("words"))
    return turned.unionByName(empty).join(length, "conv_id", "left").withColumn(
        "last", F.col("depth") == F.coalesce("length", F.lit(0))).drop("length")


def _counters(key: str, width: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(row)), F.lit(width)) + row * width for row in range(ROWS)]


def screened(starts: DataFrame) -> DataFrame:
    """Add ``shared`` and ``above_shared``: false only where no second conversation has ``key`` or ``above``."""
    width = min(MOST_COUNTERS, max(1 << 15, 1 << (4 * starts.count()).bit_length()))
    counters = starts.select(F.explode(F.array(*_counters("key", width))).alias("counter")).groupBy("counter").count()
    # A counter matters only by standing above one, so a bit of each is sent: ROWS * MOST_COUNTERS bits at most.
    above_one = counters.where("count > 1").groupBy(F.shiftright("counter", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("counter") % (1 << 15)).alias("bits")).collect()
    bits = np.zeros((ROWS * width >> 15, 1 << 12), np.uint8)
    for part, found in above_one:
        bits[part] = np.frombuffer(found, np.uint8)
    sent = starts.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @F.pandas_udf("boolean")
    def several(first: pd.Series, second: pd.Series) -> pd.Series:
        at = [c.fillna(0).to_numpy(np.int64) for c in (first, second)]
        return pd.Series(reduce(and_, [(sent.value[c >> 3] >> (c & 7).astype(np.uint8) & 1).astype(bool) for c in at]))

    return starts.withColumn("shared", several(*_counters("key", width))).withColumn(
        "above_shared", F.col("above").isNotNull() & several(*_counters("above", width)))


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's identifiers in ascending order, joined by commas: (key, ends_sha256).

    Pieces are joined side by side and hashed one after the other, so no task holds all identifiers of a node.
    """
    pieces = ends.groupBy("key", F.floor(F.col("conv_id") / SLICE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for next_key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key is not None and next_key != key:
                    done.append((key, sha.hexdigest()))
                sha = sha if next_key == key else hashlib.sha256()
                sha.update((b"," if next_key == key else b"") + ids.encode())
                key = next_key
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.decimal128(38)), pa.array([s for _, s in done], pa.string())], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.decimal128(38)), pa.array([sha.hexdigest()])], ["key", "ends_sha256"])

    return pieces.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(digest, "key decimal(38,0), ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, with what sharing it would save.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of ``turn``, null first, ties in a fixed
    order; a null role or text counts as empty, a turn without a conv_id belongs to none, and other columns are
    ignored. ``conversations`` lists conv_ids that count even without turns. Returns one row per node: conv_id
    (smallest member) and depth name it; parent_conv_id (null at the root), n_convs (members), n_children, n_leaves
    (childless nodes below it, itself included), saved_tokens (words that need not be read again if each node below
    is read once) and ends_sha256 (members that end here). No conversations give no rows.
    """
    turns = turns.where("conv_id IS NOT NULL")
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").where("conv_id IS NOT NULL").unionByName(turns.select("conv_id"))
    starts = screened(beginnings(turns, ids).checkpoint()).checkpoint()
    shared, alone = starts.where("shared"), starts.where("NOT shared")

    nodes = shared.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"),
                                      F.first("depth").alias("depth"), F.first("above").alias("above"),
                                      F.first("above_shared").alias("above_shared")).checkpoint()
    # A node is counted at the turn of its smallest member, which its conv_id and depth name.
    counted = nodes.select("conv_id", "depth", F.lit(True).alias("first"), (F.col("n_convs") == F.col("n_ends")).alias("leaf"))
    first, leaf = F.coalesce("first", F.lit(False)), F.coalesce("leaf", F.lit(False))
    below = _along(shared.join(counted, ["conv_id", "depth"], "left"), {
        "saved": F.when(first, 0).otherwise(F.col("words")).cast("long"),
        "uncounted": (F.col("last") & ~leaf).cast("long"),
    }, from_end=True).groupBy("key").agg(F.sum("saved").alias("saved_tokens"), F.sum("uncounted").alias("uncounted"))

    tails = alone.select("key", "conv_id", "depth", "above", "above_shared", "last")
    children = nodes.select("above").unionByName(tails.where("above_shared").select("above")).groupBy(F.col("above").alias("key")).agg(
        F.count(F.lit(1)).alias("n_children"))
    none = F.lit(hashlib.sha256().hexdigest())
    grouped = nodes.join(below, "key").join(children, "key", "left").join(_hashed_ids(shared.where("last").select("key", "conv_id")), "key", "left").select(
        "conv_id", "depth", "above", F.lit(True).alias("look_up"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("n_convs") - F.col("uncounted")).alias("n_leaves"), "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
    one = F.lit(1).cast("long")
    local = tails.select(
        "conv_id", "depth", "above", F.col("above_shared").alias("look_up"), one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256"))
    # A parent that was not grouped has one member: the node's own conversation. The sketch may also have had a node
    # grouped that nobody shares, so grouped nodes can have such parents, too.
    parents = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent"))
    own = F.when(F.col("depth") > 0, F.col("conv_id"))
    found = grouped.unionByName(local.where("look_up")).join(parents, "above", "left").withColumn("parent", F.coalesce("parent", own))
    return found.unionByName(local.where("NOT look_up").withColumn("parent", own)).select(
        F.col("conv_id").cast("long"), F.col("depth").cast("long"), F.col("parent").cast("long").alias("parent_conv_id"), "n_convs",
        F.col("n_children").cast("long"), "n_leaves", "saved_tokens", "ends_sha256")
