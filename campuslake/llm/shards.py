"""Shuffling documents into training shards with two passes over the data.

Pass one scatters records by seeded hashes: a document's id names its shard,
and a second hash one of the shard's buckets, each small enough for one task's
memory. Pass two loads a bucket, puts it in random order by Fisher-Yates and
writes it. Nothing depends on how Spark split the input, so a task run again
after a lost executor gives the same records in the same order.

The shard follows from the id and the number of shards alone. With one more
shard, documents move only into the new one.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 8
SEED = 17
#: Text bytes that a bucket holds on average.
BUCKET_BYTES = 8 << 20


def jump_hash(key: np.ndarray, shards: int) -> np.ndarray:
    """Consistent hash of 64-bit keys to 0 .. shards - 1: each key jumps on to the next shard count at which it moves.

    For programs without Spark that look up a document's shard; ``shard_of`` is the same for columns.
    """
    key = key.astype(np.uint64)
    shard, after = np.full(len(key), -1, np.int64), np.zeros(len(key), np.int64)
    moving = np.arange(len(key))
    while len(moving):
        shard[moving] = after[moving]
        key[moving] = key[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (key[moving] >> np.uint64(33)).astype(np.float64) + 1
        after[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[after[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """``jump_hash`` of a column of 64-bit keys as Spark expressions, so that rows need not pass through Python."""
    def unsigned(number: Column) -> Column:
        return F.pmod(number, F.lit(Decimal(2**64))).cast("decimal(20,0)")

    def jump(last: Column, _: Column) -> Column:
        # Decimals hold the whole product, which a long would not.
        drawn = unsigned(last["key"] * F.lit(Decimal(2862933555777941757)) + F.lit(Decimal(1)))
        draw = F.floor(drawn / F.lit(Decimal(2**33))).cast("double") + 1
        after = F.floor((last["after"] + 1) * (F.lit(2.0**31) / draw)).cast("long")
        return F.when(last["after"] < shards, F.struct(drawn.alias("key"), last["after"].alias("shard"), after.alias("after"))).otherwise(last)

    start = F.struct(unsigned(key.cast("decimal(20,0)")).alias("key"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("after"))
    # Each jump leads to a higher shard, so there are at most as many as shards.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)["shard"].cast("int")


def _document_shard(shards: int) -> Column:
    return shard_of(F.xxhash64(F.lit(SEED), "doc_id"), shards)


def _shuffle_bucket(bucket: pa.Table) -> pa.Table:
    """Fisher-Yates over one bucket; records are put in order of their keys first, so the outcome is fixed."""
    ranked = np.argsort(bucket["key"].to_numpy(), kind="stable")
    seed = [SEED, bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()]
    order = ranked[np.random.default_rng(seed).permutation(len(ranked))]
    slots = pa.array(np.arange(len(order)) + bucket["offset"][0].as_py(), pa.int64())
    return bucket.select(["row", "shard"]).take(pa.array(order)).append_column("slot", slots)


def shuffled(docs: DataFrame, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The documents in shuffled order: their columns, ``shard`` and ``slot``, the place in the shard from 0.

    Needs doc_id and text. Columns named shard or slot are replaced. Rows
    without an id share a shard; rows repeated in id and text share a bucket.
    A null text counts no bytes; an empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // (bucket_bytes * shards)) or 1
    key = F.xxhash64("doc_id", "text")
    placed = docs.select(F.struct("*").alias("row"), key.alias("key"), _document_shard(shards).alias("shard"),
                         F.pmod(F.xxhash64(key, F.lit(SEED)), F.lit(buckets)).alias("bucket"))
    counts = placed.groupBy("shard", "bucket").count()
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    scattered = placed.join(offsets, ["shard", "bucket"]).select("row", "key", "shard", "bucket", "offset")
    schema = scattered.select("row", "shard", F.lit(0).cast("long").alias("slot")).schema
    return scattered.groupBy("shard", "bucket").applyInArrow(_shuffle_bucket, schema).select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write shuffled documents to ``path``, a folder per shard; each bucket's records lie together, in order of slot."""
    shuffled(docs, shards, bucket_bytes).write.partitionBy("shard").parquet(path)


def shard_report(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: shard and slot, with its size, a checksum of its text and its shard if one were added."""
    placed = shuffled(docs.select("doc_id", "text"), shards)
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", _document_shard(shards + 1).alias("grown_shard"))
