"""Exact copies, found by merging sorted runs of text digests.

Each document leaves a record: a 64-bit digest of its text, a SHA-256 that proves
equality, its identifier and a count. Records are dealt into runs by document,
and every run is sorted by digest. Runs then exchange records in rounds. In each
round the runs whose numbers differ in ``BITS`` bits only deal their records out
among themselves by the same bits of the digest, and each merges what it
receives. That is a binomial exchange taken ``BITS`` steps at a time: after the
last round, the digest alone decides the run.

Every merge joins equal records, so however many copies a text has, a run never
sends more than one record of it. The way back uses this too: groups reach
their documents through the first runs, so a text that makes up a third of all
documents is spread over all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a run's number that one round settles, so 2 ** BITS runs exchange records at a time.
BITS = 4
TEXT = ["digest", "proof"]


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join equal neighbours: the last identifier stays and counts are added. Only the last record is held back."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        same = np.ones(len(table) - 1, bool)
        for name in ("run", *TEXT):
            column = table[name].combine_chunks()
            same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts, ends = np.flatnonzero(np.r_[True, ~same]), np.flatnonzero(np.r_[~same, True])
        counts = pa.array(np.add.reduceat(table["n"].to_numpy(), starts))
        merged = table.take(pa.array(ends)).set_column(table.schema.get_field_index("n"), table.field("n"), counts)
        yield from merged.slice(0, len(merged) - 1).to_batches()
        held = merged.slice(len(merged) - 1).to_batches()
    yield from held


def _merged(records: DataFrame, largest: bool) -> DataFrame:
    """Each run of ``records``, sorted by digest, with one record per text."""
    last = F.col("doc_id").asc_nulls_first() if largest else F.col("doc_id").desc_nulls_first()
    return records.repartition("run").sortWithinPartitions("run", *TEXT, last).mapInArrow(_merge, records.schema)


def records(docs: DataFrame) -> DataFrame:
    """What is known of every document without its text: doc_id, ``who`` (its hash), digest, proof. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64("doc_id").alias("who"), F.xxhash64(text).alias("digest"),
                       F.unhex(F.sha2(text, 256)).alias("proof"))


def copy_groups(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Tell for every document which one of its copies stays.

    ``docs`` has doc_id, of any type that can be ordered, and text; equal texts are copies, and a null text counts
    as empty. Returns one row per row of ``docs``: doc_id, who, digest, proof, keep_id (the largest or smallest
    identifier of the text; null only where no copy has one) and group_size (rows with that text). No documents
    give no rows.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(2, math.ceil(math.log2(max(partitions, 2)) / BITS))
    # Stored, since the way back needs them again and reading texts is the dearest step.
    rows = records(docs).withColumn("run", F.pmod("who", F.lit(1 << BITS * rounds))).checkpoint()
    first = _merged(rows.select("run", *TEXT, "doc_id", F.lit(1).cast("long").alias("n")), keep == "largest").checkpoint()
    merged = first
    for settled in range(BITS, BITS * rounds + 1, BITS):
        low = F.lit((1 << settled) - 1)
        run = F.col("digest").bitwiseAND(low).bitwiseOR(F.col("run").bitwiseAND(F.bitwise_not(low)))
        merged = _merged(merged.withColumn("run", run), keep == "largest")
    groups = merged.where("n > 1").select(*TEXT, F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"))
    known = first.select("run", *TEXT).join(groups, TEXT).withColumn("copied", F.lit(True))
    return rows.join(known, ["run", *TEXT], "left").select(
        "doc_id", "who", *TEXT, F.when(F.col("copied"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))


def without_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Keep one document of each text, with all its columns; rows equal in doc_id and text count as copies, too."""
    stays = copy_groups(docs, keep).where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("who", *TEXT).distinct()
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.xxhash64("row.doc_id").alias("who"), F.xxhash64(text).alias("digest"), F.unhex(F.sha2(text, 256)).alias("proof"))
    return rows.join(stays, ["who", *TEXT], "left_semi").dropDuplicates(["who", *TEXT]).select("row.*")


def copy_report(docs: DataFrame) -> DataFrame:
    """Every document with the copy that stays for it, the number of copies and the SHA-256 of its text."""
    return copy_groups(docs).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                                    F.lower(F.hex("proof")).alias("text_sha256"))
