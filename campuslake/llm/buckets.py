"""Comparing rows that share a bucket, in pieces of bounded size.

Similarity joins put rows into buckets and compare rows of one bucket. A few
buckets can hold a large share of all rows, so a bucket above ``size`` rows is
dealt into parts and every two parts are compared in a group of their own:
each pair of rows still meets, while no task holds a whole hot bucket.

Groups return a spanning forest, never all pairs: connected components need
no more, and a group of n copies gives at most n links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_groups(rows: DataFrame, keys: list[str], member: str, size: int = 1024) -> DataFrame:
    """Deal the rows of each bucket (``keys``) into groups of about ``2 * size`` rows at most.

    Adds ``group``; rows alone in their bucket are left out. Parts are dealt by
    the hash of ``member``, so rows equal in it meet in every group.
    """
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    part = F.pmod(F.xxhash64(member), F.col("parts"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("part")))
    return (
        rows.join(parts, keys).withColumn("part", part).withColumn("other", F.explode(others))
        .withColumn("group", F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other")))
        .drop(*keys, "parts", "part", "other")
        .repartition("group").sortWithinPartitions("group")
    )


def in_company(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (key, node) sorted by both, those whose key several nodes have, each once. Only the last row is held back."""
    keys = nodes = np.zeros(0, np.int64)
    met = False
    for batch in batches:
        keys, nodes = np.r_[keys, batch.column("key").to_numpy()], np.r_[nodes, batch.column("node").to_numpy()]
        if not len(keys):
            continue
        new = np.r_[True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])]
        keys, nodes = keys[new], nodes[new]
        equal = keys[1:] == keys[:-1]
        kept = np.r_[met, equal] | np.r_[equal, False]
        yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][kept[:-1]]), pa.array(nodes[:-1][kept[:-1]])], ["key", "node"])
        keys, nodes, met = keys[-1:], nodes[-1:], bool(kept[-1])
    if met:
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes)], ["key", "node"])


def whole_groups(batches: Iterable[pa.RecordBatch], rows: int = 200_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows, cut only where ``group`` changes; the input is sorted by ``group``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        table = pa.Table.from_batches(held)
        groups = table["group"].to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels ``root`` (the smallest row of each) after linking rows ``a`` with rows ``b``."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root


def linked_rows(groups: np.ndarray, find) -> np.ndarray:
    """Label every row with the smallest row of its group that a chain of links reaches.

    ``find(rows, steps)`` compares rows with those ``step`` places further in
    the same group, for each step, and returns two arrays of linked rows. Steps
    double from round to round, and a group whose rows are all connected by
    then is left out of the next round: no comparison there can add anything.
    """
    rows = np.arange(len(groups))
    root, step = rows.copy(), 1
    while len(rows):
        starts = np.flatnonzero(np.r_[True, groups[rows][1:] != groups[rows][:-1]])
        sizes = np.diff(np.r_[starts, len(rows)])
        labels = root[rows]
        open_ = (sizes > step) & (np.minimum.reduceat(labels, starts) != np.maximum.reduceat(labels, starts))
        rows = rows[np.repeat(open_, sizes)]
        if len(rows):
            root = joined(root, *find(rows, range(step, min(2 * step, int(sizes[open_].max())))))
        step *= 2
    return root
