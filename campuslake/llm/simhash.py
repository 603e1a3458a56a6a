"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set where more than half of the hashes of
the document's word shingles have it set. Documents whose fingerprints differ
in few bits are linked, and linked documents form one component.

Candidates come from blocks: 64 bits are cut into ``radius + 2`` blocks, and
two fingerprints within ``radius`` bits agree on at least two whole blocks.
Each pair of blocks is a bucket key. Within a bucket, fingerprints are compared
bit-sliced: one bit of 64 rows lies in one machine word, differences are added
up by carry-save counters for 64 pairs at once, and words in which every pair
has passed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campuslake.llm.buckets import comparison_groups, linked_rows, whole_groups
from campuslake.operators.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: A-Z lower-cased, words split at ASCII white space, shingles counted as
    often as they occur. Fewer words than a shingle make one shingle; no words give 0."""
    parts = text.lower().split() if text else []
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(parts) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace column ``text`` with its ``fingerprint`` (a signed long); other columns stay."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            prints = [simhash(t, words) for t in batch.column(at).cast(pa.binary()).to_pylist()]
            yield batch.set_column(at, "fingerprint", pa.array(prints, pa.int64()))

    schema = docs.select(*[F.lit(0).cast("long").alias("fingerprint") if c == "text" else c for c in docs.columns]).schema
    return docs.mapInArrow(of, schema)


def _planes(prints: np.ndarray, spare: int) -> np.ndarray:
    """Bit planes: row i of the result holds bit i of every fingerprint, 64 to a word, and ``spare`` rows more."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    words = (len(prints) + spare) // 64 + 2
    packed = np.zeros((64, words * 8), np.uint8)
    packed[:, : (len(prints) + 7) // 8] = np.packbits(bits, axis=1, bitorder="little")
    return packed.view(np.uint64)


def pairs_within(groups: np.ndarray, planes: np.ndarray, step: int, radius: int) -> np.ndarray:
    """Rows i whose fingerprint differs from that of row i + ``step``, of the same group, in ``radius`` bits at most."""
    same = np.zeros(-(-len(groups) // 64) * 64, np.uint8)
    same[: len(groups) - step] = groups[step:] == groups[:-step]
    alive = np.packbits(same, bitorder="little").view(np.uint64)
    at = np.flatnonzero(alive)
    alive = alive[at]
    counters = np.zeros((radius.bit_length(), len(at)), np.uint64)
    over = np.zeros(len(at), np.uint64)
    skip, shift = divmod(step, 64)

    def differing(bit: int) -> np.ndarray:
        plane = planes[bit]
        other = plane[at + skip] >> np.uint64(shift)
        if shift:
            other |= plane[at + skip + 1] << np.uint64(64 - shift)
        return plane[at] ^ other

    for bit in range(0, 64, 2):
        x, y = differing(bit), differing(bit + 1)
        half = x ^ y
        carry = (x & y) | (half & counters[0]) if radius else x | y
        if radius:
            counters[0] ^= half
        for level in range(1, len(counters)):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        over |= carry
        if bit % 8 == 6:
            beyond, equal = over, ~np.uint64(0)
            for level in reversed(range(len(counters))):
                if radius >> level & 1:
                    equal = equal & counters[level]
                else:
                    beyond = beyond | (equal & counters[level])
                    equal = equal & ~counters[level]
            alive = alive & ~beyond
            live = alive != 0
            if not live.all():
                at, alive, over, counters = at[live], alive[live], over[live], counters[:, live]
            if not len(at):
                break
    word, bit = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return at[word] * 64 + bit


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (src, dst) between the distinct values of column ``fingerprint``.

    Any two values within ``radius`` bits are connected by the links returned,
    directly or through others.
    """
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for i, m in enumerate(signed)])
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.inline(keys))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            groups, values = table["group"].to_numpy(), table["fingerprint"].to_numpy()

            def find(rows: np.ndarray, steps: range) -> tuple[np.ndarray, np.ndarray]:
                planes = _planes(values[rows], steps.stop)
                left = [pairs_within(groups[rows], planes, step, radius) for step in steps]
                right = np.concatenate([i + step for i, step in zip(left, steps)])
                return rows[np.concatenate(left)], rows[right]

            root = linked_rows(groups, find)
            child = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(values[child]), pa.array(values[root[child]])], ["src", "dst"])

    return comparison_groups(rows, ["band", "bits"], "fingerprint").select("group", "fingerprint") \
        .mapInArrow(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per input row:
    doc_id, row_key (a hash of the row's id and text), fingerprint, component
    (the smallest fingerprint reachable through links) and component_id (the
    smallest doc_id in it).

    Null and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows each give a row. Rows without a doc_id take part but lend no
    id: a component without any id has a null component_id. An empty table
    gives an empty result.
    """
    prints = fingerprints(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text"), words).checkpoint()
    components = connected_components(links(prints, radius)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    first = rooted.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "component").select("doc_id", "row_key", "fingerprint", "component", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint as 16 lowercase hex digits and component_id of every document."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Columns stay as they are. Rows without a doc_id come last in their group;
    of rows repeated in id and text one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = near_duplicates(docs, words, radius).groupBy("component").agg(F.min(order).alias("kept")).select("kept.row_key")
    whole = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    copy = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return whole.join(kept, "row_key", "left_semi").withColumn("copy", copy).where("copy = 1").select("row.*")
