"""Document fingerprints that follow edit distance.

A text is read by a random walk: at step j the walk emits the character under
it and then moves on or stays, as a coin shared by all texts says for that step
and character. Texts a few edits apart fall back into step soon after each edit,
so their walks emit the same characters at most steps: edit distance turns into
Hamming distance.

A fingerprint samples the walk at ``SLOTS`` steps. Steps carry random ranks, and
a slot keeps the emitted character of its lowest-ranked step so far; thus samples
lie evenly over texts of any length, and texts of similar length are sampled at
the same steps. Near copies are found by bands of sampled characters and
verified by the whole fingerprint. Now and then two walks stay apart for long
after a small edit, so near copies are sought with several independent walks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.buckets import comparison_groups, in_company, linked_rows, whole_groups
from campuslake.operators.components import connected_components

SLOTS = 128
SEED = 7
#: Steps whose coins are drawn together.
BLOCK = 4096
#: Codec of texts on their way to their neighbours.
PACKING = "zstd"
#: Characters walked at the same time.
BATCH_CHARS = 6_000_000
#: Walks that near copies are sought with. Each takes the coins of other character classes.
WALKS = 3
#: First bits of a band's key, which hold the number of its walk, and bits used in all. The rest are 0 and hardly take room when shuffled.
WALK_BITS, KEY_BITS = 2, 40
#: Share of equal slots from which two texts are near copies, the bands of all walks together, and the sampled slots of each band.
LIKENESS = 0.8
BANDS, BAND_SLOTS = 21, 6
#: Slots that go along with each band, by one bit each, to tell apart texts that share it by chance.
SKETCH_SLOTS = 96
#: Rows of a band up to which all pairs of sketches are compared.
SKETCHED_ROWS = 64

#: The digit 1 to 15 that stands for each character class in a fingerprint; 0 marks an empty slot.
_DIGITS = np.random.default_rng(SEED).integers(1, 16, 256, np.uint8)


@cache
def _coins(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the steps of a block: a coin per character class, the slot of each step and its rank."""
    rng = np.random.default_rng([SEED, block])
    coins = rng.integers(0, 2, (BLOCK, 256), np.uint8)
    coins[:, 0] = 0
    return coins, rng.integers(0, SLOTS, BLOCK), rng.random(BLOCK)


def fingerprints(texts: list[str], walk: int = 0) -> np.ndarray:
    """Fingerprints of all texts, one row of ``SLOTS`` digits each; a walk ends at the end of its text."""
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    classes = ((codes + walk * (255 // WALKS)) % 255 + 1).astype(np.uint8)
    classes[ends] = 0
    prints = np.zeros((len(texts), SLOTS), np.uint8)
    rows, at = np.arange(len(texts)), np.r_[0, ends[:-1] + 1]
    ranks, step = np.full(SLOTS, np.inf), 0
    while len(rows):
        coins, slots, order = _coins(step // BLOCK)
        for i in range(step % BLOCK, min(step % BLOCK + 256, BLOCK)):
            here = classes[at]
            slot = slots[i]
            if order[i] < ranks[slot]:
                ranks[slot] = order[i]
                prints[rows[here > 0], slot] = _DIGITS[here[here > 0]]
            at += coins[i][here]
        step += 256
        walking = classes[at] > 0
        rows, at = rows[walking], at[walking]
    return prints


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal digits among slots filled in either fingerprint; 1 where both are empty."""
    used = ((a > 0) | (b > 0)).sum(-1)
    return np.where(used, ((a == b) & (a > 0)).sum(-1) / np.maximum(used, 1), 1.0)


def _in_order(docs: DataFrame) -> DataFrame:
    """Documents by descending id in pieces that each end with a copy of the next piece's first document.

    The last piece ends with the very first document. Null ids come last. Pieces follow quantiles of the ids;
    there are a few per shuffle partition, which also bounds the broadcast table of their first ids.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(-F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("place"), F.xxhash64("text").alias("tie"))
    pieces = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.stat.approxQuantile("place", [i / pieces for i in range(1, pieces)], 1 / (4 * pieces))
    splits = [-float("inf"), *sorted({float(c) for c in cuts} or {0.0}), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="at", outputCol="piece").transform(docs.withColumn("at", F.col("place").cast("double")))
    firsts = [tuple(r) for r in placed.groupBy("piece").agg(F.min("place")).orderBy("piece").collect()]
    copies = [(first, before) for (_, first), (before, _) in zip(firsts, [firsts[-1], *firsts[:-1]])] if firsts else []
    heads = docs.sparkSession.createDataFrame(copies, "place long, piece double")
    again = placed.drop("piece").join(F.broadcast(heads), "place")
    columns = ["piece", "place", "tie", "doc_id", F.octet_length("text").alias("size"), "text"]
    both = placed.select(F.lit(False).alias("copy"), *columns).unionByName(again.select(F.lit(True).alias("copy"), *columns))
    packed = both.mapInArrow(_packed, "copy boolean, piece double, place long, tie long, doc_id long, size int, text binary")
    return packed.repartition("piece").sortWithinPartitions("piece", "copy", "place", "tie").select("piece", "copy", "doc_id", "size", "text")


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which make up most of what is shuffled."""
    for batch in batches:
        texts = pa.array([pa.compress(t.as_buffer(), PACKING, asbytes=True) for t in batch.column("text").cast(pa.binary())], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """(id, text, next text) of each document; a piece's rows are followed by its copies, of which the first counts."""
    last = None
    for batch in batches:
        for piece, copy, doc_id, size, packed in zip(*(batch.column(i).to_pylist() for i in range(5))):
            text = pa.decompress(packed, size, PACKING, asbytes=True).decode("utf-8", "surrogatepass")
            if last and last[0] == piece and not last[1]:
                yield last[2], last[3], text
            last = (piece, copy, doc_id, text)


def _walked(docs: Iterator[tuple[int | None, str, str]]) -> Iterator[pa.RecordBatch]:
    """Fingerprint rows in batches of bounded size."""
    held: list[tuple[int | None, str, str]] = []
    size = 0
    for doc in docs:
        held.append(doc)
        size += len(doc[1])
        if size >= BATCH_CHARS:
            yield _compared(held)
            held, size = [], 0
    if held:
        yield _compared(held)


def _compared(docs: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
    ids, texts, following = map(list, zip(*docs))
    edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, following)]
    # The next text is mostly the next row's; only where it is not does it need a walk of its own.
    apart = [i for i, n in enumerate(following) if i + 1 == len(texts) or texts[i + 1] is not n]
    own, new = fingerprints(texts), fingerprints(edited)
    after = np.roll(own, -1, axis=0)
    if apart:
        after[apart] = fingerprints([following[i] for i in apart])

    walks = np.hstack([own, *(fingerprints(texts, walk) for walk in range(1, WALKS))])

    def packed(prints: np.ndarray) -> pa.Array:
        return pa.array([p.tobytes() for p in prints[:, ::2] << 4 | prints[:, 1::2]], pa.binary())

    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in edited], pa.binary()),
        packed(new), pa.array(likeness(own, new)), pa.array(likeness(own, after)), packed(walks)],
        ["doc_id", "n_chars", "edited_sha256", "edited_fingerprint", "near_edited", "near_next", "walks"])


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and the same text with its last third replaced, and compare.

    The last third of the code points gives way to as many from the start of the
    next document by descending id, the first one following the last. Null texts
    are empty; a document without an id comes last; rows that share an id follow
    each other by a hash of their texts. An only document is its own next one.
    Documents of one ``near_class`` are near copies of each other, directly or by way of others.
    """
    report = _in_order(docs).mapInArrow(
        lambda batches: _walked(_neighbours(batches)),
        "doc_id long, n_chars long, edited_sha256 binary, edited_fingerprint binary, "
        "near_edited double, near_next double, walks binary").checkpoint().withColumn("node", F.xxhash64("walks"))
    # Hashes and fingerprints are stored and shuffled as bytes, half as long as their digits. The first walk is the fingerprint.
    rows = report.withColumn("fingerprint", F.substring("walks", 1, SLOTS // 2)).drop("walks")
    return rows.join(_near_classes(report.select("node", "walks"), WALKS), "node", "left").select(
        "doc_id", "n_chars", *[F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")],
        "near_edited", "near_next", F.coalesce("component", "node").alias("near_class"))


def _bands(prints: np.ndarray, bands: int) -> np.ndarray:
    """Keys of so many bands of each fingerprint of one walk.

    A band is the first ``BAND_SLOTS`` filled slots in an order of its own: short texts, which leave most slots
    empty, are told apart by what they fill.
    """
    rng = np.random.default_rng(SEED)
    keys = np.empty((len(prints), bands), np.uint64)
    short = np.flatnonzero((prints == 0).any(1))
    for band in range(bands):
        order = rng.permutation(SLOTS)
        slots = np.tile(order[:BAND_SLOTS], (len(prints), 1))
        slots[short] = order[np.argsort(prints[short][:, order] == 0, axis=1, kind="stable")[:, :BAND_SLOTS]]
        key = np.full(len(prints), band, np.uint64)
        for digit in (slots * 256 + np.take_along_axis(prints, slots, 1)).astype(np.uint64).T:
            key = (key ^ digit) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys


def _digits(packed: pa.ChunkedArray | pa.Array, bits: int = 4) -> np.ndarray:
    """Slots of fingerprints packed two to a byte, or of sketches with 1 bit of each slot."""
    values = packed.to_pylist()
    packed_slots = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)
    if bits == 1:
        return np.unpackbits(packed_slots, axis=1)
    return np.stack([packed_slots >> 4, packed_slots & 15], -1).reshape(len(values), -1)


def promising(batches: Iterable[pa.RecordBatch], most: int, bits: int = 4) -> Iterator[pa.RecordBatch]:
    """Of rows (key, node, sketch) sorted by key, all that may have a near copy under their key.

    Two fingerprints that differ in more than ``most`` slots are no near copies, so a row whose sketch differs that
    much from all others of its key can go. A sketch holds whole digits (4 ``bits``) or the last bit of each: slots
    that differ in it differ. Keys of many rows and those at the edges of a batch are kept whole.
    """
    for batch in batches:
        if not len(batch):
            continue
        keys, sketches = batch.column("key").to_numpy(), _digits(batch.column("sketch"), bits)
        groups = np.cumsum(np.r_[False, keys[1:] != keys[:-1]])
        kept = (groups == 0) | (groups == groups[-1]) | (np.bincount(groups)[groups] > SKETCHED_ROWS)
        rows, step = np.flatnonzero(~kept), 1
        while len(rows):
            rows = rows[groups[rows] == groups[rows + step]]
            alike = rows[(sketches[rows] != sketches[rows + step]).sum(1) <= most]
            kept[alike] = kept[alike + step] = True
            step += 1
            rows = rows[rows + step < len(groups)]
        yield batch.select(["key", "node"]).filter(pa.array(kept))


def _near_classes(prints: DataFrame, walks: int, least: float = LIKENESS) -> DataFrame:
    """Map each ``node`` with a near copy to its class: returns (node, component), the smallest node within reach.

    ``walks`` of a row holds its fingerprints by so many walks, packed. Two nodes are compared by a walk when they
    agree in one of its bands, and linked when ``least`` of its slots or more are equal.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for walk in range(walks) if len(batch) else ():
                slots = _digits(batch.column(1))[:, walk * SLOTS:(walk + 1) * SLOTS]
                keys = _bands(slots, BANDS // walks)
                each = pa.array(np.repeat(np.arange(len(batch)), keys.shape[1]))
                keys = (keys.ravel() >> np.uint64(64 - KEY_BITS + WALK_BITS) << np.uint64(64 - KEY_BITS)) | np.uint64(walk << 64 - WALK_BITS)
                sketches = pa.array([s.tobytes() for s in np.packbits(slots[:, :SKETCH_SLOTS] & 1, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(each), sketches.take(each)],
                                                 ["key", "node", "sketch"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 50_000):
            groups, nodes, digits = table["group"].to_numpy(), table["node"].to_numpy(), _digits(table["slots"])

            def find(rows: np.ndarray, steps: range) -> tuple[np.ndarray, np.ndarray]:
                left, right = [], []
                for step in steps:
                    a, b = rows[:-step], rows[step:]
                    met = groups[a] == groups[b]
                    a, b = a[met], b[met]
                    alike = likeness(digits[a], digits[b]) >= least
                    left.append(a[alike])
                    right.append(b[alike])
                return np.concatenate(left), np.concatenate(right)

            root = linked_rows(groups, find)
            child = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(nodes[root[child]])], ["src", "dst"])

    # Most bands bring no near copies together and end here. Slots are fetched for the rest, and of the band's walk alone.
    most = int((1 - least) * SLOTS + 1e-9)
    shared = prints.select("node", "walks").mapInArrow(cut, "key long, node long, sketch binary").repartition("key") \
        .sortWithinPartitions("key", "node").mapInArrow(lambda batches: in_company(promising(batches, most, 1)), "key long, node long").checkpoint()
    walk = F.shiftrightunsigned("key", 64 - WALK_BITS)
    met = comparison_groups(shared.withColumn("of", walk), ["key"], "node").select("group", "node", "of")
    slots = prints.join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    size = SLOTS // 2
    links = met.join(slots, "node").select("group", "node", F.col("walks").substr(F.col("of") * size + 1, F.lit(size)).alias("slots")) \
        .repartition("group").sortWithinPartitions("group").mapInArrow(compare, "src long, dst long").distinct()
    return connected_components(links)


def near_copies(prints: DataFrame, least: float = LIKENESS) -> DataFrame:
    """Group documents whose fingerprints by one walk are alike: returns (fingerprint, class).

    ``prints`` has ``fingerprint`` as hexadecimal digits.
    """
    values = prints.select("fingerprint").distinct().withColumn("walks", F.unhex("fingerprint")).withColumn("node", F.xxhash64("walks"))
    classes = _near_classes(values.select("node", "walks"), 1, least)
    return values.join(classes, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("class"))
