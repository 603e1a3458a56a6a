"""Removing lines that repeat across documents, exactly or with a few edits.

Near-equal lines are joined by segments. A line is cut into ``edits + 1``
segments; within that many edits of another line of its length or a little
more, at least one segment appears there unchanged, near its own place. Each
line is filed under its segments and under the few substrings of itself where a
segment of an equal or shorter line could stand. Lines that meet are verified
by edit distance, computed bit-parallel within the band that few edits allow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.buckets import comparison_groups, linked_rows, whole_groups
from campuslake.operators.components import connected_components

EDITS = 2
#: Characters from which a line has near copies within one edit, and from which within ``EDITS``; a shorter one
#: repeats only where it is equal. Of two lines, the shorter one counts.
LEAST_CHARS, FULL_CHARS = 8, 20


def edits_for(length: int, edits: int = EDITS) -> int:
    """Edits within which another line of ``length`` characters or more is a near copy of one of that length."""
    return edits if length >= FULL_CHARS else min(edits, 1) if length >= LEAST_CHARS else 0


def substrings(length: int, edits: int = EDITS) -> list[tuple[int, int, int, int]]:
    """Where segments of lines of equal or shorter length can stand in a line of ``length`` characters.

    Returns (length of the other line, segment, start, end). Within the edits allowed for the other line, some
    segment i stands no further from its place than i edits before it and the other edits after it can move it.
    """
    found = []
    for other in range(max(length - edits, LEAST_CHARS), length + 1):
        allowed = edits_for(other, edits)
        if length - other > allowed:
            continue
        cuts = [other * i // (allowed + 1) for i in range(allowed + 2)]
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            more, after = length - other, allowed - i
            for at in range(max(0, start - i, start + more - after), min(length - end + start, start + i, start + more + after) + 1):
                found.append((other, i, at, at + end - start))
    return found


def within_edits(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether ``b`` can be made from ``a`` by inserting, deleting or replacing at most ``edits`` characters.

    A column of the distance table is held as two bit words of vertical steps, cut to the ``2 * edits + 1`` rows
    around the diagonal.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > edits:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(a))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not edits:
        return len(b) <= edits
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    rows, full, top = len(a), (1 << 2 * edits + 1) - 1, 2 * edits
    up, down = full ^ (1 << edits) - 1, 0
    distance = min(rows, edits)
    for column, char in enumerate(b, 1):
        first = column - edits - 1
        equal = places.get(char, 0)
        equal = (equal >> first if first >= 0 else equal << -first) & full
        diagonal = (((equal & up) + up) ^ up | equal | down) & full
        right, left = (down | ~(diagonal | up)) & full, diagonal & up
        if column + edits <= rows:
            distance += not diagonal >> top & 1
            if distance > 2 * edits + len(b) - rows:
                return False
        else:
            row = rows + edits - column
            distance += (right >> row & 1) - (left >> row & 1)
        shifted = diagonal >> 1
        up, down = (left | ~(shifted | right)) & full, shifted & right
    return distance <= edits


def line_id(line: bytes) -> int:
    """The same hash of a line that ``F.xxhash64`` gives."""
    value = xxhash.xxh64_intdigest(line, 42)
    return value - (1 << 64) if value >> 63 else value


def _filed(docs: DataFrame, edits: int) -> DataFrame:
    """Every line under all its keys: (key, line), both hashes; lines repeated within a batch are filed once."""
    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans: dict[int, list[tuple[int, int, int, int]]] = {}
        for batch in batches:
            lines = {line for text in batch.column("text").to_pylist() if text for line in text.split("\n") if len(line) >= LEAST_CHARS}
            keys, owners = [], []
            for line in lines:
                size = len(line)
                plan = plans.get(size) or plans.setdefault(size, substrings(size, edits))
                keys += [xxhash.xxh64_intdigest(line[a:b], other << 8 | i) for other, i, a, b in plan]
                owners += [line_id(line.encode())] * len(plan)
            yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(owners, pa.int64())], ["key", "line"])

    return docs.select("text").mapInArrow(file, "key long, line long")


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key several lines have, each once. The input is sorted; only its last row is held back."""
    keys = lines = np.zeros(0, np.int64)
    met = False
    for batch in batches:
        keys, lines = np.r_[keys, batch.column("key").to_numpy()], np.r_[lines, batch.column("line").to_numpy()]
        if not len(keys):
            continue
        new = np.r_[True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])]
        keys, lines = keys[new], lines[new]
        equal = keys[1:] == keys[:-1]
        kept = np.r_[met, equal] | np.r_[equal, False]
        yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][kept[:-1]]), pa.array(lines[:-1][kept[:-1]])], ["key", "line"])
        keys, lines, met = keys[-1:], lines[-1:], bool(kept[-1])
    if met:
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(lines)], ["key", "line"])


def near_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Groups of lines within the edits that their length allows: (line, class), hashes of a line and of its group.

    Covers every line of ``LEAST_CHARS`` characters or more that has a near copy with another text.
    """
    met = _filed(docs, edits).repartition("key").sortWithinPartitions("key", "line").mapInArrow(
        _shared, "key long, line long").checkpoint()
    texts = docs.select(F.explode(F.split("text", "\n")).alias("value")).where(F.length("value") >= LEAST_CHARS) \
        .withColumn("line", F.xxhash64("value")).join(met.select("line").distinct(), "line", "left_semi") \
        .groupBy("line").agg(F.first("value").alias("value"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 20_000):
            groups, ids, values = table["group"].to_numpy(), table["line"].to_numpy(), table["value"].to_pylist()

            letters = np.stack([np.bincount(np.frombuffer(v.encode("utf-32-le"), np.uint32) % 32, minlength=32) for v in values]) \
                .astype(np.int32)

            def find(rows: np.ndarray, steps: range) -> tuple[np.ndarray, np.ndarray]:
                pairs = []
                for step in steps:
                    a, b = rows[:-step], rows[step:]
                    met = groups[a] == groups[b]
                    a, b = a[met], b[met]
                    # An edit changes the letter counts by two at most, which rules out most pairs at once.
                    likely = np.abs(letters[a] - letters[b]).sum(1) <= 2 * edits
                    pairs += [(i, j) for i, j in zip(a[likely].tolist(), b[likely].tolist())
                              if within_edits(values[i], values[j], edits_for(min(len(values[i]), len(values[j])), edits))]
                return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

            root = linked_rows(groups, find)
            child = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[child]), pa.array(ids[root[child]])], ["src", "dst"])

    # Stored, since grouping reads the rows twice and their texts took a shuffle of all lines to find.
    rows = met.join(texts, "line").checkpoint()
    links = comparison_groups(rows, ["key"], "line", 256).select("group", "line", "value") \
        .mapInArrow(compare, "src long, dst long").distinct()
    return connected_components(links).select(F.col("node").alias("line"), F.col("component").alias("class"))


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Numbers of the lines that repeat an earlier one: (key, repeats), by a hash of the document's id and text.

    Lines come in order of doc_id (null last) and place. Lines of white space never count as repeated.
    """
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.posexplode(F.split("text", "\n")).alias("at", "value"))
    found = lines.where(F.col("value").rlike(r"\S")).select("doc_id", "key", "at", F.xxhash64("value").alias("line"))
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key", "at")
    classed = found.join(near_lines(docs, edits), "line", "left").select(F.coalesce("class", "line").alias("class"), place.alias("place"))
    first = classed.groupBy("class").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return classed.join(first, "class").where("place > first").groupBy("place.key").agg(F.collect_set("place.at").alias("repeats"))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Keep the first of all lines that are equal or within ``edits`` edits, over all documents.

    ``docs`` has doc_id and text. Adds ``n_lines`` and ``n_repeats``, replacing columns of these names, and
    takes the repeated lines out of ``text``. Lines under ``FULL_CHARS`` characters
    repeat within one edit, and those under ``LEAST_CHARS`` only where they are equal. A null text stays null
    and has no lines; rows repeated in id and text count as one and stay alike.
    """
    docs = docs.drop("n_lines", "n_repeats")
    whole = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    lines = F.split("row.text", "\n")
    left = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("repeats", i)), "\n")
    row = F.col("row").withField("text", F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(left))
    return whole.join(repeated_lines(docs, edits), "key", "left").select(
        row.alias("row"), F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("repeats").isNull(), 0).otherwise(F.size("repeats")).cast("long").alias("n_repeats")) \
        .select("row.*", F.when(F.col("row.text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"), "n_repeats")


def line_report(docs: DataFrame) -> DataFrame:
    """Every document with its lines counted, those repeated from earlier ones counted and taken out."""
    return without_repeated_lines(docs.select("doc_id", "text"))
