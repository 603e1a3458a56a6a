"""Document quality by gradient-boosted trees over document statistics.

Statistics are counted over whole texts in the tasks. The trees are grown on
the Spark driver from a bounded sample of labelled documents: statistics are
binned once, and each split is found from histograms of gradients. Grown trees
are complete binary trees stored as flat arrays, so a batch of documents walks
down all of them with a few numpy operations per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that the trees are grown on.
SAMPLE_ROWS = 20_000
ACCEPT = 0.7

_BYTES = np.arange(256)
#: Shares of bytes that are counted: upper-case letters, lower-case letters, digits, white space, other ASCII, not ASCII.
_KINDS = np.stack([(_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
                   np.isin(_BYTES, list(b" \t\n\r\x0b\x0c")), (_BYTES < 128), (_BYTES >= 128)], axis=1).astype(float)
_KINDS[:, 4] -= _KINDS[:, :4].sum(1)


def statistics(text: bytes | None) -> np.ndarray:
    """Size, words, word length, distinct words, distinct lines and bytes by kind of one text; zeros if empty."""
    words = text.split() if text else []
    if not words:
        return np.zeros(6 + _KINDS.shape[1])
    lines = text.split(b"\n")
    distinct = len(set(words))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / len(text)
    return np.r_[len(text), len(words), len(text) / len(words), distinct / len(words), distinct / len(words) ** 0.5,
                 len(set(lines)) / len(lines), shares]


@dataclass
class Trees:
    """Complete trees of one depth, level by level: node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Likelihood of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
         smooth: float = 2.0) -> Trees:
    """Grow trees for labels ``y`` (0 or 1). Without labels every document scores 1: nothing speaks against it."""
    if not len(y):
        return Trees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), np.inf)
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    inner = 2**depth - 1
    out = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    total = np.full(len(y), out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cell = (node - first) * bins
            for f in range(x.shape[1]):
                g, h = (np.bincount(cell + binned[:, f], v, width * bins).reshape(width, bins).cumsum(1) for v in (slope, curve))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - g_all**2 / (h_all + smooth))[:, :-1]
                at = gain.argmax(1)
                better = np.flatnonzero(gain.max(1) > best)
                best[better] = gain.max(1)[better]
                out.feature[t, first + better], out.threshold[t, first + better] = f, cuts[at[better], f]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        out.leaf[t] = rate * g / (h + smooth)
        total += out.leaf[t, node - inner]
    return out


def _counted(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``stats``, its statistics."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            stats = [statistics(t) for t in batch.column(at).cast(pa.binary()).to_pylist()]
            yield batch.set_column(at, "stats", pa.array(stats, pa.list_(pa.float64())))

    kept = [F.array().cast("array<double>").alias("stats") if c == "text" else F.col(c) for c in docs.columns]
    return docs.mapInArrow(count, docs.select(*kept).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept from training, to measure the classifier on."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Trees:
    """Grow trees on at most ``rows`` labelled documents (``quality`` 0 or 1) that are not held out.

    The sample is the labels with the smallest hashed ids, so its size bounds the broadcast and the driver's share.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    sample = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    found = _counted(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).select("quality", "stats").toPandas()
    x = np.stack(found["stats"]) if len(found) else np.zeros((0, 1))
    return grow(x, found["quality"].to_numpy(float))


def scored(docs: DataFrame, trees: Trees) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to the documents, replacing a column of that name.

    Only the text counts. Null and blank texts have statistics of zero and are
    scored like any other; repeated rows score alike.
    """
    docs = docs.withColumn("score", F.lit(0.0))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            stats = np.stack([statistics(t) for t in texts]) if texts else np.zeros((0, 1))
            yield batch.set_column(batch.schema.get_field_index("score"), "score", pa.array(trees.score(stats)))

    return docs.mapInArrow(score, docs.schema)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, whether its label was held out, and 1 where the score is high enough to keep it."""
    out = scored(docs.select("doc_id", "text"), train(docs, labels))
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def of_good_quality(docs: DataFrame, labels: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Documents that score ``ACCEPT`` or more, with their columns; trees are grown on ``source``, by default ``docs``.

    A null text is scored like an empty one, and repeated rows stay or go together. Without a usable label every
    document stays; an empty table gives an empty result.
    """
    # The text travels once, beside the other columns.
    rest = F.struct("*").withField("text", F.lit(None).cast("string"))
    found = scored(docs.select(rest.alias("row"), "text"), train(docs if source is None else source, labels))
    return found.where(F.col("score") >= ACCEPT).select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
