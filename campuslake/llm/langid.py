"""Language identification in two steps: first the family, then the language within it.

Texts are compared by their byte trigrams. Linear support vector machines tell
every two families apart, and every two languages of a family; the class that
wins most comparisons is chosen, ties by the sum of margins. Languages within a
family share much, so machines trained on these pairs alone look at what tells
them apart. The machines are trained on the Spark driver from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Documents per language that the machines are trained on, at most.
SAMPLE_ROWS = 400
#: Counted trigrams are hashed to this many cells.
CELLS = 4096
UNKNOWN = "und"

#: Languages by family; any other language belongs to a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sr", "uk"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def profile(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed trigrams, a vector of length 1, and a constant for the bias."""
    b = np.frombuffer((b" " + text + b" ").translate(_LOWER) if text else b"   ", np.uint8).astype(np.uint32)
    cell = ((b[:-2] * 65536 + b[1:-1] * 256 + b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(cell, minlength=CELLS).astype(np.float32)
    return np.r_[np.sqrt(counts / max(1, len(cell))), np.float32(1)]


def machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine for labels 1 and -1, by dual coordinate descent."""
    weights, alpha, norms = np.zeros(x.shape[1]), np.zeros(len(y)), (x**2).sum(1)
    rng = np.random.default_rng(3)
    for _ in range(rounds):
        for i in rng.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ weights) - 1) / norms[i], 0.0), cost)
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights


class Choice:
    """One class out of several by machines for every two of them."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.names = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.names)), 2))
        weights = []
        for a, b in self.pairs:
            rows = np.isin(labels, [self.names[a], self.names[b]])
            weights.append(machine(x[rows], np.where(labels[rows] == self.names[a], 1.0, -1.0)))
        self.weights = np.array(weights).reshape(-1, x.shape[1]).T

    def pick(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner for each row of ``x``, and how surely it won its closest comparison (0 to 1)."""
        votes = np.zeros((len(x), len(self.names)))
        margins = x @ self.weights
        won = np.full((len(x), len(self.names)), np.inf)
        for i, (a, b) in enumerate(self.pairs):
            m = margins[:, i]
            votes[:, a] += (m > 0) + np.tanh(m) / 1000
            votes[:, b] += (m <= 0) - np.tanh(m) / 1000
            won[:, a], won[:, b] = np.minimum(won[:, a], m), np.minimum(won[:, b], -m)
        best = votes.argmax(1)
        return best, 1 / (1 + np.exp(-3 * won[np.arange(len(x)), best]))


class Identifier:
    """A choice among families and one among the languages of each."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(name, name) for name in languages], object)
        self.family = Choice(x, families)
        self.language = [Choice(x[families == f], languages[families == f]) for f in self.family.names]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        family, score = self.family.pick(x)
        names = np.empty(len(x), object)
        for f, choice in enumerate(self.language):
            rows = np.flatnonzero(family == f)
            best, sure = choice.pick(x[rows])
            names[rows] = np.array(choice.names, object)[best]
            score[rows] *= sure
        return names.tolist(), score


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose language is kept from training, to measure the identifier on."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> Identifier | None:
    """Train on at most ``rows`` documents per language that are not held out; None without any.

    The documents with the smallest keys are taken, so their number is bounded by the languages there are.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    first = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = known.select("lang", key).withColumn("n", first).where(F.col("n") <= rows).select("key").distinct()
    sample = known.select("lang", "text", key).join(chosen, "key", "left_semi").dropDuplicates(["key", "lang"]) \
        .select("lang", "text").orderBy("lang", F.xxhash64("text"))

    def profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profile(t).astype(np.float32).tobytes() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], ["lang", "profile"])

    found = sample.mapInArrow(profiles, "lang string, profile binary").toPandas()
    if found.empty:
        return None
    x = np.stack([np.frombuffer(p, np.float32) for p in found["profile"]])
    return Identifier(x, found["lang"].to_numpy(object))


def identified(docs: DataFrame, identifier: Identifier | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the documents, replacing columns of these names.

    Only the text counts. A text that is null or has no letter is of unknown
    language (``und``) with score 0, as is every text when nothing was learned.
    """
    blank = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    docs = docs.withColumns({"lang_pred": F.when(blank, F.lit(UNKNOWN)), "score": F.lit(0.0)})
    if identifier is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN))

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = batch.column("lang_pred").to_pylist(), np.zeros(len(batch))
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            rows = [i for i, name in enumerate(names) if name is None]
            for start in range(0, len(rows), 1000):
                part = rows[start:start + 1000]
                found, scores[part] = identifier.predict(np.stack([profile(texts[i]) for i in part]))
                for i, name in zip(part, found):
                    names[i] = name
            for name, column in (("lang_pred", pa.array(names, pa.string())), ("score", pa.array(scores))):
                batch = batch.set_column(batch.schema.get_field_index(name), name, column)
            yield batch

    return docs.mapInArrow(identify, docs.schema)


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language and score of every document, and whether its own language was held out."""
    out = identified(docs.select("doc_id", "text"), train(docs))
    return out.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
