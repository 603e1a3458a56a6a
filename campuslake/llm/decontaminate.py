"""Finding and cutting benchmark passages in training documents.

Every window of ``WINDOW`` consecutive words of a benchmark item is a test
phrase; an item with fewer words is one phrase. Documents are indexed in shards
(``fmindex``): all phrases are searched backwards at once, occurrences are
located, and overlapping ones merge into the spans to remove.

The alphabet of an index is the words of the test phrases. Any other word ends
a run, since no phrase crosses it, and runs shorter than the shortest phrase
are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.fmindex import FMIndex

WINDOW = 10
#: Words of training text in one index.
SHARD_WORDS = 500_000
#: Bytes of training text that a task holds as words and results at a time.
PIECE_BYTES = 3 << 20
#: Characters of benchmark text searched in one pass; a larger benchmark takes several passes.
PASS_CHARS = 20_000_000

#: A-Z become a-z; digits, letters and bytes outside ASCII stay; every other byte parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32
                   for b in range(256))
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class Phrases:
    """Test phrases as rows of word numbers, each with the items it comes from."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            item = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for start in range(max(min(len(item), 1), len(item) - window + 1)):
                owners.setdefault(tuple(item[start:start + window]), set()).add(name)
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for i, phrase in enumerate(owners):
            self.rows[i, window - len(phrase):] = phrase

    def find(self, docs: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """Occurrences (document, first word, phrase) in the documents of one shard."""
        numbers = chain.from_iterable(chain(map(self.numbers.get, doc, repeat(0)), (0,)) for doc in docs)
        symbols = np.fromiter(numbers, np.int64)
        edges = np.flatnonzero(np.diff(np.r_[False, symbols != 0].view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        fits = ends - starts >= (self.lengths.min() if len(self.lengths) else len(symbols))
        inside = np.zeros(len(symbols) + 1, np.int8)
        inside[starts[fits]] = 1
        inside[ends[fits] + 1] -= 1
        place = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
        if not len(place):
            return
        index = FMIndex(symbols[place])
        low, high = index.search(self.rows, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(low)), count)
        rows = np.arange(len(phrase)) + np.repeat(low - np.cumsum(count) + count, count)
        at = place[index.locate(rows)]
        first = np.r_[0, np.cumsum([len(d) + 1 for d in docs])]
        doc = np.searchsorted(first, at, "right") - 1
        yield from zip(doc.tolist(), (at - first[doc]).tolist(), phrase.tolist())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch joined into one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _shards(docs: Iterable[list[bytes]]) -> Iterator[list[list[bytes]]]:
    shard: list[list[bytes]] = []
    size = 0
    for doc in docs:
        shard.append(doc)
        size += len(doc)
        if size >= SHARD_WORDS:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every document its number of words, the benchmark items found and the spans they cover.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. New columns, replacing any of
    the same name: ``n_words``, ``items`` (distinct item ids as text) and ``spans`` (merged ranges of
    word positions, end exclusive).

    A null text has no words. Items without words are never found; an item without an id goes by the
    empty text. Repeated rows are judged each on its own; empty tables give empty results.
    """
    return _found(docs, benchmark, window, cut=False)


def _found(docs: DataFrame, benchmark: DataFrame, window: int, cut: bool) -> DataFrame:
    """The new columns of ``find_passages``; with ``cut``, the last pass also takes the spans out of ``text``."""
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"), "items": F.array().cast("array<string>"),
                             "spans": F.array().cast("array<struct<start:long,end:long>>")})
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    for i in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        rows = part.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.encode("text", "UTF-8")).collect()
        phrases = Phrases(((name, text) for name, text in rows), window)
        docs = docs.mapInArrow(_search(phrases, cut and i == passes - 1), docs.schema)
    return docs


def pieces(batches: Iterable[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of ``text``; a longer text has a slice of its own or ends one."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def _search(phrases: Phrases, cut: bool):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            items = [set(x) for x in batch.column("items").to_pylist()]
            spans = [[(s["start"], s["end"]) for s in x] for x in batch.column("spans").to_pylist()]
            sizes: list[int] = []
            for shard in _shards(map(words, texts)):
                for doc, start, phrase in phrases.find(shard):
                    items[len(sizes) + doc] |= phrases.owners[phrase]
                    spans[len(sizes) + doc].append((start, start + int(phrases.lengths[phrase])))
                sizes += map(len, shard)
            spans = [merged(s) for s in spans]
            new = {"n_words": pa.array(sizes, pa.int64()), "items": pa.array(map(sorted, items), pa.list_(pa.string())),
                   "spans": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(SPAN))}
            if cut:
                left = [without_words(t, s) if s else t for t, s in zip(texts, spans)]
                new["text"] = pa.array(left, pa.binary()).cast(pa.string())
            for name, column in new.items():
                batch = batch.set_column(batch.schema.get_field_index(name), name, column)
            yield batch

    return search


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them; what is left is joined by line breaks."""
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    cuts = [0, *(int(x) for a, b in spans for x in (starts[a], ends[b - 1])), len(text)]
    return b"\n".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut benchmark passages out of the documents; a document of which no word is left goes.

    Columns stay as they are; ``n_chars``, where present, follows the new text. Documents without a
    passage, null and blank texts included, are returned unchanged.
    """
    # The text travels once, beside the other columns.
    rest = F.struct("*").withField("text", F.lit(None).cast("string"))
    found = _found(docs.select(rest.alias("row"), "text"), benchmark, window, cut=True)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    left = found.where((F.size("spans") == 0) | (hit < F.col("n_words")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(F.size("spans") == 0, F.col("row.n_chars")).otherwise(size))
    return left.select(row.alias("row")).select("row.*")


def passage_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, items found and a digest of their ids."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return find_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
