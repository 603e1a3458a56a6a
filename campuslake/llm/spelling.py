"""Grouping spelling variants: words one edit apart, found by pivotal bigrams.

Two disjoint bigrams of a word cannot both be hit by one inserted, deleted or
replaced letter. So one of them, a pivot, stands unchanged in every near word,
and so does all text on one side of it. All bigrams are ordered by how many
words have them. A word's prefix is its three rarest, which always hold two
disjoint ones; dynamic programming picks the pair of least frequency as its
pivots. Of two near words, the one whose prefix ends earlier in that order has a
pivot in the other's prefix. Pivots are therefore looked up in an index of
prefixes only. The key is what its position and the single edit leave unchanged:
the word up to the bigram's end, or from its start on, and the first or the last
letters of what is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = "[A-Za-zÀ-ÿ]+"
#: Letters that a word has at least, and how often it occurs; rarer words are noise that has no standard form.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: How many times as frequent as a word its standard form is at least.
MORE_FREQUENT = 2
#: Disjoint bigrams that outlast one edit, and the number of bigrams that always holds so many.
PIVOTS, PREFIX = 2, 3
#: Cells that bigrams are counted in, which bounds the table for any alphabet. Bigrams of one cell are ordered by their letters.
CELLS = 1 << 16


def document_words(docs: DataFrame) -> DataFrame:
    """Every occurrence of a word in ``text``: (doc_id, word), A-Z in lower case. A null text has none."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))


def disjoint(bigrams: list[tuple[int, int]], wanted: int = PIVOTS) -> list[int]:
    """Places of the ``wanted`` bigrams of least total weight that share no letter; ``bigrams`` has (place, weight) by place."""
    places = [place for place, _ in bigrams]
    # Row i: the cheapest choice of 0, 1, ... among the first i bigrams.
    chosen: list[list] = [[(0, []), *[None] * wanted]]
    for place, weight in bigrams:
        before, row = chosen[bisect_right(places, place - 2)], list(chosen[-1])
        for k in range(1, wanted + 1):
            if before[k - 1] and (row[k] is None or before[k - 1][0] + weight < row[k][0]):
                row[k] = before[k - 1][0] + weight, [*before[k - 1][1], place]
        chosen.append(row)
    return chosen[-1][wanted][1]


def unchanged(word: str, place: int) -> list[str]:
    """Keys of the bigram at ``place``. A word that one edit elsewhere makes of this one has one of them for its bigram, too."""
    keys = []
    for side, known, rest in (("<", word[:place + 2], word[place + 2:]), (">", word[place:], word[:place])):
        # An edit leaves the first or the last half of the rest alone. Lengths overlap, since it may add or take a letter.
        if len(rest) >= 4:
            keys += [f"{known}{side}2^{rest[:2]}", f"{known}{side}2${rest[-2:]}"]
        if 2 <= len(rest) <= 4:
            keys += [f"{known}{side}1^{rest[0]}", f"{known}{side}1${rest[-1]}"]
        if len(rest) <= 2:
            keys.append(f"{known}{side}")
    return keys


def _filed(words: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Words under the keys of their prefix bigrams: (key, word, n, odd, pivot).

    ``odd`` has a bit for each letter that stands in the word an odd number of times; one edit changes two bits at most.
    """
    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, pivot, odd = [], [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                order = [(int(frequency[zlib.crc32(gram.encode()) % CELLS]), gram) for gram in map("".join, zip(word, word[1:]))]
                # All places of the last bigram count, so that a repeated one is not left out in one of two near words.
                last = sorted(order)[PREFIX - 1]
                prefix = [place for place, gram in enumerate(order) if gram <= last]
                chosen = disjoint([(place, order[place][0]) for place in prefix])
                letters = reduce(xor, (1 << ord(letter) % 61 for letter in word))
                for place in prefix:
                    found = [xxhash.xxh64_intdigest(key) for key in unchanged(word, place)]
                    keys += found
                    rows += [row] * len(found)
                    odd += [letters] * len(found)
                    pivot += [place in chosen] * len(found)
            taken = batch.select(["word", "n"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), *taken.columns, pa.array(odd, pa.int64()), pa.array(pivot, pa.bool_())],
                ["key", "word", "n", "odd", "pivot"])

    return words.mapInArrow(file, "key long, word string, n long, odd long, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words one edit apart: (word, n, near, near_n), each once.

    ``words`` has distinct words of four letters or more and their counts ``n``.
    """
    gram = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring("word", at, F.lit(2)))
    counts = words.select(F.explode(gram).alias("gram")).groupBy((F.crc32("gram") % CELLS).alias("cell")).count().collect()
    frequency = np.zeros(CELLS, np.int64)
    for cell, n in counts:
        frequency[cell] = n
    filed = _filed(words, frequency)
    pivots = filed.where("pivot").select("key", "word", "n", "odd")
    others = filed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("odd").alias("near_odd"))
    # Comparing letters first spares most pairs the edit distance.
    similar = F.bit_count(F.col("odd").bitwiseXOR(F.col("near_odd"))) <= 2
    found = pivots.join(others, (pivots["key"] == others["key"]) & similar & (F.levenshtein("word", "near", 1) == 1)) \
        .select("word", "n", "near", "near_n")
    back = found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.unionByName(back).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until the last: (word, root). Each pass doubles the steps taken; forms never run in circles."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Find the standard form of misspelled and variant words.

    ``words`` has a row per occurrence in ``word``; null and too short or too rare words are left out, and other
    columns are ignored. A word's form is the most frequent word one edit away (ties: the first by code point), if
    it is at least ``MORE_FREQUENT`` times as frequent. Returns word, form, root (the last word that forms lead to,
    or the word itself), n, n_near (words one edit away) and form_n. No words give no rows.
    """
    if least_letters < 2 * PIVOTS:
        raise ValueError(f"words need {2 * PIVOTS} letters to hold {PIVOTS} disjoint bigrams")
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= least_count).checkpoint()
    best = near_words(counted).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    standard = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    formed = best.select("word", "n_near", F.when(standard, F.col("best.near")).alias("form"),
                         F.when(standard, -F.col("best.less")).alias("form_n")).checkpoint()
    return counted.join(formed, "word", "left").join(_roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
