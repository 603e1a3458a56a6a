"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in shuffled order, starting over when it runs
out, up to ``repeats`` times. A document's virtual finish time is the number of
words its source has sent by its end, divided by the source's target. Taking
documents by finish time until the word budget is spent gives every source
its share, whatever the sources' sizes.

Everything here is DataFrame code. Sums over a hot source, and over the merged
queue, run slice by slice, so no task holds a whole source. What the schedule
decides is one place per source, up to which its queue is taken; documents are
then judged against that place without being shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campuslake.operators.running import running_total

#: Weights given to the sources in code point order, starting over at the end; the null source comes last.
WEIGHT_CYCLE = (3, 1, 2)
#: Words to take, as a share of all words there are.
SHARE = 1.5
REPEATS = 2
#: Documents in one slice of a queue.
SLICE_ROWS = 50_000

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order(turn: Column) -> Column:
    """Place of a document in its source's queue when the source sends it for the ``turn``-th time."""
    return F.xxhash64(turn, "key")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Add ``weight`` to a table with one row per ``source``, in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)).cast("double"))


def targets(sources: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the words to take from each source.

    The budget is ``share`` of all words, dealt by weight. No source gives more
    than ``repeats`` times its size; what it cannot give goes to the others by
    weight. Sources fill up in order of size per weight, so the level at which
    the rest share evenly follows from running sums over one row per source.
    """
    total = sources.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    words, weights = total.first() or (0, 0)
    most = F.col("source_size") * repeats
    earlier = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    filled = sources.withColumn("level", (F.lit(share * (words or 0)) - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
                                / (F.lit(weights or 0) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    open_ = filled.where(F.col("level") * F.col("weight") < most)
    level = open_.agg(F.min(F.struct(most / F.col("weight"), "level")).alias("first")).first()["first"]
    even = most if level is None else F.least(most, F.lit(level["level"]) * F.col("weight"))
    return sources.withColumn("target", even.cast("double"))


def schedule(docs: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """The last place taken in each source's queue.

    ``docs`` has source, key, size and target. Returns (source, turn, place):
    the source is taken up to document ``place`` of its ``turn``-th round.
    """
    slices = F.lit(docs.count() // SLICE_ROWS + 1)
    queue = docs.where("target > 0").withColumn("turn", F.explode(F.array(*map(F.lit, range(repeats))))) \
        .withColumn("place", _order(F.col("turn")))
    part = F.col("turn") * slices + F.floor((F.col("place") / 2.0**64 + 0.5) * slices)
    sent = running_total(queue, ["source"], part, ["turn", "place"], F.col("size"), "sent").select(
        "source", "turn", "place", "size", "target", (F.col("sent") / F.col("target")).alias("finish"))
    merged = running_total(sent, [], F.floor(F.col("finish") * slices * repeats), ["finish", "source", "turn", "place"],
                           F.col("size"), "words")
    budget = docs.groupBy("source").agg(F.max("target").alias("target")).agg(F.sum("target")).first()[0] or 0.0
    return merged.where(F.col("words") <= budget).groupBy("source").agg(F.max(F.struct("turn", "place")).alias("last")) \
        .select("source", "last.*")


def _times(last: DataFrame, repeats: int) -> Column:
    """How often a document is taken: the rounds in which its place is not past the last one taken."""
    rounds = [(F.struct(F.lit(i), _order(F.lit(i))) <= F.struct(last.turn, last.place)).cast("int") for i in range(repeats)]
    return F.coalesce(sum(rounds[1:], rounds[0]), F.lit(0))


def _plan(docs: DataFrame, share: float, repeats: int) -> tuple[DataFrame, DataFrame]:
    sized = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("key"), n_words().alias("size")).checkpoint()
    sources = cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    goals = targets(sources, share, repeats).withColumnRenamed("source", "of")
    aimed = sized.join(goals, sized.source.eqNullSafe(goals.of)).drop("of", "weight")
    return aimed, schedule(aimed, repeats).withColumnRenamed("source", "queue").checkpoint()


def mix_report(docs: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it.

    Null and blank texts have size 0. Documents equal in id and text share a
    place in the queue and are taken together. Reruns take the same documents.
    """
    aimed, last = _plan(docs, share, repeats)
    return aimed.join(last, aimed.source.eqNullSafe(last.queue), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(last, repeats)).alias("taken"))


def mixed(docs: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """The documents the mix takes, with their columns, each as often as it is taken.

    Needs doc_id, source and text. A source without any word gives nothing; an
    empty table gives an empty mix.
    """
    _, last = _plan(docs, share, repeats)
    whole = docs.select("source", F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    return whole.join(last, whole.source.eqNullSafe(last.queue)).select(
        F.explode(F.array_repeat("row", _times(last, repeats))).alias("row")).select("row.*")
