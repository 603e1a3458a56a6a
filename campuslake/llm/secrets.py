r"""Secrets in text: known formats, and random strings told from ordinary names by Markov models.

Three patterns find secrets by their format: assignments to a password-like
name, access keys and long runs of hexadecimal digits. What follows no known
format is judged by its letters. Two first-order Markov models, one of random
strings and one of ordinary identifiers, give the likelihood of each next
character; a long token is a secret where the log-likelihood ratio of the two
passes ``MIN_RATIO``. The models are trained on labelled tokens.

Everything is DataFrame code. Where a pattern matches, one expression cuts the
text into matches and the gaps before them (``\G`` ties each match to the end of
the last, so a text is scanned once), and running sums give the places. Long
lists of matches are folded piece by piece, which copies less than folding them
at once; time still grows faster than length in a text of megabytes of secrets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern, the group that holds the secret, and the characters that group must have.
FORMATS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 3, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 2, 20),
    "hex": (r"[0-9a-f]{24,}", 2, 24),
}
#: Patterns found in every text with a match of sufficient length, cheapest first: most texts fail one.
HINTS = {
    "assign": (r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""", FORMATS["assign"][0]),
    "access": (r"AKIA[A-Z0-9]{16}",),
    "hex": (r"[0-9a-f]{24}",),
}

#: Characters that the models tell apart, whatever their case.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = r"[A-Za-z0-9+/_=-]"
#: Characters from which a token can differ enough from ordinary names for ``MIN_RATIO``.
TOKEN_CHARS = 12
#: Natural log of how much likelier a token must be as a random string than as an ordinary name.
MIN_RATIO = 10.0
#: Bounds of the training sample: documents that lend ordinary words, and secrets of known format.
SAMPLE_DOCS = 500
SAMPLE_SECRETS = 20_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(items: Column, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """Spans (start, end, value) that ``step`` finds along ``items``.

    ``step(at, item)`` returns the next ``at`` (0 at first), whether to add a span, and the span. Each span added
    copies the list before it, so items are folded in about as many pieces as a piece has items.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def state(at: Column, found: Column, done: Column) -> Column:
        return F.struct(at.alias("at"), found.alias("found"), done.alias("done"))

    def one(s: Column, item: Column) -> Column:
        at, adds, span = step(s["at"], item)
        return state(at, F.when(adds, F.concat(s["found"], F.array(span))).otherwise(s["found"]), s["done"])

    def piece(s: Column, part: Column) -> Column:
        return F.aggregate(part, s, one, lambda e: state(e["at"], none, F.concat(e["done"], F.array(e["found"]))))

    def pieces(every: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(every))).cast("int"), F.lit(1))
        parts = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.slice(every, i * size + 1, size))
        return F.aggregate(parts, state(F.lit(0), none, F.array(none)), piece, lambda s: F.flatten(s["done"]))

    return _with(items, pieces)


def _span(start: Column, end: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))


def _matches(pattern: str, hints: tuple[str, ...], group: int, least: int) -> Column:
    """Spans of the matches whose ``group`` has ``least`` characters or more; ``value`` is that group."""
    cut = F.lit(rf"\G(?s:(.*?))({pattern})")
    parts = F.arrays_zip(*[F.regexp_extract_all("text", cut, F.lit(i)).alias(f"g{i}") for i in sorted({1, 2, group})])

    def step(at: Column, part: Column) -> tuple[Column, Column, Column]:
        start, value = at + F.length(part["g1"]), part[f"g{group}"]
        end = start + F.length(part["g2"])
        return end, F.length(value) >= least, _span(start, end, value)

    likely = reduce(and_, [F.col("text").rlike(h) for h in hints])
    return F.when(likely, _scan(parts, step)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _apart(tokens: Column, known: Column) -> Column:
    """Those ``tokens`` that overlap no ``known`` span. Tokens never overlap each other."""
    def ranked(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda t: F.struct(t["start"].alias("start"), F.lit(rank).alias("rank"), t["end"].alias("end"), t["value"].alias("value")))

    def beside_next(spans: Column) -> Column:
        return F.zip_with(spans, F.slice(spans, F.lit(2), F.size(spans)), lambda t, after: F.struct(
            t.alias("span"), F.coalesce((after["rank"] == 0) & (after["start"] < t["end"]), F.lit(False)).alias("meets_next")))

    def step(reach: Column, item: Column) -> tuple[Column, Column, Column]:
        t = item["span"]
        free = (t["rank"] == 1) & (reach <= t["start"]) & ~item["meets_next"]
        return F.when(t["rank"] == 0, F.greatest(reach, t["end"])).otherwise(reach), free, _span(t["start"], t["end"], t["value"])

    return _scan(_with(F.array_sort(F.concat(ranked(known, 0), ranked(tokens, 1))), beside_next), step)


def _code(char: Column) -> Column:
    return F.instr(F.lit(ALPHABET), char)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random string to ordinary name, of each pair of neighbouring characters.

    ``samples`` has ``token`` and ``secret`` (boolean). Entry ``a * n + b`` is for character b after a, where
    characters are numbered from 1 along ``ALPHABET``, 0 stands for any other, and n is their number. Pairs
    are counted once more than they occur, so unseen ones keep some likelihood. Half of the random model is
    an even choice among all characters, for random strings of alphabets that the samples lack.
    """
    n = len(ALPHABET) + 1
    low = F.lower("token")
    pair = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.struct(
        _code(F.substring(low, i, F.lit(1))).alias("a"), _code(F.substring(low, i + 1, F.lit(1))).alias("b")))
    seen = samples.where(F.length("token") > 1).select("secret", F.inline(pair)).groupBy("a", "b").agg(
        F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("plain"))
    after = seen.groupBy("a").agg(F.sum("random").alias("all_random"), F.sum("plain").alias("all_plain"))
    cells = samples.sparkSession.range(n * n).select(F.floor(F.col("id") / n).alias("a"), F.pmod("id", F.lit(n)).alias("b"))
    count = {c: F.coalesce(c, F.lit(0)) for c in ("random", "plain", "all_random", "all_plain")}
    random = (count["random"] + 1) / (count["all_random"] + n) / 2 + 0.5 / n
    ratio = F.log(random) - F.log((count["plain"] + 1) / (count["all_plain"] + n))
    # One row per pair of characters of a fixed alphabet.
    return [r.ratio for r in cells.join(seen, ["a", "b"], "left").join(after, "a", "left").select(
        "a", "b", ratio.alias("ratio")).orderBy("a", "b").collect()]


def log_ratio(token: Column, model: list[float]) -> Column:
    """Natural log of the likelihood of ``token`` as a random string over that as an ordinary name."""
    n = len(ALPHABET) + 1
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in model)), ",").cast("array<double>")
    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("last"))

    def step(s: Column, char: Column) -> Column:
        code = _code(char)
        return F.struct((s["total"] + F.coalesce(F.get(table, s["last"] * n + code), F.lit(0.0))).alias("total"), code.alias("last"))

    return F.aggregate(F.split(F.lower(token), ""), start, step, lambda s: s["total"])


def _samples(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Labelled tokens: secrets of known format, and the other words of a bounded number of documents."""
    secrets = found.select(F.explode(F.concat(*FORMATS)).alias("m")).select(F.col("m.value").alias("token")) \
        .orderBy(F.xxhash64("token")).limit(SAMPLE_SECRETS)
    # Chosen by key first, so that only the chosen texts are moved.
    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("key"))
    chosen = keyed.join(F.broadcast(keyed.select("key").distinct().orderBy("key").limit(SAMPLE_DOCS)), "key", "left_semi").dropDuplicates(["key"])
    words = chosen.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN + "+"), F.lit(0))).alias("token"))
    plain = words.where(~F.col("token").rlike("|".join(HINTS["access"] + HINTS["hex"])))
    return secrets.withColumn("secret", F.lit(True)).unionByName(plain.withColumn("secret", F.lit(False)))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Spans of secrets in every text, as arrays of (start, end, value) in code points, end exclusive.

    ``docs`` has doc_id and text. Returns doc_id and one array per kind:
    ``assign``, ``access``, ``hex`` and ``random``, the last for tokens found by
    the Markov models alone, none of which overlaps a span of another kind.
    ``samples`` (token, secret) trains the models; by default secrets of known
    format and words of ``docs`` do.

    A null text counts as empty. Every row gives one row, repeated ones too.
    """
    kinds = {k: _matches(p, HINTS[k], group, least).alias(k) for k, (p, group, least) in FORMATS.items()}
    tokens = _matches(TOKEN + f"{{{TOKEN_CHARS},}}", (TOKEN + f"{{{TOKEN_CHARS}}}",), 2, TOKEN_CHARS).alias("tokens")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", *kinds.values(), tokens).checkpoint()
    model = train(samples if samples is not None else _samples(docs, found))
    new = F.filter(_apart(F.col("tokens"), F.concat(*FORMATS)), lambda t: log_ratio(t["value"], model) > MIN_RATIO)
    return found.select("doc_id", *FORMATS, new.alias("random"))


def _listed(*kinds: str) -> Column:
    """Spans as kind:start:end, by start and then in order of ``kinds``, joined by commas."""
    def named(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"),
            F.concat_ws(":", F.lit(kind), m["start"], m["end"]).alias("text")))

    spans = F.concat(*[named(i, k) for i, k in enumerate(kinds)])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: s["text"]), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of secrets of known format, a digest of their spans, and all spans."""
    return find_secrets(docs).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS],
        F.sha2(_listed(*FORMATS), 256).alias("base_sha256"), _listed(*FORMATS, "random").alias("spans"))
