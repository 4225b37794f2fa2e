"""Finding secrets in texts: by fixed patterns, and by how random a string looks.

Two first-order Markov models of characters, one of random strings and one of ordinary identifiers,
are trained from labelled samples. A string is reported when the random model explains it better:
when the log of the likelihood ratio exceeds a threshold per character.
"""

from __future__ import annotations

import builtins
import sys
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Strings that are judged by the models: long runs of the characters that keys are written in.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Pattern and least length of the last group, by kind. Shorter runs of the kinds ``access`` and
#: ``hex`` hold no match, so their length is part of the pattern.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6),
    "access": (r"((AKIA[A-Z0-9]{16,}))", 20),
    "hex": (r"(([0-9a-f]{24,}))", 24),
}
#: How often the names of libraries are among the samples: about as many words as the documents have.
NAMES_REPEATED = 24
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]


def spans(text: Column, kind: str, pattern: str, min_length: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of ``start, rank, kind, end, value``.

    The pattern is one group around the match and one in it, the value, which needs ``min_length``
    characters. Positions count code points from 0, ends excluded. Each match is taken together with
    the text since the one before; adding up their lengths gives the positions.
    """
    each = r"(?s)\G(.*?)" + pattern
    parts = F.arrays_zip(*[
        F.regexp_extract_all(text, F.lit(each), F.lit(group)).alias(name) for group, name in enumerate(("gap", "match", "value"), 1)
    ])

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
            part["value"].alias("value"),
        )
        found = F.when(F.length(part["value"]) >= min_length, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def base_spans(text: Column) -> Column:
    """Secrets that the fixed patterns find, in order."""
    return F.array_sort(F.concat(*[spans(text, kind, *rule) for kind, rule in PATTERNS.items()]))


def _place(text: Column, position: Column) -> Column:
    return F.instr(F.lit(ALPHABET), F.substr(text, position, F.lit(1)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of every character following another, from labelled strings.

    ``samples`` has ``value`` and ``is_random``. Pairs are counted in Spark; a table of the
    alphabet's size squared comes back. Each count starts at one, so unseen pairs stay possible.
    """
    n = len(ALPHABET) + 1
    pairs = samples.where("length(value) > 1").select(
        "is_random", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i")
    ).select("is_random", (_place(F.col("value"), F.col("i")) * n + _place(F.col("value"), F.col("i") + 1)).alias("pair"))
    ratio = F.log((F.col("random") + 1) / (F.col("randoms") + n)) - F.log((F.col("ordinary") + 1) / (F.col("ordinaries") + n))
    counts = pairs.groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    every = samples.sparkSession.range(n * n).select(F.col("id").cast("int").alias("pair")).join(counts, "pair", "left").fillna(0)
    first = F.floor(F.col("pair") / n).alias("first")
    totals = every.groupBy(first).agg(F.sum("random").alias("randoms"), F.sum("ordinary").alias("ordinaries"))
    rows = every.withColumn("first", first).join(totals, "first").select("pair", ratio.alias("ratio")).orderBy("pair")
    return [row["ratio"] for row in rows.collect()]


def randomness(text: Column, ratios: list[float]) -> Column:
    """The log of the likelihood ratio of ``text``, per pair of characters."""
    n = len(ALPHABET) + 1
    table = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(text) - 1), F.lit(0.0),
        lambda total, i: total + F.get(table, _place(text, i) * n + _place(text, i + 1)),
    )
    return total / (F.length(text) - 1)


def _identifiers(words: Column) -> Column:
    """Every four words joined in one of the usual notations, which take turns."""
    def named(start: Column) -> Column:
        some = F.slice(words, start, 4)
        title = F.array_join(F.transform(some, F.initcap), "")
        snake = F.lower(F.array_join(some, "_"))
        path = F.lower(F.array_join(some, "/"))
        notations = [snake, title, F.concat(F.lit("/"), path), F.upper(snake), F.translate(snake, "_", "-"),
                     F.concat(path, F.pmod(start, F.lit(10)).cast("string"), F.lit("/"), title)]
        return F.array(*notations)[F.floor(start / 4).cast("int") % len(notations)]

    starts = F.when(F.size(words) >= 4, F.sequence(F.lit(1), F.size(words) - 3, F.lit(4)))
    return F.transform(starts, named)


def labelled_strings(docs: DataFrame, sample_docs: int = 500) -> DataFrame:
    """Samples for ``train``. About ``sample_docs`` documents take part, chosen by a hash.

    Ordinary strings are identifiers and paths made of words, UUIDs, and rows of one character. The words
    come from texts without a fixed-pattern secret and from the names in Python's and Spark's libraries.
    Random strings are digests in base 64 and in hexadecimal.
    """
    spark = docs.sparkSession
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(docs.count(), 1))) < sample_docs)
    clean = chosen.where(~reduce(Column.__or__, [F.coalesce(F.col("text").rlike(p), F.lit(False)) for p, _ in PATTERNS.values()]))
    names = " ".join(sorted({*dir(builtins), *dir(F), *dir(DataFrame), *sys.stdlib_module_names}))
    library = spark.range(NAMES_REPEATED).select(F.regexp_extract_all(F.lit(names), F.lit("([A-Za-z][a-z]+)")).alias("words"), "id")
    # Starting elsewhere each time joins the names' words in other notations.
    library = library.select(F.slice("words", F.col("id").cast("int") + 1, F.size("words")).alias("words"))
    words = clean.select(F.regexp_extract_all("text", F.lit("([A-Za-z]{2,})")).alias("words")).unionByName(library)
    ordinary = words.select(F.explode(_identifiers(F.col("words"))).alias("value"))

    digest = F.sha2(F.col("id").cast("string"), 256)
    uuid = F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    rows_of_one = F.transform(F.split(F.lit(ALPHABET), ""), lambda character: F.repeat(character, F.lit(24)))
    digests = spark.range(sample_docs)
    # Capitals are in many names, so it takes more UUIDs to make theirs known.
    others = spark.range(4 * sample_docs).select(F.when(F.col("id") < sample_docs, uuid).otherwise(F.upper(uuid)).alias("value")).unionByName(
        spark.range(60).select(F.explode(rows_of_one).alias("value"))
    )
    random = digests.select(F.explode(F.array(F.base64(F.unhex(digest)), F.base64(F.unhex(F.reverse(digest))), F.upper(digest))).alias("value"))
    return ordinary.unionByName(others).withColumn("is_random", F.lit(False)).unionByName(random.withColumn("is_random", F.lit(True)))


def secrets(docs: DataFrame, ratios: list[float], threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``base`` and ``found`` of every row of ``docs``: the spans of the fixed patterns, and
    these with the strings that look random and overlap none of them. NULL texts hold no secrets. Repeated rows keep one result row each."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", base_spans(text).alias("base"), spans(text, RANDOM, f"(({CANDIDATE}))", 20).alias("strings"))

    def is_new(string: Column) -> Column:
        overlaps = F.exists("base", lambda b: (b["start"] < string["end"]) & (string["start"] < b["end"]))
        return ~overlaps & (randomness(string["value"], ratios) > threshold)

    return rows.select("doc_id", "base", F.array_sort(F.concat("base", F.filter("strings", is_new))).alias("found"))


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
