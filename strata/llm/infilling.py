"""Fill-in-the-middle texts: a text is cut in three and its middle moved to the end, behind markers.

A text is cut between units, a unit being a run of ASCII letters or any other single character, so
that no word is torn apart. One match of ``(unit)*`` against the whole text keeps the end of every
repetition: their number is the number of units, and the two cuts are looked up among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.rows import packed

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
# Possessive, as no shorter run of letters can ever be needed: nothing is kept for backtracking.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")

CUTS = ["n", "low", "high"]


def cut(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of units of ``text``, and the places of two cuts in characters.

    ``first`` and ``second`` are any two non-negative numbers; each picks one of the places between
    units, the start and the end of the text included.
    """
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


@F.pandas_udf(StructType([StructField(name, LongType()) for name in CUTS]))
def _cuts(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, firsts, seconds in columns:
        found = [cut(*row) for row in zip(texts, firsts, seconds, strict=True)]
        yield pd.DataFrame(found, columns=CUTS, dtype="int64")


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on ``seed`` and ``key`` only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def infilled(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``document`` (the whole row), ``text``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output`` of every row of ``docs``.

    ``rate`` percent of the texts are rearranged: of these, ``suffix_first`` percent as suffix,
    prefix, middle (``spm``), the others as prefix, suffix, middle (``psm``). All others stay as they
    are (``plain``), and so do empty texts and those that hold a marker, which could not be told from
    the added ones. The choice depends on ``seed`` and ``doc_id``: repeated rows are treated
    alike, and rows without an id as if they shared one. NULL texts count as empty.
    """
    rows = packed(docs, doc_id="doc_id", text="text").withColumn("text", F.coalesce("text", F.lit("")))
    first, second, third, fourth = _draws(F.col("doc_id"), seed)
    text = F.col("text")
    marked = F.contains(text, F.lit(MARKERS[0])) | F.contains(text, F.lit(MARKERS[1])) | F.contains(text, F.lit(MARKERS[2]))
    form = F.when((text == "") | marked | (third % 100 >= rate), "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    cuts = rows.withColumn("form", form).withColumn("at", _cuts("text", first, second))
    prefix = F.concat(F.lit(MARKERS[0]), F.substring(text, F.lit(1), F.col("at.low")))
    suffix = F.concat(F.lit(MARKERS[1]), F.substring(text, F.col("at.high") + 1, F.length(text)))
    middle = F.concat(F.lit(MARKERS[2]), F.substring(text, F.col("at.low") + 1, F.col("at.high") - F.col("at.low")))
    is_cut = F.col("form") != "plain"
    return cuts.select(
        "document", "text", "at.n", "form",
        F.when(is_cut, F.col("at.low")).alias("prefix_chars"),
        F.when(is_cut, F.col("at.high") - F.col("at.low")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    def part(marker: str, following: str | None) -> Column:
        rest = F.substring_index(output, marker, -1)
        return F.substring_index(rest, following, 1) if following else rest

    p, s, m = MARKERS
    psm = F.concat(part(p, s), part(m, None), part(s, m))
    spm = F.concat(part(p, m), part(m, None), part(s, p))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
