"""Helpers shared by the text operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import new_run_folder

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def packed(rows: DataFrame, **columns: str) -> DataFrame:
    """Each row as one struct column ``document``, beside the named columns the caller needs.

    Everything else travels inside the struct, so extra columns never clash with working names.
    """
    return rows.select(
        F.struct(F.col("*")).alias("document"), *[F.col(source).alias(name) for name, source in columns.items()]
    )


def unpacked(rows: DataFrame, text: Column | None = None, text_column: str = "text") -> DataFrame:
    """The rows that ``packed`` took, in their own columns, optionally with a new text.

    A column ``n_chars`` beside the text is kept in step with it.
    """
    if text is None:
        return rows.select("document.*")
    names = rows.schema["document"].dataType.names
    new = {text_column: text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new[n].alias(n) if n in new else F.col("document").getField(n).alias(n) for n in names])


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back: later steps neither recompute them
    nor depend on the executors that made them."""
    path = new_run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
