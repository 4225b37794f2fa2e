"""Documents made up for the tests: nulls, empty and long texts, repeated rows, copies, and extra
columns named like the library's own working columns."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, source string, document string, key string, size string, fingerprint string"
SHARED = "This line is long enough to count and many documents share it."
WORDS = "river stone Über light naïve token paper under seven 漢字 and of the a walk café cloud number".split()


def prose(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\n", ". "]) for _ in range(words))


def texts() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None, str | None]] = [
        (i, prose(rng, rng.randint(1, 120)), rng.choice(["a", "b", "hot", "hot", None])) for i in range(60)
    ]
    rows += [(100 + i, f"{prose(rng, 8)}\n  {SHARED.upper() if i % 2 else SHARED}\t\n{prose(rng, 5)}", "hot") for i in range(7)]
    rows += [(200 + i, rows[i % 3][1].replace(" ", " \t "), "b") for i in range(9)]
    rows += [(300, None, "a"), (301, "", None), (302, " \n\t ", "b"), (303, "one", "c"), (304, "\n", "a"), (305, None, None)]
    rows += [(None, "a text without an id", "a"), (None, SHARED, "a"), (None, None, None)]
    rows += [rows[4], rows[4], rows[62], rows[62], (306, prose(rng, 30_000), "hot")]
    return rows


def documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(*row, "x", "y", "z", "w") for row in rows], SCHEMA).repartition(4)
