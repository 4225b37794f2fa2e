"""Key-check jobs: key counts, repeated keys and check counts on landing and shared tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strata.functions.keys import all_not_null
from strata.jobs.changes import PAIRS_KEY, PAIRS_SEQUENCE, PAIRS_TIE_BREAK
from strata.jobs.tables import read_table
from strata.operators.expectations import key_check_counts
from strata.operators.keys import annotate_key_count, duplicate_keys, failed_key_rows, key_check_flags, key_profile

LINEITEM_KEY = ("l_orderkey", "l_linenumber")

# The shared tables checked by ``shared_key_checks``, each keyed by its first column.
SHARED_TABLES = (
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
    "documents", "embeddings", "pages", "benchmark", "labels", "conversations",
)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_pairs")


def key_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row with ``key_not_null``: true when both key parts are non-NULL."""
    pairs = _pairs(spark, tables_dir)
    return pairs.select("first_id", "second_id", "change_seq", "file_id",
                        all_not_null(PAIRS_KEY).alias("key_not_null"))


KEY_NOT_NULL_SQL = """
SELECT first_id, second_id, change_seq, file_id,
       (first_id IS NOT NULL AND second_id IS NOT NULL) AS key_not_null
FROM landing_pairs
"""

_ROW_COUNT_SQL = """
WITH d AS (
  SELECT first_id, second_id, count(*)::BIGINT AS n FROM landing_pairs
  WHERE first_id IS NOT NULL AND second_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), a AS (
  SELECT p.*, coalesce(d.n, 1)::BIGINT AS row_count
  FROM landing_pairs p LEFT JOIN d ON p.first_id = d.first_id AND p.second_id = d.second_id
)
"""


def key_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row with its key's ``row_count`` and ``key_unique`` (``row_count = 1``)."""
    flagged = key_check_flags(_pairs(spark, tables_dir), PAIRS_KEY)
    return flagged.select("first_id", "second_id", "change_seq", "file_id", "row_count", "key_unique")


KEY_UNIQUE_SQL = _ROW_COUNT_SQL + """
SELECT first_id, second_id, change_seq, file_id, row_count, row_count = 1 AS key_unique FROM a
"""


def annotate_key_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row, all columns kept, plus ``row_count``: how many rows share its key."""
    return annotate_key_count(_pairs(spark, tables_dir), PAIRS_KEY)


ANNOTATE_KEY_COUNT_SQL = _ROW_COUNT_SQL + "SELECT * FROM a"


def key_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: the row count and every other value from the key's latest row."""
    return key_profile(_pairs(spark, tables_dir), PAIRS_KEY, PAIRS_SEQUENCE, PAIRS_TIE_BREAK)


KEY_PROFILE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY first_id, second_id)::BIGINT AS row_count,
         row_number() OVER (PARTITION BY first_id, second_id
                            ORDER BY modifiedon DESC NULLS LAST, change_seq DESC, file_id DESC) AS rn
  FROM landing_pairs
) WHERE rn = 1
"""


def duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of ``landing_pairs`` that occur more than once, NULL parts grouped as values."""
    return duplicate_keys(_pairs(spark, tables_dir), PAIRS_KEY)


DUPLICATE_KEYS_SQL = """
SELECT first_id, second_id, count(*)::BIGINT AS row_count FROM landing_pairs
GROUP BY ALL HAVING count(*) > 1
"""


def expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing and failing rows of the two bronze key checks on ``landing_pairs``."""
    return key_check_counts(_pairs(spark, tables_dir), "bronze", "pairs", PAIRS_KEY)


EXPECTATION_COUNTS_SQL = _ROW_COUNT_SQL + """
SELECT 'bronze_pairs' AS dataset, 'bronze bronze_pairs - not null first_id,second_id' AS expectation,
       count_if(first_id IS NOT NULL AND second_id IS NOT NULL)::BIGINT AS passed_records,
       count_if(NOT (first_id IS NOT NULL AND second_id IS NOT NULL))::BIGINT AS failed_records FROM a
UNION ALL
SELECT 'bronze_pairs', 'bronze bronze_pairs - unique first_id,second_id',
       count_if(row_count = 1)::BIGINT, count_if(row_count <> 1)::BIGINT FROM a
"""


def failed_key_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows failing either key check, flagged by the checks they fail."""
    return failed_key_rows(_pairs(spark, tables_dir), PAIRS_KEY)


FAILED_KEY_ROWS_SQL = _ROW_COUNT_SQL + """
SELECT *, (first_id IS NULL OR second_id IS NULL) AS fails_not_null, row_count > 1 AS fails_unique
FROM a WHERE first_id IS NULL OR second_id IS NULL OR row_count > 1
"""


def lineitem_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both bronze key checks on ``lineitem`` keyed by order and line number."""
    return key_check_counts(read_table(spark, tables_dir, "lineitem"), "bronze", "lineitem", LINEITEM_KEY)


LINEITEM_KEY_AUDIT_SQL = """
WITH k AS (SELECT l_orderkey, l_linenumber, count(*) AS n FROM lineitem GROUP BY ALL)
SELECT 'bronze_lineitem' AS dataset, 'bronze bronze_lineitem - not null l_orderkey,l_linenumber' AS expectation,
       sum(CASE WHEN l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL THEN n ELSE 0 END)::BIGINT AS passed_records,
       sum(CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN n ELSE 0 END)::BIGINT AS failed_records FROM k
UNION ALL
SELECT 'bronze_lineitem', 'bronze bronze_lineitem - unique l_orderkey,l_linenumber',
       sum(CASE WHEN n = 1 OR l_orderkey IS NULL OR l_linenumber IS NULL THEN n ELSE 0 END)::BIGINT,
       sum(CASE WHEN n > 1 AND l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL THEN n ELSE 0 END)::BIGINT FROM k
"""


def lineitem_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ``(l_orderkey, l_linenumber)`` keys of ``lineitem`` with their counts."""
    return duplicate_keys(read_table(spark, tables_dir, "lineitem"), LINEITEM_KEY)


LINEITEM_DUPLICATE_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*)::BIGINT AS row_count FROM lineitem GROUP BY ALL HAVING count(*) > 1
"""


def shared_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both key checks on every shared table, each keyed by its first column, as one result.

    Each table is reduced to per-key counts of its key column only (column pruning reaches the
    scan), so a wide table costs no more than its key."""
    frames = []
    for name in SHARED_TABLES:
        df = read_table(spark, tables_dir, name)
        key = df.columns[0]
        frames.append(key_check_counts(df.select(key), "bronze", name, [key]))
    return reduce(lambda a, b: a.unionByName(b), frames)


# First column of each shared table, the key its checks use.
SHARED_FIRST_COLUMNS = {
    "region": "r_regionkey", "nation": "n_nationkey", "customer": "c_custkey", "supplier": "s_suppkey",
    "part": "p_partkey", "orders": "o_orderkey", "lineitem": "l_orderkey", "events": "event_id",
    "documents": "doc_id", "embeddings": "vec_id", "pages": "page_id", "benchmark": "item_id",
    "labels": "doc_id", "conversations": "conv_id",
}


def _shared_key_checks_sql() -> str:
    parts = []
    for t in SHARED_TABLES:
        k = SHARED_FIRST_COLUMNS[t]
        parts.append(f"""
SELECT 'bronze_{t}' AS dataset, 'bronze bronze_{t} - not null {k}' AS expectation,
       count_if({k} IS NOT NULL)::BIGINT AS passed_records, count_if({k} IS NULL)::BIGINT AS failed_records
FROM {t}
UNION ALL
SELECT 'bronze_{t}', 'bronze bronze_{t} - unique {k}',
       (SELECT count(*) FROM {t})::BIGINT - coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {t}
         WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)), 0)::BIGINT,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k}
         HAVING count(*) > 1)), 0)::BIGINT""")
    return "\nUNION ALL\n".join(parts)


SHARED_KEY_CHECKS_SQL = _shared_key_checks_sql()
