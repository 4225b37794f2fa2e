"""Jobs that look for keys and lost deliveries in the landing and shared tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import read_table
from strata.operators.key_search import candidate_keys, missing_numbers, near_equal_keys

SEARCHED_TABLES = (
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events", "landing_files", "refresh_runs", "pipeline_events",
)
FEEDS = {"pairs": "landing_pairs", "accounts": "landing_accounts"}


def candidate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies the rows of a table, to choose the key of a new table spec."""
    found = [(t, ",".join(key), len(key)) for t in SEARCHED_TABLES for key in candidate_keys(read_table(spark, tables_dir, t))]
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count int")


def near_equal_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs keys that are probably one record spelled in two ways: the upsert keeps them apart."""
    return near_equal_keys(read_table(spark, tables_dir, "landing_pairs"), "first_id", "second_id")


NEAR_EQUAL_KEYS_SQL = """
WITH k AS (
  SELECT first_id, second_id, lower(second_id) AS l, length(lower(second_id)) AS n, count(*) AS rows
  FROM landing_pairs WHERE first_id IS NOT NULL AND second_id IS NOT NULL GROUP BY ALL
)
SELECT a.first_id, a.second_id, b.second_id AS other_second_id, (a.l <> b.l)::INTEGER AS edits, a.rows AS row_count, b.rows AS other_row_count
FROM k a JOIN k b ON a.first_id = b.first_id AND a.second_id < b.second_id AND abs(a.n - b.n) <= 1
WHERE a.l = b.l OR len(list_filter(range(0, greatest(a.n, b.n)), lambda i: left(a.l, i) = left(b.l, i)
                        AND substr(a.l, i + 2 - (a.n < b.n)::INTEGER) = substr(b.l, i + 2 - (b.n < a.n)::INTEGER))) > 0
"""


def missing_change_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source change numbers that never arrived in a landing feed: lost deliveries."""
    gaps = [
        missing_numbers(read_table(spark, tables_dir, landing), "change_seq").select(F.lit(name).alias("table_name"), "*")
        for name, landing in FEEDS.items()
    ]
    return reduce(DataFrame.unionByName, gaps)


MISSING_CHANGE_NUMBERS_SQL = """
WITH v AS (
  SELECT DISTINCT 'pairs' AS table_name, change_seq FROM landing_pairs
  UNION ALL SELECT DISTINCT 'accounts', change_seq FROM landing_accounts
), w AS (SELECT *, lag(change_seq) OVER (PARTITION BY table_name ORDER BY change_seq) AS before FROM v)
SELECT table_name, before + 1 AS first_missing, change_seq - 1 AS last_missing, change_seq - before - 1 AS missing_count
FROM w WHERE change_seq > before + 1
"""
