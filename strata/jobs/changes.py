"""Jobs over change feeds: latest rows, late versions, and what the current state is made of."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.jobs.tables import file_names, read_table
from strata.operators.changes import late_versions, latest_per_key
from strata.operators.landing import drop_landing_columns
from strata.plans.spec import TableSpec, specs_from_table

PAIRS_KEY = ("first_id", "second_id")
PAIRS_SEQUENCE = "modifiedon"
PAIRS_TIE_BREAK = ("change_seq", "file_id")


def latest_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch form of the type 1 upsert over ``landing_pairs``: one whole row per key."""
    pairs = drop_landing_columns(read_table(spark, tables_dir, "landing_pairs"))
    return latest_per_key(pairs, PAIRS_KEY, PAIRS_SEQUENCE, PAIRS_TIE_BREAK)


LATEST_PAIRS_SQL = """
SELECT first_id, second_id, modifiedon, change_seq, status, quantity, amount, note, attrs, tags, file_id
FROM landing_pairs
QUALIFY row_number() OVER (PARTITION BY first_id, second_id
                           ORDER BY modifiedon DESC NULLS LAST, change_seq DESC, file_id DESC) = 1
"""


def late_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that arrived after a higher-ranked version of their key had arrived, with
    the ``change_seq`` of the best such earlier version: the versions the upsert must ignore."""
    pairs = read_table(spark, tables_dir, "landing_pairs")
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "arrived_at")
    rows = pairs.select("first_id", "second_id", "change_seq", "file_id", "modifiedon").join(files, "file_id")
    late = late_versions(rows, PAIRS_KEY, PAIRS_SEQUENCE, PAIRS_TIE_BREAK, "arrived_at")
    return late.select(
        "first_id", "second_id", "change_seq", "file_id", "modifiedon", "arrived_at",
        F.col("newer.change_seq").alias("newer_change_seq"),
    )


LATE_CHANGE_AUDIT_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid, p.first_id, p.second_id, p.change_seq, p.file_id, p.modifiedon,
         f.arrived_at,
         [CASE WHEN p.modifiedon IS NULL THEN 0 ELSE 1 END,
          coalesce(epoch_us(p.modifiedon), 0), p.change_seq, p.file_id] AS rk
  FROM landing_pairs p JOIN landing_files f USING (file_id)
)
SELECT r.first_id, r.second_id, r.change_seq, r.file_id, r.modifiedon, r.arrived_at,
       arg_max(e.change_seq, e.rk) AS newer_change_seq
FROM r JOIN r AS e
  ON e.first_id IS NOT DISTINCT FROM r.first_id AND e.second_id IS NOT DISTINCT FROM r.second_id
 AND e.arrived_at < r.arrived_at
GROUP BY r.rid, r.first_id, r.second_id, r.change_seq, r.file_id, r.modifiedon, r.arrived_at, r.rk
HAVING max(e.rk) > r.rk
"""


def current_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the current state (latest row per key) each landing file still supplies."""
    pairs = read_table(spark, tables_dir, "landing_pairs").select(*PAIRS_KEY, PAIRS_SEQUENCE, *PAIRS_TIE_BREAK)
    current = latest_per_key(pairs, PAIRS_KEY, PAIRS_SEQUENCE, PAIRS_TIE_BREAK)
    per_file = current.groupBy("file_id").agg(F.count(F.lit(1)).alias("current_rows"))
    names = file_names(read_table(spark, tables_dir, "landing_files"))
    return per_file.join(names, "file_id", "left").select("file_id", "file_name", "current_rows")


CURRENT_ROWS_BY_FILE_SQL = """
WITH cur AS (
  SELECT file_id FROM landing_pairs
  QUALIFY row_number() OVER (PARTITION BY first_id, second_id
                             ORDER BY modifiedon DESC NULLS LAST, change_seq DESC, file_id DESC) = 1
)
SELECT c.file_id, replace(regexp_replace(f.path, '^.*Data/', 'Data/'), '%20', ' ') AS file_name,
       count(*)::BIGINT AS current_rows
FROM cur c LEFT JOIN landing_files f USING (file_id)
GROUP BY c.file_id, f.path
"""

ORDERS_KEY = ("o_custkey",)
ORDERS_SEQUENCE = "o_orderdate"
ORDERS_TIE_BREAK = ("o_orderkey",)


def orders_latest_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest order: ``orders`` read as a single-key change feed."""
    orders = read_table(spark, tables_dir, "orders")
    return latest_per_key(orders, ORDERS_KEY, ORDERS_SEQUENCE, ORDERS_TIE_BREAK)


ORDERS_LATEST_SQL = """
SELECT * FROM orders
QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) = 1
"""


def _ranked_columns(spec: TableSpec, *more: str) -> list[str]:
    return list(dict.fromkeys([*spec.keys, spec.sequence, *(spec.tie_break or ()), *more]))


def late_change_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, how many of its rows the upsert ignores because a higher-ranked version of
    their key arrived in an earlier file."""
    files = read_table(spark, tables_dir, "landing_files").select("file_id", "table_name", "arrived_at")

    def of_table(spec: TableSpec) -> DataFrame:
        own = files.where(F.col("table_name") == spec.name)
        rows = read_table(spark, tables_dir, spec.landing_table).select(*_ranked_columns(spec, "file_id"))
        late = late_versions(rows.join(own, "file_id"), spec.keys, spec.sequence, spec.tie_break, "arrived_at")
        totals = rows.groupBy("file_id").agg(F.count("*").alias("total_rows"))
        return own.join(totals, "file_id", "left").join(
            late.groupBy("file_id").agg(F.count("*").alias("late_rows")), "file_id", "left"
        )

    tables = map(of_table, specs_from_table(read_table(spark, tables_dir, "table_specs")))
    counts = reduce(DataFrame.unionByName, tables).fillna(0, ["total_rows", "late_rows"])
    return counts.withColumn("late_share", F.try_divide("late_rows", "total_rows"))


LATE_CHANGE_SHARE_SQL = """
WITH r AS (
  SELECT 'pairs' AS table_name, [first_id::VARCHAR, second_id] AS k, file_id, change_seq, modifiedon FROM landing_pairs
  UNION ALL SELECT 'accounts', [id::VARCHAR], file_id, change_seq, modifiedon FROM landing_accounts
), v AS (
  SELECT r.*, f.arrived_at, [coalesce(epoch_us(modifiedon), -1), change_seq, file_id] AS rk
  FROM r JOIN landing_files f USING (file_id, table_name)
), best AS (
  SELECT table_name, k, arrived_at, max(rk) AS rk FROM v GROUP BY ALL
), earlier AS (
  SELECT table_name, k, arrived_at,
         max(rk) OVER (PARTITION BY table_name, k ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rk
  FROM best
), n AS (
  SELECT v.file_id, count(*) AS total_rows, count(*) FILTER (e.rk > v.rk) AS late_rows
  FROM v JOIN earlier e ON e.table_name = v.table_name AND e.k IS NOT DISTINCT FROM v.k AND e.arrived_at = v.arrived_at
  GROUP BY v.file_id
)
SELECT f.file_id, f.table_name, f.arrived_at, coalesce(total_rows, 0), coalesce(late_rows, 0),
       late_rows / nullif(total_rows, 0)
FROM landing_files f LEFT JOIN n USING (file_id)
"""


def current_state_age(spark: SparkSession, tables_dir: str,
                      run_time: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """How old the current rows of each table are at ``run_time``: rows per whole day of age, and the
    share of rows with a sequence value that are no older."""
    day = 86_400_000_000
    age = F.unix_micros(F.lit(run_time)) - F.unix_micros("changed_at")

    def of_table(spec: TableSpec) -> DataFrame:
        rows = read_table(spark, tables_dir, spec.landing_table).select(*_ranked_columns(spec))
        current = latest_per_key(rows, spec.keys, spec.sequence, spec.tie_break)
        return current.select(F.lit(spec.name).alias("table_name"), F.col(spec.sequence).alias("changed_at"))

    tables = map(of_table, specs_from_table(read_table(spark, tables_dir, "table_specs")))
    ages = reduce(DataFrame.unionByName, tables).select(
        "table_name", ((age - F.pmod(age, F.lit(day))) / day).cast("long").alias("age_days")
    ).groupBy("table_name", "age_days").agg(F.count("*").alias("current_rows"))
    table = Window.partitionBy("table_name")
    dated = F.when(F.col("age_days").isNotNull(), F.col("current_rows"))
    share = F.sum(dated).over(table.orderBy("age_days")) / F.sum(dated).over(table)
    return ages.withColumn("share_up_to", F.when(F.col("age_days").isNotNull(), share))


CURRENT_STATE_AGE_SQL = """
WITH cur AS (
  (SELECT 'pairs' AS table_name, modifiedon FROM landing_pairs
   QUALIFY row_number() OVER (PARTITION BY first_id, second_id
                              ORDER BY modifiedon DESC NULLS LAST, change_seq DESC, file_id DESC) = 1)
  UNION ALL
  (SELECT 'accounts', modifiedon FROM landing_accounts
   QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifiedon DESC NULLS LAST, change_seq DESC, file_id DESC) = 1)
), a AS (
  SELECT table_name, floor((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(modifiedon)) / 86400000000.0)::BIGINT AS age_days,
         count(*) AS n
  FROM cur GROUP BY ALL
)
SELECT table_name, age_days, n,
       CASE WHEN age_days IS NOT NULL THEN
         (SELECT sum(b.n) FROM a b WHERE b.table_name = a.table_name AND b.age_days <= a.age_days)
         / (SELECT sum(b.n) FROM a b WHERE b.table_name = a.table_name AND b.age_days IS NOT NULL) END
FROM a
"""
