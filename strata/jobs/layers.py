"""Layer jobs computed in batch from the landing tables: the current state, bronze and silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import read_table, with_file_name
from strata.operators.changes import latest_per_key
from strata.operators.keys import annotate_key_count
from strata.operators.landing import drop_landing_columns
from strata.plans.medallion import TECHNICAL_COLUMNS, Lake, bronze_layer, prepare, silver_layer
from strata.plans.spec import TableSpec, specs_from_table
from strata.sources.tables import read_layer_table, register_table, table_quality
from strata.sources.workspace import new_run_folder, new_schema_name

PAIRS = TableSpec("pairs", ("first_id", "second_id"), "modifiedon", ("change_seq", "file_id"),
                  pipeline_id="ingest_pairs", landing_table="landing_pairs")


def batch_state(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """The type 1 state of a table computed in one batch over its whole landing table: landing
    columns dropped, lineage ``file_name`` added from the file manifest, latest row per key."""
    landing = read_table(spark, tables_dir, spec.landing_table or f"landing_{spec.name}")
    files = read_table(spark, tables_dir, "landing_files")
    raw = with_file_name(drop_landing_columns(landing), files)
    return latest_per_key(raw, spec.keys, spec.sequence, spec.tie_break)


def silver_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of ``pairs`` with the technical columns ``file_name`` and ``row_count``
    removed: what silver counts keys on."""
    bronze = annotate_key_count(batch_state(spark, tables_dir, PAIRS), PAIRS.keys)
    return bronze.drop(*[c for c in TECHNICAL_COLUMNS if c in bronze.columns])


SILVER_PROJECTION_SQL = """
SELECT first_id, second_id, modifiedon, change_seq, status, quantity, amount, note, attrs, tags, file_id
FROM landing_pairs
QUALIFY row_number() OVER (PARTITION BY first_id, second_id
                           ORDER BY modifiedon DESC NULLS LAST, change_seq DESC, file_id DESC) = 1
"""


def layer_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``bronze_<t>`` and ``silver_<t>`` of every spec table, twice (two refreshes), then
    report each table's quality tag and the rows read back by name."""
    specs = specs_from_table(read_table(spark, tables_dir, "table_specs"))
    root = new_run_folder(spark, "layer_table_write")
    lake = Lake(root, new_schema_name("lake"), f"{root}/_logs")
    prepare(spark, lake)
    for _ in range(2):
        for spec in specs:
            bronze_layer(spark, spec, lake, state=batch_state(spark, tables_dir, spec))
            silver_layer(spark, spec, lake)
    frames = []
    for spec in specs:
        for layer in ("bronze", "silver"):
            name = f"{layer}_{spec.name}"
            quality = table_quality(spark, lake.table(name))
            frames.append(read_layer_table(spark, lake.table(name)).agg(
                F.count(F.lit(1)).alias("rows_read")
            ).select(F.lit(name).alias("table_name"), F.lit(quality).alias("quality"), "rows_read"))
    return reduce(lambda a, b: a.unionByName(b), frames)


LAYER_TABLE_WRITE_SQL = """
SELECT 'bronze_pairs' AS table_name, 'bronze' AS quality,
       (SELECT count(*) FROM (SELECT DISTINCT first_id, second_id FROM landing_pairs))::BIGINT AS rows_read
UNION ALL SELECT 'silver_pairs', 'silver', (SELECT count(*) FROM (SELECT DISTINCT first_id, second_id FROM landing_pairs))::BIGINT
UNION ALL SELECT 'bronze_accounts', 'bronze', (SELECT count(*) FROM (SELECT DISTINCT id FROM landing_accounts))::BIGINT
UNION ALL SELECT 'silver_accounts', 'silver', (SELECT count(*) FROM (SELECT DISTINCT id FROM landing_accounts))::BIGINT
"""


def layer_table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``landing_files`` named as a table (no copy) and read back in full by that name."""
    schema = new_schema_name("catalog")
    root = new_run_folder(spark, "layer_table_read")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{root}/{schema}'")
    name = f"{schema}.landing_files"
    register_table(spark, name, f"{tables_dir.rstrip('/')}/landing_files.parquet")
    return read_layer_table(spark, name)


LAYER_TABLE_READ_SQL = "SELECT * FROM landing_files"
