"""Small worked examples of jobs and table options that the shared test tables hardly exercise."""

import datetime as dt

from pyspark.sql import functions as F

from strata.jobs.landing import redelivered_files
from strata.plans import Lake, LandingSource, Refresh, TableSpec
from strata.plans.medallion import refresh_table, upsert_target
from strata.sources.tables import read_layer_table
from strata.sources.workspace import new_run_folder, new_schema_name

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_redelivered_files_are_told_from_first_deliveries(spark):
    tables = new_run_folder(spark, "test-redelivered")
    rows = [(1, 10), (2, 10), (3, 11), (1, 12), (2, 12), (3, 12), (4, 12), (3, 13), (3, 13), (5, 14)]
    spark.createDataFrame(rows, "change_seq bigint, file_id bigint").write.parquet(f"{tables}/landing_pairs.parquet")
    # File 13 has the greatest id but arrived before file 11, so file 11 is the one that repeats.
    arrived = [(10, T0), (11, T0 + dt.timedelta(hours=3)), (12, T0 + dt.timedelta(hours=4)), (13, T0 + dt.timedelta(hours=1)), (14, T0)]
    spark.createDataFrame(arrived, "file_id bigint, arrived_at timestamp").write.parquet(f"{tables}/landing_files.parquet")
    assert sorted(map(tuple, redelivered_files(spark, tables).collect())) == [(11, 1, 1), (12, 3, 2)]


def test_a_table_can_replace_its_raw_and_bronze_logic(spark):
    root = new_run_folder(spark, "test-transforms")
    rows = [(1, T0, "a"), (1, T0 + dt.timedelta(days=1), "b"), (2, T0, "skip"), (3, T0, "hidden")]
    spark.createDataFrame(rows, "id bigint, modifiedon timestamp, v string").write.parquet(f"{root}/lake/t/raw")
    spec = TableSpec("t", ("id",), raw_transform=lambda df: df.where("v <> 'skip'").withColumn("v", F.upper("v")),
                     bronze_transform=lambda df: df.where("v <> 'HIDDEN'"), keep_states=3)
    lake = Lake(f"{root}/lake", new_schema_name("lake"), f"{root}/logs")
    for run in ("r1", "r2"):
        counts = refresh_table(spark, spec, lake, LandingSource(f"{root}/lake/t/raw"), Refresh(run, T0))
    assert {(r["id"], r["v"]) for r in upsert_target(spark, spec, lake).read().collect()} == {(1, "B"), (3, "HIDDEN")}
    for layer in ("bronze", "silver"):
        assert [(r["id"], r["v"], r["row_count"]) for r in read_layer_table(spark, lake.table(f"{layer}_t")).collect()] == [(1, "B", 1)]
    assert all(passed == 1 and failed == 0 for _, _, passed, failed in counts)
    assert [r["run_id"] for r in upsert_target(spark, spec, lake).stored_states().collect()] == ["r1"]
