"""Ready-made jobs over a folder of Parquet tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it needs as
``<tables_dir>/<name>.parquet``. Jobs that write tables keep them under the session's shared
checkpoint folder (see ``strata.sources.workspace``). Where SQL can state a job's result, the
module holds it as a ``*_SQL`` constant next to the job, written for DuckDB over the same tables.
"""
