"""strata: layered ingestion and data-quality analytics on Apache Spark.

The package turns landing files into a raw change stream, keeps the latest version of every key
(a type 1 slowly changing dimension), publishes bronze and silver tables with duplicate counts and
named key checks, records the check results in per-pipeline event logs and rolls them up into a
daily quality report.

Layout:

- ``functions``: column expressions (lineage names, key predicates, check labels, UTC dates).
- ``operators``: ``DataFrame -> DataFrame`` transformations (latest row per key, key counts,
  check counts, event-log parsing and the report).
- ``sources``: readers and writers at the edges (landing files, schema store, layer tables,
  event logs).
- ``streaming``: the incremental type 1 upsert and triggered refresh runs.
- ``plans``: table specs and the composite raw, bronze, silver and monitoring flows.
- ``jobs``: ready-made jobs over a directory of Parquet tables, one function per job.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "jobs"]
