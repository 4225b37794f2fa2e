"""Readers and writers at the edges: landing files, layer tables, event logs, work folders."""

from strata.sources.event_log import (
    EVENT_SCHEMA,
    append_check_event,
    events_of_pipelines,
    pipeline_log_path,
    read_pipeline_logs,
)
from strata.sources.landing import (
    SchemaChangeError,
    SchemaStore,
    infer_schema,
    landing_options,
    merge_schema,
    read_landing_batch,
    read_landing_stream,
    with_lineage,
)
from strata.sources.tables import (
    ensure_schema,
    read_layer_table,
    register_staging_view,
    register_table,
    table_quality,
    view_quality,
    write_layer_table,
)
from strata.sources.workspace import new_run_folder, new_schema_name, shared_folder

__all__ = [
    "EVENT_SCHEMA",
    "SchemaChangeError",
    "SchemaStore",
    "append_check_event",
    "ensure_schema",
    "events_of_pipelines",
    "infer_schema",
    "landing_options",
    "merge_schema",
    "new_run_folder",
    "new_schema_name",
    "pipeline_log_path",
    "read_landing_batch",
    "read_landing_stream",
    "read_layer_table",
    "read_pipeline_logs",
    "register_staging_view",
    "register_table",
    "shared_folder",
    "table_quality",
    "view_quality",
    "with_lineage",
    "write_layer_table",
]
