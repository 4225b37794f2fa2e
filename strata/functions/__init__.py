"""Column expressions built only from Spark built-ins, so they stay inside whole-stage codegen."""

from strata.functions.keys import all_not_null, any_null, null_safe_equal
from strata.functions.labels import layer_label, short_check_name, utc_date
from strata.functions.lineage import LINEAGE_MARKER, lineage_name, source_file_path

__all__ = [
    "LINEAGE_MARKER",
    "all_not_null",
    "any_null",
    "layer_label",
    "lineage_name",
    "null_safe_equal",
    "short_check_name",
    "source_file_path",
    "utc_date",
]
