"""Table specs: everything the layered flow needs to know about one ingested table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from strata.functions.keys import require_keys

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """One ingested table.

    ``keys`` is the primary key (checked, never enforced), ``sequence`` orders the versions of a
    key and ``tie_break`` decides between versions with an equal sequence (greater wins, in
    order). ``deleted`` is a condition (SQL) on versions that delete their key. ``keep_states`` is how many
    states of the upsert target stay in storage; with ``change_feed`` each run also records the rows it changed.
    ``raw_transform``, ``bronze_transform`` and ``silver_transform`` let a table supply its own logic for a
    layer: each receives the layer's input and returns the rows to go on with. Lineage and ``row_count``
    are the flow's: a raw transform gets rows with ``file_name``, and bronze and silver rows are counted afterwards.
    """

    name: str
    keys: tuple[str, ...]
    sequence: str = "modifiedon"
    tie_break: tuple[str, ...] | None = None
    file_format: str = "parquet"
    pipeline_id: str | None = None
    landing_table: str | None = None
    deleted: str | None = None
    keep_states: int = 2
    change_feed: bool = False
    raw_transform: Transform | None = field(default=None, compare=False)
    bronze_transform: Transform | None = field(default=None, compare=False)
    silver_transform: Transform | None = field(default=None, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple(require_keys(self.keys)))
        if self.tie_break is not None:
            object.__setattr__(self, "tie_break", tuple(self.tie_break))

    @property
    def pipeline(self) -> str:
        return self.pipeline_id or f"ingest_{self.name}"


def validate_specs(specs: Sequence[TableSpec]) -> list[TableSpec]:
    """Specs must name distinct tables: two specs for one name would write the same tables."""
    seen: set[str] = set()
    for s in specs:
        if s.name in seen:
            raise ValueError(f"table {s.name!r} is specified more than once")
        seen.add(s.name)
    return list(specs)


def specs_from_table(specs: DataFrame) -> list[TableSpec]:
    """Read specs from a table with ``table_name, pipeline_id, landing_table, key_columns,
    sequence_column, tie_break, file_format``. The specs table is configuration: a handful of rows."""
    out = []
    for r in specs.orderBy("table_name").collect():
        out.append(TableSpec(
            name=r["table_name"],
            keys=tuple(r["key_columns"]),
            sequence=r["sequence_column"],
            tie_break=tuple(r["tie_break"]) if r["tie_break"] is not None else None,
            file_format=r["file_format"],
            pipeline_id=r["pipeline_id"],
            landing_table=r["landing_table"],
        ))
    return validate_specs(out)
