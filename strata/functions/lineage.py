"""Lineage: the short name of the landing file a row came from."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks the start of the lineage name inside a landing path.
LINEAGE_MARKER = "Data/"


def lineage_name(path: Column | str, marker: str = LINEAGE_MARKER) -> Column:
    """Cut a landing path to its lineage name.

    Everything up to and including the *last* occurrence of ``marker`` (case-sensitive) is
    replaced by ``marker`` itself; a path without the marker is kept whole. Each ``%20`` is then
    read as a space; other escapes such as ``%2B`` stay as they are.
    """
    col = F.col(path) if isinstance(path, str) else path
    cut = F.when(F.contains(col, F.lit(marker)), F.concat(F.lit(marker), F.substring_index(col, marker, -1))).otherwise(col)
    return F.replace(cut, F.lit("%20"), F.lit(" "))


def source_file_path(mounts: Mapping[str, str] | None = None) -> Column:
    """The path text of the file each row was read from.

    Spark reports ``_metadata.file_path`` as a URI, so a space shows as ``%20`` and a ``%`` as
    ``%25``. The URI is decoded back to the path text (a literal ``+`` stays a ``+``). ``mounts``
    maps a path prefix, as read, to the canonical prefix the lineage should show, for landing
    zones read through a mount point or a copy.
    """
    uri = F.col("_metadata.file_path")
    plain = F.coalesce(F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), uri)
    decoded = F.when(F.contains(uri, F.lit("%")), plain).otherwise(uri)
    for local, canonical in (mounts or {}).items():
        local = _normalise_prefix(local)
        decoded = F.when(
            decoded.startswith(local),
            F.concat(F.lit(canonical), F.substring(decoded, len(local) + 1, 1 << 30)),
        ).otherwise(decoded)
    return decoded


def _normalise_prefix(prefix: str) -> str:
    """Spark writes local URIs as ``file:/x``; accept ``/x`` and ``file:///x`` for the same place."""
    if prefix.startswith("/"):
        return "file:" + prefix
    if prefix.startswith("file:///"):
        return "file:/" + prefix[len("file:///"):]
    return prefix
