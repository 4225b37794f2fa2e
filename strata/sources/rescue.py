"""Landing files whose columns differ from a fixed schema, read without losing or refusing anything.

Files are read in groups of one schema each. What doesn't fit the kept schema, a column it lacks or one
stored with another type, is saved as JSON in ``_rescued_data``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.landing import STREAM_OPTIONS, TIMESTAMP_FORMAT, file_schemas, landing_options

RESCUED = "_rescued_data"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "true"}


def read_rescued(spark: SparkSession, paths: Sequence[str], kept: T.StructType, file_format: str = "parquet") -> DataFrame:
    """The rows of the given files with the columns of ``kept`` and ``_rescued_data``.

    A column that a file lacks, or stores with another type, reads NULL. ``_rescued_data`` is a JSON
    object from column name to value for the values of unknown or retyped columns that aren't NULL, or
    NULL if there are none. A file's own ``_rescued_data`` column is taken as it is where nothing new is rescued.
    Formats without column types (JSON, CSV) are read as text and never differ in type.
    """
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for path, own in zip(paths, file_schemas(spark, paths, file_format), strict=True):
        groups.setdefault(own.json(), (own, []))[1].append(path)
    kept = T.StructType([f for f in kept.fields if f.name != RESCUED])
    types = {f.name: f.dataType for f in kept.fields}

    def rows(own: T.StructType, files: list[str]) -> DataFrame:
        found = {f.name: f.dataType for f in own.fields}
        fits = {name for name, data_type in types.items() if found.get(name) == data_type}
        others = [F.col(f"`{name}`") for name in found if name not in fits and name != RESCUED]
        saved: Column = F.col(RESCUED).cast("string") if RESCUED in found else F.lit(None).cast("string")
        if others:
            text = F.to_json(F.struct(*others), JSON_OPTIONS)
            saved = F.when(text != "{}", text).otherwise(saved)
        columns = [(F.col(f"`{n}`") if n in fits else F.lit(None).cast(t)).alias(n) for n, t in types.items()]
        reader = spark.read.format(file_format).schema(own).options(**landing_options(file_format))
        return reader.load(files).select(*columns, saved.alias(RESCUED))

    if not groups:
        return spark.createDataFrame([], kept.add(RESCUED, "string"))
    return reduce(DataFrame.unionByName, [rows(*group) for group in groups.values()])


def new_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The paths of newly arrived files under ``path`` as a stream. No file content is read."""
    listing = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(listing).options(**STREAM_OPTIONS)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).load(path).select("path")


def rescuer(kept: T.StructType, file_format: str = "parquet") -> Callable[[DataFrame], DataFrame]:
    """Turns a micro-batch of ``new_file_stream`` into the rows of its files. The batch is bounded by
    ``max_files_per_trigger``, so its list of paths fits the driver."""
    def read(batch: DataFrame) -> DataFrame:
        return read_rescued(batch.sparkSession, [r["path"] for r in batch.collect()], kept, file_format)

    return read
