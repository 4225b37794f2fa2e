"""Landing zone: incremental file reads, file formats, and the remembered landing schema."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.lineage import LINEAGE_MARKER, lineage_name, source_file_path
from strata.operators.landing import LANDING_COLUMNS, drop_landing_columns
from strata.sources import fs

# Timestamps keep microseconds and an explicit offset in the text formats.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Formats whose files carry no column types.
TEXT_FORMATS = ("json", "csv")

# Options per file format that make a write followed by a read give back the same rows. A text value
# that does not fit its column's type stops the read instead of becoming NULL.
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
             "dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"},
    "csv": {"mode": "FAILFAST", "header": "true", "timestampFormat": TIMESTAMP_FORMAT,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
            "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"},
}

# Files are found in every sub-folder, without turning ``year=...`` folders into columns.
# ``maxFileAge`` is set far out: by default a file whose modification time is a week older
# than the newest file seen would be skipped without notice.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class SchemaChangeError(ValueError):
    """A landing column changed its type."""


def landing_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(f"unsupported landing format {file_format!r}; use one of {sorted(FORMAT_OPTIONS)}")
    return dict(FORMAT_OPTIONS[file_format])


def _first_alike(spark: SparkSession, paths: Sequence[str], file_format: str) -> list[str]:
    """For each file the first of ``paths`` that is known to have the same schema, often the file itself.

    Only Parquet footers are compared, which is much cheaper than a job for each file."""
    if file_format != "parquet":
        return list(paths)
    with ThreadPoolExecutor(max_workers=16) as pool:
        texts = pool.map(lambda path: fs.parquet_schema_text(spark, path), paths)
        first: dict[str, str] = {}
        return [path if text is None else first.setdefault(text, path) for path, text in zip(paths, texts, strict=True)]


def _footer_texts() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each Parquet file's schema as text, like ``fs.parquet_schema_text``; NULL if Arrow can't read it from a disk.

    The functions are made here so that they are sent whole to workers, which need not have this library."""
    def text(path: str) -> str | None:
        if not path.startswith("file:"):
            return None
        try:
            footer = pq.read_metadata(path.removeprefix("file:"))
        except (OSError, pa.ArrowException):
            return None
        noted = (footer.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata", b"")
        # The first line is the address of the Python object.
        return str(footer.schema).split("\n", 1)[1] + noted.decode()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path")
            yield pa.record_batch([paths, pa.array([text(p) for p in paths.to_pylist()], pa.string())], ["path", "text"])

    return texts


def _different(files: DataFrame) -> DataFrame:
    """``path`` of the first Parquet file of each schema; files whose schema can't be read in a task all stay."""
    tasks = 2 * files.sparkSession.sparkContext.defaultParallelism
    texts = files.select("path").repartition(tasks).mapInArrow(_footer_texts(), "path string, text string")
    return texts.groupBy(F.coalesce("text", "path")).agg(F.min("path").alias("path")).select("path")


def file_schemas(spark: SparkSession, paths: Sequence[str], file_format: str = "parquet") -> list[T.StructType]:
    """The own schema of each file. Each different one takes a short job that reads one footer, so several run at once."""
    def schema(path: str) -> T.StructType:
        return spark.read.format(file_format).options(**landing_options(file_format)).load(path).schema

    alike = _first_alike(spark, paths, file_format)
    different = list(dict.fromkeys(alike))
    with ThreadPoolExecutor(max_workers=16) as pool:
        found = dict(zip(different, pool.map(schema, different), strict=True))
    return [found[path] for path in alike]


def _listing(spark: SparkSession, path: str) -> DataFrame:
    """``path`` of every file under a folder. Listing through the binary-file source reads no file content."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")


def _has_decimals(data_type: T.DataType) -> bool:
    return "decimal(" in data_type.simpleString()


def infer_schema(spark: SparkSession, path: str | Sequence[str], file_format: str = "parquet") -> T.StructType | None:
    """Schema of the files under ``path`` (a folder, or a list of files), merged over all of
    them; None when there are none. Conflicting types between files raise ``SchemaChangeError``.

    Spark merges decimals of different precision without a word, so schemas with decimals are also
    compared one by one. Of Parquet files with equal schemas only the first is read.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if not paths or (isinstance(path, str) and not fs.exists(spark, path)):
        return None
    if file_format == "parquet":
        files = sorted(r["path"] for r in _different(_listing(spark, path)).toLocalIterator()) if isinstance(path, str) else sorted(paths)
        paths = list(dict.fromkeys(_first_alike(spark, files, file_format)))
        if not paths:
            return None
    reader = spark.read.format(file_format).options(**landing_options(file_format)).option(
        "recursiveFileLookup", "true"
    ).option("mergeSchema", "true")
    if file_format in ("json", "csv"):
        reader = reader.option("inferSchema", "true")
    try:
        files = reader.load(paths[0] if len(paths) == 1 else paths)
        schema = files.schema
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" in str(e) or "Unable to infer schema" in str(e):
            return None
        if "CANNOT_MERGE" in str(e) or "merge" in str(e).lower():
            raise SchemaChangeError(f"landing files under {path} disagree on a column type: {e}") from e
        raise
    except Exception as e:  # Spark raises merge conflicts from the footer-reading job
        if "merg" in str(e).lower() or "incompatible" in str(e).lower():
            raise SchemaChangeError(f"landing files under {path} disagree on a column type: {e}") from e
        raise
    if file_format not in TEXT_FORMATS and _has_decimals(schema):
        merged = None
        # Spark reports the files of a folder as URIs, with special characters encoded.
        for own in file_schemas(spark, [unquote(f) for f in files.inputFiles()], file_format):
            merged = merge_schema(merged, own)
    return schema if schema.fields else None


def _merged_type(name: str, old: T.DataType, new: T.DataType) -> T.DataType:
    """``old``, widened by fields that are new inside a struct; any other difference is an error."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        return merge_schema(old, new)
    if old != new:
        raise SchemaChangeError(f"column {name!r} changed type from {old.simpleString()} to {new.simpleString()}")
    return old


def merge_schema(kept: T.StructType | None, seen: T.StructType | None,
                 order: Sequence[str] | None = None, typed: bool = True) -> T.StructType:
    """The kept schema widened by newly seen columns.

    New columns are added after the kept ones; a column whose type changed raises
    ``SchemaChangeError`` (it is never cast). With ``typed=False`` the seen types are only guesses
    from text, and known columns keep theirs. ``order`` optionally lists column names in the
    order the result should follow; unlisted columns keep their place after the listed ones.
    """
    if kept is None and seen is None:
        raise ValueError("no landing files and no kept schema: nothing to read")
    fields = {f.name: f for f in (kept.fields if kept else [])}
    for f in (seen.fields if seen else []):
        old = fields.get(f.name)
        if old is None:
            fields[f.name] = f
        elif typed:
            fields[f.name] = T.StructField(
                f.name, _merged_type(f.name, old.dataType, f.dataType), old.nullable or f.nullable, old.metadata
            )
    names = list(fields)
    if order:
        rank = {n: i for i, n in enumerate(order)}
        names = sorted(names, key=lambda n: (rank.get(n, len(rank)), names.index(n)))
    return T.StructType([fields[n] for n in names])


class SchemaStore:
    """The landing schema of one table, kept between runs at ``location``.

    Each batch of new files gives a numbered version: the schema after it, and the list of these
    files. A version counts once it is complete, so a reader never sees a half-written schema and a
    file with a changed type stays new. Every ``LISTS``-th version lists all files so far, so that no
    run has to read more lists than that. The location must lie outside the landing folder, or the
    stream would read it as data.
    """

    LISTS = 10
    #: Files whose schemas are merged at once, which bounds what the driver holds.
    GROUP = 1000
    #: New files that the driver looks at itself; of more, tasks first find those that differ.
    FEW = 100

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _versions(self) -> list[int]:
        names = fs.complete_children(self.spark, self.location, "version=")
        return sorted(int(name.split("=", 1)[1]) for name in names)

    def _version_path(self, version: int) -> str:
        return f"{self.location}/version={version:06d}"

    def load(self) -> T.StructType | None:
        versions = self._versions()
        if not versions:
            return None
        return T.StructType.fromJson(json.loads(fs.read_text(self.spark, f"{self._version_path(versions[-1])}/schema.json")))

    def _lists(self, versions: Sequence[int]) -> list[str]:
        """The lists that together hold every file inspected so far."""
        first = max((i for i, v in enumerate(versions) if v % self.LISTS == 0), default=0)
        return [f"{self._version_path(v)}/files" for v in versions[first:]]

    def _files(self, *lists: str) -> DataFrame:
        return self.spark.read.schema("path string, is_new boolean").parquet(*lists)

    def _listed(self, landing_path: str, versions: Sequence[int], full: bool) -> DataFrame:
        """``path, is_new`` of the files that arrived since the last version, or of all with ``full``."""
        files = _listing(self.spark, landing_path)
        if not versions:
            return files.withColumn("is_new", F.lit(True))
        inspected = self._files(*self._lists(versions)).select("path")
        new = files.join(inspected, "path", "left_anti").withColumn("is_new", F.lit(True))
        return new.unionByName(inspected.withColumn("is_new", F.lit(False))) if full else new

    def _new_files(self, version: str, file_format: str) -> Iterator[list[str]]:
        new = self._files(f"{version}/files").where("is_new").select("path")
        few = new.limit(self.FEW + 1).collect()
        if len(few) <= self.FEW:
            if few:
                yield [r["path"] for r in few]
            return
        if file_format == "parquet":
            new = _different(new)
        for group in batched(new.toLocalIterator(), self.GROUP):
            yield [r["path"] for r in group]

    def evolve(self, landing_path: str, file_format: str = "parquet",
               order: Sequence[str] | None = None) -> T.StructType:
        """Merge the schema of files that arrived since the last call into the kept one, and keep the
        result. Files seen before are not read again. An empty landing zone with no kept schema is
        an error."""
        with fs.few_listing_tasks(self.spark):
            return self._evolved(landing_path, file_format, order)

    def _evolved(self, landing_path: str, file_format: str, order: Sequence[str] | None) -> T.StructType:
        versions, merged = self._versions(), self.load()
        changed = False
        if fs.exists(self.spark, landing_path):
            number = versions[-1] + 1 if versions else 0
            version = self._version_path(number)
            listed = self._listed(landing_path, versions, number % self.LISTS == 0)
            listed.coalesce(self.spark.sparkContext.defaultParallelism).write.mode("overwrite").parquet(f"{version}/files")
            for group in self._new_files(version, file_format):
                seen = infer_schema(self.spark, group, file_format)
                if seen is not None:
                    merged = merge_schema(merged, seen, order, typed=file_format not in TEXT_FORMATS)
                    changed = True
        if merged is None:
            raise ValueError(f"no landing files under {landing_path} and no kept schema at {self.location}")
        if changed:
            fs.write_text(self.spark, f"{version}/schema.json", merged.json())
            fs.write_text(self.spark, f"{version}/_SUCCESS", "")
        return merged


def read_landing_stream(spark: SparkSession, path: str, schema: T.StructType, file_format: str = "parquet",
                        max_files_per_trigger: int | None = None,
                        options: Mapping[str, str] | None = None) -> DataFrame:
    """Newly arrived files under ``path`` as a stream of rows, with a fixed schema.

    Stream progress lives in the checkpoint of the query that consumes it, so a rerun reads only
    new files. Nothing is filtered or deduplicated.
    """
    reader = spark.readStream.format(file_format).schema(schema).options(**landing_options(file_format))
    reader = reader.options(**STREAM_OPTIONS).options(**dict(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(path)


def read_landing_batch(spark: SparkSession, path: str, file_format: str = "parquet",
                       schema: T.StructType | None = None, merge: bool = True,
                       order: Sequence[str] | None = None, expected: T.StructType | None = None) -> DataFrame:
    """All files under ``path`` at once; with ``merge`` the schemas of all files are combined
    (older files read NULL in newer columns) and a changed type raises ``SchemaChangeError``.

    Columns also in ``expected`` must have the type they have there; those in no file aren't added."""
    with fs.few_listing_tasks(spark):
        if schema is None and merge:
            seen = infer_schema(spark, path, file_format)
            if expected and seen:
                expected = T.StructType([f for f in expected.fields if f.name in seen.names])
            schema = merge_schema(expected, seen, order, typed=file_format not in TEXT_FORMATS)
        reader = spark.read.format(file_format).options(**landing_options(file_format)).option(
            "recursiveFileLookup", "true"
        )
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)


def with_lineage(df: DataFrame, marker: str = LINEAGE_MARKER, mounts: Mapping[str, str] | None = None,
                 landing_columns: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Raw rows of a landing read: landing-only columns dropped, ``file_name`` lineage added."""
    named = df.withColumn("file_name", lineage_name(source_file_path(mounts), marker))
    return drop_landing_columns(named, landing_columns)
