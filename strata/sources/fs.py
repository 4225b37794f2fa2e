"""Small file-system helpers through Hadoop's ``FileSystem``, so any Hadoop-compatible URI works
(local, HDFS, object stores) and paths are resolved the way Spark resolves them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


_FILESYSTEMS: dict[tuple[int, str], object] = {}
_CLASSES: dict[tuple[int, str], object] = {}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark look up files with a few tasks per core. By default it starts one for every path up to
    10,000, and starting a task takes far longer than looking up a file."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def _class(spark: SparkSession, name: str):
    """A JVM class; it is looked up once, as each part of its name is a round trip to the JVM."""
    key = (id(spark.sparkContext), name)
    found = _CLASSES.get(key)
    if found is None:
        found = spark.sparkContext._jvm
        for part in name.split("."):
            found = getattr(found, part)
        _CLASSES[key] = found
    return found


def _path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its ``FileSystem``; file systems are looked up once per scheme and
    authority, as each lookup is a round trip to the JVM."""
    p = _class(spark, "org.apache.hadoop.fs.Path")(path)
    head = path.split("/", 3)[:3] if "://" in path else path.split(":", 1)[:1] if ":" in path else [""]
    key = (id(spark.sparkContext), "/".join(head))
    fs = _FILESYSTEMS.get(key)
    if fs is None:
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        _FILESYSTEMS[key] = fs
    return p, fs


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when ``path`` does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def complete_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` that hold a ``_SUCCESS``
    marker, found with one glob rather than one lookup per folder."""
    p, fs = _path(spark, f"{path}/{prefix}*/_SUCCESS")
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().getParent().getName()) for s in found)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder and its contents. Callers pass only folders they created themselves."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file; the destination folder is created first. Atomic on HDFS and local disks."""
    s, fs = _path(spark, src)
    d, _ = _path(spark, dst)
    if not fs.mkdirs(d.getParent()) or not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    p, fs = _path(spark, path)
    fs.setTimes(p, int(epoch_ms), -1)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` as Spark reports it in ``_metadata.file_path``."""
    p, fs = _path(spark, path)
    return str(fs.makeQualified(p).toUri().toString())


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files matching a glob pattern, in one listing."""
    p, fs = _path(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in found) if found is not None else []


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files directly inside ``path`` (hidden and marker files skipped)."""
    p, fs = _path(spark, path)
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith(("_", ".")):
            out.append(str(s.getPath().toString()))
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (replacing it)."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def parquet_schema_text(spark: SparkSession, path: str) -> str | None:
    """The schema in a Parquet file's footer as text, with the one that Spark noted there if it wrote the file. Files with
    equal texts have equal schemas. None if the footer can't be read."""
    p, _ = _path(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    no_row_groups = _class(spark, "org.apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS")
    try:
        footer = _class(spark, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(conf, p, no_row_groups).getFileMetaData()
        noted = footer.getKeyValueMetaData().get("org.apache.spark.sql.parquet.row.metadata")
        return f"{footer.getSchema().toString()}{noted or ''}"
    except Py4JJavaError:
        return None
