"""Read a dump folder of raw files into payload rows.

``binaryFile`` reads every file under the root with its modification time, length and
bytes, but skips zero-byte files, which the profile must still report as
``empty_file``. They come from a listing of the folders, made inside tasks one level of
folders at a time. Files that cannot be read can be kept in the same way, with null
content. Paths become root-relative with ``/`` separators.

For the scan, Spark's file index lists the root as every file source does. A very large
dump is best landed in folders and ingested incrementally
(:mod:`closeline.streaming.ingest`).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.schemas import PAYLOADS
from closeline.session import ensure_checkpoint_dir

# Listed files in one batch of rows.
_LISTED_ROWS = 10_000


def _qualified_root(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(path).toUri().toString().rstrip("/")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified address, and the path within it."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _hidden(name: str) -> bool:
    """Whether Spark's file sources pass over a file or folder of this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as (relative_path, modified_at, filesize_bytes).

    Each level of folders is listed by tasks that take some of its folders. Hidden names are
    left out, as in Spark's own sources. The file system must be one that pyarrow knows.
    """
    ensure_checkpoint_dir(spark)
    base = _qualified_root(spark, root)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(base)
        for batch in batches:
            for folder in batch.column("relative_path").to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{top}/{folder}".rstrip("/")))
                found = [info for info in found if not _hidden(info.base_name)]
                for start in range(0, len(found), _LISTED_ROWS):
                    some = found[start : start + _LISTED_ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([f"{folder}/{info.base_name}".lstrip("/") for info in some], pa.string()),
                            pa.array([info.mtime for info in some], pa.timestamp("us", "UTC")),
                            pa.array([info.size or 0 for info in some], pa.int64()),
                            pa.array([info.type == fs.FileType.Directory for info in some], pa.bool_()),
                        ],
                        ["relative_path", "modified_at", "filesize_bytes", "is_folder"],
                    )

    columns = "relative_path string, modified_at timestamp, filesize_bytes long, is_folder boolean"
    folders, levels = spark.createDataFrame([("",)], "relative_path string"), []
    while not levels or not folders.isEmpty():
        level = folders.mapInArrow(listed, columns).checkpoint()
        levels.append(level.where("not is_folder").drop("is_folder"))
        folders = level.where("is_folder").select("relative_path")
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "relative_path")
    return reduce(DataFrame.union, levels)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def read_dump(spark: SparkSession, root: str, keep_unreadable: bool = False) -> DataFrame:
    """Every file below ``root`` as (relative_path, modified_at, filesize_bytes, content),
    zero-byte files included with empty content.

    A file that cannot be read fails the job. With ``keep_unreadable`` it becomes a row with
    null content instead, which the profile reports as ``error``. Finding those files takes
    a second pass over the contents, so write the result to a table before using it twice.
    """
    base = unquote(urlparse(_qualified_root(spark, root)).path)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    # A local file without read permission counts as missing.
    for option in ("ignoreCorruptFiles", "ignoreMissingFiles"):
        reader = reader.option(option, str(keep_unreadable).lower())
    local_path = F.regexp_replace(F.col("path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    read = reader.load(root).select(
        F.substring(local_path, len(base) + 2, 1 << 30).alias("relative_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("filesize_bytes"),
        F.col("content"),
    )
    files = list_files(spark, root)
    unread = files.where("filesize_bytes = 0").withColumn("content", F.lit(b""))
    if keep_unreadable:
        # A test of the content keeps it in the scan, which would open no file without it.
        opened = read.where(F.col("content").isNotNull()).select("relative_path")
        failed = files.where("filesize_bytes > 0").join(opened, "relative_path", "left_anti")
        unread = unread.unionByName(failed.withColumn("content", F.lit(None).cast("binary")))
    return read.unionByName(unread).select(*[F.col(f.name).cast(f.dataType) for f in PAYLOADS.fields])
