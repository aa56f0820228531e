"""Helpers for small files (config, metrics, markers) on any Hadoop-compatible file system."""

import itertools
import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pedalcast.errors import PathConflictError

LISTED_BYTES_PER_TASK = 2**30
ENTRIES_PER_WRITE = 1_000


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist, describing the input as ``what``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(
    spark: SparkSession, *, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output path equals, contains or is nested under an input or another output."""
    reserved_paths = [f"{qualify_path(spark, path).rstrip('/')}/" for path in inputs]
    for path in outputs:
        output_path = f"{qualify_path(spark, path).rstrip('/')}/"
        for other_path in reserved_paths:
            if output_path.startswith(other_path) or other_path.startswith(output_path):
                raise PathConflictError(
                    f"the output {path} overlaps {other_path.rstrip('/')}"
                )
        reserved_paths.append(output_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files_recursive(spark: SparkSession, path: str) -> DataFrame:
    """List all files at or under ``path`` as a distributed DataFrame with a ``path`` column.

    Unlike Spark's file sources, this input format includes empty files. No files are opened.
    """
    jvm = spark._jvm
    hadoop_conf = jvm.org.apache.hadoop.conf.Configuration(
        spark._jsc.hadoopConfiguration()
    )
    prefix = "mapreduce.input.fileinputformat"
    hadoop_conf.setBoolean(f"{prefix}.input.dir.recursive", True)
    hadoop_conf.set(f"{prefix}.split.maxsize", str(LISTED_BYTES_PER_TASK))
    class_names = (
        "org.apache.spark.input.StreamInputFormat",
        "java.lang.String",
        "java.lang.Object",
    )
    files_rdd = spark._jsc.newAPIHadoopFile(
        str(path), *map(jvm.java.lang.Class.forName, class_names), hadoop_conf
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    paths_dataset = spark._jsparkSession.createDataset(
        files_rdd.keys().rdd(), string_encoder
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def total_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file, creating parent directories and overwriting any existing file."""
    _write_chunks(spark, path, [content])


def _write_chunks(spark: SparkSession, path: str, pieces: Iterable[bytes]) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for chunk in pieces:
            stream.write(chunk)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file into a string."""
    require_exists(spark, path, "file")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write indented JSON with sorted keys, so that the outputs of two runs can be diffed."""
    write_bytes(spark, path, json.dumps(content, indent=2, sort_keys=True).encode())


def write_json_entries(
    spark: SparkSession, path: str, entries: Iterable[tuple[str, Any]]
) -> None:
    """Stream an object of any size in :func:`write_json` format. Entries must be sorted by key."""

    def iter_chunks() -> Iterable[str]:
        yield "{"
        for batch_index, batch in enumerate(
            itertools.batched(entries, ENTRIES_PER_WRITE)
        ):
            yield "," * bool(batch_index) + json.dumps(
                dict(batch), indent=2, sort_keys=True
            )[1:-2]
        yield "\n}"

    _write_chunks(spark, path, map(str.encode, iter_chunks()))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path))


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary path. Only use on paths the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
