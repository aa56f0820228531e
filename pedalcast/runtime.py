"""Spark session setup, shared storage and size-limited collection to the driver."""

import functools
import io
import itertools
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcast.errors import SizeLimitError
from pedalcast.sources import files

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_PARALLEL_JOBS = 6
COLUMNS_PER_GENERATOR = 10
ROW_GROUP_BYTES = 2 * 2**20
ROWS_PER_STAGED_FILE = 1_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_setup_lock = threading.RLock()
_applications_with_package: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``spark-submit`` supplies the rest."""
    builder = SparkSession.builder.appName("pedalcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pedalcast-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that
    is removed when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    with _setup_lock:
        return _local_temp_dir().name


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for the outputs of one run."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for reliable checkpoints, unless a location is already set."""
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that it survives executor loss."""
    enable_checkpoints(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block, without truncating its lineage."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage ``frame`` as Parquet in the shared directory for the duration of the block.

    Caching stores numbers at full width and keeps the original partition sizes. The staged files
    are encoded, support column pruning and are read in splits of up to about
    ``ROWS_PER_STAGED_FILE`` rows.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, "staged")
    try:
        writer = frame.write.option("maxRecordsPerFile", ROWS_PER_STAGED_FILE)
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        yield _read_with_bounded_splits(spark, path, frame.schema)
    finally:
        files.discard_scratch(spark, path)


def _read_with_bounded_splits(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read staged Parquet files, limiting the number of rows per input split.

    Spark sizes splits by encoded bytes, so one split may decode to tens of millions of rows.
    However, it distributes each scan across all cores, so a large input is read as a union of
    scans with about one full file per core each.
    """
    reader = spark.read.schema(schema)
    full_df = reader.parquet(directory)
    n_cores = spark.sparkContext.defaultParallelism
    if (n_rows := full_df.count()) <= n_cores * ROWS_PER_STAGED_FILE:
        return full_df
    paths = [
        f"{directory}/{name}"
        for name in files.list_dir(spark, directory)
        if name.endswith(".parquet")
    ]
    files_per_scan = n_cores * max(len(paths) * ROWS_PER_STAGED_FILE // n_rows, 1)
    scans = [
        reader.parquet(*batch) for batch in itertools.batched(paths, files_per_scan)
    ]
    return functools.reduce(DataFrame.union, scans)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark jobs concurrently, so that short stages do not idle the cluster."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = {
            name: pool.submit(inherit_job_group(job)) for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work.

    A large table already has more partitions than there are cores and is never shuffled here.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 >= n_cores:
        return df
    return df.repartition(n_cores)


def with_columns_evaluated_once(
    frame: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns, guaranteeing that each expression is evaluated once per row.

    Catalyst inlines column expressions into downstream filters and collapses projections until
    the generated method is too large to JIT-compile. A generator blocks both optimisations.
    """
    for batch in itertools.batched(columns.items(), COLUMNS_PER_GENERATOR):
        struct_col = struct(*[expr.alias(name) for name, expr in batch])
        frame = frame.select("*", inline(array(struct_col)))
    return frame


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``frame`` to the driver, raising ``SizeLimitError`` if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"{description} has more than {limit:,} rows")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_to_local_dataframe(frame: DataFrame) -> DataFrame:
    """Collect ``frame`` into a local relation. Its size must depend on configuration, not data."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId not in _applications_with_package:
            path = f"{new_run_dir(spark, __package__)}.zip"
            files.write_bytes(spark, path, _build_package_zip())
            sc.addPyFile(files.qualify_path(spark, path))
            _applications_with_package.add(sc.applicationId)


def _build_package_zip() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, source in _iter_module_sources(
            resources.files(__package__), __package__
        ):
            zip_file.writestr(name, source)
    return buffer.getvalue()


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
