"""Helpers for writing tables and managing intermediate data in the shared folder.

Paths are resolved with the Hadoop FileSystem API, so any URI the cluster can reach is supported.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_CONF_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
_PARTIAL_FILE_ERRORS = ("ChecksumException", "EOFException")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that survives executor loss. Only local sessions default to a temp one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formbook-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/formbook-{app_id}/{label}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, truncating the lineage."""
    return write_table(rows, new_folder_path(rows.sparkSession, label), partition_by)


def checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Mark ``rdd`` to be checkpointed to the shared folder when it is first computed."""
    if not rdd.context.getCheckpointDir():
        rdd.context.setCheckpointDir(get_shared_folder(spark))
    rdd.checkpoint()


class _RefCountedConf:
    """Reference-counted session config overrides, restored when the last holder releases them."""

    def __init__(self, values: Mapping[str, str]):
        self._values, self._lock = values, Lock()
        self._users_and_switched = WeakKeyDictionary()

    def acquire(self, spark: SparkSession) -> None:
        with self._lock:
            ref_count, originals = self._users_and_switched.get(spark, (0, {}))
            current = {name: spark.conf.get(name) for name in self._values}
            to_override = {
                name: value
                for name, value in current.items()
                if value != self._values[name]
            }
            self._users_and_switched[spark] = ref_count + 1, originals | to_override
            for name in to_override:
                spark.conf.set(name, self._values[name])

    def release(self, spark: SparkSession) -> None:
        with self._lock:
            ref_count, originals = self._users_and_switched.pop(spark)
            if ref_count > 1:
                self._users_and_switched[spark] = ref_count - 1, originals
                return
            for name, value in originals.items():
                spark.conf.set(name, value)


_HUGE_METHOD_LIMIT_CONF = _RefCountedConf({"spark.sql.codegen.hugeMethodLimit": "8000"})


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit generated method size so stages over wide rows stay JIT-compiled.

    Whole-stage codegen fuses a stage into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Within this context, such stages skip whole-stage codegen. Contexts may
    overlap and do not affect results.
    """
    _HUGE_METHOD_LIMIT_CONF.acquire(spark)
    try:
        yield
    finally:
        _HUGE_METHOD_LIMIT_CONF.release(spark)


_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 32 * 2**20
_SMALL_SPLITS_CONF = _RefCountedConf({_SPLIT_SETTING: str(_SMALL_SPLIT_BYTES)})


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input splits at 32 MiB, or one Parquet row group if that is larger.

    A task that shuffles to more than 200 partitions buffers all its rows, at many times their
    on-disk size. A lower session limit is preserved. Contexts may overlap and do not affect
    results.
    """
    if _parse_byte_size(spark.conf.get(_SPLIT_SETTING)) < _SMALL_SPLIT_BYTES:
        yield
        return
    _SMALL_SPLITS_CONF.acquire(spark)
    try:
        yield
    finally:
        _SMALL_SPLITS_CONF.release(spark)


def _parse_byte_size(size: str) -> int:
    number, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


class ScratchSpace:
    """Context manager that stores a job's intermediate tables in a new shared subfolder.

    Within the context, Spark cleans up a step's shuffle files as soon as its table is written, so
    the job only needs shuffle disk space for one step at a time. Skew join optimization is also
    forced on for joins between stored tables. The tables are deleted on exit. Contexts may overlap
    in any order; the last one to exit restores the session config.
    """

    _switches = _RefCountedConf(dict.fromkeys(_SCRATCH_CONF_KEYS, "true"))

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folder = new_folder_path(spark, f"{label}-scratch")

    def __enter__(self) -> ScratchSpace:
        self._switches.acquire(self._spark)
        return self

    def __exit__(self, *_exc_info) -> None:
        self._switches.release(self._spark)
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique temporary path that is deleted when the context exits."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table that is deleted when the context exits."""
        return self._write(rows, self.new_path())

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that is retained after the context exits."""
        return self._write(rows, new_folder_path(self._spark, self._label))

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. a loss curve) without Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create or overwrite a small file. An empty file can serve as a completion marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by renaming a temp file. ``path`` must not exist yet."""
    write_file(spark, f"{path}.unfinished", content)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".unfinished"), hadoop_path):
        raise OSError(f"Could not create {path}")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file. Return empty bytes if it is missing or fails checksum verification."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_FILE_ERRORS:
            return b""
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and folder names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for other libraries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
