"""Storage helpers for small documents and intermediate tables on the session's configured file system."""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from tierline.errors import SettingsError

_CORRUPT_FILE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_RDD_CHECKPOINT_PATHS: WeakKeyDictionary[RDD, str] = WeakKeyDictionary()
_LAST_CLEANUP_TIMES: WeakKeyDictionary[SparkSession, float] = WeakKeyDictionary()
_CLEANUP_INTERVAL_SECONDS = 20


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Like ``_get_fs_and_path``, but bypass local checksum files, which cannot be renamed atomically with the data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_dir(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def get_data_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of a table's data files, excluding checksums and the ``_SUCCESS`` marker."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    marker_path = _get_fs_and_path(spark, f"{folder}/_SUCCESS")[1]
    marker_bytes = (
        fs.getFileStatus(marker_path).getLen() if fs.exists(marker_path) else 0
    )
    return fs.getContentSummary(hadoop_path).getLength() - marker_bytes


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write to a temporary file and rename it to ``path``, so an interrupted write never exposes partial content."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark,
        f"{hadoop_path.getParent().toString()}/.{unique_name(hadoop_path.getName())}",
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(temp_path, hadoop_path, rename_options)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    write_text(spark, path, json.dumps(document, indent=indent) + "\n")


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Return the parsed JSON at ``path``, or None if the file is missing, truncated or corrupt."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _CORRUPT_FILE_ERRORS:
            return None
        raise


def unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tierline-")
        fs, hadoop_path = _get_fs_and_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(label)}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder in the shared folder that is removed again when the application ends."""
    temp_dir = new_scratch_path(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fail if the table already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table, which survives executor loss and is cheap to count."""
    temp_dir = create_temp_dir(df.sparkSession, "table")
    materialized_df = write_table(df, f"{temp_dir}/rows")
    _SCRATCH_TABLES[materialized_df] = temp_dir
    return materialized_df


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucket by ``key`` so that repeated joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    temp_dir = create_temp_dir(spark, "table")
    table_name = f"tierline_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, "parquet", path=f"{temp_dir}/rows"
    )
    bucketed_df = spark.table(table_name)
    # The catalog entry is safe to drop: the scan retains the bucketing, and an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    _SCRATCH_TABLES[bucketed_df] = temp_dir
    return bucketed_df


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not materialized by this run are ignored."""
    for table in tables:
        if scratch_dir := _SCRATCH_TABLES.pop(table, None):
            fs, hadoop_path = _get_fs_and_path(table.sparkSession, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of ``materialize`` when partitioning and row order must be preserved."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _SCRATCH_TABLES[checkpointed_df] = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def checkpoint_rdd(spark: SparkSession, records: RDD) -> RDD:
    """Eagerly checkpoint a cached RDD. Must be called before any job has run on it."""
    get_checkpoint_dir(spark)
    records.checkpoint()
    records.count()
    _RDD_CHECKPOINT_PATHS[records] = records.getCheckpointFile()
    return records


def release_rdds(spark: SparkSession, *cached: RDD) -> None:
    """Unpersist RDDs and delete any files that ``checkpoint_rdd`` wrote for them."""
    for rdd in cached:
        rdd.unpersist()
        if checkpoint_path := _RDD_CHECKPOINT_PATHS.pop(rdd, None):
            fs, hadoop_path = _get_fs_and_path(spark, checkpoint_path)
            fs.delete(hadoop_path, True)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files. Throttled, so it is safe to call on every loop iteration.

    Spark detects unreferenced shuffles only after a JVM garbage collection, which it requests every 30 minutes by default.
    """
    now = time.monotonic()
    if now - _LAST_CLEANUP_TIMES.setdefault(spark, now) >= _CLEANUP_INTERVAL_SECONDS:
        _LAST_CLEANUP_TIMES[spark] = now
        spark._jvm.java.lang.System.gc()
