"""Helpers to read and fingerprint input tables and to convert small results to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tierline.errors import MissingInputError
from tierline.settings import fingerprint
from tierline.sources.schemas import TABLE_SCHEMAS
from tierline.sources.storage import exists


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def scan(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the schema of ``table_name``. NaN is preserved so range filters still push down to Parquet."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return scan(spark, table_path(data_dir, table_name), table_name)


def nan_as_null(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in ``names`` (default: all double columns), since Spark sorts NaN above every number."""
    names = names or [name for name, dtype in df.dtypes if dtype == "double"]
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if name in names else name
            for name in df.columns
        )
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from records such as fitted values or report rows. Keys not in ``ddl`` are ignored."""
    schema = DataType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def to_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary to the driver as nested dictionaries. Its size must not grow with the input data."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def content_fingerprint(df: DataFrame) -> str:
    """Return a hash of all rows that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    n_rows, checksum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(38, 0)))"
    ).first()
    return fingerprint(df.dtypes, n_rows, str(checksum))


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` without opening them."""
    if not exists(spark, path):
        raise MissingInputError(f"there is nothing to read at {path}")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return content_fingerprint(files_df.select("path", "length", "modificationTime"))


@dataclass(frozen=True)
class Source:
    """A data source with a ``fingerprint`` for change detection and a ``read`` callable to load it on demand."""

    fingerprint: str
    read: Callable[[], DataFrame]

    @classmethod
    def of_rows(cls, df: DataFrame) -> Source:
        return cls(content_fingerprint(df), lambda: df)

    @classmethod
    def of_table(cls, spark: SparkSession, path: str, table_name: str) -> Source:
        return cls(
            files_fingerprint(spark, path), lambda: scan(spark, path, table_name)
        )
