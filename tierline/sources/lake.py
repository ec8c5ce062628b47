"""Storage for a dataset's medallion layers and the reports and model derived from them.

Each layer build is written to its own directory, and the manifest, written last, points to the current build.
Readers therefore never see partial builds or stale rows, and a failed build leaves the previous one active.
A staged view of the lake buffers its manifests so that several layers and a model can be committed atomically.
The commit renames a single journal file into place, which readers consult until every manifest has been flushed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.balancing import estimate_salt_buckets
from tierline.errors import MissingInputError
from tierline.settings import fingerprint
from tierline.sources import storage

# Increment whenever a code change alters a layer's contents, to invalidate older builds.
LAYER_VERSION = 2

# States that are not portable directory names share this partition; the original value is kept in a separate column.
FALLBACK_STATE_PARTITION = "_irregular"
_IS_PARTITION_SAFE_STATE = r"state RLIKE r'\A[A-Za-z0-9]{1,64}\z'"

# Parquet statistics cost two comparisons per value written, so enable them only for columns used in filters.
_FILTER_COLUMNS = (
    "id",
    "price",
    "year",
    "odometer",
    "state",
    "posting_date",
    "file_name",
    "line_id",
    "price_tier",
)
_PARQUET_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    **{f"parquet.column.statistics.enabled#{name}": "true" for name in _FILTER_COLUMNS},
}


def repartition_by_state(silver: DataFrame) -> DataFrame:
    """Prepare rows for a write partitioned by ``state``. Use ``restore_state`` when reading them back.

    Skewed states are salted across several tasks. Rebalancing then splits oversized partitions and coalesces small
    ones, producing fewer, evenly sized files. Streaming input skips salting and relies on rebalancing alone.
    """
    n_buckets = None if silver.isStreaming else estimate_salt_buckets(silver, "state")
    salt = F.expr(f"pmod(hash(id), {n_buckets or 1})")
    state_cols = {
        "irregular_state": F.expr(f"if({_IS_PARTITION_SAFE_STATE}, NULL, state)"),
        "state": F.expr(
            f"if({_IS_PARTITION_SAFE_STATE}, state, '{FALLBACK_STATE_PARTITION}')"
        ),
    }
    return (
        silver.withColumn("shard", salt)
        .hint("rebalance", "state", "shard")
        .drop("shard")
        .withColumns(state_cols)
    )


def restore_state(df: DataFrame) -> DataFrame:
    """Restore the original ``state`` values. Using a union preserves partition pruning for filters on ``state``."""
    regular = df.filter(f"state != '{FALLBACK_STATE_PARTITION}'")
    irregular = df.filter(f"state = '{FALLBACK_STATE_PARTITION}'").withColumn(
        "state", F.col("irregular_state")
    )
    return regular.union(irregular).drop("irregular_state")


def cache_key(input_fingerprint: str, *settings: Any) -> dict[str, Any]:
    """Return a cache key covering all build dependencies; its ``fingerprint`` hashes them for downstream layers."""
    key = {
        "version": LAYER_VERSION,
        "input_fingerprint": input_fingerprint,
        "settings_fingerprint": fingerprint(*settings),
    }
    return {**key, "fingerprint": fingerprint(key)}


@dataclass(frozen=True)
class Layer:
    """A single lake layer; ``stage`` is the pipeline stage that builds it."""

    lake: Lake
    name: str
    stage: str
    by_state: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    @property
    def folder(self) -> str:
        return f"{self.lake.root}/{self.name}"

    @property
    def manifest_path(self) -> str:
        return f"{self.folder}/manifest.json"

    def data_path(self, manifest: Mapping[str, Any]) -> str:
        return manifest.get("external_path") or f"{self.folder}/{manifest['build']}"

    def manifest(self) -> dict[str, Any] | None:
        """Return the current build's manifest, or None if it or its data is missing or incomplete."""
        return self._if_intact(self.lake.read_document(self.manifest_path))

    def finished_build(self, build_fingerprint: str) -> dict[str, Any] | None:
        """Return the manifest of the current or uncommitted build matching ``build_fingerprint``, if any."""
        candidates = self.manifest(), self._if_intact(
            storage.read_json(self.spark, f"{self.folder}/staged.json")
        )
        return next(
            (
                manifest
                for manifest in candidates
                if manifest and manifest["fingerprint"] == build_fingerprint
            ),
            None,
        )

    def _if_intact(self, manifest: Any) -> dict[str, Any] | None:
        if (
            not isinstance(manifest, dict)
            or not {"fingerprint", "bytes", "schema", "lineage"} <= manifest.keys()
        ):
            return None
        path = self.data_path(manifest)
        is_intact = (
            storage.exists(self.spark, path)
            and storage.get_data_size_bytes(self.spark, path) == manifest["bytes"]
        )
        return manifest if is_intact else None

    def require(self) -> dict[str, Any]:
        manifest = self.manifest()
        if manifest is None:
            raise MissingInputError(
                f"there is no {self.name} layer in {self.folder}; run the '{self.stage}' stage first"
            )
        return manifest

    def write(self, df: DataFrame, compression: str) -> dict[str, Any]:
        """Write a new build without publishing it, and return the manifest entries that describe its files."""
        build = storage.unique_name("build")
        path = f"{self.folder}/{build}"
        output_df = repartition_by_state(df) if self.by_state else df
        writer = output_df.write.options(**_PARQUET_OPTIONS)
        writer.parquet(
            path,
            partitionBy="state" if self.by_state else None,
            compression=compression,
        )
        return {
            "build": build,
            "bytes": storage.get_data_size_bytes(self.spark, path),
            "columns": df.columns,
            "schema": output_df.schema.json(),
        }

    def publish(self, manifest: Mapping[str, Any]) -> None:
        if self.lake.is_staged:
            storage.write_json(self.spark, f"{self.folder}/staged.json", manifest)
        self.lake.publish(self.manifest_path, manifest)

    def read(self, manifest: Mapping[str, Any] | None = None) -> DataFrame:
        """Read the build described by ``manifest``, defaulting to the current build."""
        manifest = manifest or self.require()
        schema = StructType.fromJson(json.loads(manifest["schema"]))
        df = self.spark.read.schema(schema).parquet(self.data_path(manifest))
        if self.by_state and storage.exists(
            self.spark, f"{self.data_path(manifest)}/state={FALLBACK_STATE_PARTITION}"
        ):
            df = restore_state(df)
        return df.selectExpr(*manifest["columns"])

    def superseded_builds(self) -> list[str]:
        """List the directories of previous and abandoned builds. Cleanup is left to the owner's retention policy."""
        current = self.require().get("build")
        names = storage.list_names(self.spark, self.folder)
        return [
            f"{self.folder}/{name}"
            for name in names
            if name.startswith("build-") and name != current
        ]


@dataclass(frozen=True)
class Lake:
    """A root directory containing ``bronze``, ``silver``, ``gold``, ``reports`` and ``model``."""

    spark: SparkSession
    root: str
    held_back: dict[str, Any] | None = field(default=None, compare=False)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, storage.new_scratch_path(spark, "lake"))

    def staged(self) -> Lake:
        """Return a view that reads its own writes, while other readers see the published builds until it commits."""
        return Lake(self.spark, self.root, held_back={})

    @property
    def is_staged(self) -> bool:
        return self.held_back is not None

    def publish(self, path: str, document: Any) -> None:
        """Write a document that activates or describes a build, or buffer it until ``commit`` if staged."""
        if self.is_staged:
            self.held_back[path] = document
        else:
            self._write_out_journal()
            storage.write_json(self.spark, path, document)

    def read_document(self, path: str) -> Any | None:
        return (
            (self.held_back or {}).get(path)
            or self._journal().get(path)
            or storage.read_json(self.spark, path)
        )

    def commit(self) -> None:
        """Publish all buffered documents atomically: if interrupted, either all of them take effect or none do."""
        self._write_out_journal()
        journal = {
            path.removeprefix(f"{self.root}/"): document
            for path, document in self.held_back.items()
        }
        storage.write_json(self.spark, self._journal_path, journal)
        self._write_out_journal()

    @property
    def _journal_path(self) -> str:
        return f"{self.root}/journal.json"

    def _journal(self) -> dict[str, Any]:
        """Return committed documents, keyed by path, that may not have been flushed to their own files yet."""
        journal = storage.read_json(self.spark, self._journal_path) or {}
        return {f"{self.root}/{path}": document for path, document in journal.items()}

    def _write_out_journal(self) -> None:
        if journal := self._journal():
            for path, document in journal.items():
                storage.write_json(self.spark, path, document)
            storage.write_json(self.spark, self._journal_path, {})

    @property
    def bronze(self) -> Layer:
        return Layer(self, "bronze", stage="ingest")

    @property
    def silver(self) -> Layer:
        return Layer(self, "silver", stage="silver", by_state=True)

    @property
    def gold(self) -> Layer:
        return Layer(self, "gold", stage="gold")

    @property
    def layers(self) -> tuple[Layer, ...]:
        return self.bronze, self.silver, self.gold

    @property
    def model_folder(self) -> str:
        return f"{self.root}/model"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}.json"

    def write_report(self, name: str, document: Any) -> None:
        storage.write_json(self.spark, self.report_path(name), document)

    def read_report(self, name: str) -> Any | None:
        return self.read_document(self.report_path(name))
