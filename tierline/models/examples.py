"""Preprocessed training data, checkpointed once and reused across model fits."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.tiers import CODES
from tierline.operators.features import with_tier_code
from tierline.operators.preparation import Preparation, fit_preparation
from tierline.operators.sampling import (
    Counts,
    StratifiedSplit,
    balanced_weights,
    lookup_by_tier,
    split_rows,
)
from tierline.settings import DEFAULTS, Settings
from tierline.sources.storage import checkpoint, materialize, release_scratch_tables

# The total weight of a bootstrap sample can exceed that of the original rows.
_SUM_HEADROOM = 4
# Maximum partition size for long-running fits, as a multiple of the normal row count.
_MAX_GROWTH = 12
# Above _LARGE_ROWS training rows, trees are fitted in fewer tasks of up to _MAX_LONG_GROWTH times the normal size.
_LARGE_ROWS = 100_000
_MAX_LONG_GROWTH = 16


def repartition_by_id(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort by id. MLlib samples by row position, so seeded fits need this to be reproducible."""
    return df.repartition(n_partitions, "id").sortWithinPartitions("id")


@dataclass(frozen=True)
class Examples:
    """A dataset of ``id``, ``split``, ``tier_code`` and preprocessed ``features``, with tier counts per split."""

    rows: DataFrame
    sizes: Mapping[str, Counts]
    preparation: Preparation
    n_partitions: int
    balanced: bool = True

    @classmethod
    def of_split(
        cls,
        split: StratifiedSplit,
        preparation: Preparation,
        settings: Settings,
        prices: DataFrame | None = None,
    ) -> Examples:
        """Preprocess and checkpoint split gold rows, optionally joining ``price`` from the silver ``prices``."""
        df = preparation.apply(split.rows, ["id", "split", "tier_code"])
        if prices is not None:
            df = df.join(prices.select("id", "price"), "id")
        n_partitions = max(
            1, math.ceil(split.size("train") / settings.models.partition_rows)
        )
        return cls(
            checkpoint(repartition_by_id(df, n_partitions)),
            split.sizes,
            preparation,
            n_partitions,
        )

    @classmethod
    def of_gold(
        cls,
        gold_df: DataFrame,
        settings: Settings = DEFAULTS,
        prices: DataFrame | None = None,
        with_test: bool = True,
    ) -> Examples:
        """Materialize and split the gold table, fit preprocessing on the training split and apply it to all splits.

        Training never reads the test split, so callers that skip evaluation can omit it with ``with_test=False``.
        """
        materialized_df = materialize(gold_df)
        split = split_rows(with_tier_code(materialized_df), settings)
        if not with_test:
            split = replace(split, rows=split.rows.filter("split != 'test'"))
        examples = cls.of_split(
            split, fit_preparation(split.rows, settings.selection), settings, prices
        )
        release_scratch_tables(materialized_df)
        return examples

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def obstacle(self) -> str | None:
        """The reason a classifier cannot be trained on this dataset, or None if it can."""
        if sum(n_rows > 0 for n_rows in self.sizes["train"]) < 2:
            return "the train rows have fewer than two tiers"
        return None if self.preparation.steps else "no feature is selected"

    @property
    def is_large(self) -> bool:
        return self.size("train") > _LARGE_ROWS

    @property
    def n_long_tasks(self) -> int:
        """The task count for passes where each task emits sums for all active nodes, regardless of its row count."""
        return max(
            math.isqrt(self.n_partitions),
            math.ceil(self.n_partitions / _MAX_LONG_GROWTH),
        )

    @property
    def tier_weights(self) -> tuple[float, ...]:
        """The sample weight for each tier. Balanced or not, the row weights sum to the training row count.

        Weights are quantized so that every sum of them is exact in floating point. This makes classification trees
        independent of the order in which executor results are merged.
        """
        weights = (
            balanced_weights(self.sizes["train"])
            if self.balanced
            else (1.0,) * len(CODES)
        )
        step = math.ulp(_SUM_HEADROOM * max(self.size("train"), 1))
        return tuple(round(weight / step) * step for weight in weights)

    def size(self, split: str) -> int:
        return sum(self.sizes.get(split, ()))

    def part(self, split: str) -> DataFrame:
        return self.rows.filter(f"split = '{split}'")

    def in_large_partitions(self) -> Examples:
        """Use fewer partitions for fits with thousands of stages, each of which shuffles every partition's counts.

        Partition size and count scale at the same rate. Sorting by features places similar rows together, so they
        follow the same branches and compress well. Datasets with only a few partitions are returned unchanged.
        """
        n_partitions = math.ceil(
            max(2 * math.sqrt(self.n_partitions), self.n_partitions / _MAX_GROWTH)
        )
        if n_partitions >= self.n_partitions:
            return self
        df = self.rows.repartition(n_partitions, "id").sortWithinPartitions(
            "features", "id"
        )
        return replace(self, rows=df, n_partitions=n_partitions)

    def unweighted(self) -> Examples:
        return replace(self, balanced=False)

    def without_validation(self) -> Examples:
        """Drop the validation split from ``sizes`` to disable early stopping. The rows are unchanged."""
        return replace(
            self,
            sizes={split: size for split, size in self.sizes.items() if split != "val"},
        )

    def labelled(self, split: str, label_expr: str) -> DataFrame:
        """Select ``features``, ``label`` and ``weight`` in MLlib's input format. Only training rows are weighted."""
        weight_expr = lookup_by_tier(self.tier_weights) if split == "train" else "1D"
        return self.part(split).select(
            array_to_vector(F.col("features")).alias("features"),
            F.expr(f"double({label_expr}) AS label"),
            F.expr(f"{weight_expr} AS weight"),
        )
