"""MLlib's multiclass classifiers: decision tree, random forest and logistic regression."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from tierline.functions.sql import array
from tierline.functions.tiers import CODES
from tierline.models.base import TierModel, scores_to_predictions, with_member_outputs
from tierline.models.examples import Examples, repartition_by_id
from tierline.models.forest import fit_histogram_forest
from tierline.models.histograms import MAX_DEPTH
from tierline.settings import (
    RandomForestSettings,
    LogisticRegressionSettings,
    DecisionTreeSettings,
)

# A forest trains all its trees in the same few stages, so it benefits from more parallelism than a single tree.
_FOREST_PARTITION_FACTOR = 4


@dataclass(frozen=True, kw_only=True)
class MulticlassModel(TierModel):
    """A single classifier whose classes are the ``tier_codes`` seen in training."""

    tier_codes: list[int]

    def predict(self, df: DataFrame) -> DataFrame:
        scores = array(
            f"output_0[{self.tier_codes.index(c)}]" if c in self.tier_codes else "0D"
            for c in CODES
        )
        return scores_to_predictions(
            with_member_outputs(df, self.members, "scores", scores)
        )


def _fit(estimator: Estimator, examples: Examples) -> MulticlassModel:
    codes = [code for code in CODES if examples.sizes["train"][code]]
    train_df = examples.labelled(
        "train", f"array_position({array(map(str, codes))}, tier_code) - 1"
    )
    # Setting the class count in the label metadata saves MLlib a pass over the data.
    annotated_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": len(codes)}}
    )
    return MulticlassModel(members=[estimator.fit(annotated_df)], tier_codes=codes)


def _tree_options(settings: DecisionTreeSettings, seed: int) -> dict[str, int | str]:
    return {
        "impurity": "gini",
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "maxBins": settings.max_bins,
        "weightCol": "weight",
        "seed": seed,
    }


def fit_tree(
    examples: Examples, settings: DecisionTreeSettings, seed: int
) -> MulticlassModel:
    return _fit(DecisionTreeClassifier(**_tree_options(settings, seed)), examples)


def fit_forest(
    examples: Examples, settings: RandomForestSettings, seed: int
) -> MulticlassModel:
    if examples.is_large and 0 < settings.max_depth <= MAX_DEPTH:
        return MulticlassModel(
            members=[fit_histogram_forest(examples, settings, seed)],
            tier_codes=list(CODES),
        )
    forest = RandomForestClassifier(
        numTrees=settings.n_trees,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        **_tree_options(settings, seed),
    )
    repartitioned_df = repartition_by_id(
        examples.part("train"), _FOREST_PARTITION_FACTOR * examples.n_partitions
    )
    return _fit(forest, replace(examples, rows=repartitioned_df))


def fit_logistic(
    examples: Examples, settings: LogisticRegressionSettings
) -> MulticlassModel:
    """Fit multinomial logistic regression, minimising ``C * sum(weighted log loss) + ||coefficients||^2 / 2``."""
    # MLlib averages the losses, so the penalty is divided by the total weight as well.
    regression = LogisticRegression(
        family="multinomial",
        regParam=1 / (settings.penalty_c * examples.size("train")),
        standardization=False,
        maxIter=settings.max_iterations,
        weightCol="weight",
    )
    return _fit(regression, examples)
