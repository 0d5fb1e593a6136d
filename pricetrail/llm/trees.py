"""Fit tree ensembles with Spark ML and export each as a single SQL expression.

The expression refers to features by column name, so it is human-readable, can be stored as text
and compiles into the scan it filters. Training examples need those columns and a boolean `label`.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def fit_boosted_trees(
    examples: DataFrame, feature_cols: Sequence[str], trees: int, depth: int
) -> str:
    """Fit gradient-boosted trees with logistic loss and return SQL for the label probability."""
    if constant_sql := _constant_probability_sql(examples):
        return constant_sql
    estimator = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    model = estimator.fit(_assemble_features(examples, feature_cols))
    weighted_trees = zip(model.treeWeights, model.trees)
    margin = " + ".join(
        f"{weight}D * {_tree_to_sql(tree, feature_cols)}"
        for weight, tree in weighted_trees
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def fit_forest(
    examples: DataFrame, feature_cols: Sequence[str], trees: int, depth: int
) -> str:
    """Fit a random forest and return SQL for the label probability.

    With 0/1 labels, regression splits are equivalent to Gini splits and leaves are probabilities.
    """
    if constant_sql := _constant_probability_sql(examples):
        return constant_sql
    estimator = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=0
    )
    model = estimator.fit(_assemble_features(examples, feature_cols))
    return f"({' + '.join(_tree_to_sql(tree, feature_cols) for tree in model.trees)}) / {trees}"


def _constant_probability_sql(examples: DataFrame) -> str | None:
    """Return the only label as a SQL literal (0 for empty input), or None if both classes occur."""
    positive_rate = examples.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    return f"{positive_rate}D" if positive_rate in (0, 1) else None


def _assemble_features(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(examples).select(
        "features", F.col("label").cast("double")
    )


def _tree_to_sql(tree: DecisionTreeRegressionModel, feature_cols: Sequence[str]) -> str:
    """Convert a tree to nested SQL conditionals by parsing its preorder debug string."""

    def parse_subtree(nodes: Iterator[str]) -> str:
        node = next(nodes)
        if split := _SPLIT_PATTERN.fullmatch(node):
            condition = f"{feature_cols[int(split[1])]} <= {split[2]}D"
            return f"if({condition}, {parse_subtree(nodes)}, {parse_subtree(nodes)})"
        return f"{node.removeprefix('Predict: ')}D"

    lines = (line.strip() for line in tree.toDebugString.splitlines())
    return parse_subtree(line for line in lines if line.startswith(("If", "Predict")))
