"""Categorical offer features such as `district=Biwodice`, and linear models trained on them.

Numeric values are binned to capture non-linear effects. Nulls produce no feature. Feature hashing
replaces a fixed vocabulary, so no feature is dropped and every offer can be scored.
"""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.history import get_current_offers, get_link_keys
from pricetrail.sources.workspace import checkpoint, new_scratch_path

# Features of a flat available to all models, as SQL expressions over `FLAT_COLUMNS`.
FLAT_FEATURES = {
    "size": "floor(ln(surface) * 8)",
    "rooms": "num_rooms",
    "built": "if(year_built < 2010, year_built DIV 10 * 10, year_built DIV 2 * 2)",
    "floor": "least(floor_num, 5)",
    "building": "buiding_type",
    "material": "building_material",
    "state": "finishing_state",
    "ownership": "ownership",
}
FLAT_COLUMNS = (
    "surface",
    "num_rooms",
    "year_built",
    "floor_num",
    "buiding_type",
    "building_material",
    "finishing_state",
    "ownership",
)

_NUM_HASH_FEATURES = 2**16


def traits(feature_exprs: Mapping[str, str], title_words: bool = False) -> Column:
    """Build the `traits` array: `name=value` per SQL expression, optionally with title words."""
    pairs_sql = ", ".join(
        f"'{name}=' || ({expr})" for name, expr in feature_exprs.items()
    )
    words_sql = r"regexp_extract_all(lower(nvl(offer_title, '')), r'\p{L}{3,}', 0)"
    non_null_pairs_sql = f"array_compact(array({pairs_sql}))"
    return F.expr(
        f"{non_null_pairs_sql} || {words_sql}" if title_words else non_null_pairs_sql
    )


def unstaged_offers(
    history: DataFrame, staged: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return current offers whose link isn't staged, so scoring data can't leak into training."""
    current_offers = get_current_offers(history, (*FLAT_COLUMNS, *extra_cols))
    return current_offers.join(get_link_keys(staged), "link_key", "left_anti")


def new_model_version_dir(model_dir: str) -> str:
    """Return a unique subdirectory path for a new model version. Names sort chronologically."""
    return f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def fit_and_save_pipeline(
    examples: DataFrame, estimator: Estimator, model_dir: str
) -> PipelineModel:
    """Fit a pipeline on examples with `traits` and `label`, save it and return the reloaded model.

    The examples are read several times. A freshly fitted model keeps references to them and to its
    session, which can't always be serialized to executors; a reloaded model doesn't.
    """
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    Pipeline(stages=[hashing_tf, estimator]).fit(examples).save(model_dir)
    return PipelineModel.load(model_dir)


def with_probability(
    examples: DataFrame, scoring_df: DataFrame, output_col: str, penalty: float
) -> DataFrame:
    """Fit a logistic regression and add the positive-class probability to `scoring_df`.

    Duplicate examples are aggregated into weighted rows before the iterative fit. Unless both
    classes are present, every row gets the Laplace-smoothed positive rate.
    """
    weighted_examples = checkpoint(
        examples.groupBy("traits", F.expr("double(label) AS label")).count()
    )
    counts = weighted_examples.selectExpr(
        "nvl(sum(count), 0)", "nvl(sum(count * label), 0)"
    )
    n_total, n_positive = counts.first()
    if not 0 < n_positive < n_total:
        return scoring_df.withColumn(
            output_col, F.lit((n_positive + 1) / (n_total + 2))
        )
    estimator = LogisticRegression(
        weightCol="count", regParam=penalty, maxIter=15, tol=1e-4
    )
    model = fit_and_save_pipeline(
        weighted_examples, estimator, new_scratch_path(scoring_df.sparkSession, "model")
    )
    return model.transform(scoring_df).withColumn(
        output_col, vector_to_array("probability")[1]
    )
