"""Classify flats as new-build or second-hand."""

from pyspark.sql import DataFrame

from pricetrail.models.features import (
    FLAT_FEATURES,
    traits,
    unstaged_offers,
    with_probability,
)

NEW_BUILD, SECOND_HAND = "pierwotny", "wtórny"


def infer_market(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Predict each staged row's `new_probability` and impute its market where missing."""
    traits_col = traits(FLAT_FEATURES, title_words=True)
    examples = (
        unstaged_offers(history, staged, "market", "offer_title")
        .filter(f"market IN ('{NEW_BUILD}', '{SECOND_HAND}')")
        .withColumn("traits", traits_col)
        .selectExpr("traits", f"market = '{NEW_BUILD}' AS label")
    )
    scoring_df = staged.withColumn("traits", traits_col)
    return with_probability(
        examples, scoring_df, "new_probability", penalty=0.01
    ).selectExpr(
        "id",
        "market",
        "new_probability",
        f"nvl(market, if(new_probability >= 0.5, '{NEW_BUILD}', '{SECOND_HAND}')) AS filled_market",
    )
