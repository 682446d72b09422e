"""Predict a product's usage occasion with naive Bayes on its name and categorical attributes.

The vocabulary grows with the catalogue, so the model is a count-based table joined to the products.
"""

from pyspark.sql import DataFrame

from tillhouse.dimensions import build_product_dim
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import join_dimension
from tillhouse.scratch import materialize

CATEGORICAL_FEATURES = ("gender", "master_category", "article_type", "season")
# Pseudo-count that smooths each feature towards the class priors, so rare features have little weight.
PRIOR_PRODUCTS = 10


def _extract_features(products: DataFrame) -> DataFrame:
    """Return one row per product and feature (`clue`).

    Every product gets the empty-string feature, which carries the class prior.
    """
    tokens = r"regexp_extract_all(lower(coalesce(name, '')), r'[\p{L}\p{N}]+', 0)"
    attributes = ", ".join(
        f"'{column}=' || {column}" for column in CATEGORICAL_FEATURES
    )
    features = f"explode(array_union({tokens}, array('', {attributes}))) AS clue"
    return products.selectExpr("product_id", "known_usage", features).filter(
        "clue IS NOT NULL"
    )


def _fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Compute the weight (`evidence`) of each observed feature and class pair, scaled by 1e9.

    Terms that are constant across classes are omitted. Most tokens, such as colours, do not predict
    usage, so a feature is weighted by how far its G-statistic exceeds the value expected by chance.
    """
    num_rows, num_classes = train_df.selectExpr(
        "count(*)", "count(DISTINCT known_usage)"
    ).first()
    priors = materialize(
        train_df.groupBy("known_usage").agg(
            *named_exprs(share=f"count(*) / {num_rows or 1}")
        )
    )
    feature_window = "OVER (PARTITION BY clue)"
    shrinkage = f"if(g > {num_classes - 1}, 1 - {num_classes - 1} / g, 0)"
    weight = f"if(clue = '', ln(share), {shrinkage} * log1p(count / ({PRIOR_PRODUCTS} * share)))"
    return (
        _extract_features(train_df)
        .groupBy("clue", "known_usage")
        .count()
        .join(priors, "known_usage")
        .selectExpr("*", f"share * sum(count) {feature_window} AS expected")
        .selectExpr("*", f"2 * sum(count * ln(count / expected)) {feature_window} AS g")
        .selectExpr(
            "clue", "known_usage AS usage", f"bigint(1e9 * {weight}) AS evidence"
        )
    )


def fill_usage(products: DataFrame, holdout_filter: str = "false") -> DataFrame:
    """Predict the usage of products that have a null usage or match `holdout_filter`."""
    attributes = {column: column for column in CATEGORICAL_FEATURES}
    catalogue = materialize(
        build_product_dim(
            products, known_usage="usage", name="product_display_name", **attributes
        )
    )
    needs_prediction = f"known_usage IS NULL OR ({holdout_filter})"
    predict_df = catalogue.filter(needs_prediction)
    model = _fit_feature_weights(catalogue.filter(f"NOT ({needs_prediction})"))
    predictions = (
        join_dimension(_extract_features(predict_df), model, "clue", "inner")
        .groupBy("product_id", "usage")
        .agg(*named_exprs(evidence="sum(evidence)"))
        .groupBy("product_id")
        .agg(*named_exprs(predicted_usage="min(struct(-evidence, usage)).usage"))
    )
    return predict_df.select("product_id", "known_usage").join(
        predictions, "product_id", "left"
    )
