"""Fit a linear or logistic model with Spark ML and return it as a SQL expression."""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import checkpoint

# L2 regularisation strength, expressed as an equivalent number of training rows.
PRIOR_ROWS = 1.0
NEWTON_STEPS = 25


def _to_sql_double(value: float) -> str:
    """Format a SQL double literal, rounding off digits that depend on Spark's summation order."""
    return f"{value:.5e}D"


def _solve(training: DataFrame, reg_param: float, logistic: bool) -> Model:
    """Fit with Newton's method, falling back to L-BFGS if a logistic fit does not converge.

    Newton's method is precise and needs few iterations; L-BFGS is slow but cannot diverge.
    """
    common_params = {"weightCol": "weight", "regParam": reg_param}
    family = "binomial" if logistic else "gaussian"
    model = GeneralizedLinearRegression(
        family=family, maxIter=NEWTON_STEPS, **common_params
    ).fit(training)
    if logistic and model.summary.numIterations >= NEWTON_STEPS:
        return LogisticRegression(**common_params).fit(training)
    return model


def fit(
    training: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
    logistic: bool = False,
) -> str:
    """Fit a model and return a SQL expression that predicts `label` from non-null `features`.

    The label and features are also SQL expressions. If the label or all features are constant, the
    prediction is the mean label, or 0 if there are no rows.
    """
    features_sql = ", ".join(f"double({feature})" for feature in features)
    examples = checkpoint(
        training.selectExpr(
            f"double({label}) AS label",
            f"double({weight}) AS weight",
            f"array({features_sql}) AS x",
        )
    )
    total_weight, max_weight, mean_label, label_varies, *feature_varies = (
        examples.selectExpr(
            "sum(weight)",
            "max(weight)",
            "coalesce(sum(label * weight) / sum(weight), 0)",
            "min(label) < max(label)",
            *(f"min(x[{i}]) < max(x[{i}])" for i in range(len(features))),
        ).first()
    )
    selected_indices = [i for i, varies in enumerate(feature_varies) if varies]
    if not label_varies or not selected_indices:
        return _to_sql_double(mean_label)
    vector = array_to_vector(F.array(*(F.expr(f"x[{i}]") for i in selected_indices)))
    # Rescale the weights: Spark initialises a logistic fit from them and diverges if they are large.
    prepared = examples.withColumns(
        {"features": vector, "weight": F.col("weight") / max_weight}
    )
    model = _solve(prepared, PRIOR_ROWS / total_weight, logistic)
    terms = [
        f"{_to_sql_double(coefficient)} * double({features[i]})"
        for i, coefficient in zip(selected_indices, model.coefficients)
    ]
    linear_predictor = " + ".join([_to_sql_double(model.intercept), *terms])
    return (
        f"(1 / (1 + exp(-({linear_predictor}))))"
        if logistic
        else f"({linear_predictor})"
    )
