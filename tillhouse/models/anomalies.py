"""Anomaly scores for orders, relative to each customer's other orders."""

from pyspark.sql import DataFrame

from tillhouse.cleaning import with_basket
from tillhouse.functions.dates import MICROS_PER_DAY
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import sample_keys, join_dimension
from tillhouse.reports.fulfilment import with_shipping_distance
from tillhouse.scratch import materialize

_HOUR_ANGLE = (
    f"2 * pi() * pmod(unix_micros(created_at), {MICROS_PER_DAY}) / {MICROS_PER_DAY}"
)
# Feature expressions by group. The hour is cyclically encoded so that 23:00 is close to 01:00.
FEATURE_GROUPS = {
    "amount": {"log_amount": "asinh(total_amount)"},
    "basket": {"log_units": "log1p(units)"},
    "hour": {"hour_x": f"cos({_HOUR_ANGLE})", "hour_y": f"sin({_HOUR_ANGLE})"},
    "destination": {"log_km": "log1p(km)"},
}
# Pseudo-count of orders used to smooth each customer's statistics towards the global ones.
PRIOR_ORDERS = 3
MIN_VARIANCE = 0.01

_FEATURES = {
    name: expr for group in FEATURE_GROUPS.values() for name, expr in group.items()
}
_OUTPUT_COLUMNS = ("booking_id", "customer_id", "created_at", "total_amount")


def _extract_features(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    units_expr = "aggregate(basket, 0L, (sum, line) -> sum + abs(bigint(coalesce(line.quantity, 1))))"
    orders_with_units = with_basket(orders).selectExpr("*", f"{units_expr} AS units")
    orders_with_distance = with_shipping_distance(
        accounts, orders_with_units, sample=sample_keys(orders)
    )
    return orders_with_distance.select(*_OUTPUT_COLUMNS, *named_exprs(**_FEATURES))


def _smoothed_moment_sql(feature: str, power: int, global_moment: float) -> str:
    """Build SQL for a customer's leave-one-out raw moment, smoothed towards `global_moment`."""
    other_sum = f"coalesce({feature}_sum{power} - pow({feature}, {power}), 0)"
    other_count = f"coalesce({feature}_count - 1, 0)"
    return f"({other_sum} + {PRIOR_ORDERS * global_moment}D) / ({other_count} + {PRIOR_ORDERS})"


def compute_anomaly_scores(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Score every order by its distance, in standard deviations, from its customer's other orders.

    There is one score per feature group, null where the value is missing. `anomaly_score` is their
    L2 norm and `main_reason` names the highest-scoring group. Orders from unknown or new customers
    are compared with the global statistics.
    """
    order_features = materialize(_extract_features(accounts, orders))
    power_exprs = {
        f"{feature}_sum{power}": f"pow({feature}, {power})"
        for feature in _FEATURES
        for power in (1, 2)
    }
    mean_exprs = {
        name: f"coalesce(avg({expr}), 0)" for name, expr in power_exprs.items()
    }
    global_moments = order_features.agg(*named_exprs(**mean_exprs)).first()
    customer_stats = order_features.groupBy("customer_id").agg(
        *named_exprs(**{name: f"sum({expr})" for name, expr in power_exprs.items()}),
        *named_exprs(
            **{f"{feature}_count": f"count({feature})" for feature in _FEATURES}
        ),
    )
    smoothed_moments = {
        f"{feature}_mean{power}": _smoothed_moment_sql(
            feature, power, global_moments[f"{feature}_sum{power}"]
        )
        for feature in _FEATURES
        for power in (1, 2)
    }
    scores = {}
    for group, features in FEATURE_GROUPS.items():
        squared_distance = " + ".join(
            f"pow({feature} - {feature}_mean1, 2)" for feature in features
        )
        variance = " + ".join(
            f"{feature}_mean2 - pow({feature}_mean1, 2)" for feature in features
        )
        scores[f"{group}_score"] = (
            f"sqrt(({squared_distance}) / greatest({variance}, {MIN_VARIANCE}))"
        )
    sum_of_squares = " + ".join(f"coalesce(pow({score}, 2), 0)" for score in scores)
    when_clauses = " ".join(
        f"WHEN {group}_score THEN '{group}'" for group in FEATURE_GROUPS
    )
    return (
        join_dimension(order_features, customer_stats, "customer_id")
        .select("*", *named_exprs(**smoothed_moments))
        .select(*_OUTPUT_COLUMNS, *named_exprs(**scores))
        .selectExpr(
            "*",
            f"sqrt({sum_of_squares}) AS anomaly_score",
            f"CASE greatest({', '.join(scores)}) {when_clauses} END AS main_reason",
        )
    )
