"""Predict repeat purchases and customer spend for the period after a cutoff.

Both models train on rolling-origin snapshots taken one period before the cutoff, two periods before
it, and so on back to the first order. All training labels are therefore known at the cutoff.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import MICROS_PER_DAY, midnight_literal
from tillhouse.functions.sql import named_exprs
from tillhouse.models.linear import fit
from tillhouse.parallel import run_in_parallel
from tillhouse.reports.measures import ORDER_REVENUE, filter_attributable
from tillhouse.scratch import checkpoint

LONG_LOOKBACK_PERIODS = 4

_DAILY_RATE = "(orders / (active_days + 60))"
PURCHASE_FEATURES = (
    "log1p(idle_days)",
    "sqrt(idle_days)",
    "ln(orders)",
    "log1p(orders_last_period)",
    "log1p(orders_last_periods)",
    f"ln({_DAILY_RATE})",
    f"log1p(idle_days * {_DAILY_RATE})",
)
SPEND_FEATURES = (*PURCHASE_FEATURES, "log1p(spend / orders)")


def build_buyer_histories(orders: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Build each buyer's features and labels as of the cutoff (`origin` 0) and each earlier origin.

    Orders are pre-aggregated by period, so only a few rows per buyer are exploded across origins.
    """
    day_offset = f"(unix_micros(created_at) - unix_micros({midnight_literal(cutoff)})) / {MICROS_PER_DAY}"
    history_filter = "FILTER (WHERE period < origin)"
    in_lookback = f"period BETWEEN origin - {LONG_LOOKBACK_PERIODS} AND origin - 1"
    return checkpoint(
        filter_attributable(orders)
        .selectExpr("customer_id", "total_amount", f"{day_offset} AS day")
        .filter(f"day < {days}")
        .groupBy("customer_id", *named_exprs(period=f"floor(day / {days})"))
        .agg(
            *named_exprs(
                orders="count(*)",
                spend=ORDER_REVENUE,
                first="min(day)",
                last="max(day)",
            )
        )
        .selectExpr("*", "explode(sequence(period, 0)) AS origin")
        .groupBy("customer_id", "origin")
        .agg(
            *named_exprs(
                orders=f"sum(orders) {history_filter}",
                spend=f"greatest(sum(spend) {history_filter}, 0)",
                idle_days=f"origin * {days} - max(last) {history_filter}",
                active_days=f"max(last) {history_filter} - min(first)",
                orders_last_period="sum(if(period = origin - 1, orders, 0))",
                orders_last_periods=f"sum(if({in_lookback}, orders, 0))",
                prior_spend="greatest(sum(spend) FILTER (WHERE period = origin - 1), 0)",
                bought_again="bool_or(period = origin)",
                actual_spend="greatest(sum(spend) FILTER (WHERE period = origin), 0)",
            )
        )
        .filter("orders IS NOT NULL")
    )


def _fit_purchase_probability(histories: DataFrame) -> str:
    return fit(
        histories.filter("origin < 0"), PURCHASE_FEATURES, "bought_again", logistic=True
    )


def repeat_purchase(orders: DataFrame, cutoff: date, days: int = 90) -> DataFrame:
    """Predict each past buyer's `probability` of a paid order in the `days` days from the cutoff."""
    histories = build_buyer_histories(orders, cutoff, days)
    return histories.filter("origin = 0").selectExpr(
        "customer_id",
        "orders AS prior_orders",
        "bought_again",
        f"{_fit_purchase_probability(histories)} AS probability",
    )


def value_forecast(orders: DataFrame, cutoff: date, days: int = 90) -> DataFrame:
    """Predict each past buyer's typical spend in the `days` days from the cutoff.

    Expected log spend is the purchase probability times the expected log spend given a purchase.
    The forecast back-transforms it to currency, so it ranks customers well but should not be summed
    to estimate total revenue.
    """
    histories = build_buyer_histories(orders, cutoff, days)
    repeat_buyers = histories.filter("origin < 0 AND bought_again")
    probability, log_spend = run_in_parallel(
        orders.sparkSession,
        lambda: _fit_purchase_probability(histories),
        lambda: fit(repeat_buyers, SPEND_FEATURES, "log1p(actual_spend)"),
    )
    return histories.filter("origin = 0").selectExpr(
        "customer_id",
        "prior_spend",
        "actual_spend",
        f"expm1({probability} * greatest({log_spend}, 0)) AS predicted_spend",
    )
