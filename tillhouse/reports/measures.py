"""Measures and filters shared across reports."""

from pyspark.sql import DataFrame

from tillhouse.operators.rows import filter_not_null
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER

ORDER_REVENUE = "coalesce(sum(total_amount), 0)"
LINE_REVENUE = "coalesce(sum(quantity * double(item_price)), 0)"
UNITS = "coalesce(sum(quantity), 0)"


def filter_attributable(purchases: DataFrame) -> DataFrame:
    """Return paid orders or lines with a non-null `customer_id` and `created_at`."""
    return filter_not_null(
        purchases.filter(PAYMENT_SUCCESS_FILTER), "customer_id", "created_at"
    )
