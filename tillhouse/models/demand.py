"""Forecast daily units per category as its recent level times the global weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.dimensions import get_product_categories
from tillhouse.functions.dates import utc_date
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.rows import filter_not_null
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER
from tillhouse.scratch import checkpoint

# Weekly exponential decay factors for the level and for the slower-changing seasonality.
WEEKLY_DECAY = 0.85
SEASONALITY_DECAY = 0.99


def _aggregate_daily_units(
    products: DataFrame, lines: DataFrame, sample: DataFrame | None
) -> DataFrame:
    paid_lines = filter_not_null(
        lines.filter(f"{PAYMENT_SUCCESS_FILTER} AND quantity > 0"), "created_at"
    )
    return (
        join_dimension(
            paid_lines, get_product_categories(products), "product_id", "inner", sample
        )
        .groupBy("category", utc_date("created_at").alias("sales_date"))
        .agg(*named_exprs(units="sum(quantity)"))
    )


def forecast_demand(
    products: DataFrame,
    lines: DataFrame,
    start: date,
    days: int = 28,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return forecast and actual daily units for each category with sales before `start`.

    Seasonality is pooled across categories because small ones have too few sales to estimate it.
    `sample` is a `sample_keys` sample of the lines that is cheaper than sampling `lines` directly.
    """
    daily_units = checkpoint(_aggregate_daily_units(products, lines, sample))
    history = daily_units.filter(f"sales_date < DATE'{start}'").selectExpr(
        "*", f"(datediff(DATE'{start}', sales_date) - 1) DIV 7 AS weeks_ago"
    )
    decayed_sum = f"sum(units * pow({SEASONALITY_DECAY}, weeks_ago))"
    weekday_exprs = [
        f"1 + nvl({decayed_sum} FILTER (WHERE weekday(sales_date) = {weekday}), 0)"
        for weekday in range(7)
    ]
    weekday_totals = history.selectExpr(*weekday_exprs).first()
    weekday_shares = ", ".join(
        f"{units / sum(weekday_totals)}D" for units in weekday_totals
    )
    # Weeks without sales count as zeros, back to the category's first sale.
    total_weight = (
        f"(1 - pow({WEEKLY_DECAY}, max(weeks_ago) + 1)) / (1 - {WEEKLY_DECAY})"
    )
    horizon = f"sequence(DATE'{start}', DATE'{start}' + {days - 1})"
    return (
        history.groupBy("category")
        .agg(
            *named_exprs(
                per_week=f"sum(units * pow({WEEKLY_DECAY}, weeks_ago)) / ({total_weight})"
            )
        )
        .selectExpr("*", f"explode({horizon}) AS sales_date")
        .join(daily_units, ["category", "sales_date"], "left")
        .selectExpr(
            "category",
            "sales_date",
            "coalesce(units, 0) AS actual_units",
            f"per_week * array({weekday_shares})[weekday(sales_date)] AS forecast_units",
        )
    )
