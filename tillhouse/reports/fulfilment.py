"""Reports on payment outcomes and shipping costs by distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dimensions import get_home_coordinates
from tillhouse.functions.dates import MICROS_PER_HOUR, utc_month
from tillhouse.functions.geo import distance_km, valid_point
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import earliest_after, join_dimension
from tillhouse.operators.rows import filter_not_null
from tillhouse.reports.measures import filter_attributable
from tillhouse.schemas import PAYMENT_FAILED_FILTER, PAYMENT_SUCCESS_FILTER

DISTANCE_BANDS_KM = (0, 10, 100, 500, 1000)


def summarise_payment_outcomes(orders: DataFrame) -> DataFrame:
    """Summarise payment outcomes and failed amounts by month and payment method."""
    return (
        orders.groupBy(utc_month("created_at").alias("order_month"), "payment_method")
        .agg(
            *named_exprs(
                attempts="count(*)",
                paid=f"count_if({PAYMENT_SUCCESS_FILTER})",
                failed=f"count_if({PAYMENT_FAILED_FILTER})",
                failed_amount=f"coalesce(sum(total_amount) FILTER (WHERE {PAYMENT_FAILED_FILTER}), 0)",
            )
        )
        .selectExpr(
            "* EXCEPT (failed_amount)",
            "attempts - paid - failed AS undecided",
            "try_divide(failed, paid + failed) AS failure_rate",
            "failed_amount",
        )
    )


def find_payment_recoveries(orders: DataFrame, within_hours: int = 24) -> DataFrame:
    """Match each failed payment to the customer's next paid order within the time limit, if any."""
    failures = filter_not_null(
        orders.filter(PAYMENT_FAILED_FILTER), "customer_id", "created_at"
    ).selectExpr(
        "booking_id",
        "customer_id",
        "created_at AS failed_at",
        "total_amount AS failed_amount",
    )
    payments = filter_attributable(orders).selectExpr(
        "customer_id", "created_at AS paid_at", "booking_id AS paid_booking_id"
    )
    within_window = f"unix_micros(paid_at) - unix_micros(failed_at) <= {within_hours * MICROS_PER_HOUR}"
    return earliest_after(
        failures, payments, "customer_id", "failed_at", "paid_at"
    ).select(
        *failures.columns,
        *named_exprs(
            recovered_at=f"if({within_window}, paid_at, NULL)",
            recovery_booking_id=f"if({within_window}, paid_booking_id, NULL)",
        ),
    )


def with_shipping_distance(
    accounts: DataFrame, orders: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Add `km`, the distance from customer home to delivery point; null unless both are valid."""
    return (
        join_dimension(
            orders, get_home_coordinates(accounts), "customer_id", sample=sample
        )
        .withColumn(
            "destination",
            valid_point("shipment_location_lat", "shipment_location_long"),
        )
        .withColumn("km", distance_km("home", "destination"))
        .drop("home", "destination")
    )


def aggregate_by_distance_band(
    accounts: DataFrame, orders: DataFrame, bands_km: Sequence[int] = DISTANCE_BANDS_KM
) -> DataFrame:
    """Compute the average distance, fee and shipping lead time of paid orders by distance band."""
    when_clauses = " ".join(
        f"WHEN km >= {start} THEN {start}" for start in sorted(bands_km, reverse=True)
    )
    lead_hours_expr = f"(unix_micros(shipment_date_limit) - unix_micros(created_at)) / {MICROS_PER_HOUR}"
    return (
        with_shipping_distance(accounts, orders.filter(PAYMENT_SUCCESS_FILTER))
        .groupBy(F.expr(f"CASE {when_clauses} END AS band_from_km"))
        .agg(
            *named_exprs(
                paid_orders="count(*)",
                avg_km="avg(km)",
                avg_fee="avg(shipment_fee)",
                avg_lead_hours=f"avg({lead_hours_expr})",
            )
        )
    )
