"""Preview the impact of order updates without applying them."""

from pyspark.sql import DataFrame

from tillhouse import marts
from tillhouse.cleaning import cast_orders, with_basket
from tillhouse.dimensions import build_customer_dim
from tillhouse.functions.sql import named_exprs
from tillhouse.incremental.bookings import get_latest_per_booking
from tillhouse.operators.joins import sample_keys, join_dimension
from tillhouse.operators.rows import union_all
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER


def compute_rank_changes(
    accounts: DataFrame, orders: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each customer's mart spend and rank before and after applying the updates."""

    def compute_order_spend(df: DataFrame) -> DataFrame:
        amount_expr = (
            "if(size(basket) > 0, size(basket) * total_amount, NULL) AS amount"
        )
        return with_basket(df.filter(PAYMENT_SUCCESS_FILTER)).selectExpr(
            "booking_id", "customer_id", amount_expr
        )

    updated_bookings = records.selectExpr(
        "booking_id", "true AS is_replaced"
    ).distinct()
    exported_spend = join_dimension(
        compute_order_spend(orders),
        updated_bookings,
        "booking_id",
        sample=sample_keys(orders),
    )
    incoming_spend = compute_order_spend(cast_orders(get_latest_per_booking(records)))
    totals = (
        union_all(
            exported_spend.selectExpr(
                "*", "amount AS before", "if(is_replaced, NULL, amount) AS after"
            ),
            incoming_spend.selectExpr("*", "amount AS after"),
        )
        .groupBy("customer_id")
        .agg(*named_exprs(spent_before="sum(before)", spent_after="sum(after)"))
    )
    customer_spend = (
        build_customer_dim(accounts).join(totals, "customer_id", "left").fillna(0)
    )
    ranked_df = marts.rank_by_spend(customer_spend, "spent_before", "rank_before")
    ranked_df = marts.rank_by_spend(ranked_df, "spent_after", "rank_after")
    return ranked_df.selectExpr("*", "rank_before - rank_after AS rank_gain")


def summarize_status_changes(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Count updated bookings and sum their paid amounts by exported status and new status.

    `exported_as` is "paid" if any exported row of the booking was paid, "unpaid" if none was,
    and "absent" if the booking is not in the export.
    """
    paid_amount_expr = (
        f"sum(if({PAYMENT_SUCCESS_FILTER}, coalesce(total_amount, 0), 0))"
    )
    exported_bookings = (
        join_dimension(
            orders, records.select("booking_id").distinct(), "booking_id", "left_semi"
        )
        .groupBy("booking_id")
        .agg(
            *named_exprs(
                state=f"if(bool_or({PAYMENT_SUCCESS_FILTER}), 'paid', 'unpaid')",
                amount=paid_amount_expr,
            )
        )
    )
    return (
        cast_orders(get_latest_per_booking(records))
        .join(exported_bookings, "booking_id", "left")
        .groupBy(
            *named_exprs(exported_as="coalesce(state, 'absent')"), "payment_status"
        )
        .agg(
            *named_exprs(
                bookings="count(*)",
                paid_before="coalesce(sum(amount), 0)",
                paid_after=paid_amount_expr,
            )
        )
    )
