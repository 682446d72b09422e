"""Customer reports: spend rankings, RFM scores, cohort retention and demographics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import marts
from tillhouse.cleaning import with_basket
from tillhouse.dimensions import build_customer_dim, build_product_dim
from tillhouse.functions.dates import days_since, utc_date, utc_month, utc_year
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.quantiles import with_quantile_scores
from tillhouse.reports.measures import LINE_REVENUE, ORDER_REVENUE, filter_attributable
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER


def rank_at_order_grain(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank all customers by spend, counting each non-empty paid order once."""
    purchases = with_basket(orders.filter(PAYMENT_SUCCESS_FILTER)).filter(
        "size(basket) > 0"
    )
    return marts.rank_customer_totals(accounts, marts.aggregate_purchases(purchases))


def get_top_per_region(
    accounts: DataFrame, orders: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the top customers by spend in each home region, with their share of its revenue.

    Ranking distinct amounts instead of customers avoids skew from large regions or many ties:
    Spark keeps only each task's top amounts before the shuffle.
    """
    customer_spend = (
        orders.filter(PAYMENT_SUCCESS_FILTER)
        .groupBy("customer_id")
        .agg(*named_exprs(spend=ORDER_REVENUE))
        .join(
            build_customer_dim(accounts, home_location="home_location"), "customer_id"
        )
        # Wrap the region in a struct to make the join key null-safe.
        .selectExpr("customer_id", "spend", "struct(home_location) AS region")
    )
    region_revenue = customer_spend.groupBy("region").agg(
        *named_exprs(revenue="sum(spend)")
    )
    rank_expr = "dense_rank() OVER (PARTITION BY region ORDER BY spend DESC)"
    top_amounts = (
        customer_spend.select("region", "spend")
        .distinct()
        .withColumn("region_rank", F.expr(rank_expr))
        .filter(f"region_rank <= {max_rank}")
        .join(region_revenue, "region")
    )
    return customer_spend.join(top_amounts, ["region", "spend"]).selectExpr(
        "region.home_location",
        "customer_id",
        "spend",
        "region_rank",
        "try_divide(spend, revenue) AS region_share",
    )


def compute_rfm_metrics(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute days since the last paid order, paid order count and total spend per buyer."""
    return (
        filter_attributable(orders)
        .groupBy("customer_id")
        .agg(
            *named_exprs(
                latest="max(created_at)", paid_orders="count(*)", spend=ORDER_REVENUE
            )
        )
        .withColumn("latest", utc_date("latest"))
        .withColumn("recency_days", days_since("latest", as_of))
        .select("customer_id", "recency_days", "paid_orders", "spend")
    )


def compute_rfm_scores(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend; 5 is best."""
    metric_exprs = {
        "r_score": "-recency_days",
        "f_score": "paid_orders",
        "m_score": "spend",
    }
    return with_quantile_scores(
        compute_rfm_metrics(orders, as_of), metric_exprs, levels=5
    )


def cohort_retention(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and revenue by monthly sign-up cohort and months since sign-up."""
    cohort_members = (
        build_customer_dim(accounts, joined="first_join_date")
        .selectExpr("customer_id", "trunc(joined, 'month') AS cohort_month")
        .filter("cohort_month IS NOT NULL")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        *named_exprs(cohort_size="count(*)")
    )
    return (
        filter_attributable(orders)
        .groupBy("customer_id", utc_month("created_at").alias("order_month"))
        .agg(*named_exprs(revenue=ORDER_REVENUE))
        .join(cohort_members, "customer_id")
        .withColumn(
            "months_since_join",
            F.expr("int(months_between(order_month, cohort_month))"),
        )
        .filter("months_since_join >= 0")
        .groupBy("cohort_month", "months_since_join")
        .agg(*named_exprs(active_customers="count(*)", revenue="sum(revenue)"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since_join",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def aggregate_demographic_spend(
    accounts: DataFrame,
    products: DataFrame,
    lines: DataFrame,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Aggregate buyers and revenue by ten-year age band at order time, gender and category.

    `sample` is a `sample_keys` result for `lines`, taken from a source that is cheaper to sample.
    """
    product_dim = build_product_dim(products, category="master_category")
    customer_dim = build_customer_dim(
        accounts, customer_gender="gender", birthdate="birthdate"
    )
    age_decade_expr = "CASE WHEN age BETWEEN 0 AND 109 THEN int(age / 10) * 10 END"
    return (
        join_dimension(
            lines.filter(PAYMENT_SUCCESS_FILTER),
            product_dim,
            "product_id",
            "inner",
            sample,
        )
        .groupBy("customer_id", "category", utc_year("created_at").alias("order_year"))
        .agg(*named_exprs(line_count="count(*)", revenue=LINE_REVENUE))
        .join(customer_dim, "customer_id")
        .withColumn("age", F.expr("order_year - year(birthdate)"))
        .groupBy(
            *named_exprs(age_decade=age_decade_expr), "customer_gender", "category"
        )
        .agg(
            *named_exprs(
                buyers="count(DISTINCT customer_id)",
                line_count="sum(line_count)",
                revenue="sum(revenue)",
            )
        )
    )
