"""Predefined model queries, each with the end of 2025 held out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    anomalies,
    demand,
    loyalty,
    payments,
    recommendations,
    segments,
    usage,
)
from tillhouse.shop import REPORTING_DATE, Shop

CUTOFF = date(2025, 10, 1)
FORECAST_START = date(2025, 12, 4)
HELD_OUT_PRODUCTS = "pmod(product_id, 5) = 0"


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend (RFM)."""
    return segments.customer_segments(Shop(spark, data_dir).orders, REPORTING_DATE)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each past buyer's probability of buying again within 90 days."""
    return loyalty.repeat_purchase(Shop(spark, data_dir).orders, CUTOFF)


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each past buyer's spend over the next 90 days."""
    return loyalty.value_forecast(Shop(spark, data_dir).orders, CUTOFF)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each past buyer ten products that they have not yet bought."""
    shop = Shop(spark, data_dir)
    return recommendations.recommend(shop.products, shop.lines, CUTOFF)


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each payment's failure probability at checkout."""
    return payments.predict_failure_risk(Shop(spark, data_dir).orders, CUTOFF)


def product_usage_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict usage labels for unlabelled products and for a 20% holdout of labelled products."""
    return usage.fill_usage(Shop(spark, data_dir).products, HELD_OUT_PRODUCTS)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for four weeks."""
    shop = Shop(spark, data_dir)
    sample = shop.sampled_lines
    return demand.forecast_demand(
        shop.products, shop.lines, FORECAST_START, sample=sample
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each order is for its customer by amount, basket, hour and destination."""
    shop = Shop(spark, data_dir)
    return anomalies.compute_anomaly_scores(shop.accounts, shop.orders)
