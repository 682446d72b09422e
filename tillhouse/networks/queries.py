"""Query entry points that run the graph jobs on an export folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.networks import affinity, households
from tillhouse.shop import Shop


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts by shared emails and devices."""
    return households.resolve_identities(Shop(spark, folder).accounts)


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return affinity.mine_pair_rules(Shop(spark, folder).lines)


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return sets of two or more products that are frequently bought together."""
    return affinity.find_frequent_bundles(Shop(spark, folder).lines)


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return affinity.compute_centrality(Shop(spark, folder).lines)


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of co-purchased products, regardless of category."""
    return affinity.detect_product_communities(Shop(spark, folder).lines)
