"""Customer and product dimensions with exactly one row per id, so joins never fan out.

The exports contain duplicate ids, sometimes with conflicting values. Reports use each attribute's
minimum non-null value, which is independent of row order and of the number of duplicates.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.geo import valid_point
from tillhouse.functions.sql import named_exprs


def _deduplicate_by_key(
    df: DataFrame, key: str, attributes: dict[str, str]
) -> DataFrame:
    non_null_df = df.filter(f"{key} IS NOT NULL")
    if not attributes:
        return non_null_df.select(key).distinct()
    min_exprs = {name: f"min({source})" for name, source in attributes.items()}
    return non_null_df.groupBy(key).agg(*named_exprs(**min_exprs))


def build_customer_dim(accounts: DataFrame, **attributes: str) -> DataFrame:
    """Return one row per non-null customer id, with attributes given as `name="source column"`."""
    return _deduplicate_by_key(accounts, "customer_id", attributes)


def build_product_dim(products: DataFrame, **attributes: str) -> DataFrame:
    """Return one row per non-null product id, with attributes given as `name="source column"`."""
    return _deduplicate_by_key(products, "product_id", attributes)


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return each product id with its `category`, excluding uncategorized products."""
    return build_product_dim(
        products.filter("master_category IS NOT NULL"), category="master_category"
    )


def get_home_coordinates(accounts: DataFrame) -> DataFrame:
    """Return each non-null customer id with its minimum valid point as `home` (null if none)."""
    accounts_with_home = accounts.withColumn(
        "home", valid_point("home_location_lat", "home_location_long")
    )
    return build_customer_dim(accounts_with_home, home="home")
