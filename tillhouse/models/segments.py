"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.scratch import checkpoint

# Log-transform the features so that a few outliers do not take up most of the clusters.
RFM_FEATURES = [
    f"log1p(greatest({name}, 0))" for name in ("recency_days", "paid_orders", "spend")
]


def customer_segments(
    orders: DataFrame, as_of: date | None = None, num_segments: int = 5
) -> DataFrame:
    """Assign each buyer a `segment`, numbered from 0 in ascending order of centroid spend."""
    rfm = checkpoint(compute_rfm_metrics(orders, as_of))
    feature_stats = rfm.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in RFM_FEATURES
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return rfm.withColumn("segment", F.lit(0))
    z_scores = [
        f"({x} - {mean}D) / {stddev}D" if stddev else "0D"
        for x, (mean, stddev) in zip(RFM_FEATURES, feature_stats)
    ]
    features = rfm.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, z_scores)))
    )
    model = KMeans(k=num_segments, seed=1, maxIter=100, tol=0.005).fit(features)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = f"int(array_position(array({', '.join(map(str, clusters_by_spend))}), prediction)) - 1"
    return model.transform(features).selectExpr(*rfm.columns, f"{segment} AS segment")
