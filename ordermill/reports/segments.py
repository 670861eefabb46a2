"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import sum_or_zero
from ordermill.functions.sql import to_aliased_columns
from ordermill.storage.folders import checkpoint

# Recency is the negated last order date; standardization cancels its offset from the latest date.
FEATURES = ("-unix_date(last_order)", "ln(order_rows)", "log1p(greatest(spend, 0))")
CELLS_PER_STDDEV = 20
TRAINING_PARTITIONS = 8


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer with dated orders to a segment, numbered by ascending spend.

    The standardized features are binned into a fine grid, and k-means is fitted to the cells,
    weighted by customer count. Every customer contributes, while the cost of an iteration is
    independent of data volume and the fit is independent of input partitioning. Each customer is
    then assigned to the nearest centroid.
    """
    rfm_aggs = {
        "last_order": "max(order_date)",
        "order_rows": "count(*)",
        "spend": sum_or_zero("order_total"),
    }
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    customers = checkpoint(
        valid_orders.groupBy("customer_id").agg(*to_aliased_columns(rfm_aggs))
    )
    latest_date, *feature_stats = customers.selectExpr(
        "max(last_order)",
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURES),
    ).first()
    # Round the statistics to remove floating-point noise caused by summation order.
    feature_stats = [
        [round(value or 0.0, 9) for value in stats] for stats in feature_stats
    ]
    scaled_features = [
        _standardize(feature, *stats) for feature, stats in zip(FEATURES, feature_stats)
    ]
    zero_variance = not any(stddev for _, stddev in feature_stats)
    centroids = (
        [[0.0] * len(scaled_features)]
        if zero_variance
        else _fit_centroids(customers, scaled_features, num_segments, seed)
    )
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in centroids
        )
    )
    return customers.select(
        "customer_id",
        F.datediff(F.lit(latest_date), "last_order")
        .cast("bigint")
        .alias("recency_days"),
        "order_rows",
        "spend",
        (F.array_position(distances, F.array_min(distances)) - 1).alias("segment"),
    )


def _standardize(feature: str, mean: float, stddev: float) -> Column:
    return (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)


def _fit_centroids(
    customers: DataFrame, scaled_features: list[Column], num_segments: int, seed: int
) -> list[list[float]]:
    cell = F.array(
        *(F.rint(x * CELLS_PER_STDDEV) / CELLS_PER_STDDEV for x in scaled_features)
    )
    weighted_cells = (
        customers.groupBy(cell.alias("cell"))
        .count()
        .repartition(TRAINING_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(F.col("cell")).alias("features"), "count")
    )
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=0.005
    ).fit(weighted_cells)
    centroids = (centroid.round(6).tolist() for centroid in model.clusterCenters())
    return sorted(centroids, key=lambda centroid: centroid[::-1])
