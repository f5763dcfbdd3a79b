"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, unix_date

from txflow.operators.k_means import (
    fit_centroids,
    nearest_centroid,
    standardize_features,
)
from txflow.records.retail import filter_dated_purchases
from txflow.storage.workspace import materialize


def customer_segments(purchases: DataFrame, segments: int = 4) -> DataFrame:
    """Assign each customer a zero-based `segment` using deterministic k-means clustering.

    Purchases are scanned once; clustering runs on one materialized row per customer. Counts are
    log-scaled so outliers, such as a walk-in customer with millions of purchases, do not dominate.
    """
    customers = materialize(
        filter_dated_purchases(purchases.filter(col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            avg("tran_amount").alias("avg_amount"),
            F.max("day").alias("last_date"),
        ),
        "customers",
    )
    features = {
        "frequency": log("purchases"),
        "amount": col("avg_amount"),
        "recency": unix_date("last_date"),
    }
    standardized = standardize_features(customers, features)
    centroids = fit_centroids(standardized, list(features), segments)
    segment = nearest_centroid(list(features), centroids)
    return standardized.select(*customers.columns, segment.alias("segment"))
