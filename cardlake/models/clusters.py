"""Customer clustering by spending behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from cardlake.analytics.enrichment import aggregate_by_customer
from cardlake.sources.scratch import materialize

# A log-scale standard deviation below this is floating-point noise, so the feature is treated as constant.
MIN_STDDEV = 1e-12


def cluster_customers_by_spend(
    ledger: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    num_clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the purchase count, mean amount and k-means ``cluster`` of each customer with purchases.

    Both features are heavy-tailed and on different scales, so they are log-transformed and standardised first.
    """
    purchases = ledger.filter(col("amount") > 0)
    totals = aggregate_by_customer(
        purchases, cards, purchase_count=count("*"), spend=F.sum("amount")
    )
    mean_amount = (col("spend") / col("purchase_count")).alias("mean_amount")
    buyers = materialize(
        totals.join(customers, "customer_id").select(
            "customer_id", "purchase_count", mean_amount
        )
    )

    log_features = [log("purchase_count"), log("mean_amount")]
    feature_stats = buyers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, feature_stats)
        if stddev is not None and stddev >= MIN_STDDEV
    ]
    if not scaled_features:
        return buyers.withColumn("cluster", lit(0))
    features_df = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
