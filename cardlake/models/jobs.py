"""Model training and scoring jobs that run on a data folder.

With ``train=False``, a job scores with the model that a previous run saved in the output folder.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardlake.analytics.kpis import compute_daily_network_volume
from cardlake.defaults import BUSINESS_DATE
from cardlake.models import labels
from cardlake.models.anomalies import UsageModel
from cardlake.models.classifier import Classifier
from cardlake.models.clusters import cluster_customers_by_spend
from cardlake.models.forecast import forecast_daily_counts
from cardlake.quality.cleaning import filter_clean_rows
from cardlake.sources.inputs import Inputs
from cardlake.sources.scratch import materialize, resolve_output_folder


def predict_customer_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Train and save a classifier on card and spending features, then predict each customer's segment."""
    inputs = Inputs(spark, data_dir)
    features = labels.build_segment_features(
        inputs.ledger, inputs.cards, inputs.customers
    )
    path = f"{resolve_output_folder(spark, output_dir)}/segment_model"
    scored = _train_and_score(
        labels.SEGMENT_MODEL, features, "customer_id", path, train
    )
    return scored.select(
        "customer_id", "role", col("predicted").alias("predicted_segment")
    )


def blocked_card_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: bool = True,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Train and save a classifier on card usage, then predict each card's probability of being blocked."""
    inputs = Inputs(spark, data_dir)
    features = labels.build_blocked_features(inputs.ledger, inputs.cards, as_of)
    path = f"{resolve_output_folder(spark, output_dir)}/blocked_model"
    scored = _train_and_score(labels.BLOCKED_MODEL, features, "card_id", path, train)
    return scored.select("card_id", "role", col("chances")["Blocked"].alias("score"))


def customer_spend_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by purchase count and mean purchase amount."""
    inputs = Inputs(spark, data_dir)
    return cluster_customers_by_spend(
        inputs.ledger, inputs.cards, inputs.customers, clusters, seed
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    horizon_days: int = 28,
) -> DataFrame:
    """Backtest each network's daily forecast against actual counts for the ``horizon_days`` ending on ``as_of``."""
    inputs = Inputs(spark, data_dir)
    daily_counts = materialize(
        compute_daily_network_volume(inputs.ledger, inputs.cards).drop("day_cents")
    )
    return forecast_daily_counts(
        daily_counts, as_of - timedelta(horizon_days), horizon_days
    )


def transaction_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: bool = True,
    as_of: date = BUSINESS_DATE,
    threshold: float = 4.0,
) -> DataFrame:
    """Train and save a usage model for processor cards, then score every clean transaction for anomalies."""
    inputs = Inputs(spark, data_dir)
    clean_df = materialize(filter_clean_rows(inputs.feed, inputs.known_cards, as_of))
    model = UsageModel(spark, f"{resolve_output_folder(spark, output_dir)}/usage_model")
    if train:
        model.train(clean_df)
    return model.score(clean_df, threshold)


def _train_and_score(
    classifier: Classifier, features: DataFrame, key: str, path: str, train: bool
) -> DataFrame:
    """Optionally fit on the 'train' split, then score all rows. The 'test' split is held out for evaluation."""
    dataset = materialize(features.withColumn("role", classifier.role(key)))
    if train:
        classifier.train(dataset.filter(col("role") == "train"), path)
    return classifier.score(dataset, path)
