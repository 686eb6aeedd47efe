"""Per-card anomaly scoring for clean feed transactions."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    hypot,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cardlake.operators.joins import lookup_join
from cardlake.schemas import BIGINT, DOUBLE, STRING, schema
from cardlake.sources.tables import StoredTable

CARD_STATS_SCHEMA = schema(card_id=STRING, uses=BIGINT, mean=DOUBLE, variance=DOUBLE)
GLOBAL_STATS_SCHEMA = schema(
    mean=DOUBLE, within_cards=DOUBLE, between_cards=DOUBLE, days=BIGINT
)

# Weight, in transactions, of the pooled within-card variance used as a prior for each card's variance.
VARIANCE_PRIOR_WEIGHT = 10
# Variance floor: tolerate about 10% variation even on a card whose amount has always been the same.
MIN_LOG_VARIANCE = 0.01
# Approximate relative variation in a card's daily rate due to weekdays and paydays. It dominates for high-volume cards.
DAILY_RATE_VOLATILITY = 0.3


class UsageModel:
    """Per-card model of transaction amounts (log-normal) and daily transaction counts (Poisson).

    Cards with few transactions are scored mostly on global statistics, and unseen cards entirely on them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.cards = StoredTable(spark, f"{folder}/cards", CARD_STATS_SCHEMA)
        self.overall = StoredTable(spark, f"{folder}/overall", GLOBAL_STATS_SCHEMA)

    def train(self, clean_df: DataFrame) -> None:
        """Compute per-card and global statistics from clean transactions and overwrite the stored model."""
        log_amount = log("amount")
        tx_count = col("uses")
        min_var = lit(MIN_LOG_VARIANCE)
        aggs = [
            count("*").alias("uses"),
            avg(log_amount).alias("mean"),
            var_pop(log_amount).alias("variance"),
        ]
        self.cards.replace(
            clean_df.filter(col("amount") < float("inf")).groupBy("card_id").agg(*aggs)
        )

        within_var = greatest(
            try_divide(F.sum(col("variance") * tx_count), F.sum(tx_count - 1)), min_var
        )
        # Subtract the sampling noise that comes from estimating each card's mean from few rows.
        between_var = greatest(
            var_pop("mean") - within_var * avg(1 / tx_count), min_var
        )
        global_stats = self.cards.read().agg(
            coalesce(avg("mean"), lit(0.0)).alias("mean"),
            within_var.alias("within_cards"),
            between_var.alias("between_cards"),
        )
        self.overall.replace(
            global_stats.withColumn(
                "days", clean_df.agg(count_distinct("tx_date")).scalar()
            )
        )

    def score(self, clean_df: DataFrame, threshold: float = 4.0) -> DataFrame:
        """Add two anomaly scores, both in standard deviations, and a combined score.

        ``amount_score`` is the signed deviation from the card's expected log amount, and
        ``burst_score`` measures how far the card's daily transaction count exceeds its expected count.
        ``anomaly_score`` is their Euclidean norm, and ``unusual`` flags rows where it exceeds the threshold.
        """
        global_stats = self.overall.read().first()
        if global_stats is None:
            raise FileNotFoundError(f"no model has been trained at {self.overall.path}")
        mean, stddev = _expected_log_amount(global_stats)
        daily_card_stats = (
            clean_df.groupBy("card_id", "tx_date")
            .agg(count("*").alias("uses_that_day"))
            .join(self.cards.read(), "card_id", "left")
            .fillna(0)
            .select(
                "card_id",
                "tx_date",
                mean.alias("usual"),
                stddev.alias("spread"),
                _burst_score(global_stats),
            )
        )
        amount_score = (log("amount") - col("usual")) / col("spread")
        return (
            lookup_join(clean_df, daily_card_stats, ["card_id", "tx_date"])
            .select(
                *clean_df.columns, amount_score.alias("amount_score"), "burst_score"
            )
            .withColumn("anomaly_score", hypot("amount_score", "burst_score"))
            .withColumn("unusual", col("anomaly_score") > threshold)
        )


def _expected_log_amount(global_stats: Row) -> tuple[Column, Column]:
    """Return the predictive mean and standard deviation of a card's log amount, shrunk toward the global prior."""
    tx_count = col("uses")
    within_var = global_stats["within_cards"]
    card_weight = tx_count / within_var
    prior_weight = 1 / global_stats["between_cards"]
    mean = (card_weight * col("mean") + prior_weight * global_stats["mean"]) / (
        card_weight + prior_weight
    )
    variance = (tx_count * col("variance") + VARIANCE_PRIOR_WEIGHT * within_var) / (
        tx_count + VARIANCE_PRIOR_WEIGHT
    )
    return mean, sqrt(
        greatest(variance, lit(MIN_LOG_VARIANCE)) + 1 / (card_weight + prior_weight)
    )


def _burst_score(global_stats: Row) -> Column:
    """Return the Poisson deviance residual of the daily transaction count, floored at zero.

    The first transaction is excluded because every scored day has one. The residual is scaled down to account
    for overdispersion from daily rate volatility.
    """
    observed = col("uses_that_day") - 1
    expected = (col("uses") + 1) / max(global_stats["days"], 1)
    deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    residual = sqrt(
        greatest(deviance, lit(0.0)) / (1 + expected * DAILY_RATE_VOLATILITY**2)
    )
    return when(observed > expected, residual).otherwise(0.0).alias("burst_score")
