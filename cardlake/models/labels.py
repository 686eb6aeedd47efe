"""Classifiers that predict labels from behaviour, to impute missing labels or validate recorded ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    signum,
)

from cardlake.models.classifier import Classifier

SEGMENT_MODEL = Classifier(
    target="segment",
    classes=("Bronze", "Silver", "Gold"),
    features=(
        "has_cards",
        "log_cards",
        "has_purchases",
        "log_purchases",
        "log_spend",
        "typical_log_amount",
    ),
)

BLOCKED_MODEL = Classifier(
    target="status",
    classes=("Active", "Blocked"),
    features=(
        "was_used",
        "log_uses",
        "log_recent_uses",
        "log_idle_days",
        "log_missed_uses",
    ),
)
RECENT_DAYS = 30


def build_segment_features(
    ledger: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's segment with the card and purchase features for ``SEGMENT_MODEL``."""
    per_card = (
        ledger.filter(col("amount") > 0)
        .groupBy("card_id")
        .agg(
            count("*").alias("purchases"),
            F.sum("amount").alias("spend"),
            F.sum(log1p("amount")).alias("log_amounts"),
        )
    )
    per_customer = (
        cards.join(per_card, "card_id", "left")
        .groupBy("customer_id")
        .agg(
            lit(1.0).alias("has_cards"),
            log(count("*")).alias("log_cards"),
            signum(F.sum("purchases")).alias("has_purchases"),
            log(F.sum("purchases")).alias("log_purchases"),
            log1p(F.sum("spend")).alias("log_spend"),
            (F.sum("log_amounts") / F.sum("purchases")).alias("typical_log_amount"),
        )
    )
    return (
        customers.select("customer_id", "segment")
        .join(per_customer, "customer_id", "left")
        .fillna(0)
    )


def build_blocked_features(
    ledger: DataFrame, cards: DataFrame, as_of: date
) -> DataFrame:
    """Return each card's status with the features for ``BLOCKED_MODEL``, using transactions up to ``as_of``.

    Blocked cards stop transacting. ``log_missed_uses`` scales inactivity by the card's transaction rate to
    estimate how many transactions it would have made since its last one.
    """
    age_days = datediff(lit(as_of), "tx_date")
    tx_count = count("*")
    idle_days = F.min(age_days)
    daily_rate = tx_count / (F.max(age_days) - idle_days + RECENT_DAYS)
    per_card = (
        ledger.filter(col("tx_date") <= as_of)
        .groupBy("card_id")
        .agg(
            lit(1.0).alias("was_used"),
            log(tx_count).alias("log_uses"),
            log1p(count_if(age_days < RECENT_DAYS)).alias("log_recent_uses"),
            log1p(idle_days).alias("log_idle_days"),
            log1p(daily_rate * idle_days).alias("log_missed_uses"),
        )
    )
    return cards.select("card_id", "status").join(per_card, "card_id", "left").fillna(0)
