"""Daily transaction volume forecasts per card network."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    dayofmonth,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from cardlake.functions.columns import total

LEVEL_DAYS = 28
# Prior weight, in days, that shrinks each day-of-month factor toward 1 when history is short.
PRIOR_DAYS = 3


def forecast_daily_counts(
    daily_counts: DataFrame, train_end: date, horizon_days: int
) -> DataFrame:
    """Return ``actual`` and ``forecast`` counts per network for the days after ``train_end``.

    ``daily_counts`` holds tx_count by card_type and tx_date. The forecast multiplies weekday seasonality by a
    day-of-month factor, which captures paydays, and scales it to each network's level over the last four weeks.
    Both seasonal components are estimated from the full history pooled across networks, because small networks
    have too few rows for separate estimates.
    """
    tx_date = col("tx_date")
    history = daily_counts.filter(tx_date <= train_end)
    networks = (
        history.select("card_type")
        .distinct()
        .withColumn("first_day", history.agg(F.min(tx_date)).scalar())
    )
    date_range = sequence("first_day", lit(train_end + timedelta(horizon_days)))
    date_spine = networks.select(
        "card_type", explode(date_range).alias("tx_date"), lit(True).alias("wanted")
    )
    filled_counts = (
        date_spine.unionByName(daily_counts, allowMissingColumns=True)
        .groupBy("card_type", "tx_date")
        .agg(total("tx_count").alias("actual"), bool_or("wanted").alias("wanted"))
        .filter("wanted")
        .withColumn("seen", when(tx_date <= train_end, col("actual")))
    )

    observed = col("seen")
    weekday_mean = col("usual")
    seasonality = col("shape")
    dow_window = Window.partitionBy(weekday(tx_date))
    dom_window = Window.partitionBy(dayofmonth(tx_date))
    network_window = Window.partitionBy("card_type")
    prior = PRIOR_DAYS * avg(weekday_mean).over(dom_window)
    dom_factor = try_divide(
        F.sum(observed).over(dom_window) + prior,
        F.sum(when(observed.isNotNull(), weekday_mean)).over(dom_window) + prior,
    )
    is_recent = observed.isNotNull() & (tx_date > train_end - timedelta(LEVEL_DAYS))
    recent_mean = avg(when(is_recent, observed)).over(network_window)
    scale = try_divide(
        recent_mean, avg(when(is_recent, seasonality)).over(network_window)
    )
    return (
        filled_counts.withColumn("usual", avg(observed).over(dow_window))
        .withColumn("shape", weekday_mean * coalesce(dom_factor, lit(1.0)))
        .withColumn("forecast", coalesce(seasonality * scale, recent_mean))
        .filter(tx_date > train_end)
        .select("card_type", "tx_date", "actual", "forecast")
    )
