"""Tests for the models: holdout accuracy, data leakage and robustness to edge-case input."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from cardlake.models import jobs
from cardlake.models.anomalies import UsageModel
from cardlake.models.forecast import forecast_daily_counts
from cardlake.quality.sql import CLEAN_TRANSACTIONS
from cardlake.schemas import CLEAN_FEED_SCHEMA
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_part_file_mtimes,
    get_dataset_path,
    create_df,
    run_sql,
)

DAILY_COUNTS_SCHEMA = "card_type STRING, tx_date DATE, tx_count BIGINT"


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"FROM {name}", data_dir).to_pandas()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segment_accuracy_beats_majority_class_baseline(spark, scale):
    predictions_pdf = jobs.predict_customer_segment(
        spark, get_dataset_path(scale)
    ).toPandas()
    holdout_pdf = predictions_pdf.merge(
        table("customers", get_dataset_path(scale))
    ).query("role == 'test'")
    accuracy = (holdout_pdf["predicted_segment"] == holdout_pdf["segment"]).mean()
    assert accuracy >= holdout_pdf["segment"].value_counts(normalize=True).max() + 0.08


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_blocked_card_scores_meet_minimum_auc(spark, scale):
    scores_pdf = jobs.blocked_card_scores(spark, get_dataset_path(scale)).toPandas()
    holdout_pdf = scores_pdf.merge(table("cards", get_dataset_path(scale))).query(
        "role == 'test'"
    )
    blocked_scores, active_scores = (
        holdout_pdf["score"][holdout_pdf["status"] == status].to_numpy()
        for status in ("Blocked", "Active")
    )
    assert (np.sign(blocked_scores[:, None] - active_scores).mean() + 1) / 2 >= 0.75


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = awkward_data.tables()
    tables["customers"] = [
        (key, name, "Silver" if key % 5 == 0 else segment, day)
        for key, name, segment, day in tables["customers"]
    ]
    tables["cards"] = [
        (*card[:3], "Blocked" if card[0] % 5 == 0 else card[3])
        for card in tables["cards"]
    ]
    relabelled_dir = awkward_data.write_tables(tmp_path, tables)
    for job in (jobs.predict_customer_segment, jobs.blocked_card_scores):
        assert_rows_equal(
            job(spark, relabelled_dir).drop("role"),
            job(spark, awkward_dir).drop("role"),
        )


@pytest.mark.parametrize(
    "job", [jobs.blocked_card_scores, jobs.transaction_anomaly_scores]
)
def test_saved_model_reproduces_scores_without_retraining(
    spark, awkward_dir, tmp_path, job
):
    expected = job(spark, awkward_dir, str(tmp_path)).collect()
    mtimes_before = get_part_file_mtimes(tmp_path)
    assert_rows_equal(job(spark, awkward_dir, str(tmp_path), train=False), expected)
    assert mtimes_before and get_part_file_mtimes(tmp_path) == mtimes_before
    for _ in range(2):
        assert_rows_equal(job(spark, awkward_dir, str(tmp_path)), expected)


def test_rows_are_scored_with_empty_training_set(spark, tmp_path):
    tables = {
        "customers": [(5, "a", "Gold", None), (6, "b", "gold", None)],
        "cards": [(1, 5, None, None)],
    }
    data_dir = awkward_data.write_tables(tmp_path, tables)
    predictions_df = jobs.predict_customer_segment(spark, data_dir)
    assert {row["predicted_segment"] for row in predictions_df.collect()} <= {
        "Bronze",
        "Silver",
        "Gold",
    }
    assert_rows_equal(
        predictions_df.select("customer_id", "role"), [(5, "test"), (6, "unlabelled")]
    )
    assert_rows_equal(
        jobs.blocked_card_scores(spark, data_dir), [(1, "unlabelled", 0.5)]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_spend_clusters_converge_with_low_inertia(spark, scale):
    result_df = jobs.customer_spend_clusters(spark, get_dataset_path(scale))
    features_sql = """
        SELECT customer_id, count(*) AS purchase_count, avg(amount) AS mean_amount
        FROM card_transactions JOIN cards USING (card_id) JOIN customers USING (customer_id) WHERE amount > 0 GROUP BY 1
    """
    assert_matches_sql(result_df.drop("cluster"), features_sql, get_dataset_path(scale))

    customers_pdf = result_df.toPandas()
    log_features = np.log(customers_pdf[["purchase_count", "mean_amount"]].to_numpy())
    clusters = customers_pdf["cluster"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("amounts", [[], [3.0], [3.0, 3.0, 3.0], [3.0, 3.0, 90.0]])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, amounts
):
    tables = {
        "customers": [(n, None, None, None) for n in range(3)],
        "cards": [(n, n, None, None) for n in range(3)],
        "card_transactions": [(n, n, amount, None) for n, amount in enumerate(amounts)],
    }
    rows = jobs.customer_spend_clusters(
        spark, awkward_data.write_tables(tmp_path, tables)
    ).collect()
    assert len(rows) == len(amounts)
    assert (
        len({row["cluster"] for row in rows})
        == len({row[2:] for row in rows})
        == len(set(amounts))
    )


def test_forecast_beats_trailing_mean_baseline(spark):
    baseline_sql = """
        SELECT card_type, count(*) / 28 AS mean FROM card_transactions JOIN cards USING (card_id)
        WHERE tx_date BETWEEN DATE '2026-04-23' AND DATE '2026-05-20' GROUP BY 1
    """
    daily_pdf = jobs.daily_volume_forecast(spark, get_dataset_path("sf0.1")).toPandas()
    daily_pdf = daily_pdf.merge(
        run_sql(baseline_sql, get_dataset_path("sf0.1")).to_pandas()
    )
    assert (daily_pdf["actual"] - daily_pdf["forecast"]).abs().sum() <= 0.7 * (
        daily_pdf["actual"] - daily_pdf["mean"]
    ).abs().sum()


def test_forecast_covers_every_known_network_and_day(spark, any_dir):
    expected_sql = """
        WITH dated AS (SELECT card_type, tx_date FROM card_transactions JOIN cards USING (card_id))
        SELECT *, (SELECT count(*) FROM dated d
                   WHERE d.card_type IS NOT DISTINCT FROM c.card_type AND d.tx_date = c.tx_date) AS actual
        FROM (SELECT card_type, DATE '2026-05-21' + CAST(unnest(range(28)) AS INTEGER) AS tx_date
              FROM (SELECT DISTINCT card_type FROM dated WHERE tx_date <= DATE '2026-05-20')) c
    """
    forecast_df = jobs.daily_volume_forecast(spark, any_dir).filter(
        "forecast BETWEEN 0 AND 1e12"
    )
    assert_matches_sql(forecast_df.drop("forecast"), expected_sql, any_dir)


def test_forecast_captures_weekly_seasonality_and_ignores_data_after_cutoff(spark):
    cutoff = date(2026, 5, 20)
    past_days = [cutoff - timedelta(n) for n in range(56)]
    future_days = [cutoff + timedelta(n) for n in range(1, 8)]
    counts = [(None, day, 10 * day.isoweekday()) for day in past_days]
    counts += [
        (card_type, day, 999) for day in future_days for card_type in (None, "new")
    ]
    forecast_df = forecast_daily_counts(
        create_df(spark, DAILY_COUNTS_SCHEMA, counts), cutoff, horizon_days=7
    )
    assert_rows_equal(
        forecast_df, [(None, day, 999, 10.0 * day.isoweekday()) for day in future_days]
    )


def test_forecast_uses_full_history(spark):
    cutoff = date(2026, 5, 20)

    def run_forecast(oldest_count: int) -> list:
        counts = [
            ("Norte", cutoff - timedelta(n), oldest_count if n == 500 else 10)
            for n in range(501)
        ]
        return sorted(
            forecast_daily_counts(
                create_df(spark, DAILY_COUNTS_SCHEMA, counts), cutoff, horizon_days=7
            ).collect()
        )

    assert max(row["forecast"] for row in run_forecast(1000)) > 1.5 * max(
        row["forecast"] for row in run_forecast(10)
    )


def test_every_clean_row_gets_a_finite_anomaly_score(spark, any_dir):
    scores_df = jobs.transaction_anomaly_scores(spark, any_dir).filter(
        "anomaly_score BETWEEN 0 AND 1e6"
    )
    assert_matches_sql(
        scores_df.select(*CLEAN_FEED_SCHEMA.names), CLEAN_TRANSACTIONS, any_dir
    )


def test_anomaly_scores_rank_confirmed_fraud_above_genuine_transactions(spark):
    reviews_pdf = run_sql(
        "SELECT DISTINCT tx_id, card_id, verdict FROM fraud_reviews",
        get_dataset_path("sf0.1"),
    ).to_pandas()
    scores_pdf = (
        jobs.transaction_anomaly_scores(spark, get_dataset_path("sf0.1"))
        .toPandas()
        .merge(reviews_pdf.dropna())
    )
    fraud_scores, genuine_scores = (
        scores_pdf["anomaly_score"][scores_pdf["verdict"] == label].to_numpy()
        for label in ("fraud", "genuine")
    )
    assert (fraud_scores[:, None] > genuine_scores).mean() >= 0.7


def test_injected_anomalies_are_flagged_in_unseen_transactions(spark, tmp_path):
    rng = random.Random(0)

    def generate_normal_rows(days: range) -> list[tuple]:
        return [
            (
                0,
                f"C{card}",
                10 ** (1 + card % 3) * rng.lognormvariate(0, 0.4),
                date(2026, 1, 1) + timedelta(day),
            )
            for day in days
            for card in rng.choices(range(60), k=20)
        ]

    model = UsageModel(spark, str(tmp_path))
    day = date(2026, 6, 1)
    model.train(
        create_df(
            spark,
            CLEAN_FEED_SCHEMA,
            [*generate_normal_rows(range(100)), (0, "C0", float("inf"), day)],
        )
    )
    # Synthetic fraud: amounts typical only of other cards, a burst of normal amounts, and a huge charge on a new card.
    anomalies = [
        (1, "C0", 1000.0, day),
        (1, "C2", 10.0, day),
        *[(1, "C1", 100.0, day)] * 9,
        (1, "NEW", 1e6, day),
    ]
    scores_df = model.score(
        create_df(
            spark,
            CLEAN_FEED_SCHEMA,
            generate_normal_rows(range(100, 140))
            + anomalies
            + [(0, "NEW2", 1000.0, day)],
        )
    )
    flag_rates = scores_df.toPandas().groupby("tx_id")["unusual"].mean()
    assert flag_rates[1] == 1 and flag_rates[0] < 0.01
    assert scores_df.filter("card_id = 'NEW2' AND NOT unusual").count() == 1


def test_weekend_peaks_of_high_volume_card_are_not_flagged(spark, tmp_path):
    days = [date(2026, 1, 1) + timedelta(n) for n in range(28)]
    rows = [
        (0, "BUSY", 9.0, day)
        for day in days
        for _ in range(400 if day.weekday() == 5 else 200)
    ]
    model = UsageModel(spark, str(tmp_path))
    clean_df = create_df(spark, CLEAN_FEED_SCHEMA, rows)
    model.train(clean_df)
    assert model.score(clean_df).filter("unusual").isEmpty()
