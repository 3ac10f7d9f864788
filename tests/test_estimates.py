"""Tests that compare sketches with exact results and evaluate models on unseen data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.reports import activity
from tallyhouse.reports import queries as reports
from tallyhouse.risk import queries as risk
from tallyhouse.risk.forecast import forecast_volume
from tallyhouse.risk.segments import FEATURE_COLUMNS, segment_users
from tallyhouse.risk.unusual import mark_for_review, score_unusual_payments
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tallyhouse.sql_twins import with_dependencies
from tests.support import NOW, USERS, run_duckdb_query, rows, transfer, values


def run_exact_query(data_dir, statement):
    return run_duckdb_query(
        data_dir, with_dependencies(f"-- uses: transfers\n{statement}")
    ).fetchall()


def tables(spark, transfers):
    transactions = literal_table(spark, transfers, SCHEMAS["staged_transactions"])
    return transactions, literal_table(spark, USERS, SCHEMAS["app_users"])


def test_approx_active_users_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    users_by_day = defaultdict(set)
    counts = defaultdict(int)
    for day, *parties in run_exact_query(
        data_dir, "SELECT transaction_date, sender_id, receiver_id FROM transfers"
    ):
        users_by_day[day].update(parties)
        counts[day] += 1
    estimates = rows(reports.approx_active_users(spark, data_dir))
    assert {day: count for day, count, *_ in estimates} == counts
    for day, _, daily, monthly in estimates:
        monthly_users = set().union(
            *(users_by_day[day - timedelta(days=days_ago)] for days_ago in range(30))
        )
        assert (daily, monthly) == pytest.approx(
            (len(users_by_day[day]), len(monthly_users)), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    amounts = dict(
        run_exact_query(
            data_dir,
            "SELECT currency, list(amount ORDER BY amount) FROM transfers GROUP BY currency",
        )
    )
    estimates = rows(reports.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(amounts)
    for currency, per_mille, count, amount in estimates:
        min_rank = bisect_left(amounts[currency], amount) + 1
        max_rank = bisect_right(amounts[currency], amount)
        target_rank = count * per_mille / 1000
        tolerance = count / 2000 + 1
        assert count == len(amounts[currency])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_quantiles_preserve_decimal_precision(spark):
    transactions, _ = tables(spark, [transfer(1, amount="9999999999999999.97")])
    assert set(values(activity.estimate_amount_quantiles(transactions), "amount")) == {
        Decimal("9999999999999999.97")
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_training_mean_baseline(spark, data_root, scale):
    training_filter = "transaction_date BETWEEN '2024-11-15' AND '2025-02-28'"
    baseline_sql = f"SELECT currency, count(*) / 106 FROM transfers WHERE {training_filter} GROUP BY currency"
    daily_mean = dict(run_exact_query(data_root / scale, baseline_sql))
    forecasts = rows(risk.daily_volume_forecast(spark, data_root / scale))
    assert len(forecasts) == 70
    total_abs_error = sum(
        abs(forecast - actual) for _, _, actual, forecast in forecasts
    )
    assert total_abs_error <= 0.75 * sum(
        abs(daily_mean[currency] - actual) for currency, _, actual, _ in forecasts
    )


def test_forecast_handles_currencies_without_transactions(spark):
    transactions, _ = tables(
        spark, [transfer(day, at=NOW - timedelta(days=day)) for day in range(130)]
    )
    forecasts = forecast_volume(
        transactions, risk.FORECAST_HISTORY, risk.FORECAST_HORIZON
    )
    for currency, _, actual, forecast in rows(forecasts):
        assert actual == (currency == "USD")
        assert forecast == pytest.approx(actual, abs=0.01)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_explain_most_of_the_variance(spark, data_root, scale):
    segmented = rows(risk.user_segments(spark, data_root / scale))
    features_sql = """
        SELECT user_id, count(*) FILTER (sender_id = user_id), count(*) FILTER (receiver_id = user_id),
               count(DISTINCT receiver_id) FILTER (sender_id = user_id),
               count(DISTINCT sender_id) FILTER (receiver_id = user_id)
        FROM app_users LEFT JOIN transfers ON user_id IN (sender_id, receiver_id) GROUP BY user_id"""
    assert [row[:-1] for row in segmented] == sorted(
        run_exact_query(data_root / scale, features_sql)
    )
    points = np.log1p([row[1:-1] for row in segmented])
    segments = np.array([row[-1] for row in segmented])
    assert set(segments) == {1, 2, 3, 4, 5}
    inertia = sum(
        ((points[segments == k] - points[segments == k].mean(axis=0)) ** 2).sum()
        for k in set(segments)
    )
    assert inertia <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def test_fewer_than_k_distinct_feature_vectors_get_one_segment_each(spark):
    segmented = segment_users(*tables(spark, [transfer(1), transfer(2)]))
    assert sorted(
        row[-1] for row in set(rows(segmented, *FEATURE_COLUMNS, "segment"))
    ) == [1, 2, 3]


def test_empty_kmeans_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        KMeansModel, "clusterCenters", lambda model: [np.zeros(4), np.full(4, 99.0)]
    )
    transfers = [
        transfer(100 * sender + number, sender, 10)
        for sender in range(1, 9)
        for number in range(sender)
    ]
    assert set(values(segment_users(*tables(spark, transfers)), "segment")) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_injected_anomalies_score_higher_than_all_normal_payments(spark):
    rng = random.Random(4)
    normal_payments = [
        transfer(
            number,
            sender,
            sender + rng.randint(1, 2),
            scale * rng.randint(8, 12),
            code,
            NOW.replace(hour=hour),
        )
        for number, (sender, scale, code, hour) in enumerate(
            [(1, 1, "USD", 9), (4, 1000, "PHP", 22)] * 60, start=10
        )
    ]
    morning = NOW.replace(hour=9)
    anomalies = {
        "amount": transfer(1, amount=900, at=morning),
        "hour": transfer(2, at=NOW.replace(hour=22)),
        "currency": transfer(3, currency="EUR", at=morning),
        "receiver": transfer(4, receiver=5, at=morning),
    }
    scores = score_unusual_payments(
        *tables(spark, [*normal_payments, *anomalies.values()])
    )
    ranked = rows(scores, "-unusual_score", "main_reason", "transaction_id")
    assert len(ranked) == len(normal_payments) + len(anomalies)
    assert {reason: txn_id for _, reason, txn_id in ranked[:4]} == {
        reason: row[1] for reason, row in anomalies.items()
    }


def test_account_takeovers_injected_into_sample_data_are_detected(spark, data_dir):
    # Turn one payment in 200 into a synthetic account takeover: 30x the amount, at night, to a new receiver.
    store = Store(spark, data_dir)
    is_injected = F.expr("tx_id % 200 = 0 AND amount < 1e6")
    takeover_exprs = {
        "amount": "amount * 30",
        "tx_time": "date_trunc('day', tx_time) + INTERVAL 18 HOURS",
        "receiver_id": "tx_id % 701 + 1",
    }
    updates = {
        name: when(is_injected, F.expr(expr)).otherwise(col(name))
        for name, expr in takeover_exprs.items()
    }
    injected_ids = set(
        values(store["staged_transactions"].filter(is_injected), "transaction_id")
    )
    scores = score_unusual_payments(
        store["staged_transactions"].withColumns(updates), store["app_users"]
    )
    scored = rows(
        mark_for_review(scores), "transaction_id", "unusual_score", "needs_review"
    )
    anomalous, normal = (
        np.array([row[1:] for row in scored if (row[0] in injected_ids) == label])
        for label in (True, False)
    )
    assert (anomalous[:, :1] > normal[:, 0]).mean() >= 0.95
    assert anomalous[:, 1].mean() >= 0.5
    assert normal[:, 1].mean() <= 0.02
