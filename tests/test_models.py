"""Evaluate the models on held-out purchases against simple baselines."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support.tables import assert_same_rows, query_duckdb, write_tables
from tillhouse.plans.models.anomalies import flag_unusual_invoices
from tillhouse.plans.models.demand import DEMAND_FORECAST, forecast_product_demand
from tillhouse.plans.models.recommendations import RECOMMENDATIONS, recommend_products
from tillhouse.plans.models.repeat_purchase import (
    REPEAT_PURCHASE,
    predict_repeat_purchase,
)
from tillhouse.plans.models.segments import segment_customers

PURCHASES_SQL = """(
    SELECT DISTINCT * EXCLUDE (batch_id, loaded_at), invoicedate::DATE AS day
    FROM bronze_online_retail WHERE quantity > 0 AND unitprice > 0 AND invoicedate IS NOT NULL
)"""
BATCH_METADATA = (1, datetime(2025, 1, 1))


def generate_retail_rows() -> list[tuple]:
    """Generate a year of synthetic sales for 320 customers, each favouring one of 8 categories."""
    rng, rows = random.Random(3), []
    for customer_id in range(320):
        day = rng.uniform(0, 200)
        churn_day = rng.uniform(100, 700)
        mean_gap_days = rng.choice([12, 30, 90])
        while day < min(churn_day, 365):
            timestamp = datetime(2024, 1, 1, 10) + timedelta(days=int(day))
            invoice_no = str(len(rows))
            for _ in range(rng.randint(1, 4)):
                category = customer_id % 8 if rng.random() < 0.8 else rng.randrange(8)
                item = int(40 * rng.random() ** 2)
                line = (
                    f"{category}-{item}",
                    "TRAY",
                    rng.randint(1, 6),
                    timestamp,
                    1.0 + item % 5,
                )
                rows.append(
                    (invoice_no, *line, customer_id, "Norland", *BATCH_METADATA)
                )
            day += rng.expovariate(1 / mean_gap_days)
    return rows


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"), bronze_online_retail=generate_retail_rows()
    )


@pytest.fixture(scope="module", params=["shop", "sample", "awkward", "empty"])
def history_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def read_quality_metrics(warehouse, table):
    return warehouse.read(f"{table}_quality").first()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def within_cluster_sum_of_squares(points: pd.DataFrame, labels) -> float:
    return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()


def test_segments_have_lower_inertia_than_spend_quintiles(spark, history_dir):
    result = segment_customers(spark, history_dir).toArrow()
    rfm_sql = f"""
        SELECT customerid, max(max(day)) OVER () - max(day), count(DISTINCT invoiceno),
               sum(quantity * unitprice)
        FROM {PURCHASES_SQL} WHERE customerid IS NOT NULL GROUP BY customerid"""
    assert_same_rows(
        result.drop_columns("segment"),
        query_duckdb(history_dir, rfm_sql),
        tolerance=1e-9,
    )

    customers = result.to_pandas().sort_values(
        ["spend", "customerid"], ignore_index=True
    )
    assert customers.segment.between(0, 4).all()
    if len(customers) >= 30:
        log_features = np.log1p(customers[["recency_days", "frequency", "spend"]])
        points = (log_features - log_features.mean()) / log_features.std()
        centroids = points.groupby(customers.segment).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
        quintiles = customers.index * 5 // len(customers)
        assert within_cluster_sum_of_squares(
            points, customers.segment
        ) < within_cluster_sum_of_squares(points, quintiles)


def test_recommender_trains_on_small_dataset(spark, tmp_path):
    # Seven customers bought most of category "b". A popularity baseline would recommend "a".
    rows = [
        (
            "1",
            f"{category}{item}",
            "TRAY",
            1,
            datetime(2024, 1, 1),
            1.0,
            customer_id,
            "Norland",
            *BATCH_METADATA,
        )
        for customer_id, category in enumerate("a" * 8 + "b" * 7)
        for item in range(20)
        if item != customer_id
    ]
    input_dir = write_tables(tmp_path, bronze_online_retail=rows)
    recommendations_df = recommend_products(spark, input_dir, places=1, groups=2).where(
        "customerid >= 8"
    )
    assert_same_rows(
        recommendations_df.select("stockcode"), [(f"b{item}",) for item in range(8, 15)]
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, history_dir, shop_dir, warehouse
):
    recommendations = (
        recommend_products(spark, history_dir, warehouse.root).toArrow().to_pandas()
    )
    interactions_sql = f"SELECT DISTINCT customerid, stockcode, day < '2024-10-01' AS past FROM {PURCHASES_SQL}"
    purchases = query_duckdb(history_dir, interactions_sql).drop_null().to_pandas()
    train = purchases[purchases.past]
    holdout = purchases[~purchases.past]
    train_by_customer = train.groupby("customerid").stockcode.agg(set)
    holdout_by_customer = holdout.groupby("customerid").stockcode.agg(set)
    buyer_counts = train.stockcode.value_counts()
    popular_codes = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )

    hits = baseline_hits = 0
    recs_by_customer = dict(
        list(recommendations.sort_values("place").groupby("customerid"))
    )
    for customer_id, purchased_codes in train_by_customer.items():
        candidates = [code for code in popular_codes if code not in purchased_codes]
        recs = recs_by_customer.pop(customer_id, recommendations[:0])
        assert list(recs.place) == list(range(1, len(candidates[:10]) + 1))
        assert recs.stockcode.is_unique and set(recs.stockcode) <= set(candidates)
        assert np.isfinite(recs.score).all() and recs.score.is_monotonic_decreasing
        hits += len(holdout_by_customer.get(customer_id, set()) & set(recs.stockcode))
        baseline_hits += len(
            holdout_by_customer.get(customer_id, set()) & set(candidates[:10])
        )
    assert not recs_by_customer
    assert read_quality_metrics(warehouse, RECOMMENDATIONS) == (hits, baseline_hits)
    if len(train_by_customer) >= 3000 or history_dir == shop_dir:
        assert hits >= 1.05 * baseline_hits
    elif len(train_by_customer) >= 300:
        assert hits >= 0.8 * baseline_hits


def test_repeat_purchase_model_beats_constant_baseline(spark, history_dir, warehouse):
    result = predict_repeat_purchase(spark, history_dir, warehouse.root).toArrow()
    expected_sql = f"""
        SELECT customerid, DATE '2024-10-01' - max(day) FILTER (day < '2024-10-01') AS recency,
               count(DISTINCT day) FILTER (day < '2024-10-01'),
               bool_or(day BETWEEN '2024-10-01' AND '2024-12-31')
        FROM {PURCHASES_SQL} WHERE customerid IS NOT NULL
        GROUP BY customerid HAVING recency IS NOT NULL"""
    assert_same_rows(
        result.drop_columns("probability"), query_duckdb(history_dir, expected_sql)
    )

    predictions = result.to_pandas()
    assert predictions.probability.between(0, 1).all()
    if len(predictions) >= 300:
        auc = area_under_roc(predictions.probability, predictions.bought_again)
        brier_score = ((predictions.probability - predictions.bought_again) ** 2).mean()
        assert (
            auc
            >= area_under_roc(-predictions.recency_days, predictions.bought_again)
            - 0.05
        )
        assert brier_score < predictions.bought_again.var(ddof=0)
        metrics = read_quality_metrics(warehouse, REPEAT_PURCHASE)
        assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
        assert metrics.squared_error == pytest.approx(brier_score)


def test_demand_forecast_beats_last_week_baseline(
    spark, history_dir, shop_dir, warehouse
):
    result = forecast_product_demand(spark, history_dir, warehouse.root).toArrow()
    weekly_demand_sql = f"""
        SELECT stockcode, DATE '2024-12-02' + 7 * week::INT AS week_start,
               sum(if(day - week_start BETWEEN 0 AND 6, quantity, 0))::BIGINT AS actual_units,
               sum(if(day BETWEEN '2024-11-25' AND '2024-12-01', quantity, 0))::BIGINT AS last_week,
               count(*) FILTER (day - week_start BETWEEN 0 AND 6) AS lines
        FROM (SELECT *, unnest(range(4)) AS week FROM {PURCHASES_SQL}) WHERE stockcode IS NOT NULL
        GROUP BY stockcode, week_start HAVING min(day) < '2024-12-02'"""
    expected = query_duckdb(history_dir, weekly_demand_sql)
    assert_same_rows(result.drop_columns("forecast_units"), expected.select(range(3)))

    forecasts = result.to_pandas().merge(expected.to_pandas())
    assert (
        np.isfinite(forecasts.forecast_units).all()
        and (forecasts.forecast_units >= 0).all()
    )
    if forecasts.lines.sum() >= 1000 or history_dir == shop_dir:
        error = (forecasts.forecast_units - forecasts.actual_units).abs().sum()
        baseline_error = (forecasts.last_week - forecasts.actual_units).abs().sum()
        assert error < baseline_error
        assert 0.5 <= forecasts.forecast_units.sum() / forecasts.actual_units.sum() <= 2
        metrics = read_quality_metrics(warehouse, DEMAND_FORECAST)
        assert tuple(metrics) == pytest.approx((error, baseline_error))


@pytest.mark.parametrize(
    "model, cutoff, held_out",
    [
        (recommend_products, date(2024, 10, 1), []),
        (predict_repeat_purchase, date(2024, 10, 1), ["bought_again"]),
        (forecast_product_demand, date(2024, 12, 2), ["actual_units"]),
    ],
)
def test_no_data_leakage_from_after_cutoff(
    spark, shop_dir, tmp_path, model, cutoff, held_out
):
    train_rows = [
        row for row in reversed(generate_retail_rows()) if row[4].date() < cutoff
    ]
    without_future_df = model(
        spark, write_tables(tmp_path, bronze_online_retail=train_rows)
    )
    with_future_df = model(spark, shop_dir)
    assert_same_rows(
        with_future_df.drop(*held_out),
        without_future_df.drop(*held_out),
        tolerance=1e-9,
    )


def test_injected_anomalies_rank_highest(spark, tmp_path):
    # Simulate data entry errors on a product that usually sells in small quantities at 1.00.
    anomalies = {
        "large_quantity": (80_000, 1.0),
        "high_price": (1, 100.0),
        "low_price": (3, 0.01),
    }
    anomaly_rows = [
        (
            reason,
            "0-0",
            "TRAY",
            quantity,
            datetime(2024, 5, 1),
            price,
            1,
            "Norland",
            *BATCH_METADATA,
        )
        for reason, (quantity, price) in anomalies.items()
    ]
    input_dir = write_tables(
        tmp_path, bronze_online_retail=generate_retail_rows() + anomaly_rows
    )
    flagged = flag_unusual_invoices(spark, input_dir).where("flagged").collect()
    assert {row.invoiceno: row.reason for row in flagged} == {
        name: name for name in anomalies
    }
    assert sorted(row.place for row in flagged) == [1, 2, 3]


def test_every_invoice_is_ranked_once(spark, data_dir):
    ranked = flag_unusual_invoices(spark, data_dir).toArrow().sort_by("place")
    invoices_sql = "SELECT DISTINCT invoiceno FROM bronze_online_retail WHERE invoiceno IS NOT NULL"
    assert_same_rows(ranked.select(["invoiceno"]), query_duckdb(data_dir, invoices_sql))
    assert ranked["place"].to_pylist() == list(range(1, len(ranked) + 1))
    scores = ranked["score"].to_pandas()
    assert np.isfinite(scores).all() and scores.is_monotonic_decreasing
