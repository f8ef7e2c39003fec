"""Tests for model quality against baselines on held-out data, and for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_rows_equal,
    collect_records,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.samples import make_fact, create_df
from tillhouse.models import queries as models
from tillhouse.models.clusters import FEATURES, cluster_customers
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import classify_segments
from tillhouse.models.uplift import estimate_uplift_from_sales
from tillhouse.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from tillhouse.storage.snapshot import read_table, read_tables


def filter_through_day(facts_df, last_day: date):
    return facts_df.filter(
        f"purchase_date <= TIMESTAMP_LTZ '{last_day} 23:59:59.999999Z'"
    )


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.sign(scores[labels, None] - scores[None, ~labels]) + 1) / 2)


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_cluster_inertia_is_close_to_best_of_ten_local_kmeans_runs(
    spark, sample_snapshot
):
    result_df = models.customer_clusters(spark, sample_snapshot)
    rows = np.array(collect_sorted_rows(result_df, *FEATURES, "cluster_id"))
    features = rows[:, :-1]
    labels = rows[:, -1].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(100):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == set(range(6))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[range(len(points)), labels].sum() <= 1.2 * min(
        map(compute_kmeans_inertia, range(10))
    )


def test_customers_with_identical_features_form_one_cluster(spark):
    rows = [
        make_fact(purchase_amount=None),
        make_fact(customer_id="C2", purchase_amount=-5),
    ]
    assert_rows_equal(
        cluster_customers(create_df(spark, FACT_SALES.schema, rows)),
        [("C1", 0, 0, 0, 0), ("C2", 0, 0, 0, 0)],
    )


def test_segment_classifier_beats_majority_baseline_without_label_leakage(
    spark, sample_snapshot
):
    facts_df, customers_df = read_tables(
        spark, sample_snapshot, "fact_sales", "dim_customer"
    )
    result_df = classify_segments(facts_df, customers_df)
    labelled = [
        row for row in collect_records(result_df) if row["customer_segment"] is not None
    ]
    held_out = [row for row in labelled if row["held_out"]]
    correct_count = sum(
        row["predicted_segment"] == row["customer_segment"] for row in held_out
    )
    majority_class_count = max(
        Counter(row["customer_segment"] for row in held_out).values()
    )
    assert 0.15 <= len(held_out) / len(labelled) <= 0.25
    assert correct_count >= majority_class_count + 0.1 * len(held_out)

    is_held_out = F.col("customer_id").isin([row["customer_id"] for row in held_out])
    masked_customers_df = customers_df.withColumn(
        "customer_segment",
        F.when(is_held_out, "other").otherwise(F.col("customer_segment")),
    )
    masked_result_df = classify_segments(facts_df, masked_customers_df)
    assert collect_sorted_rows(
        masked_result_df.drop("customer_segment")
    ) == collect_sorted_rows(result_df.drop("customer_segment"))


@pytest.mark.parametrize("label", [None, "only one"])
def test_segment_classifier_handles_fewer_than_two_classes(spark, label):
    rows = [
        make_fact(customer_id=f"C{index}", customer_segment=label) for index in range(9)
    ]
    facts_df, customers_df = (
        create_df(spark, spec.schema, rows) for spec in (FACT_SALES, DIM_CUSTOMER)
    )
    assert (
        collect_sorted_rows(
            classify_segments(facts_df, customers_df), "predicted_segment"
        )
        == [(label,)] * 9
    )


def test_repeat_purchase_model_meets_auc_and_calibration_bounds_without_leakage(
    spark, sample_snapshot
):
    result_df = models.repeat_purchase_model(spark, sample_snapshot)
    _, expected = run_duckdb_query(
        """SELECT customer_id, DATE '2025-10-01' - max(day) FILTER (day <= '2025-10-01') AS recency,
            bool_or(day BETWEEN '2025-10-02' AND '2025-11-30')
        FROM (SELECT *, (purchase_date AT TIME ZONE 'UTC')::DATE AS day FROM fact_sales)
        GROUP BY ALL HAVING recency IS NOT NULL""",
        sample_snapshot,
    )
    assert_rows_equal(result_df.drop("probability"), expected)
    recency, labels, probabilities = np.array(
        collect_sorted_rows(result_df.drop("customer_id")), dtype=float
    ).T
    assert (
        area_under_roc(probabilities, labels > 0)
        >= area_under_roc(-recency, labels > 0) - 0.03
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.15)

    facts_df = read_table(spark, sample_snapshot, "fact_sales")
    cutoff = models.REPEAT_PURCHASE_CUT
    truncated_result_df = predict_repeat_purchases(
        filter_through_day(facts_df, cutoff), cutoff
    )
    assert dict(
        collect_sorted_rows(truncated_result_df, "customer_id", "probability")
    ) == pytest.approx(
        dict(collect_sorted_rows(result_df, "customer_id", "probability"))
    )


@pytest.mark.parametrize("snapshot_name", ["sample_snapshot", "odd_snapshot"])
def test_recommends_top_unpurchased_products_with_hits_near_popularity_baseline(
    spark, request, snapshot_name
):
    snapshot = request.getfixturevalue(snapshot_name)
    _, purchases = run_duckdb_query(
        """SELECT DISTINCT customer_id, product_id, purchase_date < '2025-11-01 00:00:00Z'
        FROM fact_sales WHERE purchase_date IS NOT NULL""",
        snapshot,
    )
    history = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_before_cutoff in purchases:
        (history if is_before_cutoff else held_out)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *recommendation in collect_sorted_rows(
        models.product_recommendations(spark, snapshot)
    ):
        recommendations[customer].append(recommendation)

    hits = baseline_hits = 0
    for customer, purchased in history.items():
        candidates = [product for product in best_sellers if product not in purchased]
        ranks, products, scores = (
            zip(*recommendations[customer]) if candidates else ((), (), ())
        )
        assert ranks == tuple(range(1, len(candidates[:10]) + 1))
        assert len(set(products)) == len(products) and set(products) <= set(candidates)
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(isfinite, scores)
        )
        hits += len(held_out[customer] & set(products))
        baseline_hits += len(held_out[customer] & set(candidates[:10]))
    assert recommendations.keys() <= history.keys()
    assert hits >= 0.8 * baseline_hits


def test_recommendations_recover_two_preference_groups_from_one_basket_per_customer(
    spark,
):
    rng = Random(1)
    rows = [
        make_fact(customer_id=f"{group}{index}", product_id=f"{group}{product}")
        for group in "ab"
        for index in range(300)
        for product in rng.sample(range(30), 5)
    ]
    result_df = recommend_products(
        create_df(spark, FACT_SALES.schema, rows), before=date(2026, 1, 1)
    )
    group_matches = [
        customer[0] == product[0]
        for customer, product in collect_sorted_rows(
            result_df, "customer_id", "product_id"
        )
    ]
    assert len(group_matches) == 6000 and np.mean(group_matches) > 0.95


def test_forecast_beats_flat_baseline_without_leakage(spark, sample_snapshot):
    result_df = models.category_demand_forecast(spark, sample_snapshot)
    actual, baseline, forecast = np.array(
        collect_sorted_rows(result_df, "actual", "baseline", "forecast")
    ).T
    assert forecast.min() >= 0
    assert np.abs(forecast - actual).sum() <= 0.9 * np.abs(baseline - actual).sum()

    facts_df, products_df = read_tables(
        spark, sample_snapshot, "fact_sales", "dim_product"
    )
    truncated_result_df = forecast_demand(
        filter_through_day(facts_df, models.FORECAST_CUT),
        products_df,
        models.FORECAST_CUT,
    )
    assert_rows_equal(
        truncated_result_df.drop("actual"),
        collect_sorted_rows(result_df.drop("actual")),
    )


def test_forecast_covers_full_horizon_for_every_category_with_history(
    spark, odd_snapshot
):
    _, expected = run_duckdb_query(
        """WITH sales AS (
            SELECT product_category, (purchase_date AT TIME ZONE 'UTC')::DATE AS day
            FROM fact_sales LEFT JOIN dim_product USING (product_id))
        SELECT product_category, sale_date, count(*) FILTER (day = sale_date),
            count(*) FILTER (day BETWEEN '2025-10-06' AND '2025-11-02') / 28
        FROM (SELECT *, DATE '2025-11-03' + unnest(range(28))::INT AS sale_date FROM sales)
        GROUP BY ALL HAVING min(day) <= '2025-11-02'""",
        odd_snapshot,
    )
    result_df = models.category_demand_forecast(spark, odd_snapshot)
    assert_rows_equal(result_df.drop("forecast"), expected)
    assert all(
        isfinite(value) and value >= 0
        for (value,) in collect_sorted_rows(result_df, "forecast")
    )


def test_causal_uplift_recovers_simulated_effects_despite_confounding(spark):
    """Discounts increase toy transactions by 50% and add one unit per sale; books are unaffected.

    Expensive products are discounted more often, which biases a naive comparison in both categories.
    """
    rng, rows, true_uplift = Random(5), [], Counter()
    for product in range(60):
        category = ("Toys", "Books")[product % 2]
        price = (5, 50)[product < 30]
        for week in range(24):
            is_discounted = rng.random() < (0.5 if price > 5 else 0.15)
            has_effect = is_discounted and category == "Toys"
            baseline_sales = 8 + 4 * (week // 12)
            true_uplift[category] += has_effect * baseline_sales // 2
            rows += (baseline_sales + has_effect * baseline_sales // 2) * [
                make_fact(
                    product_id=f"P{product}",
                    product_category=category,
                    purchase_date=str(date(2025, 1, 6) + timedelta(weeks=week)),
                    discount_pct=10 * is_discounted,
                    quantity=1 + has_effect,
                    purchase_amount=price * (1 + has_effect),
                )
            ]
    facts_df, products_df, customers_df = (
        create_df(spark, spec.schema, rows)
        for spec in (FACT_SALES, DIM_PRODUCT, DIM_CUSTOMER)
    )
    result = collect_records(
        estimate_uplift_from_sales(
            facts_df, products_df.distinct(), customers_df.distinct()
        )
    )
    toys, books = (
        {row["product_category"]: row for row in result}[c] for c in ("Toys", "Books")
    )
    assert toys["extra_transactions"] == pytest.approx(true_uplift["Toys"], rel=0.2)
    assert toys["units_per_sale_effect"] == pytest.approx(1)
    assert books["naive_revenue_gap"] > 10
    assert (books["extra_transactions"], books["extra_revenue"]) == pytest.approx(
        (0, 0), abs=1e-6
    )
