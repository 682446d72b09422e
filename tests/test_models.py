"""Evaluate models against simple baselines on held-out data and check for target leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    make_basket,
    run_duckdb_query,
    make_export_df,
    collect_tuples,
)
from tillhouse import cleaning
from tillhouse.crosscheck import with_cleaned_table_ctes, get_reference_sql
from tillhouse.functions.dates import midnight_literal
from tillhouse.models import (
    anomalies,
    demand,
    linear,
    loyalty,
    payments,
    recommendations,
    usage,
)
from tillhouse.models.queries import CUTOFF, FORECAST_START, HELD_OUT_PRODUCTS
from tillhouse.queries import QUERIES
from tillhouse.shop import Shop

BUYERS_SQL = f"""
    SELECT customer_id, max(created_at) FILTER (day < 0) AS latest,
        count(*) FILTER (day < 0) AS prior_orders,
        count(*) FILTER (day >= 0 AND day < 90) > 0 AS bought_again,
        greatest(sum(total_amount) FILTER (day >= -90 AND day < 0), 0) AS prior_spend,
        greatest(sum(total_amount) FILTER (day >= 0 AND day < 90), 0) AS actual_spend
    FROM (SELECT *, created_at::DATE - DATE '{CUTOFF}' AS day FROM paid_orders)
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING prior_orders > 0 ORDER BY customer_id
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture
def awkward(spark, awkward_exports) -> Shop:
    return Shop(spark, awkward_exports)


def result(spark, query_name: str, folder: str, *sort_columns: str) -> pd.DataFrame:
    pdf = QUERIES[query_name](spark, folder).toArrow().to_pandas()
    return pdf.sort_values(list(sort_columns), ignore_index=True)


def query_ground_truth(sql: str, folder: str) -> pd.DataFrame:
    return run_duckdb_query(with_cleaned_table_ctes(sql), folder).to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("sample", ["awkward", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(
    spark, awkward_exports, data_root, sample
):
    folder = awkward_exports if sample == "awkward" else str(data_root / sample)
    buyers = result(spark, "customer_segments", folder, "customer_id")
    expected_rfm = run_duckdb_query(
        get_reference_sql(QUERIES["customer_rfm"]), folder
    ).select(range(4))
    assert_rows(
        [row[:4] for row in buyers.itertuples(index=False)],
        collect_tuples(expected_rfm),
    )
    features = np.log1p(buyers[["recency_days", "paid_orders", "spend"]].clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(buyers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.35 * (features**2).sum().sum()
    )


def test_repeat_purchase_matches_recency_auc_and_is_calibrated(spark, folder):
    predictions = result(spark, "repeat_purchase_model", folder, "customer_id")
    buyers = query_ground_truth(BUYERS_SQL, folder)
    observed_columns = ["customer_id", "prior_orders", "bought_again"]
    assert predictions[observed_columns].equals(buyers[observed_columns])
    labels = buyers.bought_again
    recency_auc = area_under_curve(buyers.latest, labels)
    assert area_under_curve(predictions.probability, labels) >= recency_auc - 0.02
    assert ((predictions.probability - labels) ** 2).mean() <= 0.7 * labels.var(ddof=0)


def test_value_forecast_beats_prior_period_baseline(spark, folder):
    predictions = result(spark, "customer_value_forecast", folder, "customer_id")
    observed_columns = ["customer_id", "prior_spend", "actual_spend"]
    assert predictions[observed_columns].equals(
        query_ground_truth(BUYERS_SQL, folder)[observed_columns]
    )

    def compute_rmsle(forecast: pd.Series) -> float:
        return np.sqrt(
            ((np.log1p(forecast) - np.log1p(predictions.actual_spend)) ** 2).mean()
        )

    assert compute_rmsle(predictions.predicted_spend) <= 0.95 * compute_rmsle(
        predictions.prior_spend
    )


def test_failure_risk_beats_payment_method_baseline(spark, folder):
    predictions = result(spark, "payment_failure_model", folder, "created_at")
    sql = f"""
        SELECT payment_method, count(*) FILTER (created_at >= '{CUTOFF}') AS held_out,
            avg((payment_status = 'Failed')::INT) FILTER (created_at < '{CUTOFF}') AS rate
        FROM shop_orders WHERE payment_status IN ('Success', 'Failed') GROUP BY ALL"""
    method_stats = query_ground_truth(sql, folder)
    assert len(predictions) == method_stats.held_out.sum()
    failure_rates = predictions.merge(method_stats, how="left").rate.fillna(
        method_stats.rate.mean()
    )
    baseline_auc = area_under_curve(failure_rates, predictions.failed)
    assert (
        area_under_curve(predictions.probability, predictions.failed)
        >= baseline_auc + 0.02
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.failed.mean(), rel=0.2
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, folder
):
    sql = f"""
        SELECT customer_id, product_id, min(created_at) < '{CUTOFF}' AS is_old
        FROM paid_lines SEMI JOIN catalogue USING (product_id)
        WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL ORDER BY product_id"""
    purchases = query_ground_truth(sql, folder)
    train = purchases[purchases.is_old]
    holdout = purchases[~purchases.is_old]
    train_items, holdout_items = (
        pdf.groupby("customer_id").product_id.agg(set) for pdf in (train, holdout)
    )
    buyer_counts = train.groupby("product_id").size()
    popular = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    recommended = result(
        spark, "product_recommendations", folder, "customer_id", "position"
    )
    assert list(recommended.position) == list(range(1, 11)) * len(train_items)
    assert set(recommended.product_id) <= set(popular)
    hits = baseline_hits = 0
    for customer_id, products in (
        recommended.groupby("customer_id").product_id.agg(set).items()
    ):
        purchased, relevant = train_items[customer_id], holdout_items.get(
            customer_id, set()
        )
        assert len(products - purchased) == 10
        best_sellers = [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        hits += bool(relevant & products)
        baseline_hits += bool(relevant.intersection(best_sellers))
    assert hits >= 1.5 * baseline_hits


def test_usage_model_beats_majority_class_baseline(spark, folder):
    predictions = result(spark, "product_usage_fill", folder, "product_id")
    holdout = predictions.dropna(subset="known_usage")
    baseline_accuracy = holdout.known_usage.value_counts(normalize=True).max()
    assert (
        holdout.predicted_usage == holdout.known_usage
    ).mean() >= baseline_accuracy + 0.2


def test_demand_forecast_beats_seasonal_naive_baseline(spark, folder):
    forecast = result(
        spark, "category_demand_forecast", folder, "category", "sales_date"
    )
    sql = """SELECT category, created_at::DATE AS day, sum(quantity)::BIGINT AS units
        FROM paid_lines JOIN catalogue USING (product_id) WHERE quantity > 0 GROUP BY ALL"""
    units_sold = {
        (category, day): units
        for category, day, units in query_ground_truth(sql, folder).values
    }
    forecast_keys = list(zip(forecast.category, forecast.sales_date))
    assert list(forecast.actual_units) == [
        units_sold.get(key, 0) for key in forecast_keys
    ]
    assert (forecast.groupby("category").size() == 28).all()
    last_week_units = [
        units_sold.get(
            (category, FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)),
            0,
        )
        for category, day in forecast_keys
    ]
    absolute_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert (
        absolute_error <= 0.95 * (forecast.actual_units - last_week_units).abs().sum()
    )


@pytest.mark.parametrize(
    "model, prediction",
    [
        (loyalty.repeat_purchase, "probability"),
        (loyalty.value_forecast, "predicted_spend"),
    ],
)
def test_loyalty_models_ignore_orders_on_or_after_cutoff(awkward, model, prediction):
    pre_cutoff_df = awkward.orders.where(f"created_at < {midnight_literal(CUTOFF)}")
    full_predictions, pre_cutoff_predictions = (
        collect_tuples(model(orders_df, CUTOFF).select("customer_id", prediction))
        for orders_df in (awkward.orders, pre_cutoff_df)
    )
    assert_rows(full_predictions, pre_cutoff_predictions)
    assert all(0 <= value < float("inf") for _, value in full_predictions)


def test_failure_risk_ignores_held_out_statuses_and_later_orders(awkward):
    horizon_filter = f"created_at < {midnight_literal(CUTOFF + timedelta(30))}"
    flipped_status = f"""CASE WHEN created_at < {midnight_literal(CUTOFF)} THEN payment_status
        WHEN payment_status = 'Success' THEN 'Failed'
        WHEN payment_status = 'Failed' THEN 'Success' END"""
    modified_df = awkward.orders.where(horizon_filter).withColumn(
        "payment_status", F.expr(flipped_status)
    )
    expected_df = (
        payments.predict_failure_risk(awkward.orders, CUTOFF)
        .where(horizon_filter)
        .drop("failed")
    )
    assert_rows(
        payments.predict_failure_risk(modified_df, CUTOFF).drop("failed"), expected_df
    )
    assert expected_df.where("(probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()


def test_demand_forecast_ignores_sales_in_forecast_window(awkward):
    history_df = awkward.lines.where(f"created_at < {midnight_literal(FORECAST_START)}")
    full_forecast_df, history_forecast_df = (
        demand.forecast_demand(awkward.products, lines_df, FORECAST_START).drop(
            "actual_units"
        )
        for lines_df in (awkward.lines, history_df)
    )
    assert_rows(full_forecast_df, history_forecast_df)
    assert full_forecast_df.where("(forecast_units >= 0) IS NOT TRUE").isEmpty()


def test_seasonality_and_training_data_include_oldest_orders(spark):
    def make_order(days_ago: int, quantity: int) -> dict:
        return {
            "customer_id": "1",
            "created_at": f"{CUTOFF - timedelta(days_ago)}T12:00:00Z",
            "payment_status": "Success",
            "product_metadata": make_basket((1, quantity, 5)),
        }

    raw_df = make_export_df(
        spark,
        "raw_transactions",
        [make_order(1001, 500), make_order(901, 1), make_order(3, 1)],
    )
    catalogue_df = make_export_df(
        spark, "raw_product", [{"id": "1", "masterCategory": "Hats"}]
    )
    lines_df = cleaning.order_lines(raw_df)
    products_df = cleaning.clean_products(catalogue_df)
    forecast_df = demand.forecast_demand(products_df, lines_df, CUTOFF, days=7)
    assert forecast_df.orderBy(F.desc("forecast_units")).first().sales_date == CUTOFF
    histories_df = loyalty.build_buyer_histories(
        cleaning.cast_orders(raw_df), CUTOFF, 90
    )
    expected_labels = [(origin, origin in (-11, -1)) for origin in range(-11, 1)]
    assert_rows(histories_df.select("origin", "bought_again"), expected_labels)


def test_usage_model_ignores_held_out_labels(awkward):
    masked_usage = F.expr(f"if({HELD_OUT_PRODUCTS}, '?', usage)")
    masked_df = awkward.products.withColumn("usage", masked_usage)
    predictions_df, masked_predictions_df = (
        usage.fill_usage(products_df, HELD_OUT_PRODUCTS).drop("known_usage")
        for products_df in (awkward.products, masked_df)
    )
    assert_rows(predictions_df, masked_predictions_df)
    assert predictions_df.where("predicted_usage IS NULL").isEmpty()


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    def make_order(
        customer_id: str, product_ids, order_date: str = "2025-01-01"
    ) -> dict:
        return {
            "customer_id": customer_id,
            "created_at": f"{order_date}T00:00:00Z",
            "payment_status": "Success",
            "product_metadata": make_basket(
                *((product_id, 1, 1) for product_id in product_ids)
            ),
        }

    orders = [
        make_order("1", range(2500)),
        make_order("2", [2600, 2601, 9999]),
        make_order("2", [2602], CUTOFF),
    ]
    products_df = make_export_df(
        spark, "raw_product", [(str(product_id),) for product_id in range(2700)]
    )
    recommended_df = recommendations.recommend(
        cleaning.clean_products(products_df),
        cleaning.order_lines(make_export_df(spark, "raw_transactions", orders)),
        CUTOFF,
        count=3,
    )
    assert_rows(
        recommended_df, [(1, 1, 2600), (1, 2, 2601), (2, 1, 0), (2, 2, 1), (2, 3, 2)]
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    def make_order(customer_id: int, index: int) -> dict:
        return {
            "booking_id": "ordinary",
            "customer_id": str(customer_id),
            "created_at": f"2025-01-01T{(22 + index % 4) % 24:02}:00:00Z",
            "total_amount": str(10**customer_id * (10 + index % 3)),
            "product_metadata": make_basket((1, 1 + index % 2, 5)),
            "shipment_location_lat": str(0.01 * (index % 5)),
            "shipment_location_long": "0",
        }

    overrides = {
        "amount": {"total_amount": "10000000"},
        "basket": {"product_metadata": make_basket((1, 80, 5))},
        "hour": {"created_at": "2025-01-01T11:30:00Z"},
        "destination": {"shipment_location_lat": "60"},
    }
    orders = [
        make_order(customer_id, index)
        for customer_id in (1, 2, 3)
        for index in range(40)
    ]
    orders += [
        make_order(1, 0) | override | {"booking_id": reason}
        for reason, override in overrides.items()
    ]
    home_location = {"home_location_lat": "0", "home_location_long": "0"}
    accounts = [
        {"customer_id": str(customer_id), **home_location}
        for customer_id in (1, 1, 2, 3)
    ]
    scores_df = anomalies.compute_anomaly_scores(
        cleaning.cast_accounts(make_export_df(spark, "raw_customer", accounts)),
        cleaning.cast_orders(make_export_df(spark, "raw_transactions", [*orders, {}])),
    )
    assert scores_df.where("anomaly_score >= 0").count() == len(orders) + 1
    top_anomalies_df = (
        scores_df.orderBy(F.desc("anomaly_score"))
        .limit(4)
        .select("booking_id", "main_reason")
    )
    assert_rows(top_anomalies_df, [(reason, reason) for reason in overrides])


def test_each_edge_case_order_has_one_finite_anomaly_score(awkward):
    scores_df = anomalies.compute_anomaly_scores(awkward.accounts, awkward.orders)
    finite_df = scores_df.where("anomaly_score >= 0 AND anomaly_score < double('inf')")
    assert_rows(
        finite_df.select(scores_df.columns[:4]),
        awkward.orders.select(scores_df.columns[:4]),
    )


def test_linear_models_handle_degenerate_training_data(spark):
    train_df = spark.range(1000).selectExpr("id / 100 AS x", "3 * id / 100 - 2 AS y")

    def evaluate_at_one(expression: str) -> float:
        return train_df.where("x = 1").selectExpr(expression).first()[0]

    assert evaluate_at_one(linear.fit(train_df, ["7", "x"], "y")) == pytest.approx(
        1, abs=0.01
    )
    assert evaluate_at_one(linear.fit(train_df, ["x"], "true", logistic=True)) == 1
    assert evaluate_at_one(linear.fit(train_df.where("false"), ["x"], "y")) == 0


@pytest.mark.parametrize("newton_steps", [linear.NEWTON_STEPS, 1])
def test_logistic_fit_is_accurate_with_large_sample_weights(
    spark, monkeypatch, newton_steps
):
    monkeypatch.setattr(linear, "NEWTON_STEPS", newton_steps)
    train_df = spark.range(40).selectExpr(
        "id / 10 AS x",
        "1 / (1 + exp(4 - id / 10)) AS chance",
        "explode(array(true, false)) AS y",
    )
    weight_expr = "1e10 * if(y, chance, 1 - chance)"
    prediction_expr = linear.fit(train_df, ["x"], "y", weight_expr, logistic=True)
    assert (
        train_df.selectExpr(f"max(abs({prediction_expr} - chance))").first()[0] < 0.001
    )
