"""Tests for model accuracy on held-out data, data leakage, and edge-case or missing input."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tests.compare import assert_rows_equal, database, collect_rows
from tests.datasets import add_row_numbers, write_tables
from tillbook.cleaning.queries import clean_customers, clean_sales
from tillbook.functions.dates import shift_month
from tillbook.models import customers, products, queries, recommendations
from tillbook.plain_sql import build_statement
from tillbook.sources.tables import SCHEMAS, read_table

CUTOFF = date(2015, 10, 1)
SALES_SQL = f"({build_statement('cleaning', 'clean_sales')})"
PURCHASES_SQL = """(FROM raw_purchases
             WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0)"""


def fetch_rows(data_dir, sql):
    return database(data_dir).sql(sql).fetchall()


def auc(scores, labels):
    """Return the ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    ranks, n_positive = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )


def assert_same_predictions(left_df, right_df):
    """Compare predictions with a tolerance, since floating-point sums depend on task completion order."""
    left_rows = sorted(collect_rows(left_df))
    right_rows = sorted(collect_rows(right_df))
    assert [row[:-1] for row in left_rows] == [row[:-1] for row in right_rows]
    assert [row[-1] for row in left_rows] == pytest.approx(
        [row[-1] for row in right_rows], abs=1e-6
    )


def test_segments_cover_every_buyer(spark, data_dir):
    result_df = queries.customer_segments(spark, data_dir)
    rfm_sql = build_statement("analytics", "customer_rfm_scores")
    assert_rows_equal(
        result_df.drop("segment"), [row[:4] for row in fetch_rows(data_dir, rfm_sql)]
    )
    assert {row[-1] for row in collect_rows(result_df)} in (set(), set(range(5)))


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    pdf = queries.customer_segments(spark, sample_dir).toPandas()
    features = np.log1p(
        pdf[["recency_days", "invoice_count", "revenue"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.45 * (features**2).to_numpy().sum()
    )
    assert list(centroids[:, -1]) == sorted(centroids[:, -1])


def test_segments_separate_outliers_from_identical_buyers(spark):
    sales_df = spark.range(5000).select(
        *(col("id").alias(name) for name in ("invoice_id", "customer_id", "quantity")),
        lit(CUTOFF).alias("invoice_date"),
        F.pow(10, least("id", lit(4))).cast("decimal(38,4)").alias("line_total"),
    )
    segment_sizes_df = customers.segment_customers(sales_df).groupBy("segment").count()
    assert_rows_equal(segment_sizes_df, [(0, 1), (1, 1), (2, 1), (3, 1), (4, 4996)])


def test_type_scores_cover_every_buyer(spark, data_dir):
    result_df = queries.customer_type_classifier(spark, data_dir)
    labels_sql = f"""SELECT DISTINCT customer_id,
                       if(customer_type IN ('private', 'wholesaler'), customer_type, NULL)
                FROM {SALES_SQL} LEFT JOIN ({build_statement("cleaning", "clean_customers")})
                USING (customer_id)"""
    assert_rows_equal(
        result_df.select("customer_id", "known_type"), fetch_rows(data_dir, labels_sql)
    )
    for *_, score, predicted_type in collect_rows(result_df):
        assert 0 <= score <= 1 and predicted_type == (
            "wholesaler" if score >= 0.5 else "private"
        )


def test_type_scores_meet_auc_threshold(spark, sample_dir):
    pdf = queries.customer_type_classifier(spark, sample_dir).toPandas().dropna()
    assert auc(pdf.wholesaler_score, pdf.known_type == "wholesaler") >= 0.85


def test_type_score_has_no_label_leakage(spark, small_dir):
    sales_df = clean_sales(spark, small_dir)
    customers_df = clean_customers(spark, small_dir)
    target_id = (
        sales_df.join(customers_df, "customer_id").agg(F.max("customer_id")).first()[0]
    )
    is_target = col("customer_id") == target_id

    def score_with_label(label):
        relabelled_type = when(is_target, label).otherwise(col("customer_type"))
        scores_df = customers.classify_customer_types(
            sales_df, customers_df.withColumn("customer_type", relabelled_type)
        )
        return scores_df.where(is_target).select("customer_id", "wholesaler_score")

    assert_same_predictions(score_with_label("private"), score_with_label("wholesaler"))


def test_repeat_purchase_covers_every_past_buyer(spark, data_dir):
    result_df = queries.repeat_purchase_model(spark, data_dir)
    outcomes_sql = f"""SELECT customer_id, max(invoice_date) FILTER (invoice_date < '{CUTOFF}') AS last,
                          bool_or(invoice_date BETWEEN '{CUTOFF}' AND '2015-12-31')
                   FROM {PURCHASES_SQL} GROUP BY 1 HAVING last IS NOT NULL"""
    assert_rows_equal(result_df.drop("probability"), fetch_rows(data_dir, outcomes_sql))
    assert all(0 <= row[-1] <= 1 for row in collect_rows(result_df))


def test_repeat_purchase_beats_constant_baseline(spark, sample_dir):
    pdf = queries.repeat_purchase_model(spark, sample_dir).toPandas()
    assert auc(pdf.probability, pdf.bought_again) >= 0.8
    assert ((pdf.probability - pdf.bought_again) ** 2).mean() < pdf.bought_again.var(
        ddof=0
    )


def test_recommendations_are_complete_ranked_lists(spark, data_dir):
    train_sql = (
        f"{PURCHASES_SQL} WHERE product_id IS NOT NULL AND invoice_date < '{CUTOFF}'"
    )
    train_pairs = fetch_rows(
        data_dir, f"SELECT DISTINCT customer_id, product_id FROM {train_sql}"
    )
    sold_products = {product for _, product in train_pairs}
    recs_by_customer = defaultdict(list)
    for customer, *rec in sorted(
        collect_rows(queries.product_recommendations(spark, data_dir))
    ):
        recs_by_customer[customer].append(rec)
    assert set(recs_by_customer) == {customer for customer, _ in train_pairs}
    for recs in recs_by_customer.values():
        ranks, product_ids, scores = map(list, zip(*recs))
        assert ranks == list(range(1, min(10, len(sold_products)) + 1))
        assert len(set(product_ids) & sold_products) == len(ranks)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_are_personalized_and_match_or_beat_popularity_baseline(
    spark, sample_dir
):
    pairs_sql = f"SELECT DISTINCT customer_id, product_id FROM {PURCHASES_SQL} WHERE product_id IS NOT NULL"
    train_pairs = fetch_rows(sample_dir, f"{pairs_sql} AND invoice_date < '{CUTOFF}'")
    holdout_pairs = set(
        fetch_rows(sample_dir, f"{pairs_sql} AND invoice_date >= '{CUTOFF}'")
    )
    best_sellers = [
        product for product, _ in Counter(p for _, p in train_pairs).most_common(10)
    ]
    recs_by_customer = defaultdict(set)
    for customer, _, product, _ in collect_rows(
        queries.product_recommendations(spark, sample_dir)
    ):
        recs_by_customer[customer].add(product)
    hits = sum(
        (customer, p) in holdout_pairs
        for customer, recs in recs_by_customer.items()
        for p in recs
    )
    assert hits >= sum(
        (customer, p) in holdout_pairs
        for customer in recs_by_customer
        for p in best_sellers
    )
    assert (
        max(Counter(map(frozenset, recs_by_customer.values())).values())
        <= len(recs_by_customer) / 2
    )


def test_niche_product_is_recommended_to_buyers_of_complementary_product(spark):
    """All customers buy from 20 common products; a few also buy a lamp, followed by its bulbs."""
    lamp = 100
    bulb = 101
    rng = np.random.default_rng(0)
    rows = []
    for customer in range(300):
        for month in (2, 5, 8):
            basket = rng.choice(20, 2, replace=False).tolist()
            if customer < 16:
                basket += {2: [lamp] + [bulb] * (customer < 8), 5: [], 8: [bulb]}[month]
            elif (customer, month) == (16, 8):
                basket.append(lamp)
            rows += [
                (customer * 10 + month, date(2015, month, 1), customer, p, 1)
                for p in basket
            ]
    recs_df = recommendations.recommend(
        spark.createDataFrame(rows, SCHEMAS["raw_purchases"])
    )
    recipient_ids = {
        row[0] for row in collect_rows(recs_df.where(col("product_id") == bulb))
    }
    assert 16 in recipient_ids and recipient_ids <= set(range(17))


def test_categories_are_predicted_for_every_named_product(spark, data_dir):
    result_df = queries.product_category_classifier(spark, data_dir)
    named_products = fetch_rows(
        data_dir,
        f"""SELECT product_id, category FROM ({build_statement("cleaning", "clean_products")})
            WHERE product_id IS NOT NULL AND item IS NOT NULL""",
    )
    assert_rows_equal(result_df.drop("predicted_category"), named_products)
    assert {row[-1] for row in collect_rows(result_df)} <= {
        category for _, category in named_products
    } - {None}


def test_category_predictions_meet_accuracy_threshold(spark, sample_dir):
    pdf = queries.product_category_classifier(spark, sample_dir).toPandas().dropna()
    assert (pdf.category == pdf.predicted_category).mean() >= 0.7


def test_category_prediction_has_no_label_leakage(spark):
    def predict_categories(*rows):
        products_df = spark.createDataFrame(
            rows, "product_id bigint, item string, category string"
        )
        return products.classify_categories(products_df).drop("category")

    toys = [(1, "Red ДЗИҐА", "Toys"), (2, "blue дзиґа", "Toys"), (3, "Дзиґа!", None)]
    other_products = [
        (4, "Kettle", "Kitchen"),
        *((n, "Green tea", "Drinks") for n in (5, 6, 7)),
    ]
    expected = [(n, "Toys" if n <= 3 else "Drinks") for n in range(1, 8)]
    assert_rows_equal(predict_categories(*toys, *other_products), expected)
    assert_rows_equal(
        predict_categories((1, "Mug", "Kitchen"), (2, "", None)),
        [(1, None), (2, "Kitchen")],
    )


def test_forecast_covers_every_product_sold_before_cutoff(spark, data_dir):
    result_df = queries.product_demand_forecast(spark, data_dir)
    units_sql = f"""
        SELECT product_id, month, sum(if(date_trunc('month', invoice_date) = month, quantity, 0)),
               sum(if(date_trunc('month', invoice_date) = '2015-09-01', quantity, 0))
        FROM (SELECT *, unnest(['2015-10-01', '2015-11-01', '2015-12-01']::DATE[]) AS month
              FROM {SALES_SQL} WHERE quantity > 0)
        GROUP BY 1, 2 HAVING min(invoice_date) < '{CUTOFF}'"""
    assert_rows_equal(result_df.drop("forecast_units"), fetch_rows(data_dir, units_sql))
    assert all(0 <= row[-1] < float("inf") for row in collect_rows(result_df))


def test_forecast_beats_naive_baseline(spark, sample_dir):
    pdf = queries.product_demand_forecast(spark, sample_dir).toPandas()
    errors = pdf[["forecast_units", "naive_units"]].sub(pdf.actual_units, axis=0).abs()
    assert errors.forecast_units.sum() < errors.naive_units.sum()
    inlier_errors = errors[errors.naive_units < 1e6]
    assert inlier_errors.forecast_units.sum() < 0.9 * inlier_errors.naive_units.sum()


def test_forecast_tracks_seasonality_and_level_shifts_but_ignores_outliers(spark):
    steady_history = dict.fromkeys(range(-21, 0), 40)
    histories = {
        "seasonal": dict.fromkeys(range(-12, -9), 5000),
        "rising": {-20: 1, **dict.fromkeys(range(-4, 0), 1000)},
        "steady": steady_history,
        "huge": dict.fromkeys(steady_history, 10**6),
        "freak": steady_history | {-11: 10**9, -1: 10**9},
        "dropped": dict.fromkeys(range(-21, -7), 300),
    }
    rows = [
        (name, shift_month(CUTOFF, month_offset), units)
        for name, history in histories.items()
        for month_offset, units in history.items()
    ]
    sales_df = spark.createDataFrame(
        rows, "product_id string, invoice_date date, quantity bigint"
    )
    expected = dict(zip(histories, [5000, 1000, 40, 10**6, 40, 0]))
    for name, *_, forecast in collect_rows(products.forecast_demand(sales_df)):
        assert forecast == pytest.approx(expected[name], rel=0.01)


@pytest.mark.parametrize(
    "model, columns",
    [
        (customers.predict_repeat_purchase, ["customer_id", "probability"]),
        (recommendations.recommend, ["customer_id", "place", "score"]),
        (products.forecast_demand, ["product_id", "forecast_month", "forecast_units"]),
    ],
)
def test_predictions_ignore_data_after_cutoff(spark, small_dir, model, columns):
    full_df = read_table(spark, small_dir, "raw_purchases").dropna()
    train_df = full_df.where(col("invoice_date") < CUTOFF)
    assert_same_predictions(
        model(full_df).select(columns), model(train_df).select(columns)
    )


def test_anomaly_ranks_cover_every_invoice(spark, data_dir):
    pdf = queries.invoice_anomaly_scores(spark, data_dir).toPandas()
    invoices_sql = f"SELECT DISTINCT invoice_id FROM ({build_statement('cleaning', 'fact_unified')})"
    assert sorted(pdf.invoice_id) == sorted(
        row[0] for row in fetch_rows(data_dir, invoices_sql)
    )
    assert list(pdf.review_rank) == list(
        pdf.anomaly_score.rank(method="min", ascending=False)
    )


def test_anomaly_scores_depend_on_customer_type(spark, tmp_path):
    """Invoice 0 has a quantity that is anomalous for its private buyer but normal for the wholesaler."""
    orders = [(n, n % 2, 500 if n % 2 or n == 0 else 1) for n in range(200)]
    input_dir = write_tables(
        tmp_path,
        raw_customers=add_row_numbers([(0, "private"), (1, "wholesaler")]),
        raw_products=add_row_numbers([(7, "Mug", "Kitchen", Decimal(2))]),
        raw_purchases=[
            (n, CUTOFF, customer, 7, units) for n, customer, units in orders
        ],
        raw_invoice_items=[(n, 7, units, Decimal(2 * units)) for n, _, units in orders],
    )
    anomalies_df = queries.invoice_anomaly_scores(spark, input_dir).where(
        "anomaly_score > 0"
    )
    assert_rows_equal(
        anomalies_df.select("invoice_id", "main_reason", "review_rank"),
        [(0, "amount", 1)],
    )
