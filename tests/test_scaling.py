"""Test that partition sizes stay bounded as data grows and that plans avoid unnecessary shuffles."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, spark_partition_id, struct, xxhash64

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    get_reference_sql,
)
from tests.plans import (
    assert_lines_are_repartitioned,
    get_query_plan,
    recorded_plans,
    get_shuffle_keys,
)
from tillbook.cleaning.sales import reconcile
from tillbook.discovery import find_queries
from tillbook.models import recommendations
from tillbook.operators import shares
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.plans import analyst_batch
from tillbook.retail import BOOKING_COLUMNS, LINE_KEY
from tillbook.sources.scratch import materialize
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_extract, read_loads
from tillbook.warehouse import facts, star

QUERIES = find_queries()


def generate_purchases(spark, num_rows):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id DIV 4 AS invoice_id",
        "date_add(DATE'2015-01-01', int(pmod(xxhash64(id DIV 6), 270))) AS invoice_date",
        "id DIV 4 % 50 AS customer_id",
        "id DIV 4 % 10 * 6 + pmod(xxhash64(id), 6) AS product_id",
        "1L AS quantity",
    )


@pytest.mark.parametrize("deal", [shares.spread, shares.spread_in_order])
def test_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, deal
):
    monkeypatch.setattr(shares, "SHARE_BYTES", 8_000)
    for factor in (1, 4):
        num_rows = 2_000 * factor * spark.sparkContext.defaultParallelism
        path = f"{tmp_path}/times {factor}"
        spark.range(num_rows, numPartitions=1).select(
            xxhash64("id").alias("key")
        ).write.parquet(path)
        repartitioned_df = deal(spark.read.parquet(path), "key")
        sizes = [
            size
            for _, size in repartitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(sizes) == num_rows and max(sizes) < 1_500


@pytest.mark.parametrize("min_count", [1, 3])
def test_frequent_pairs_returns_total_and_flagged_counts(spark, min_count):
    rng = random.Random(min_count)
    sizes = [60, 45, 30, 30, *range(1, 14)] + [3] * 60
    baskets = [
        {item: rng.random() < 0.7 for item in rng.sample(range(60), n)} for n in sizes
    ]
    pair_counts, flagged_counts = Counter(), Counter()
    for basket in baskets:
        for a, b in combinations(sorted(basket), 2):
            pair_counts[a, b] += 1
            flagged_counts[a, b] += basket[a] and basket[b]
    rows = [
        (basket_id, *entry)
        for basket_id, basket in enumerate(baskets)
        for entry in basket.items()
    ]
    basket_items = spark.createDataFrame(rows, "basket long, item long, early boolean")
    expected = [
        (*pair, n, flagged_counts[pair])
        for pair, n in pair_counts.items()
        if n >= min_count
    ]
    assert_rows_equal(
        find_frequent_pairs(basket_items, min_count, 4, marks=["early"]), expected
    )


def test_subset_association_rules_match_rules_mined_separately(spark):
    purchases = generate_purchases(spark, 2_000)
    subset_filter = month("invoice_date") < 6
    subset_rules = recommendations.mine_association_rules(
        purchases.filter(subset_filter)
    )
    combined_rules = recommendations.mine_association_rules(
        purchases, subset=subset_filter
    )
    assert not subset_rules.isEmpty()
    assert_dataframes_equal(
        combined_rules.filter("of_subset").drop("of_subset"), subset_rules
    )


def test_recommend_counts_pairs_once_and_does_not_shuffle_candidates(spark):
    with recorded_plans() as plans:
        final_plan = get_query_plan(
            recommendations.recommend(generate_purchases(spark, 400))
        )
    assert sum(("a", "b") in get_shuffle_keys(plan) for plan in plans) == 1
    assert [keys for keys in get_shuffle_keys(final_plan) if "customer_id" in keys] == [
        ("customer_id",)
    ]


def test_cube_materializes_sales_without_shuffling_by_category(spark, awkward_dir):
    with recorded_plans() as plans:
        QUERIES["analytics.revenue_cube"](spark, awkward_dir)
    (write_plan,) = plans
    assert not any("category" in keys for keys in get_shuffle_keys(write_plan))


@pytest.mark.parametrize("bulk_rows, keys", [(10**6, ("invoice_id",)), (1, LINE_KEY)])
def test_batch_shuffles_each_fact_table_once(
    spark, awkward_dir, monkeypatch, bulk_rows, keys
):
    monkeypatch.setattr(analyst_batch, "BULK_INVOICE_ROWS", bulk_rows)
    monkeypatch.setattr(analyst_batch, "share_count", lambda df: 3)
    query = QUERIES["plans.clean_analyse_export"]
    with recorded_plans() as plans:
        totals = query(spark, awkward_dir)
    shuffles = [
        shuffle_keys for plan in plans for shuffle_keys in get_shuffle_keys(plan)
    ]
    assert [
        shuffle_keys for shuffle_keys in shuffles if shuffle_keys[0] == "invoice_id"
    ] == [keys, keys]
    assert_matches_sql(totals, get_reference_sql(query), awkward_dir)


def test_load_lines_are_repartitioned_before_aggregation(spark, awkward_dir):
    loads = read_loads(spark, awkward_dir)
    versions = facts.build_purchase_versions(
        loads.purchases
    ), facts.build_invoice_versions(loads.invoices)
    for lines in (*versions, reconcile(*versions)):
        assert_lines_are_repartitioned([get_query_plan(lines)])


def test_star_change_detection_repartitions_lines(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(shares, "SHARE_BYTES", 500)
    extra_columns = {
        name: lit(1) for name in ("line_total", "customer_type", "category")
    }
    lines = read_extract(spark, awkward_dir).purchases.withColumns(extra_columns)
    assert re.search(
        "invoice_id.*REPARTITION_BY_NUM",
        get_query_plan(star.get_changed_lines(lines, lines)),
    )


def test_merge_sizes_range_partitions_by_data_volume(
    spark, awkward_dir, tmp_path, monkeypatch
):
    batch = materialize(
        facts.build_invoice_versions(read_loads(spark, awkward_dir).invoices)
    )
    monkeypatch.setattr(shares, "SHARE_BYTES", 500)
    with recorded_plans() as plans:
        facts.merge_invoices(TableStore(spark, tmp_path), batch)
    (write_plan,) = plans
    assert re.search("rangepartitioning.*REPARTITION_BY_NUM", write_plan)


def test_warehouse_test_report_repartitions_lines_before_counting(spark, awkward_dir):
    with recorded_plans() as plans:
        QUERIES["warehouse.warehouse_test_report"](spark, awkward_dir, runs=1)
    assert_lines_are_repartitioned(plans)


@pytest.mark.parametrize(
    "name",
    [
        "cleaning.fact_unified",
        "cleaning.clean_sales",
        "drilldowns.lines_with_booking",
        "drilldowns.sales_with_category",
        "models.invoice_anomaly_scores",
        "cleaning.clean_purchases",
        "drilldowns.monthly_activity",
        "drilldowns.purchases_of_unlisted_customers",
        "drilldowns.wholesale_purchases",
        "warehouse.purchases_incremental_merge",
        "deliveries.purchases_under_source_headers",
        "analytics.returns_matching",
    ],
)
def test_lines_are_repartitioned_before_aggregation(spark, awkward_dir, name):
    with recorded_plans() as plans:
        plans.append(get_query_plan(QUERIES[name](spark, awkward_dir)))
    assert_lines_are_repartitioned(plans)


def test_invoice_lines_are_aggregated_without_sorting(spark, awkward_dir):
    with recorded_plans() as plans:
        scores = QUERIES["models.invoice_anomaly_scores"](spark, awkward_dir)
    (aggregation_plan,) = (
        plan for plan in plans if ("invoice_id",) in get_shuffle_keys(plan)
    )
    assert "Sort [invoice_id" not in aggregation_plan

    lines = QUERIES["cleaning.fact_unified"](spark, awkward_dir)
    latest_customer = F.max(struct(*BOOKING_COLUMNS))["customer_id"].alias(
        "customer_id"
    )
    assert_dataframes_equal(
        scores.select("invoice_id", "customer_id"),
        lines.groupBy("invoice_id").agg(latest_customer),
    )
