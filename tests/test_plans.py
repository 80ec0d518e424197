"""Tests that physical query plans scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tests.faults import settings
from tillbook.analytics import queries as analytics
from tillbook.cleaning import queries as cleaning
from tillbook.drilldowns.customers import mid_sized_buyers
from tillbook.operators.joins import join_dimension
from tillbook.quality import queries as quality
from tillbook.warehouse import queries as warehouse

# Cluster-like Spark configuration, scaled down for test data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def final_plan(spark, capsys):
    def execute_and_explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


def find_table_scans(table_name, plan):
    return re.findall(rf"FileScan parquet .*/{table_name}.*", plan)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_invoices,
        cleaning.fact_unified,
        quality.dq_price_extremes,
        mid_sized_buyers,
        analytics.top_buyers_every_month,
        analytics.month_share_of_year,
        analytics.cumulative_new_customers,
        analytics.year_over_year_by_month,
        analytics.top_decile_products,
        analytics.cohort_retention,
        analytics.customers_under_spend,
        analytics.pareto_products,
        analytics.pareto_by_category,
        analytics.rolling_active_customers,
        analytics.revenue_bridge,
        analytics.second_purchase_curve,
    ],
)
def test_facts_are_scanned_once_without_broadcasts_cross_joins_or_udfs(
    spark, small_dir, final_plan, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(query(spark, small_dir))
    assert not re.search("Broadcast|Cartesian|Python", plan)
    assert (
        max(
            len(find_table_scans(table, plan))
            for table in ("raw_purchases", "raw_invoice_items")
        )
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, final_plan):
    (scan,) = find_table_scans(
        "raw_purchases", final_plan(analytics.top_buyers_in_month(spark, small_dir))
    )
    assert "GreaterThanOrEqual(invoice_date,2015-12-01)" in scan
    (scan,) = find_table_scans(
        "raw_products", final_plan(cleaning.clean_invoices(spark, small_dir))
    )
    assert scan.endswith("struct<row_no:bigint,product_id:bigint,price:decimal(18,4)>")


@pytest.mark.parametrize("query", [cleaning.clean_sales, cleaning.clean_purchases])
def test_purchase_deduplication_avoids_sort(spark, small_dir, final_plan, query):
    assert "Sort" not in final_plan(query(spark, small_dir))


def test_top_customer_ids_are_pushed_down_to_customer_scan(
    spark, small_dir, final_plan
):
    plan = final_plan(analytics.top_customers_by_avg_check(spark, small_dir))
    (scan,) = find_table_scans("raw_customers", plan)
    assert "In(customer_id" in scan


def test_star_mart_year_filter_prunes_partitions(spark, small_dir, final_plan):
    single_year_df = warehouse.star_mart(spark, small_dir).filter("year = 2015")
    (scan,) = find_table_scans("fact_lines", final_plan(single_year_df))
    assert "year=2015" in scan and "year=2014" not in scan


def skewed_tables(spark):
    """Return a fact table with a third of its rows on one key, and a dimension built by aggregation."""
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    fact_df = spark.range(150_000, numPartitions=16).select(
        join_key, xxhash64("id").alias("payload")
    )
    dim_df = (
        spark.range(4000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("label"))
    )
    return fact_df, dim_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_dimension_join_between_aggregations_uses_skew_join(spark, final_plan, how):
    fact_df, dim_df = skewed_tables(spark)
    with settings(spark, LARGE_SCALE_CONF):
        plan = final_plan(
            join_dimension(fact_df, dim_df, "key", how).groupBy("key").max()
        )
    assert "skew=true" in plan


def test_chained_dimension_joins_on_hot_key_both_use_skew_join(spark, final_plan):
    fact_df, dim_df = skewed_tables(spark)
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_dimension(
            join_dimension(fact_df, dim_df, "key"), dim_df.toDF("key", "other"), "key"
        )
        plan = final_plan(joined_df.groupBy().max())
    assert plan.count("skew=true") == 2
