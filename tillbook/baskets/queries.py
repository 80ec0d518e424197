"""Basket analyses of the purchases in a data directory. Options are forwarded to the analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.baskets import affinity
from tillbook.sources.tables import read_table


def basket_pairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find product pairs that are bought together, with confidence and lift."""
    return affinity.product_pairs(
        read_table(spark, data_dir, "raw_purchases"), **options
    )


def frequent_itemsets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find all sets of products that are frequently bought together, as candidates for bundles."""
    return affinity.frequent_itemsets(
        read_table(spark, data_dir, "raw_purchases"), **options
    )


def product_affinity_groups(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group products connected by strong co-purchase links, for shelf placement and joint promotions."""
    return affinity.affinity_groups(
        read_table(spark, data_dir, "raw_purchases"), **options
    )
