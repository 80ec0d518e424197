"""Queries that train each model on the extract in `data_dir`, forwarding any options to it."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.queries import (
    clean_customers,
    clean_products,
    clean_sales,
    fact_unified,
    priced_products,
    rolled_up_invoices,
)
from tillbook.models import customers, invoices, products, recommendations
from tillbook.sources.tables import read_table


def customer_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster customers into segments (five by default) by recency, frequency and revenue."""
    return customers.segment_customers(clean_sales(spark, data_dir), **options)


def customer_type_classifier(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Identify likely wholesalers, to suggest a customer type where it is missing or misspelled."""
    sales = clean_sales(spark, data_dir)
    return customers.classify_customer_types(
        sales, clean_customers(spark, data_dir), **options
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict which customers will buy again in the next quarter, backtested on Q4 2015."""
    purchases = read_table(spark, data_dir, "raw_purchases")
    return customers.predict_repeat_purchase(purchases, **options)


def product_recommendations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Recommend the ten products that each customer is most likely to buy next."""
    return recommendations.recommend(
        read_table(spark, data_dir, "raw_purchases"), **options
    )


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from item names, so that uncategorised products can be labelled."""
    return products.classify_categories(clean_products(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast each product's monthly units one quarter ahead, backtested on Q4 2015."""
    return products.forecast_demand(clean_sales(spark, data_dir), **options)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category from observed discounts."""
    lines = rolled_up_invoices(spark, data_dir)
    return products.fit_elasticity(lines, priced_products(spark, data_dir))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices by how anomalous they are for their customer type, with the main reason."""
    return invoices.score_invoices(
        fact_unified(spark, data_dir),
        clean_customers(spark, data_dir),
        priced_products(spark, data_dir),
    )
