"""Customer streaming jobs. Each call runs a job once and returns the output it maintains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from tillbook.functions.nulls import all_not_null, sum_or_zero
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name, union_with_label
from tillbook.session import together
from tillbook.sources.merge import read_matching_rows, merge, upsert
from tillbook.sources.scratch import materialize
from tillbook.sources.store import TableStore
from tillbook.streaming.inbox import Inbox
from tillbook.streaming.runner import run_available

_CUSTOMER_KEY = ["customer_id"]


def _get_earliest_per_customer(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy("customer_id").agg(F.min(column).alias(column))


def update_directory(customers: Inbox, job_dir: str) -> DataFrame:
    """Upsert each customer's latest type. Loads may be out of order, partial or duplicated."""
    latest_df = (
        customers.stream()
        .filter(all_not_null(_CUSTOMER_KEY))
        .groupBy("customer_id")
        .agg(
            max_by("customer_type", struct("load_at", "row_no")).alias("customer_type"),
            F.min("load_at").alias("first_seen_at"),
            F.max("load_at").alias("last_seen_at"),
        )
    )

    def process_batch(store: TableStore, updates_df: DataFrame) -> None:
        upsert(store, "directory", materialize(updates_df), _CUSTOMER_KEY)

    return run_available(latest_df, job_dir, process_batch, output_mode="update").read(
        "directory"
    )


def count_new_customers(
    purchases: Inbox, past_purchases: DataFrame, job_dir: str
) -> DataFrame:
    """Maintain daily first-time buyer counts; late data can move a customer to an earlier date.

    Customers in `past_purchases` are excluded. That table is read only on the first run.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        if "past_buyers" not in store:
            store.replace(
                "past_buyers", past_purchases.select("customer_id").distinct()
            )
        purchase_dates = batch_df.select(
            "customer_id", col("invoice_date").alias("first_date")
        ).dropna()
        first_purchases = materialize(
            _get_earliest_per_customer(purchase_dates, "first_date").join(
                store.read("past_buyers"), _CUSTOMER_KEY, "left_anti"
            )
        )
        existing_df = first_purchases.limit(0)
        count_dfs = []
        if "newcomers" in store:
            existing_df = read_matching_rows(
                store, "newcomers", first_purchases, _CUSTOMER_KEY
            )
            count_dfs.append(store.read("daily_newcomers"))
        updated_df = _get_earliest_per_customer(
            union_by_name([existing_df, first_purchases]), "first_date"
        )
        count_dfs.append(existing_df.withColumn("new_customers", lit(-1)))
        count_dfs.append(updated_df.withColumn("new_customers", lit(1)))
        running_total = F.sum("new_customers").over(Window.orderBy("first_date"))
        daily_counts = (
            union_by_name(count_dfs)
            .groupBy("first_date")
            .agg(F.sum("new_customers").alias("new_customers"))
            .filter(col("new_customers") > 0)
            .withColumn("new_customers_cum", running_total)
        )
        store.replace("daily_newcomers", daily_counts)
        merge(
            store,
            "newcomers",
            first_purchases,
            _CUSTOMER_KEY,
            lambda df: _get_earliest_per_customer(df, "first_date"),
        )

    return run_available(purchases.stream(), job_dir, process_batch).read(
        "daily_newcomers"
    )


def hold_orphans(purchases: Inbox, customers: Inbox, job_dir: str) -> TableStore:
    """Emit purchases of known customers and buffer the rest until their customer record arrives.

    Matched rows are appended to `passed` exactly once, with the customer's `known_at`; unmatched
    rows stay in `held`. Both streams must arrive in load order, but either may lag the other.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        customers_df = batch_df.filter(col("side") == "customers").withColumnRenamed(
            "load_at", "known_at"
        )
        customers_df = _get_earliest_per_customer(customers_df, "known_at")
        purchases_df = batch_df.filter(col("side") == "purchases").drop("side")
        if "known" in store:
            customers_df = customers_df.join(
                store.read("known"), _CUSTOMER_KEY, "left_anti"
            )
            purchases_df = union_by_name([purchases_df, store.read("held")])
        store.append("known", customers_df)
        joined_df = materialize(
            join_dimension(purchases_df, store.read("known"), _CUSTOMER_KEY)
        )
        is_known_customer = col("known_at").isNotNull()
        together(
            store.spark,
            lambda: store.append("passed", joined_df.filter(is_known_customer)),
            lambda: store.replace(
                "held", joined_df.filter(~is_known_customer).drop("known_at")
            ),
        )

    streams = {
        "purchases": purchases.stream().drop("delivery"),
        "customers": customers.stream().select("customer_id", "load_at"),
    }
    combined_stream = union_with_label("side", streams).filter(
        all_not_null(_CUSTOMER_KEY)
    )
    return run_available(combined_stream, job_dir, process_batch)


def build_held_orphans_report(store: TableStore) -> DataFrame:
    """Summarize, per customer, the `hold_orphans` purchases loaded before the customer record."""
    released_df = store.read("passed").filter(col("known_at") > col("load_at"))
    return (
        union_by_name([released_df, store.read("held")])
        .groupBy("customer_id")
        .agg(
            count("*").alias("held_rows"),
            sum_or_zero("quantity").alias("held_units"),
            F.min("load_at").alias("first_held_at"),
            F.min("known_at").alias("released_at"),
        )
    )
