"""Invoice anomaly detection within each customer type.

Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each invoice feature
is binned, and the rarer its bin is for that customer type, the higher the score. The model is only
a few hundred counts, is robust to extreme values, and produces explainable scores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    log2,
    posexplode,
    sign,
    struct,
    when,
)

from tillbook.cleaning.tables import of_winning_booking, with_list_price
from tillbook.functions.money import list_value, sum_money, price_flag, safe_divide
from tillbook.operators.joins import join_dimension
from tillbook.operators.ordered import running_totals
from tillbook.retail import CUSTOMER_TYPES
from tillbook.sources.scratch import materialize


def _signed_log2_bin(value: Column | str) -> Column:
    return sign(value) * ceil(log2(F.abs(value) + 1))


def _binned_features() -> dict[str, Column]:
    """Return the bin expression for each invoice feature."""
    line_count = col("line_count")
    price_ratio = coalesce(safe_divide("paid", "listed"), lit(1.0))
    return {
        "line_count": _signed_log2_bin(line_count),
        "units_per_line": _signed_log2_bin(col("units") / line_count),
        "amount": _signed_log2_bin("amount"),
        "price_level": _signed_log2_bin(F.round((price_ratio - 1) * 10)),
        "invalid_prices": ceil(4 * col("invalid_lines") / line_count),
        "unmatched_lines": ceil(4 * col("unmatched_lines") / line_count),
    }


def _aggregate_invoice_features(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate to one row per invoice, using only fixed-width aggregates to avoid a sort."""
    has_line_total = col("line_total").isNotNull()
    list_amount = when(col("list_price") > 0, list_value("list_price"))
    invoices = (
        with_list_price(
            lines.withColumnRenamed("invoice_quantity", "quantity"), products
        )
        .groupBy("invoice_id")
        .agg(
            of_winning_booking("customer_id"),
            count("*").alias("line_count"),
            F.sum(coalesce("quantity", "purchase_quantity")).alias("units"),
            sum_money("line_total").alias("amount"),
            F.sum(when(list_amount.isNotNull(), col("line_total"))).alias("paid"),
            F.sum(list_amount).alias("listed"),
            count_if(has_line_total & (price_flag("list_price") == "invalid")).alias(
                "invalid_lines"
            ),
            count_if(col("match_status") != "matched").alias("unmatched_lines"),
        )
    )
    customer_type = col("customer_type")
    type_or_unknown = when(
        customer_type.isin(*CUSTOMER_TYPES), customer_type
    ).otherwise("unknown")
    return join_dimension(invoices, customers, "customer_id").withColumn(
        "customer_kind", type_or_unknown
    )


def score_invoices(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Score every invoice in the reconciled lines; `review_rank` 1 is the most anomalous.

    `anomaly_score` is the sum of the per-feature scores, in bits, and `main_reason` names the
    feature that contributes most.
    """
    features = _binned_features()
    bins = array(*(feature.cast("int") for feature in features.values()))
    invoices = materialize(
        _aggregate_invoice_features(lines, customers, products).withColumn("bins", bins)
    )

    profile_keys = ["customer_kind", "bins"]
    bin_keys = ["customer_kind", "trait", "bin"]
    profile_counts = invoices.groupBy(*profile_keys).agg(count("*").alias("alike"))
    feature_bins = profile_counts.select("*", posexplode("bins").alias("trait", "bin"))
    max_height = F.max("height").over(Window.partitionBy("customer_kind", "trait"))
    histograms = (
        feature_bins.groupBy(*bin_keys)
        .agg(F.sum("alike").alias("height"))
        .select(
            *bin_keys,
            log2(max_height / col("height")).cast("decimal(9,2)").alias("surprise"),
        )
    )
    top_feature = F.max(struct("surprise", "trait"))
    reason = when(
        top_feature["surprise"] > 0, get(lit(list(features)), top_feature["trait"])
    )
    scores = materialize(
        feature_bins.join(histograms, bin_keys)
        .groupBy(*profile_keys, "alike")
        .agg(F.sum("surprise").alias("score"), reason.alias("main_reason"))
    )

    score_counts = running_totals(
        scores, [], "score", {"tied": F.sum("alike")}, descending=True
    )
    return join_dimension(
        invoices, scores.join(score_counts, "score"), profile_keys
    ).select(
        *(
            "invoice_id",
            "customer_id",
            "customer_kind",
            "line_count",
            "units",
            "amount",
        ),
        col("score").cast("double").alias("anomaly_score"),
        "main_reason",
        (col("tied_running") - col("tied") + 1).alias("review_rank"),
    )
