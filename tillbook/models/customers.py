"""Customer segmentation, type classification and repeat purchase prediction."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    log1p,
    month,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from tillbook.analytics.customers import compute_rfm_metrics
from tillbook.functions.dates import shift_month
from tillbook.functions.nulls import all_not_null
from tillbook.models.logistic import fit_logistic_regression, clipped_log1p
from tillbook.retail import CUSTOMER_TYPES
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import materialize


def segment_customers(sales: DataFrame, segments: int = 5) -> DataFrame:
    """Cluster customers by standardised, log-transformed recency, frequency and revenue.

    Segments are numbered from 0 in ascending order of revenue.
    """
    rfm = compute_rfm_metrics(sales).drop("avg_check")
    features = [
        clipped_log1p(name) for name in ("recency_days", "invoice_count", "revenue")
    ]
    count, means, stddevs = rfm.agg(
        F.count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if count == 0:
        return rfm.withColumn("segment", lit(0))

    scaled = [
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = rfm.withColumn("features", array_to_vector(array(*scaled)))
    model = _fit_kmeans(features_df, segments)
    revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = lit(sorted(range(len(revenues)), key=revenues.__getitem__))
    segment = (array_position(clusters_by_revenue, col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(*rfm.columns, segment.alias("segment"))


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    model = KMeans(k=k, seed=1, maxIter=40, tol=0.01).fit(features_df)
    if sum(size > 0 for size in model.summary.clusterSizes) < k:
        # Sampled initialisation can miss rare points among many duplicates; retry with more steps.
        model = KMeans(k=k, seed=2, maxIter=40, tol=0.01, initSteps=4 * k).fit(
            features_df
        )
    return model


def classify_customer_types(
    sales: DataFrame, customers: DataFrame, folds: int = 3
) -> DataFrame:
    """Score how likely each customer is to be a wholesaler, based on their purchases.

    Customers are assigned to folds by a hash of their purchase metrics, and each fold is scored by
    a model trained on the others. Out-of-fold scoring keeps a customer's own label from leaking
    into their score, so mislabelled customers can be detected.
    """
    quantity = col("quantity")
    metrics = {
        "lines": F.count("*"),
        "invoices": count_distinct("invoice_id"),
        # Sum as decimals so that fold assignment does not depend on row order.
        "log_units": F.sum(log1p(F.abs(quantity)).cast("decimal(8,6)")),
        "single_lines": count_if(F.abs(quantity) == 1),
        "bulk_lines": count_if(F.abs(quantity) >= 6),
        "turnover": F.sum(F.abs("line_total")),
    }
    customer_type = col("customer_type")
    customer_metrics = materialize(
        sales.groupBy("customer_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(customers, "customer_id", "left")
        .withColumn(
            "known_type", when(customer_type.isin(*CUSTOMER_TYPES), customer_type)
        )
        .withColumn("fold", pmod(xxhash64(*metrics), lit(folds)))
    )
    line_count = col("lines")
    features = [
        clipped_log1p("invoices"),
        clipped_log1p(line_count / col("invoices")),
        col("log_units") / line_count,
        clipped_log1p(col("turnover") / line_count),
        col("single_lines") / line_count,
        col("bulk_lines") / line_count,
    ]

    def score_fold(fold: int):
        train_df = customer_metrics.filter(
            (col("fold") != fold) & col("known_type").isNotNull()
        )
        probability = fit_logistic_regression(
            train_df, features, col("known_type") == "wholesaler"
        )
        return when(col("fold") == fold, probability)

    score = coalesce(*run_in_parallel(sales.sparkSession, score_fold, range(folds)))
    predicted_type = when(col("wholesaler_score") >= 0.5, "wholesaler").otherwise(
        "private"
    )
    scored = customer_metrics.select(
        "customer_id", "known_type", score.alias("wholesaler_score")
    )
    return scored.withColumn("predicted_type", predicted_type)


def predict_repeat_purchase(
    purchases: DataFrame, cutoff: date = date(2015, 10, 1), months: int = 3
) -> DataFrame:
    """Predict each existing customer's probability of buying within `months` of `cutoff`.

    The model is trained on two periods whose outcomes were known by the cutoff: the most recent
    one, and the same season a year earlier. Purchases from the cutoff onwards affect only the
    actual outcome, `bought_again`.
    """
    cutoff = shift_month(cutoff, 0)
    seasonal_origin = shift_month(cutoff, -max(12, months))
    origins = sorted({seasonal_origin, shift_month(cutoff, -months), cutoff})
    invoice_date = col("invoice_date")
    origin = col("origin")
    prior_date = when(invoice_date < origin, invoice_date)
    in_horizon = (invoice_date >= origin) & (invoice_date < add_months(origin, months))
    snapshots = materialize(
        purchases.filter(
            all_not_null(["customer_id", "invoice_date"]) & (col("quantity") > 0)
        )
        .select("customer_id", invoice_date)
        .distinct()
        .withColumn("origin", explode(lit(origins)))
        .groupBy("customer_id", origin)
        .agg(
            F.min(prior_date).alias("first_purchase"),
            F.max(prior_date).alias("last_purchase"),
            F.count(prior_date).alias("visits"),
            count_if(prior_date >= date_sub(origin, 90)).alias("recent_visits"),
            bool_or(in_horizon).alias("bought_again"),
        )
        .filter(col("visits") > 0)
    )
    recency = datediff(origin, "last_purchase")
    tenure = datediff(origin, "first_purchase")
    visit_rate = col("visits") / (tenure + 30)
    features = [
        clipped_log1p(recency),
        clipped_log1p(tenure),
        clipped_log1p("visits"),
        clipped_log1p("recent_visits"),
        clipped_log1p(recency * visit_rate),
        month(origin) == cutoff.month,
    ]
    probability = fit_logistic_regression(
        snapshots.filter(origin < cutoff), features, col("bought_again")
    )
    return snapshots.filter(origin == cutoff).select(
        "customer_id", "last_purchase", "bought_again", probability.alias("probability")
    )
