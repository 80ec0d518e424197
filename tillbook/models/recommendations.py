"""Next-purchase product recommendations using candidate generation and ranking.

Scoring every product for every customer does not scale and is unnecessary, since customers tend to
buy previously purchased, related or popular products. A customer's candidates are therefore all the
products they have bought, all products associated with those (*companions*) across the catalogue,
and the best sellers. Any other product differs from the best sellers only by being less popular.
Candidates are ranked by a model trained on the last period before the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    desc,
    inline,
    isnull,
    lit,
    log,
    stack,
    struct,
    when,
)

from tillbook.functions.dates import shift_month
from tillbook.functions.nulls import all_not_null
from tillbook.models.logistic import fit_logistic_regression, clipped_log1p
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import top_k_per_group
from tillbook.operators.shares import spread, spread_in_order
from tillbook.session import run_in_parallel, together
from tillbook.sources.scratch import materialize

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def mine_association_rules(
    purchases: DataFrame,
    min_invoices: int = 3,
    min_affinity: float = 0.05,
    min_lift: float = 2.0,
    subset: Column | None = None,
) -> DataFrame:
    """Mine product-to-`companion` association rules from invoices, with lift of at least `min_lift`.

    `affinity` is the rule's confidence, damped for rare products, minus the companion's support. If
    `subset` is given, rules mined from only those purchases are added and flagged by `of_subset`.
    """
    flag_cols = [] if subset is None else ["marked"]
    lines = purchases.filter(all_not_null(["invoice_id", "product_id"])).select(
        col("invoice_id").alias("basket"),
        col("product_id").alias("item"),
        *(subset.alias(flag) for flag in flag_cols),
    )
    lines = spread_in_order(lines, "basket", "item")

    def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
        if not flag_cols:
            return df.select(*keys).distinct()
        return df.groupBy(*keys).agg(bool_or("marked").alias("marked"))

    basket_items = materialize(deduplicate(lines, "basket", "item"))
    count_aggs = [
        count("*").alias("together"),
        *(count_if(flag).alias(flag) for flag in flag_cols),
    ]
    basket_totals = deduplicate(basket_items, "basket").agg(*count_aggs).first()
    item_counts = materialize(
        basket_items.groupBy("item").agg(struct(*count_aggs).alias("baskets"))
    )
    pairs = find_frequent_pairs(basket_items, min_invoices, marks=flag_cols)
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("product_id", "companion")
    rules = pairs.select(both_directions, "together", *flag_cols)
    rules = join_dimension(
        rules, item_counts.toDF("product_id", "own_baskets"), "product_id"
    )
    rules = join_dimension(
        rules, item_counts.toDF("companion", "its_baskets"), "companion"
    )

    def build_rule_metrics(count_col: str) -> Column:
        return struct(
            lit(count_col in flag_cols).alias("of_subset"),
            col(count_col).alias("shared"),
            (col(count_col) / (col("own_baskets")[count_col] + 5)).alias("with_it"),
            (col("its_baskets")[count_col] / max(basket_totals[count_col], 1)).alias(
                "usual"
            ),
        )

    metrics = inline(array(*map(build_rule_metrics, ["together", *flag_cols])))
    rules = rules.select("product_id", "companion", metrics).filter(
        col("shared") >= min_invoices
    )
    confidence = col("with_it")
    base_rate = col("usual")
    strong_rules = rules.filter(
        (confidence >= min_lift * base_rate) & (confidence - base_rate >= min_affinity)
    )
    affinity = (confidence - base_rate).alias("affinity")
    return strong_rules.select(
        "product_id", "companion", affinity, *(["of_subset"] if flag_cols else [])
    )


def _build_history_features(
    purchases: DataFrame, train_cutoff: date, cutoff: date
) -> list[DataFrame]:
    """Build customer-product features as of each cutoff, in a single materialized pass."""

    def features_as_of(as_of_date: date) -> Column:
        prior_date = when(col("invoice_date") < as_of_date, col("invoice_date"))
        return struct(
            count(prior_date).alias("times"),
            datediff(lit(as_of_date), F.max(prior_date)).alias("days_since"),
            bool_or(prior_date.isNull()).alias("bought_later"),
        )

    pairs = spread_in_order(
        purchases.select(*_CUSTOMER_PRODUCT_KEY, "invoice_date"),
        "product_id",
        "customer_id",
    )
    snapshot_aggs = features_as_of(train_cutoff).alias("old"), features_as_of(
        cutoff
    ).alias("new")
    snapshots = pairs.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(*snapshot_aggs)
    materialized = materialize(
        snapshots.sortWithinPartitions("product_id", "customer_id")
    )
    return [
        materialized.select(*_CUSTOMER_PRODUCT_KEY, f"{snapshot}.*")
        for snapshot in ("old", "new")
    ]


def _generate_candidates(history: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return candidate customer-product pairs with their features and `bought_later` label.

    Each product's companions are joined to its buyers as a single array. The candidates, several
    per purchased product, are exploded only after partitioning by customer and are never shuffled.
    """
    previously_bought = col("times") > 0
    buyer_counts = materialize(
        history.filter(previously_bought)
        .groupBy("product_id")
        .agg(count("*").alias("buyers"))
    )
    best_sellers = buyer_counts.orderBy(desc("buyers"), "product_id").limit(k).collect()
    candidate_schema = (
        "array<struct<product_id: bigint, buyers: bigint, affinity: double>>"
    )
    popular = array(*(struct(*map(lit, (*row, 0.0))) for row in best_sellers)).cast(
        candidate_schema
    )
    purchased = array(struct("product_id", "buyers", lit(None))).cast(candidate_schema)
    related = (
        join_dimension(rules, buyer_counts.toDF("companion", "buyers"), "companion")
        .groupBy("product_id")
        .agg(collect_list(struct("companion", "buyers", "affinity")).alias("related"))
    )
    products = materialize(buyer_counts.join(related, "product_id", "left"))
    enriched_history = join_dimension(history, products, "product_id").withColumn(
        "related", when(previously_bought, col("related").cast(candidate_schema))
    )

    customer_window = Window.partitionBy("customer_id")
    is_first = col("product_id") == col("first_product")
    candidate_sources = (purchased, col("related"), when(is_first, popular))
    candidates = concat(*(coalesce(source, array()) for source in candidate_sources))
    history_cols = ("times", "days_since", "bought_later")
    max_buyers = best_sellers[0].buyers if best_sellers else 1
    return (
        spread(enriched_history, "customer_id", weight=4)
        .withColumns(
            {
                "all_times": F.sum("times").over(customer_window),
                "first_product": F.min("product_id").over(customer_window),
            }
        )
        .filter(col("all_times") > 0)
        .select("customer_id", "all_times", *history_cols, inline(candidates))
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            *(
                F.max(when(isnull("affinity"), col(name))).alias(name)
                for name in history_cols
            ),
            *(F.max(name).alias(name) for name in ("affinity", "buyers", "all_times")),
        )
        .filter(previously_bought | col("affinity").isNotNull())
        .fillna({"times": 0, "bought_later": False, "affinity": 0.0})
        .withColumn("popularity", col("buyers") / max_buyers)
    )


def recommend(
    purchases: DataFrame, cutoff: date = date(2015, 10, 1), k: int = 10, months: int = 3
) -> DataFrame:
    """Recommend `k` products per customer who bought before `cutoff`, using only those purchases.

    `score` is the predicted probability of a purchase within `months`.
    """
    prior_purchases = purchases.filter(
        all_not_null(_CUSTOMER_PRODUCT_KEY)
        & (col("quantity") > 0)
        & (col("invoice_date") < cutoff)
    )
    spark = purchases.sparkSession
    train_cutoff = shift_month(cutoff, -months)
    histories, rules = together(
        spark,
        lambda: _build_history_features(prior_purchases, train_cutoff, cutoff),
        lambda: materialize(
            mine_association_rules(
                prior_purchases, subset=col("invoice_date") < train_cutoff
            )
        ),
    )
    snapshots = zip(
        histories, [rules.filter("of_subset"), rules.filter("NOT of_subset")]
    )
    train_df, inference_df = run_in_parallel(
        spark, lambda snapshot: _generate_candidates(*snapshot, k), snapshots
    )
    previously_bought, is_related = (
        (col(name) > 0).cast("int") for name in ("times", "affinity")
    )
    features = [
        previously_bought,
        clipped_log1p("times"),
        clipped_log1p("days_since"),
        log("popularity"),
        log("all_times"),
        previously_bought * log("popularity"),
        previously_bought * log("all_times"),
        clipped_log1p(10 * col("affinity")),
        is_related * log("popularity"),
        col("popularity"),
        # Preference features: bought repeatedly, and more by this customer than by customers overall.
        col("times") > 1,
        clipped_log1p(col("times") / col("all_times") / col("popularity")),
    ]
    probability = fit_logistic_regression(
        train_df, features, col("bought_later"), grid=0.25
    )
    scored = inference_df.select(*_CUSTOMER_PRODUCT_KEY, probability.alias("score"))
    top_products = top_k_per_group(
        scored, ["customer_id"], [desc("score"), "product_id"], k
    )
    return top_products.select("customer_id", "place", "product_id", "score")
