"""Product category classification, demand forecasting and price elasticity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_sort,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    lower,
    posexplode,
    regr_intercept,
    regr_slope,
    split,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.dates import calendar_months_between, shift_month
from tillbook.functions.money import list_value, safe_divide
from tillbook.functions.nulls import all_not_null, sum_or_zero
from tillbook.operators.joins import join_dimension
from tillbook.operators.ordered import running_totals
from tillbook.operators.rows import top_k_per_group
from tillbook.sources.scratch import materialize


def classify_categories(products: DataFrame) -> DataFrame:
    """Predict each named product's category from the most predictive word in its name.

    This is a decision list: each word predicts its most frequent category, with confidence based on
    that category's share of the word's occurrences. Each product is excluded from the counts used
    to classify it (leave-one-out), so only a word's top two categories matter and the cost is linear.
    """
    named_products = materialize(
        products.filter(all_not_null(["product_id", "item"])).select(
            "product_id", "category", "item"
        )
    )
    # Add an empty token to every name as a fallback to the most common category.
    tokens = split(lower("item"), r"[^\p{L}\p{M}\p{N}]+")
    word = explode(array_union(tokens, lit([""]))).alias("word")
    words = named_products.select("product_id", "category", word)

    category_counts = (
        words.filter(col("category").isNotNull())
        .groupBy("word", col("category").alias("guess"))
        .agg(count("*").alias("votes"))
    )
    word_totals = category_counts.groupBy("word").agg(F.sum("votes").alias("uses"))
    top_categories = (
        top_k_per_group(category_counts, ["word"], [desc("votes"), "guess"], 2)
        .groupBy("word")
        .agg(collect_list(struct("guess", "votes")).alias("leaders"))
        .join(word_totals, "word")
    )

    votes = col("votes") - col("category").eqNullSafe(col("guess")).cast("int")
    total_votes = col("uses") - col("category").isNotNull().cast("int")
    smoothed_error = 1 - votes / (total_votes + 3)
    best_rule = F.min(
        when(votes > 0, struct(col("word") == "", smoothed_error, "guess"))
    )
    return (
        join_dimension(words, top_categories, "word")
        .select("*", inline_outer("leaders"))
        .groupBy("product_id", "category")
        .agg(best_rule["guess"].alias("predicted_category"))
    )


def forecast_demand(
    sales: DataFrame,
    cutoff: date = date(2015, 10, 1),
    months: int = 3,
    half_life: float = 3,
) -> DataFrame:
    """Forecast each product's monthly units for `months` from `cutoff`, alongside actual sales.

    A product's *level* is the exponentially weighted median of all its monthly sales, with weights
    halving every `half_life` months. It tracks sustained changes and ignores outlier months. The
    forecast is the level times the uplift across all products in the same month a year earlier,
    plus the product's own seasonal excess at that time. `naive_units` repeats the last month.
    """
    if not 1 <= months <= 12:
        raise ValueError(f"months must lie between 1 and 12, not {months}")
    cutoff = shift_month(cutoff, 0)
    offset = col("offset")
    units = col("units")
    step = col("step")
    history = (
        sales.filter(col("quantity") > 0)
        .groupBy(
            "product_id",
            calendar_months_between(lit(cutoff), "invoice_date").alias("offset"),
        )
        .agg(F.sum("quantity").alias("units"))
        .withColumns(
            {
                "now": _is_at_or_below_median(0, half_life),
                "then": _is_at_or_below_median(-12, half_life),
            }
        )
    )

    def sum_units_by_month(offsets: range) -> Column:
        return array(*(sum_or_zero(when(offset == n, units)) for n in offsets))

    forecast_steps = materialize(
        history.groupBy("product_id")
        .agg(
            zeroifnull(F.max(when(col("now"), units))).alias("level"),
            zeroifnull(F.max(when(col("then"), units))).alias("old_level"),
            sum_units_by_month(range(-13, 0)).alias("last_year"),
            sum_units_by_month(range(months)).alias("outcome"),
            F.min(offset).alias("first"),
        )
        .filter(col("first") < 0)
        .select("*", posexplode("outcome").alias("step", "actual_units"))
    )

    # Weighted median uplift. High-volume products get more weight as their ratios are more stable.
    product_uplifts = forecast_steps.withColumn(
        "uplift", F.round(safe_divide(get("last_year", step + 1), "old_level"), 2)
    )
    weight_agg = {"weight": F.sum(ceil(sqrt("old_level")))}
    cumulative_weights = running_totals(product_uplifts, ["step"], "uplift", weight_agg)
    upper_half = cumulative_weights.filter(
        2 * col("weight_running") >= col("weight_total")
    )
    median_uplifts = upper_half.groupBy(step).agg(F.min("uplift").alias("uplift"))

    uplift = coalesce("uplift", lit(1.0))
    seasonal_units = element_at(array_sort(F.slice("last_year", step + 1, 3)), -2)
    baseline_units = greatest("old_level", array_sort("last_year")[6])
    excess = greatest(seasonal_units - baseline_units * uplift, lit(0.0))
    # Shrink the excess towards zero unless it far exceeds what a few bulk orders could cause.
    shrinkage_factor = excess**2 / (excess**2 + (4.0 * baseline_units + 100) ** 2)
    return join_dimension(forecast_steps, median_uplifts, "step").select(
        "product_id",
        add_months(lit(cutoff), step).alias("forecast_month"),
        "actual_units",
        element_at("last_year", -1).alias("naive_units"),
        (col("level") * uplift + shrinkage_factor * excess).alias("forecast_units"),
    )


def _is_at_or_below_median(origin: int, half_life: float) -> Column:
    """Flag months before `origin` whose units are at or below the product's weighted median.

    Months without sales count as zero, going back to the first sale and at least three months.
    """
    product_window = Window.partitionBy("product_id")
    decay = 0.5 ** (1 / half_life)
    age = origin - col("offset")
    history_months = greatest(F.max(age).over(product_window), lit(3))
    weight = when(age > 0, (1 - decay) * F.pow(decay, age - 1))
    cumulative_weight = F.sum(weight).over(product_window.orderBy(desc("units")))
    return (age > 0) & (2 * cumulative_weight > 1 - F.pow(decay, history_months))


def fit_elasticity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(paid price / list price) per category.

    Only prices between 10% and 100% of the list price are used. The slope and intercept are null
    when prices vary too little to fit a line.
    """
    priced_products = products.filter(col("category").isNotNull() & (col("price") > 0))
    paid_amount = col("line_total")
    list_amount = list_value("price")
    x, y = col("x"), log("quantity")
    has_price_variation = F.max(x) - F.min(x) >= 0.01
    return (
        join_dimension(
            lines.filter(col("quantity") > 0), priced_products, "product_id", "inner"
        )
        .filter((paid_amount <= list_amount) & (paid_amount * 10 >= list_amount))
        .withColumn("x", log(safe_divide(paid_amount, list_amount)))
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            when(has_price_variation, regr_slope(y, x)).alias("elasticity"),
            when(has_price_variation, regr_intercept(y, x)).alias("intercept"),
        )
    )
