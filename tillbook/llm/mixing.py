"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

Each document's copy count is Poisson distributed. Its mean is the sampling *rate* that gives the
source its target share of bytes. Counts are derived from a hash of the document, so no ranking
within a source is needed and task retries are deterministic.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    concat,
    element_at,
    exp,
    lit,
    log,
    octet_length,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.corpus import checkpoint_step, text_or_empty
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name

# Rates above _MAX_MEAN are sampled as a sum of draws. At this mean, P(count > 64) < 1e-19.
_MAX_MEAN, _MAX_COUNT = 16, 64


def compute_source_sizes(documents: DataFrame) -> DataFrame:
    """Return the total text `size` of each `source` in UTF-8 bytes."""
    return documents.groupBy("source").agg(
        F.sum(octet_length(text_or_empty())).alias("size")
    )


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5
) -> DataFrame:
    """Weight each `source` by `size ** exponent`: 1 preserves the mix and 0 makes it uniform."""
    return compute_source_sizes(documents).select(
        "source", F.pow("size", exponent).alias("weight")
    )


def compute_sampling_rates(
    documents: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> DataFrame:
    """Return the sampling `rate` of each `source` that has text and a positive, finite weight."""
    valid_weights = weights.select("source", "weight").filter(
        col("weight").between(0, 1e300)
    )
    sources = union_by_name([compute_source_sizes(documents), valid_weights]).groupBy(
        "source"
    )
    sources = sources.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    sources = checkpoint_step(sources.filter("size > 0"))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    bytes_per_weight = (
        epochs * total_size / float(total_weight) if total_weight else 0.0
    )
    rate = col("weight") * bytes_per_weight / col("size")
    return sources.select("source", rate.alias("rate")).filter("rate > 0")


def mix_sources(
    documents: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample documents to the target source weights and return them in random order.

    `weights` has `source` and `weight` columns; weights for duplicate sources are summed. In
    expectation, each source's share of bytes is proportional to its weight, and the output is
    `epochs` times the input size. Rows and order depend on `seed` but not on partitioning.

    Null is a valid source. Sources with no positive weight or no text are dropped, and their share
    is redistributed. Null and empty texts are sampled normally but count as zero bytes; long texts
    are not truncated. Rows with the same id (including null) and text get the same copy count.
    All columns are preserved, regardless of name. Empty input produces empty output.
    """
    n_draws = ceil(col("rate") / _MAX_MEAN)
    # Wrap the source in an array to make the join key null-safe.
    join_key = array("source").alias("key")
    distributions = compute_sampling_rates(documents, weights, epochs).select(
        join_key,
        n_draws.alias("draws"),
        _poisson_cdf(col("rate") / n_draws).alias("cdf"),
    )
    distributions = checkpoint_step(distributions)
    sample_hash = xxhash64(lit(seed), "doc_id", text_or_empty()).alias("lot")
    rows = join_dimension(
        documents.select(join_key, sample_hash, struct("*").alias("row")),
        distributions,
        "key",
        "inner",
    )
    rows = _replicate_rows(rows, col("draws"))
    if not distributions.filter("draws > 1").isEmpty():
        # Repartition so a small, heavily upsampled source does not skew the few tasks that read it.
        rows = union_by_name(
            [rows.filter("draws = 1"), rows.filter("draws > 1").repartition("lot")]
        )
    uniform = shiftrightunsigned("lot", 11) / float(1 << 53)
    sampled = _replicate_rows(
        rows, size(F.filter("cdf", lambda cum_prob: cum_prob <= uniform))
    )
    return sampled.select("lot", "row").orderBy("lot").select("row.*")


def _replicate_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row `count` times, deriving a new sampling hash (`lot`) for each copy."""
    copies = df.select("*", posexplode(array_repeat(lit(True), count.cast("int"))))
    return copies.withColumn("lot", xxhash64("lot", "pos")).drop("pos", "col")


def _poisson_cdf(mean: Column) -> Column:
    """Return the Poisson CDF as an array of P(X <= k) for 0 <= k < `_MAX_COUNT`."""
    log_factorials = lit([math.lgamma(count + 1) for count in range(_MAX_COUNT)])
    pmf = transform(
        log_factorials,
        lambda log_factorial, k: exp(k * log(mean) - mean - log_factorial),
    )
    return aggregate(
        pmf,
        array(lit(0.0)).cast("array<double>"),
        lambda acc, prob: concat(acc, array(element_at(acc, -1) + prob)),
        lambda acc: F.slice(acc, 2, _MAX_COUNT),
    )
