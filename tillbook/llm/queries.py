"""Audit queries that run each operator on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    transform,
    zeroifnull,
)

from tillbook.llm.corpus import read_table
from tillbook.llm.decontamination import find_leaks, split_questions_and_answers
from tillbook.llm.embedding_dedup import similar_vector_groups
from tillbook.llm.minhash_dedup import near_duplicate_groups
from tillbook.llm.mixing import mix_sources, compute_temperature_weights
from tillbook.llm.pii import find_personal_data, train_tagger
from tillbook.llm.pii_examples import generate_labelled_examples
from tillbook.llm.pii_patterns import PATTERN_KINDS
from tillbook.llm.quality import fit_quality_model, compute_text_statistics
from tillbook.llm.secret_ledger import BASE_RULES, scan_history
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import create_scratch_dir


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words removed per document by deduplicating 50-word passages across documents."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes removed per document by deduplicating 100-byte substrings."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.85 on 3-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, shingle_words=3, threshold=0.85)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and neighbour count at a cosine similarity threshold of 0.95."""
    return similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document. The counts and digest cover only the standard patterns."""
    tagger = train_tagger(generate_labelled_examples(spark))
    findings = find_personal_data(read_table(spark, data_dir, "documents"), tagger)
    base_spans = F.filter("spans", lambda span: span["by_pattern"])
    return _build_span_report(findings.withColumn("base", base_spans), PATTERN_KINDS)


def secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report secret spans per document. The counts and digest cover only the base rules.

    If `ledger_dir` is omitted, a new temporary ledger is created that lasts for the session.
    """
    documents = read_table(spark, data_dir, "documents")
    findings = scan_history(
        documents, ["doc_id"], ledger_dir or create_scratch_dir(spark, "ledger")
    )
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("findings", lambda span: span["kind"].isin(kinds)).alias(
        "base"
    )
    spans = col("findings").alias("spans")
    return _build_span_report(
        findings.select("location.doc_id", spans, base_spans), kinds
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, matching benchmark items and maximum scores."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(
        documents, split_questions_and_answers(read_table(spark, data_dir, "benchmark"))
    )
    metric_cols = ("score", "question_overlap", "answer_overlap")
    leaks_by_document = leaks.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_cols),
    )
    return join_dimension(
        documents.select("doc_id"), leaks_by_document, "doc_id"
    ).select(
        "doc_id",
        col("score").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(zeroifnull(name).alias(name) for name in metric_cols),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from model training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    statistics = compute_text_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality_model(
        statistics, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = model.score_statistics("statistics")
    scored = statistics.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled training mix, weighting each source by the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_temperature_weights(documents))


def _total_span_length(spans_col: str) -> Column:
    sizes = transform(spans_col, lambda span: span["end"] - span["start"])
    return aggregate(sizes, lit(0).cast("long"), lambda total, size: total + size)


def _build_span_report(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of `base` spans, plus all `spans` as kind:start:end."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(column: str) -> Column:
        formatted = transform(
            column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
