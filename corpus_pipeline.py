"""From raw documents to a shuffled training mix.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory, and returns a DataFrame with the same schema as `docs`.

    spark-submit --py-files tillbook.zip corpus_pipeline.py <data folder> <output folder>

With `--work-dir`, each stage's output is persisted there, and a failed run resumes after its last
completed stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm.corpus import read_table, checkpoint_step
from tillbook.llm.decontamination import drop_contaminated, split_questions_and_answers
from tillbook.llm.minhash_dedup import drop_near_duplicates
from tillbook.llm.mixing import mix_sources, compute_temperature_weights
from tillbook.llm.pii import mask_personal_data, train_tagger
from tillbook.llm.pii_examples import generate_labelled_examples
from tillbook.llm.quality import fit_quality_model, compute_text_statistics
from tillbook.llm.stages import read_funnel_report, run_stages
from tillbook.session import build_session
from tillbook.sources import files
from tillbook.sources.scratch import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents."""
    stats_df = compute_text_statistics(docs)
    model = fit_quality_model(stats_df, read_table(spark, sf_dir, "labels"))
    release(stats_df)
    return model.keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as `[EMAIL]` and recompute `n_chars`."""
    masked_df = mask_personal_data(
        docs, train_tagger(generate_labelled_examples(spark))
    )
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to shared storage.

    Null text is treated as empty and stays null. The near-duplicate stage also drops rows with a
    null id and keeps only one row per id. Extra columns pass through regardless of their names.
    Text is never truncated, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = checkpoint_step(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--work-dir", help="keep the stages here, to continue after a crash"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    if files.exists(spark, args.output_dir):
        raise SystemExit(f"{args.output_dir} exists already")
    if args.work_dir:
        mixed_df = run_stages(spark, STAGES, args.data_dir, args.work_dir)
        read_funnel_report(spark, args.work_dir).show()
    else:
        mixed_df = run(spark, args.data_dir)
    mixed_df.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
