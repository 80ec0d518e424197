"""One command per operator: read a Parquet table and write the result to a new directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated, split_questions_and_answers
from tillbook.llm.embedding_dedup import similar_vector_groups
from tillbook.llm.minhash_dedup import drop_near_duplicates
from tillbook.llm.mixing import mix_sources, compute_temperature_weights
from tillbook.llm.pii import mask_personal_data, train_tagger
from tillbook.llm.pii_examples import generate_labelled_examples
from tillbook.llm.preferences import format_preferences, read_vocabulary
from tillbook.llm.quality import fit_quality_model, compute_text_statistics
from tillbook.llm.secret_ledger import scan_history
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.session import build_session
from tillbook.sources import files
from tillbook.sources.scratch import temporary_copies

# Options that hold Parquet paths; they are loaded and passed to the command as DataFrames.
_TABLES = ("input", "labels", "benchmark", "examples", "weights", "rejected")


def _filter_by_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Train a quality model on labelled documents and filter out low-scoring documents."""
    return fit_quality_model(compute_text_statistics(documents), labels).keep_good(
        documents, **options
    )


def _decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents containing a benchmark item, given as `question` and `answer` or as `text`."""
    is_split = {"question", "answer"} <= set(benchmark.columns)
    return drop_contaminated(
        documents, benchmark if is_split else split_questions_and_answers(benchmark)
    )


def _mask(documents: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Mask PII using a tagger trained on the provided or built-in examples."""
    examples = (
        generate_labelled_examples(documents.sparkSession)
        if examples is None
        else examples
    )
    return mask_personal_data(documents, train_tagger(examples))


def _mix(
    documents: DataFrame, weights: DataFrame | None = None, **options
) -> DataFrame:
    """Resample and shuffle documents by source weight (default: square root of source size)."""
    weights = compute_temperature_weights(documents) if weights is None else weights
    return mix_sources(documents, weights, **options)


def _format(
    chosen: DataFrame, rejected: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Format pairs of chosen and rejected conversations as prompts and completions."""
    return format_preferences(chosen, rejected, read_vocabulary(vocabulary))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *required: str, **optional: type):
        summary = handler.__doc__.splitlines()[0]
        # Suppress omitted options so that the operator's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=handler)
        for option in ("--input", "--output", *required):
            subparser.add_argument(option, required=True)
        for option, option_type in optional.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", type=option_type)
        return subparser

    add_command("quality", _filter_by_quality, "--labels", min_score=float)
    add_command(
        "near-duplicates", drop_near_duplicates, shingle_words=int, threshold=float
    )
    add_command("repeated-passages", remove_repeated_passages, window=int)
    add_command("repeated-bytes", remove_repeated_bytes, length=int)
    add_command("similar-vectors", similar_vector_groups, threshold=float, miss=float)
    add_command("decontaminate", _decontaminate, "--benchmark")
    add_command("mask", _mask, examples=str)
    secrets_parser = add_command("secrets", scan_history, "--ledger-dir")
    secrets_parser.add_argument(
        "--keys", nargs="+", required=True, help="such as path and revision"
    )
    add_command("mix", _mix, weights=str, epochs=float, seed=int)
    add_command("preferences", _format, "--rejected", vocabulary=str)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output directory already exists."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    output_path = options.pop("output")
    spark = SparkSession.getActiveSession() or build_session("tillbook.llm")
    if files.exists(spark, output_path):
        raise SystemExit(f"{output_path} exists already")
    options |= {
        name: spark.read.parquet(options[name]) for name in _TABLES if name in options
    }
    with temporary_copies():
        handler(options.pop("input"), **options).write.parquet(output_path)
