"""End-to-end tests for the corpus pipeline stages. The injected email address is synthetic."""

import shutil

import pytest
from pyspark.sql.functions import zeroifnull

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, with_clashing_columns
from tillbook.llm.corpus import read_table, checkpoint_step


@pytest.fixture
def folder_with(small_dir, tmp_path):
    def write_dataset(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        for name in ("labels", "benchmark"):
            shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
        return str(tmp_path)

    return write_dataset


def test_each_stage_drops_expected_rows_and_handles_edge_cases(
    spark, small_dir, folder_with
):
    source_df = read_table(spark, small_dir, "documents")
    high_quality_df = source_df.join(
        read_table(spark, small_dir, "labels").filter("quality = 1"), "doc_id"
    )
    high_quality_df = (
        high_quality_df.filter("n_chars > 1000 AND NOT text RLIKE '[0-9@]'")
        .select("text")
        .distinct()
    )
    # Reversing the word order yields text that has no near duplicate and quotes no benchmark item.
    unique_texts = [
        " ".join(text.split()[::-1])
        for (text,) in sorted(collect_rows(high_quality_df))
    ]
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text
    injected = [
        (1000, "WIN!! " * 300),
        *[(1001, unique_texts[0])] * 2,
        (1002, f"{unique_texts[0]} again"),
        (None, unique_texts[1]),
        (1003, f"{unique_texts[2]} {benchmark_text}"),
        (1004, f"{unique_texts[3]} someone@example.org"),
        (1005, " ".join(unique_texts[4:])),
    ]
    injected = spark.createDataFrame(
        [(*row, None, None, None) for row in injected], source_df.schema
    )
    input_dir = folder_with(with_clashing_columns(source_df.union(injected)))

    docs = read_table(spark, input_dir, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        previous_docs = docs
        docs = checkpoint_step(stage(spark, docs, input_dir))
        assert docs.dtypes == previous_docs.dtypes
        retained_df = docs.filter("doc_id >= 1000 OR doc_id IS NULL")
        ids_by_stage.append(
            sorted(n for (n,) in collect_rows(retained_df.select(zeroifnull("doc_id"))))
        )
    assert ids_by_stage[:4] == [
        [0, 1001, 1001, 1002, 1003, 1004, 1005],
        [1001, 1003, 1004, 1005],
        [1001, 1004, 1005],
        [1001, 1004, 1005],
    ]
    masked_text = f"{unique_texts[3]} [EMAIL]"
    expected = (
        1004,
        masked_text,
        None,
        None,
        len(masked_text),
        *CONFLICTING_COLUMN_NAMES,
    )
    assert_rows_equal(previous_docs.filter("doc_id = 1004"), [expected])
    assert set(collect_rows(docs)) < set(collect_rows(previous_docs))
    assert_rows_equal(corpus_pipeline.run(spark, input_dir), collect_rows(docs))
    corpus_pipeline.main(
        [input_dir, f"{input_dir}/mix", "--work-dir", f"{input_dir}/work"]
    )
    assert_rows_equal(spark.read.parquet(f"{input_dir}/mix"), collect_rows(docs))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_stage_preserves_null_and_empty_texts(spark, small_dir, name, stage):
    rows = [(1000, None, None, None, None), (1001, "", "en", "web", 0)]
    docs = spark.createDataFrame(rows, read_table(spark, small_dir, "documents").schema)
    assert_rows_equal(stage(spark, docs, small_dir), rows)


def test_empty_input_returns_empty_mix(spark, small_dir, folder_with):
    input_dir = folder_with(read_table(spark, small_dir, "documents").limit(0))
    assert_rows_equal(corpus_pipeline.run(spark, input_dir), [])
