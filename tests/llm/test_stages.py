"""Tests that a pipeline resumes from checkpoints and recomputes stages whose input changed."""

import pytest

from tests.compare import assert_rows_equal
from tests.faults import crash_at_commit
from tests.llm.samples import documents
from tillbook.llm.stages import read_funnel_report, run_stages

CONDITIONS = {"filled": "text != ''", "short": "length(text) < 5", "none": "false"}


@pytest.fixture
def chain(spark, tmp_path):
    """Provide a runner that applies named filters and returns (executed stages, remaining IDs)."""
    texts = {1: None, 2: "", 3: "née", 4: "longer"}
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def run_pipeline(*stage_names):
        executed_stages = []

        def build_stage(name):
            def apply_filter(spark, docs_df, data_dir):
                executed_stages.append(name)
                return docs_df.filter(CONDITIONS[name])

            return name, apply_filter

        docs_df = run_stages(
            spark,
            list(map(build_stage, stage_names)),
            str(tmp_path),
            str(tmp_path / "work"),
        )
        return executed_stages, sorted(row.doc_id for row in docs_df.collect())

    return run_pipeline


def test_restart_reruns_only_failed_stage(spark, chain, tmp_path):
    with crash_at_commit(lambda store: "short" in store):
        chain("filled", "short")
    assert chain("filled", "short") == (["short"], [3])
    assert chain("filled", "short") == ([], [3])
    assert chain("filled", "short", "none") == (["none"], [])
    expected = [(1, "filled", 2, 10), (2, "short", 1, 4), (3, "none", 0, 0)]
    assert_rows_equal(read_funnel_report(spark, str(tmp_path / "work")), expected)


def test_stage_or_input_changes_invalidate_downstream_stages(spark, chain, tmp_path):
    assert chain("none", "short") == (["none", "short"], [])
    assert chain("filled", "short") == (["filled", "short"], [3])
    documents(spark, {5: "new"}).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    assert chain("filled", "short") == (["filled", "short"], [3, 5])
    with pytest.raises(ValueError, match="name of its own"):
        chain("short", "short")
