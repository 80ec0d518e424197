"""Tests that CLI commands forward their input tables and options. All texts are synthetic."""

import base64

import pytest

from tests.compare import assert_rows_equal
from tillbook.llm.cli import main

SENTENCE = "one two three four five six seven eight nine ten"
TEXTS = [
    (1, SENTENCE),
    (2, f"{SENTENCE} eleven"),
    (3, "ann@example.org password=made-up"),
]


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def texts(table):
    rows = [(*row, f"site{row[0]}") for row in TEXTS]
    return table("texts", rows, "doc_id long, text string, source string")


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


@pytest.mark.parametrize(
    "command, options, column, expected",
    [
        ("near-duplicates", ["--shingle-words", "2"], "doc_id", [1, 3]),
        (
            "repeated-passages",
            ["--window", "9"],
            "text",
            [SENTENCE, "eleven", TEXTS[2][1]],
        ),
        ("repeated-bytes", ["--length", "20"], "size(removed)", [0, 1, 0]),
        ("mask", [], "left(text, 7)", ["one two", "one two", "[EMAIL]"]),
    ],
)
def test_single_table_commands(run, texts, command, options, column, expected):
    assert_rows_equal(run(command, texts, *options).selectExpr(column), zip(expected))


def test_quality_accepts_labels_and_min_score(run, texts, table):
    labels_path = table("labels", [(1, 0)], "doc_id long, quality int")
    assert (
        run("quality", texts, "--labels", labels_path, "--min-score", "0.3").count()
        == 3
    )


def test_decontaminate_accepts_questions_and_answers(run, texts, table):
    items_path = table(
        "items", [(1, SENTENCE, "no")], "item_id long, question string, answer string"
    )
    assert_rows_equal(
        run("decontaminate", texts, "--benchmark", items_path).select("doc_id"), [(3,)]
    )


def test_secrets_reports_locations_by_key_columns(run, texts, tmp_path):
    findings_df = run(
        "secrets", texts, "--ledger-dir", str(tmp_path / "ledger"), "--keys", "source"
    )
    assert_rows_equal(
        findings_df.filter("size(findings) = 1").select("location.source"), [("site3",)]
    )


def test_mix_accepts_weights(run, texts, table):
    weights_path = table("weights", [("site2", 1.0)], "source string, weight double")
    mixed_df = run("mix", texts, "--weights", weights_path, "--epochs", "5")
    assert_rows_equal(mixed_df.select("doc_id").distinct(), [(2,)])


def test_similar_vectors_accepts_threshold(run, table):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0])]
    vectors_path = table("vectors", rows, "vec_id long, embedding array<float>")
    groups_df = run("similar-vectors", vectors_path, "--threshold", "0.7")
    assert_rows_equal(groups_df, [(1, 1, 1, True), (2, 1, 1, False)])


def test_preferences_accepts_vocabulary_file(run, table, tmp_path):
    vocab_path = tmp_path / "bytes.tiktoken"
    vocab_path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    schema = "conv_id long, turn long, role string, text string"
    chosen, rejected = (
        table(text, [(1, 0, "assistant", text)], schema) for text in ("yes", "no")
    )
    pair = run(
        "preferences", chosen, "--rejected", rejected, "--vocabulary", str(vocab_path)
    ).first()
    assert (sum(pair.chosen_mask), sum(pair.rejected_mask)) == (4, 3)


def test_rejects_existing_output_path(texts):
    with pytest.raises(SystemExit, match="exists already"):
        main(["mask", "--input", texts, "--output", texts])
