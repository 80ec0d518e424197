"""Tests for secret scanning across revision history. All keys and passwords are fake."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import explode, inline

from tests.compare import assert_rows_equal, collect_rows
from tests.faults import crash_at_commit
from tests.llm.samples import documents, generate_text, load_document_texts
from tillbook.llm import queries
from tillbook.llm.secret_ledger import BASE_RULES, SecretRule, scan_history
from tillbook.sources.store import TableStore

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    "Token",
    "API_KEY=",
    "ſecret=",
    "AKIA",
    "EXAMPLE0",
    "0a" * 6,
    *' :"🥐\nx',
]


def build_reference_report(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def count_scanned_pairs(spark, store_dir):
    return TableStore(spark, store_dir).read("scans").select(explode("rules")).count()


def test_report_matches_reference_patterns(spark, small_dir, tmp_path):
    rng = random.Random(0)
    rows = list(load_document_texts(spark, small_dir).items())
    rows += [(-n, "".join(rng.choices(TEXT_FRAGMENTS, k=40))) for n in range(1, 300)]
    rows += [(None, "passwd=made-up"), (900, None), (901, ""), (902, "token=a token=b")]
    rows += [(903, "secret: made-up")] * 2 + [(903, "another text under the same id")]
    rows += [(904, generate_text(50_000, seed=1) + f" {'f' * 24}" * 3000)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.secrets(spark, str(tmp_path)),
        [build_reference_report(*row) for row in rows],
    )


def test_extended_rules_detect_each_secret_type(spark, tmp_path):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 20}",
        "url_login": "postgres://nobody:made-up@db.example.org",
        "bearer": f"Authorization: Bearer {'x' * 24}",
    }
    blobs_df = spark.createDataFrame(list(texts.items()), "blob string, text string")
    findings_df = scan_history(blobs_df, ["blob"], tmp_path).select(
        "location.blob", "findings.kind"
    )
    assert_rows_equal(findings_df, [(kind, [kind]) for kind in texts])


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(rows, rules=BASE_RULES):
        revisions_df = spark.createDataFrame(
            rows, "path string, revision int, text string"
        )
        findings_df = scan_history(revisions_df, ["path", "revision"], tmp_path, rules)
        return sorted(
            collect_rows(findings_df.select("location.*", inline("findings")))
        )

    secret = "token=made-up"
    history = [("a", 1, secret), ("a", 2, "clean"), ("b", 1, secret)]
    assert scan(history) == [("a", 1, "assign", 0, 13), ("b", 1, "assign", 0, 13)]
    assert count_scanned_pairs(spark, tmp_path) == 2 * 3

    assert scan([("moved", 3, secret)]) == [("moved", 3, "assign", 0, 13)]
    assert TableStore(spark, tmp_path).version == 1

    history.append(("c", 3, "beef " + "f" * 24))
    with crash_at_commit():
        scan(history)
    assert scan(history)[2:] == [("c", 3, "hex", 5, 29)]
    assert count_scanned_pairs(spark, tmp_path) == 3 * 3

    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{4,}")]
    assert scan(history, stricter_rules)[2:] == [
        ("c", 3, "hex", 0, 4),
        ("c", 3, "hex", 5, 29),
    ]
    assert count_scanned_pairs(spark, tmp_path) == 3 * 4


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert_rows_equal(scan_history(documents(spark, []), ["doc_id"], tmp_path), [])
