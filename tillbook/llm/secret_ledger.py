"""Incremental secret scanning across every historical version of every file.

A *blob* is a text identified by its SHA-256, regardless of path or revision. The ledger records
which blobs have been scanned with each rule version, along with the findings. A run scans only the
missing (blob, rule version) pairs, so new history scans only new blobs and a rule change reruns
only that rule. Only positions are stored, never the secrets. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.corpus import checkpoint_step, text_or_empty
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import release
from tillbook.sources.store import TableStore


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds leftmost, non-overlapping regex matches.

    `pattern` must not match the empty string. A match is dropped if its capture `group` is shorter
    than `min_length`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of all fields, so that any edit to the rule triggers a rescan."""
        return f"{self.kind}-{sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,20}-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}+=*"),
)


def scan_history(
    versions: DataFrame,
    keys: Sequence[str],
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and return the `location`, `blob` and `findings` of every row.

    `versions` must have a `text` column and the `keys` columns, such as path and revision, which
    are returned in the `location` struct. Findings have a `kind`, a `start` and an exclusive `end`
    in code points, and are ordered by start, then by rule. Only findings for the given `rules` are
    returned. An interrupted run leaves the ledger unchanged.

    Null text is treated as the empty blob, which has no findings. Texts are never truncated. Null
    or duplicate keys are preserved, and every row gets the findings for its own text. Other
    columns are ignored. Empty input produces empty output.
    """
    ledger = TableStore(versions.sparkSession, ledger_dir)
    contents = versions.select(
        struct(*keys).alias("location"), text_or_empty().alias("text")
    )
    contents = contents.withColumns(
        {"blob": unhex(sha2("text", 256)), "place": xxhash64("location")}
    )
    locations = checkpoint_step(contents.drop("text"))
    unscanned = checkpoint_step(_find_unscanned_blobs(locations, ledger, rules))
    if "scans" not in ledger or not unscanned.isEmpty():
        # Read each blob from a single location to avoid skew from heavily duplicated blobs.
        ledger.append(
            "findings", _scan_blobs(contents.join(unscanned, ["blob", "place"]), rules)
        )
        ledger.append("scans", unscanned.select("blob", "rules"))
        ledger.commit()
    release(unscanned)

    ordinal = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    active_findings = (
        ledger.read("findings").withColumn("number", ordinal).filter("number > 0")
    )
    kinds = lit([rule.kind for rule in rules])
    sorted_findings = transform(
        sort_array(collect_list(struct("start", "number", "end"))),
        lambda finding: struct(
            element_at(kinds, finding["number"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    findings_by_blob = active_findings.groupBy("blob").agg(
        sorted_findings.alias("findings")
    )
    return join_dimension(locations, findings_by_blob, "blob").select(
        "location",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def _find_unscanned_blobs(
    locations: DataFrame, ledger: TableStore, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs to scan, each with one location hash (`place`) and its pending `rules`."""
    rule_versions = lit([rule.version for rule in rules])
    blobs = locations.groupBy("blob").agg(F.min("place").alias("place"))
    if "scans" not in ledger:
        return blobs.withColumn("rules", rule_versions)
    scans = (
        ledger.read("scans")
        .groupBy("blob")
        .agg(flatten(collect_list("rules")).alias("met"))
    )
    pending = array_except(rule_versions, coalesce("met", array())).alias("rules")
    return (
        blobs.join(scans, "blob", "left")
        .select("blob", "place", pending)
        .filter("size(rules) > 0")
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Extract each match's preceding `gap` length, `size` and capture group length (`value`)."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = {
        "gap": split(text, pattern),
        "size": regexp_extract_all(text, pattern, 0),
        "value": regexp_extract_all(text, pattern, rule.group),
    }
    lengths = (
        transform(part, lambda s: length(s)).alias(name) for name, part in parts.items()
    )
    should_extract = array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return struct(
        lit(rule.version).alias("rule"),
        lit(rule.min_length).alias("min_length"),
        when(should_extract, arrays_zip(*lengths)).alias("matches"),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the span of each rule match in the blobs.

    Spark does not report match positions, so they are cumulative sums of gap and match lengths.
    """
    by_rule = blobs.select("blob", inline(array(*map(_extract_matches, rules))))
    matches = by_rule.select("blob", "rule", "min_length", posexplode("matches"))
    matches = matches.select("blob", "rule", "min_length", "pos", "col.*")
    window = Window.partitionBy("blob", "rule").orderBy("pos")
    spans = matches.distinct().withColumn(
        "end", F.sum(col("gap") + col("size")).over(window)
    )
    return spans.filter("value >= min_length").select(
        "blob", "rule", (col("end") - col("size")).alias("start"), "end"
    )
