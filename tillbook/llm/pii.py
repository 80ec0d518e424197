"""PII detection and masking with a conditional random field (CRF) over word shapes.

A word's *shape* maps uppercase letters to `A`, other letters to `a` and digits to `9`. The tagger
learns which shape sequences are PII, which covers cases the regex patterns miss: national phone
numbers, obfuscated email addresses, IPv6 addresses and adjacent values.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from tillbook.llm.arrays import segment_ids
from tillbook.llm.corpus import text_or_empty
from tillbook.llm.crf import ChainCrf
from tillbook.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    extract_digits,
    is_address,
    is_card,
    is_phone,
    find_pattern_spans,
)
from tillbook.llm.texts import TokenizedTexts, iter_text_chunks

_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"9" * 10 + b"a" * 128,
)
_OPENERS = b"\"'<[{"
_CLOSERS = string.punctuation.encode()

# Shapes do not capture checksums or numeric ranges, so predictions are also validated by kind.
_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": re.compile(
        r"(?i)\w ?(@|[\[(]at[\])]) ?[\w-]++(\.|[\[(]dot[\])])\w"
    ).search,
    "ip": lambda value: (
        re.fullmatch(r"(?i)([0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}", value)
        or (re.fullmatch(r"[0-9]+(\.[0-9]+){3}", value) and is_address(value))
    ),
    "card": is_card,
    "phone": is_phone,
    "id_number": lambda value: 6 <= len(extract_digits(value)) and len(value) <= 14,
}


@dataclass(frozen=True)
class PiiTagger:
    """BIO tagger for PII. For kind k, label 2k + 1 is B and 2k + 2 is I; unknown features are 0."""

    kinds: tuple[str, ...]
    feature_numbers: dict[bytes, int]
    crf: ChainCrf

    def spans(self, column: pa.Array) -> Iterator[tuple[bytes, list[Span]]]:
        """Yield each text with all regex spans and any valid CRF spans that do not overlap them."""
        feature_cache: dict[bytes, list[int]] = {}

        def get_feature_ids(shape: bytes) -> list[int]:
            if shape not in feature_cache:
                feature_cache[shape] = [
                    self.feature_numbers.get(name, 0)
                    for name in _extract_features(shape)
                ]
            return feature_cache[shape]

        for _, texts in iter_text_chunks(column):
            tokens = _TokenBatch(texts)
            labels = self.crf.decode(
                np.array(list(map(get_feature_ids, tokens.shapes))), tokens.types
            )
            predicted_ranges = tokens.labelled_ranges(labels)
            for text_index, text in enumerate(texts):
                yield text, self._combined(text, predicted_ranges.get(text_index, ()))

    def _combined(
        self, data: bytes, predicted_ranges: Sequence[list[int]]
    ) -> list[Span]:
        if not predicted_ranges and not any(byte in data for byte in b"0123456789@"):
            return []
        text = data.decode(errors="replace")
        spans = list(find_pattern_spans(text))
        is_matched = np.zeros(len(text), bool)
        for span in spans:
            is_matched[span.start : span.end] = True
        byte_offset = start = 0
        for kind_id, byte_start, byte_end in predicted_ranges:
            value = data[byte_start:byte_end].lstrip(_OPENERS)
            byte_start = byte_end - len(value)
            start = start + len(data[byte_offset:byte_start].decode(errors="replace"))
            byte_offset = byte_start
            end = start + len(value.rstrip(_CLOSERS).decode(errors="replace"))
            if not is_matched[start:end].any() and _VALIDATORS.get(
                self.kinds[kind_id], bool
            )(text[start:end]):
                spans.append(Span(self.kinds[kind_id], start, end, by_pattern=False))
        return sorted(spans, key=lambda span: (span.start, self.kinds.index(span.kind)))


def train_tagger(examples: DataFrame, max_examples: int = 5000) -> PiiTagger:
    """Train a tagger on `text` labelled with `spans` (`kind`, `start`, `end` in code points).

    At most `max_examples` distinct rows are sampled by hash. Null texts and null span lists are
    treated as empty. A tagger trained without any spans returns only the regex matches.
    """
    rows = examples.select(text_or_empty().alias("text"), "spans").distinct()
    rows = rows.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    annotations = [
        (text_index, row.text, span)
        for text_index, row in enumerate(rows)
        for span in row.spans or ()
        if span and None not in span
    ]
    kinds = (
        *PATTERN_KINDS,
        *sorted({span.kind for *_, span in annotations} - set(PATTERN_KINDS)),
    )

    tokens = _TokenBatch([row.text.encode() for row in rows] or [b""])
    labels = np.zeros(len(tokens.types), np.int64)
    for text_index, text, span in annotations:
        byte_start, byte_end = (
            len(text[:offset].encode()) for offset in (span.start, span.end)
        )
        positions = tokens.places_of(text_index, byte_start, byte_end)
        labels[positions] = 2 * kinds.index(span.kind) + 2
        labels[positions[:1]] -= 1
    feature_ids: dict[bytes, int] = {}
    features = [
        [
            feature_ids.setdefault(name, len(feature_ids) + 1)
            for name in _extract_features(shape)
        ]
        for shape in tokens.shapes
    ]
    crf = ChainCrf.fit(np.array(features), tokens.types, labels, 2 * len(kinds) + 1)
    return PiiTagger(kinds, feature_ids, crf)


def find_personal_data(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (see `Span`), sorted by start, then by kind.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so null and duplicate ids are preserved. Spans of different kinds may overlap.
    Other columns are ignored. Empty input produces empty output.
    """
    field_types = pa.string(), pa.int64(), pa.int64(), pa.bool_()
    spans_type = pa.list_(pa.struct(zip(Span._fields, field_types)))

    def find_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(
                [text_spans for _, text_spans in tagger.spans(batch["text"])],
                spans_type,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        find_spans,
        "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>",
    )


def mask_personal_data(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged.
    All rows and columns are preserved.
    """

    def mask(column: pa.Array) -> pa.Array:
        masked = (
            _mask_spans(text, spans) if spans else None
            for text, spans in tagger.spans(column)
        )
        return pa.array(masked, pa.string())

    return documents.withColumn(
        "text", coalesce(arrow_udf(mask, "string")("text"), "text")
    )


def _mask_spans(data: bytes, spans: Sequence[Span]) -> str:
    text = data.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _extract_features(shape: bytes) -> list[bytes]:
    stripped = shape.lstrip(_OPENERS).rstrip(b".,;:!?\"'>")
    short_shape = re.sub(rb"([aA9])\1++", rb"\1", stripped)
    features = (
        b"",
        short_shape,
        short_shape[-5:],
        re.sub(rb"a++", b"a", stripped),
        stripped.translate(None, b"aA9"),
        stripped.translate(None, b"aA9._+-"),
        bytes(sorted(set(stripped))),
        b"%d" % min(stripped.count(b"9"), 20),
        shape[:1],
        shape[-1:],
    )
    return [b"%d %s" % feature for feature in enumerate(features)]


class _TokenBatch:
    """A batch of tokenised texts, encoded for the CRF as `types` that index distinct `shapes`."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = words = TokenizedTexts(texts, _SHAPE_TRANSLATION_TABLE)
        encoded = pa.array(words.hashes()).dictionary_encode()
        shape_ids = encoded.indices.to_numpy()
        word_by_shape = np.empty(len(encoded.dictionary), np.int64)
        word_by_shape[shape_ids] = np.arange(len(shape_ids))
        bounds = zip(
            words.starts[word_by_shape].tolist(), words.ends[word_by_shape].tolist()
        )
        self.shapes = [b"", *(words.data[start:end] for start, end in bounds)]
        self.text_of_word = segment_ids(words.counts)
        self.places = np.arange(len(shape_ids)) + self.text_of_word + 1
        self.types = np.zeros(len(shape_ids) + len(texts) + 1, np.int64)
        self.types[self.places] = shape_ids + 1

    def places_of(self, text_index: int, start: int, end: int) -> np.ndarray:
        """Return the positions in `types` of the words that overlap a byte range of a text."""
        text_start = self.words.text_starts[text_index]
        first_word = np.searchsorted(self.words.ends, text_start + start, "right")
        return self.places[
            first_word : np.searchsorted(self.words.starts, text_start + end)
        ]

    def labelled_ranges(self, labels: np.ndarray) -> dict[int, list[list[int]]]:
        """Decode BIO labels into [kind id, start byte, exclusive end byte] lists by text index."""
        ranges = defaultdict(list)
        for word_index in np.flatnonzero(labels[self.places]).tolist():
            text_index = int(self.text_of_word[word_index])
            position = self.places[word_index]
            text_start = self.words.text_starts[text_index]
            kind_id, is_continuation = divmod(int(labels[position]) - 1, 2)
            if not is_continuation or (labels[position - 1] - 1) // 2 != kind_id:
                ranges[text_index].append(
                    [kind_id, int(self.words.starts[word_index] - text_start), 0]
                )
            ranges[text_index][-1][2] = int(self.words.ends[word_index] - text_start)
        return ranges
