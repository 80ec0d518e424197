"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap.

Benchmark items are indexed as entries of up to 32 words. Documents are split into passages of twice
that length with 50% overlap, so a leaked entry always fits within one passage. Each passage is used
as a query to retrieve all entries above the score threshold. Candidates are then verified by
comparing the item's question and answer separately against the document using word 5-grams.

The corpus is never shuffled. Instead, the index is broadcast in size-limited shards.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_instr,
    reverse,
    right,
    xxhash64,
)

from tillbook.llm.arrays import sizes_to_offsets, segment_ids, rolling_hashes
from tillbook.llm.bm25 import Bm25Index
from tillbook.llm.corpus import select_texts_with_id, sanitize_utf8, checkpoint_step
from tillbook.llm.texts import TokenizedTexts, iter_text_chunks
from tillbook.operators.rows import union_by_name

_ENTRY_WORDS, _RUN_WORDS = 32, 5

_LEAKS_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# UTF-8 byte patterns for Latin-1 symbols and for typographic spaces, dashes and quotes.
_UNICODE_PUNCTUATION_PATTERNS = re.compile(rb"\xc2[\xa0-\xbf]"), re.compile(
    rb"\xe2[\x80\x81][\x80-\xbf]"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    A passage must score at least `min_score`, as a fraction of an entry's BM25 self-score. Then
    n-grams shared with the document must cover at least `min_overlap` of the words in either the
    question or the answer. In total they must cover at least `min_words` words, or the whole item.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    min_words: int = 10


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer` at the last sentence boundary, if there is one."""
    text = sanitize_utf8("text")
    # Search the reversed text to find the last sentence boundary without backtracking.
    answer_length = regexp_instr(reverse(text), lit(r"\S\s++[.?!]"))
    return benchmark.select(
        "item_id",
        left(text, length(text) - answer_length).alias("question"),
        right(text, answer_length).alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per `doc_id` and leaked `item_id`, with its `score` and both overlap ratios.

    `items` must have `item_id`, `question` and `answer` columns. Matching ignores case and
    punctuation. The corpus is scanned once per shard of items; each shard holds at most
    `shard_bytes`, excluding its longest item.

    Null text is treated as empty. Items under five words are too common to be meaningful and are
    never reported. Documents and items are never truncated. Documents with a null ID are dropped.
    For duplicate IDs in either table, the maximum of each metric is reported. Other columns are
    ignored. Invalid UTF-8 is replaced with U+FFFD. If either table is empty, so is the result.
    """
    spark = documents.sparkSession
    texts = select_texts_with_id(documents).withColumn("text", sanitize_utf8("text"))
    leak_dfs = [spark.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for shard in _collect_shards(items, shard_bytes):
        # Serialise with cloudpickle, as Spark does for tasks, so the index's code ships with it.
        index = spark.sparkContext.broadcast(cloudpickle.dumps(_ItemIndex(shard)))
        search_fn = partial(_search_batches, index=index, rule=rule)
        leak_dfs.append(checkpoint_step(texts.mapInArrow(search_fn, _LEAKS_SCHEMA)))
        index.unpersist()
    metrics = (
        F.max(name).alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    )
    return union_by_name(leak_dfs).groupBy("doc_id", "item_id").agg(*metrics)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents whose `doc_id` is null or flagged by `find_leaks`, preserving the schema."""
    leaks = find_leaks(documents, items, rule).select("doc_id")
    clean_df = documents.filter(col("doc_id").isNotNull()).join(
        leaks, "doc_id", "left_anti"
    )
    return clean_df.to(documents.schema)


def _collect_shards(items: DataFrame, shard_bytes: int) -> Iterator[list[Row]]:
    text_columns = (sanitize_utf8(name).alias(name) for name in ("question", "answer"))
    items = items.select(col("item_id").cast("long"), *text_columns).distinct()
    size = octet_length("question") + octet_length("answer") + 8
    n_shards = (items.agg(F.sum(size)).first()[0] or 0) // shard_bytes + 1

    def shard_id(n_shards: int):
        return pmod(xxhash64(*items.columns), lit(n_shards))

    def has_oversized_shard(n_shards: int) -> bool:
        shard_sizes = items.groupBy(shard_id(n_shards)).agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        return not shard_sizes.filter(col("load") > shard_bytes).isEmpty()

    while n_shards > 1 and has_oversized_shard(n_shards):
        n_shards += n_shards // 4 + 1
    return filter(
        None, (items.filter(shard_id(n_shards) == n).collect() for n in range(n_shards))
    )


def _normalise_and_tokenise(column: pa.Array) -> Iterator[tuple[slice, TokenizedTexts]]:
    for row_slice, texts in iter_text_chunks(pc.utf8_lower(column)):
        for pattern in _UNICODE_PUNCTUATION_PATTERNS:
            texts = [pattern.sub(b" ", text) for text in texts]
        yield row_slice, TokenizedTexts(texts, _PUNCTUATION_TO_SPACE)


def _hash_words(texts: Sequence[str]) -> list[np.ndarray]:
    return [
        hashes
        for _, tokens in _normalise_and_tokenise(pa.array(texts, pa.large_string()))
        for hashes in np.split(tokens.hashes(), tokens.offsets[1:-1])
    ]


class _ItemIndex:
    """Word hashes and a BM25 index for one shard of benchmark items."""

    def __init__(self, rows: Sequence[Row]):
        self.ids, questions, answers = zip(*rows)
        self.parts = list(zip(_hash_words(questions), _hash_words(answers)))
        entries, self.item_of_entry = [], []
        for item_idx, parts in enumerate(self.parts):
            # Index the question and answer separately if each is long enough to leak on its own.
            index_separately = min(map(len, parts)) >= 2 * _RUN_WORDS
            for words in parts if index_separately else [np.concatenate(parts)]:
                if len(words) >= _RUN_WORDS:
                    chunks = np.array_split(words, -(-len(words) // _ENTRY_WORDS))
                    entries += chunks
                    self.item_of_entry += [item_idx] * len(chunks)
        self.bm25 = Bm25Index(entries) if entries else None

    def retrieve(
        self, tokens: TokenizedTexts, hashes: np.ndarray, min_score: float
    ) -> dict:
        """Return the best BM25 score per (text, item) pair across matching passages and entries."""
        best_scores: dict[tuple[int, int], float] = {}
        if self.bm25 is None:
            return best_scores
        positions, terms = self.bm25.terms_of(hashes)
        n_passages = np.maximum(-(-tokens.counts // _ENTRY_WORDS) - 1, 1)
        text_ids = segment_ids(tokens.counts)[positions]
        chunk_ids = (positions - tokens.offsets[text_ids]) // _ENTRY_WORDS
        first_passage = sizes_to_offsets(n_passages)[text_ids]
        earlier = np.maximum(chunk_ids - 1, 0)
        later = np.minimum(chunk_ids, n_passages[text_ids] - 1)
        queries = np.concatenate([first_passage + earlier, first_passage + later])
        passage_to_text = segment_ids(n_passages)
        for passages, entries, scores in self.bm25.search(
            queries, np.tile(terms, 2), min_score
        ):
            for text_idx, entry, score in zip(
                passage_to_text[passages], entries, scores
            ):
                pair = text_idx, self.item_of_entry[entry]
                best_scores[pair] = max(
                    best_scores.get(pair, 0.0), min(float(score), 1.0)
                )
        return best_scores


def _count_overlapping_words(part_hashes: np.ndarray, doc_hashes: np.ndarray) -> int:
    window = min(_RUN_WORDS, len(part_hashes))
    if not window:
        return 0
    is_shared = np.isin(
        rolling_hashes(part_hashes, window), rolling_hashes(doc_hashes, window)
    )
    return int(np.count_nonzero(np.convolve(is_shared, np.ones(window))))


def _search_batches(
    batches: Iterable[pa.RecordBatch], index: Broadcast, rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    items: _ItemIndex = cloudpickle.loads(index.value)
    for batch in batches:
        leaks = []
        for row_slice, tokens in _normalise_and_tokenise(batch["text"]):
            hashes = tokens.hashes()
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            for (text_idx, item_idx), score in items.retrieve(
                tokens, hashes, rule.min_score
            ).items():
                doc_hashes = hashes[
                    tokens.offsets[text_idx] : tokens.offsets[text_idx + 1]
                ]
                sizes = [len(part) for part in items.parts[item_idx]]
                n_shared = [
                    _count_overlapping_words(part, doc_hashes)
                    for part in items.parts[item_idx]
                ]
                overlaps = [
                    count / max(size, 1) for count, size in zip(n_shared, sizes)
                ]
                meets_min_words = sum(n_shared) >= min(rule.min_words, sum(sizes))
                if meets_min_words and max(overlaps) >= rule.min_overlap:
                    leaks.append(
                        (doc_ids[text_idx], items.ids[item_idx], score, *overlaps)
                    )
        if leaks:
            types = [pa.int64()] * 2 + [pa.float64()] * 3
            names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
            yield pa.record_batch(list(map(pa.array, zip(*leaks), types)), names)
