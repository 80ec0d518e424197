"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is the prompt, which is rendered and tokenised once. The remaining turns
on each side form its completion, with a loss mask that is 1 on assistant tokens. Turns use the
ChatML format: `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.
"""

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    floor,
    max_by,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import sizes_to_offsets
from tillbook.llm.corpus import sanitize_utf8, checkpoint_step
from tillbook.llm.texts import find_group_starts, rebatch_by_group
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name
from tillbook.sources.scratch import release

# These special tokens are assigned the first two ids after the vocabulary.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Pre-tokenisation regex for byte-level BPE. Consuming whitespace in fixed-size chunks gives the
# same matches but prevents a stack overflow in the regex engine on very long runs.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
    r"|(?:\s{512}(?=\s\s))*\s+(?!\S)|\s+"
)

_KEYS = ("conv_id", "part")
_SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *_SIDES)
_IDS = pa.list_(pa.int32())
_MASK = pa.list_(pa.int8())
_RESULT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "prompt_turns": pa.int32(),
        "prompt": pa.string(),
        "prompt_ids": _IDS,
        "chosen": pa.string(),
        "chosen_ids": _IDS,
        "chosen_mask": _MASK,
        "rejected": pa.string(),
        "rejected_ids": _IDS,
        "rejected_mask": _MASK,
    }
)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Load ranks from a `.tiktoken` file (default: the 50k byte-level BPE in `TOKENIZER_DIR`)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def build_chat_tokenizer(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    next_id = max(vocabulary.values()) + 1
    special_tokens = {TURN_START: next_id, TURN_END: next_id + 1}
    return tiktoken.Encoding(
        "chat",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=vocabulary,
        special_tokens=special_tokens,
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: dict[bytes, int],
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return the `prompt` and `chosen`/`rejected` completions per `conv_id`, as text and token ids.

    Both inputs have one row per turn: `conv_id`, `turn` (zero-based), `role` and `text`. The prompt
    ends at the first turn that differs or is missing on one side. Loss masks cover assistant text
    and its end token. Special tokens that appear inside a text are encoded as ordinary text.

    Conversations longer than `turns_per_part` turns are split into rows numbered by `part`, which
    bounds task memory. Nothing is truncated: concatenating the parts gives the full conversation.

    Identical sides produce only a prompt, and a side that ends early or is missing has an empty
    completion. Null text is treated as empty and a null role as `unknown`. Rows with a null
    `conv_id` or `turn` are dropped. Duplicate turns within a side are deduplicated by hash. Invalid
    UTF-8 is replaced with U+FFFD. Other columns are ignored. Empty input produces empty output.
    """
    message = struct(
        sanitize_utf8("role", "unknown").alias("role"),
        sanitize_utf8("text").alias("text"),
    )
    turns = union_by_name(
        df.dropna(subset=["conv_id", "turn"]).select(
            col("conv_id").cast("long"),
            floor(col("turn") / turns_per_part).alias("part"),
            "turn",
            message.alias("message"),
            xxhash64(message).alias(side),
        )
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    # Alignment, divergence detection and rendering share a single shuffle and sort.
    rows = union_by_name(
        [turns, _find_parts_after_divergence(turns, turns_per_part)]
    ).repartition(*_KEYS)
    aligned = rows.groupBy(*_KEYS, "turn").agg(
        *(max_by("message", s).alias(s) for s in _SIDES)
    )
    # The sentinel for an earlier divergence has a null turn, so it sorts first and ends the prompt.
    sides_match = col("turn").isNotNull() & col("chosen").eqNullSafe(col("rejected"))
    running_window = Window.partitionBy(*_KEYS).orderBy("turn")
    flagged = aligned.withColumn("in_prompt", every(sides_match).over(running_window))
    sections = flagged.select(
        *_KEYS,
        "turn",
        when(col("in_prompt"), col("chosen")).alias("prompt"),
        *(when(~col("in_prompt"), col(side)).alias(side) for side in _SIDES),
    )
    size = sum(
        zeroifnull(octet_length(f"{name}.text") + len(TURN_END)) for name in _SECTIONS
    )
    sections = sections.withColumn("size", size).sortWithinPartitions(*_KEYS, "turn")
    # Safe to broadcast: the vocabulary size is fixed. Each Python worker deserialises it once.
    tokenizer = chosen.sparkSession.sparkContext.broadcast(
        build_chat_tokenizer(vocabulary)
    )
    return sections.mapInArrow(
        partial(_format_batches, tokenizer=tokenizer), from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_parts_after_divergence(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each (`conv_id`, `part`) whose sides already diverged in an earlier part.

    Only conversations that extend beyond part 0 are compared, using message hashes. The filter
    that finds them is pushed down to the scan, so this is cheap when there are none.
    """
    overflow_turns = turns.where(~col("turn").between(0, turns_per_part - 1))
    overflow_parts = checkpoint_step(overflow_turns.select(*_KEYS).distinct())
    if overflow_parts.isEmpty():
        return overflow_parts
    multipart_turns = join_dimension(
        turns, overflow_parts.select("conv_id").distinct(), "conv_id", "left_semi"
    )
    sides_match = F.max("chosen").eqNullSafe(F.max("rejected")).alias("agree")
    parts = multipart_turns.groupBy(*_KEYS, "turn").agg(sides_match).groupBy(*_KEYS)
    parts = checkpoint_step(parts.agg(every("agree").alias("agree")))
    release(overflow_parts)
    divergences = (
        parts.where("NOT agree").groupBy("conv_id").agg(F.min("part").alias("fork"))
    )
    return (
        join_dimension(parts, divergences, "conv_id", "inner")
        .where("part > fork")
        .select(*_KEYS)
    )


def _format_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for turns in rebatch_by_group(batches, _KEYS, lambda batch: batch["size"]):
        starts = find_group_starts(turns, _KEYS)
        columns = {key: turns[key].take(starts) for key in _KEYS}
        for name in _SECTIONS:
            has_message = turns[name].is_valid().to_numpy(zero_copy_only=False)
            bounds = sizes_to_offsets(has_message)[np.append(starts, len(turns))]
            text, token_ids, loss_mask = _render_messages(
                turns[name].drop_null(), bounds, tokenizer.value
            )
            columns |= {name: text, f"{name}_ids": token_ids, f"{name}_mask": loss_mask}
            columns[f"{name}_turns"] = np.diff(bounds)
        yield pa.record_batch(
            [columns[name] for name in _RESULT_SCHEMA.names], schema=_RESULT_SCHEMA
        )


def _render_messages(
    messages: pa.StructArray, bounds: np.ndarray, tokenizer: tiktoken.Encoding
) -> tuple[list[str], pa.ListArray, pa.ListArray]:
    """Return the text, token ids and loss mask for each group of messages delimited by `bounds`."""
    start_id, end_id = map(tokenizer.encode_single_token, (TURN_START, TURN_END))
    newline_ids = tokenizer.encode_ordinary("\n")
    roles, texts = (messages.field(name).to_pylist() for name in ("role", "text"))
    headers = {
        role: [start_id, *tokenizer.encode_ordinary(role), *newline_ids]
        for role in set(roles)
    }
    rendered = []
    token_ids = array("i")
    loss_mask = bytearray()
    message_offsets = [0]
    for role, text in zip(roles, texts):
        header = headers[role]
        body = [*tokenizer.encode_ordinary(text), end_id]
        body_mask = bytes([role == "assistant"]) * len(body)
        rendered.append(f"{TURN_START}{role}\n{text}{TURN_END}\n")
        token_ids.fromlist(header + body + newline_ids)
        loss_mask += bytes(len(header)) + body_mask + bytes(len(newline_ids))
        message_offsets.append(len(token_ids))
    offsets = np.array(message_offsets, np.int32)[bounds]
    return (
        ["".join(rendered[start:end]) for start, end in pairwise(bounds.tolist())],
        pa.ListArray.from_arrays(offsets, np.frombuffer(token_ids, np.int32)),
        pa.ListArray.from_arrays(offsets, np.frombuffer(loss_mask, np.int8)),
    )
