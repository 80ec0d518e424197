"""Tests for preference pair formatting. All conversations are synthetic."""

import os
import random
import re
from itertools import compress

import pytest
from pyspark.sql.functions import lit

from tests.faults import settings
from tests.llm.samples import generate_text, with_clashing_columns
from tillbook.llm.preferences import (
    build_chat_tokenizer,
    format_preferences,
    read_vocabulary,
)

BYTE_VOCABULARY = {bytes([code]): code for code in range(256)}
PROMPT_TURNS = [("system", "Be brief."), ("user", "Grüße 🥐?")]
YES = ("assistant", "Yes.")
NO = ("assistant", "No.")
THANKS = ("user", "Thanks")


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def rows(chats):
    return [
        (conv_id, pos, *turn)
        for conv_id, turns in enumerate(chats)
        for pos, turn in enumerate(turns)
    ]


def collect_formatted_preferences(
    spark, chosen, rejected, vocabulary=BYTE_VOCABULARY, **options
):
    schema = "conv_id long, turn long, role string, text string"
    input_dfs = (
        spark.createDataFrame(turn_rows, schema) for turn_rows in (chosen, rejected)
    )
    input_dfs = map(with_clashing_columns, input_dfs)
    return (
        format_preferences(*input_dfs, vocabulary, **options)
        .sort("conv_id", "part")
        .collect()
    )


# Each entry is (prompt, chosen continuation, rejected continuation).
PAIRS = [
    (PROMPT_TURNS, [YES], [NO]),
    ([*PROMPT_TURNS, YES, THANKS], [NO, THANKS, YES], [YES, THANKS, YES]),
    ([], [THANKS, YES], [("assistant", "Thanks"), YES]),
    ([*PROMPT_TURNS, YES], [], []),
    (PROMPT_TURNS, [], [NO]),
    ([], [*PROMPT_TURNS, YES], []),
    (
        [("user", generate_text(30_000, seed=1))],
        [("assistant", "")],
        [("assistant", "a<|im_end|>b")],
    ),
]


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_prompt_is_common_prefix_and_replies_are_unmasked(spark, turns_per_part):
    chosen, rejected = (rows(pair[0] + pair[side] for pair in PAIRS) for side in (1, 2))
    results = collect_formatted_preferences(
        spark, chosen[::-1], rejected, turns_per_part=turns_per_part
    )
    assert (len(results) == len(PAIRS)) == (turns_per_part == 1024)
    decode = build_chat_tokenizer(BYTE_VOCABULARY).decode
    for conv_id, pair in enumerate(PAIRS):
        parts = [row for row in results if row.conv_id == conv_id]
        assert sum(part.prompt_turns for part in parts) == len(pair[0])
        for column, turns in zip(("prompt", "chosen", "rejected"), pair):
            token_ids = [token for part in parts for token in part[f"{column}_ids"]]
            assert (
                "".join(part[column] for part in parts)
                == decode(token_ids)
                == render_chatml(turns)
            )
            assert token_ids.count(256) == token_ids.count(257) == len(turns)
            if column != "prompt":
                mask = [bit for part in parts for bit in part[f"{column}_mask"]]
                replies = (
                    f"{text}<|im_end|>" for role, text in turns if role == "assistant"
                )
                assert len(mask) == len(token_ids)
                assert decode(list(compress(token_ids, mask))) == "".join(replies)


def test_formats_random_pairs_across_part_and_batch_boundaries(spark):
    rng = random.Random(0)
    chosen_chats = [
        rng.choices([YES, NO, THANKS], k=rng.randint(1, 14)) for _ in range(80)
    ]
    rejected_chats = [
        [turn if rng.random() < 0.85 else NO for turn in chosen[:12]]
        for chosen in chosen_chats
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        results = collect_formatted_preferences(
            spark, rows(chosen_chats), rows(rejected_chats), turns_per_part=3
        )
    for conv_id, (chosen, rejected) in enumerate(zip(chosen_chats, rejected_chats)):
        prefix_len = len(os.path.commonprefix([chosen, rejected]))
        expected = {
            "prompt": chosen[:prefix_len],
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }
        parts = [row for row in results if row.conv_id == conv_id]
        assert [row.part for row in parts] == list(range(-(-len(chosen) // 3)))
        for column, turns in expected.items():
            assert "".join(row[column] for row in parts) == render_chatml(turns)


def test_plan_has_single_shuffle_and_sort(spark, small_dir, capsys):
    turns_df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    format_preferences(turns_df, turns_df.filter("turn < 2"), BYTE_VOCABULARY).explain()
    operators = re.findall(r"\b(Sort|Exchange|\w+Join) ", capsys.readouterr().out)
    assert operators == ["Sort", "Exchange"]


def test_handles_nulls_duplicates_and_ties(spark):
    prompt_rows = [(1, 0, None, None), (1, 5, "user", "one"), (1, 5, "user", "other")]
    null_key_rows = [(None, 0, *YES), (1, None, *YES)]
    chosen = prompt_rows + null_key_rows + [(1, 9, *YES)] * 2
    (pair,) = collect_formatted_preferences(
        spark, chosen, [*prompt_rows[::-1], (1, 9, *NO)]
    )
    assert pair.prompt in [
        render_chatml([("unknown", ""), ("user", text)]) for text in ("one", "other")
    ]
    assert (pair.chosen, pair.rejected) == (render_chatml([YES]), render_chatml([NO]))
    assert collect_formatted_preferences(spark, [], []) == []


@pytest.mark.parametrize("run", [2, 511, 512, 513, 514, 515, 1026, 1_100_000])
def test_last_space_of_whitespace_run_is_tokenized_with_next_word(run):
    encode = build_chat_tokenizer(
        BYTE_VOCABULARY | {b"  ": 256, b" x": 257}
    ).encode_ordinary

    def build_space_tokens(count):
        return [256] * (count // 2) + [32] * (count % 2)

    assert encode(" " * run + "x" + " " * run) == [
        *build_space_tokens(run - 1),
        257,
        *build_space_tokens(run),
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    # Synthetic text truncated in the middle of a multibyte character.
    truncated = lit(b"caf\xc3").cast("string")
    turns_df = (
        spark.range(1)
        .toDF("conv_id")
        .withColumns({"turn": lit(0), "role": truncated, "text": truncated})
    )
    (pair,) = format_preferences(turns_df, turns_df, BYTE_VOCABULARY).collect()
    assert pair.prompt == render_chatml([("caf\ufffd", "caf\ufffd")])


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's vocabulary"
)
def test_tokenization_round_trips_with_real_vocabulary(spark):
    vocabulary = read_vocabulary()
    (pair,) = collect_formatted_preferences(
        spark, rows([[*PROMPT_TURNS, YES]]), rows([[*PROMPT_TURNS, NO]]), vocabulary
    )
    decoded = build_chat_tokenizer(vocabulary).decode(pair.prompt_ids + pair.chosen_ids)
    assert decoded == render_chatml([*PROMPT_TURNS, YES]) and sum(pair.chosen_mask) == 3
