"""Tests for formatting and tokenizing preference pairs. All chat turns are synthetic."""

import random
from itertools import compress
from os.path import commonprefix

import pyarrow as pa
import pytest

from balancete.llm.preferences import (
    SIDES,
    format_paired_lists,
    format_preferences,
    tokenize_preferences,
)
from tests.llm.corpus import generate_text, with_clashing_columns


def make_turns_df(spark, rows):
    schema = "pair_id long, side string, turn long, role string, text string"
    return spark.createDataFrame(rows, schema).coalesce(2)


def render_chatml(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_formats_and_tokenizes_random_pairs(spark, tokenizer, turns_per_row):
    rng = random.Random(1)
    messages = ["", "sim", " olá \U0001f600\n", "<|endoftext|>"]

    def generate_conversation():
        roles = rng.choices(["user", "assistant"], k=rng.randint(0, 4))
        return [(role, rng.choice(messages)) for role in roles]

    def decode(ids):
        return (
            tokenizer.decode(pa.array([list(ids)], pa.list_(pa.int32())))[0]
            .as_py()
            .decode()
        )

    prefixes = [[("system", "Be brief."), *generate_conversation()] for _ in range(80)]
    pairs = [
        {side: prefix + generate_conversation() for side in SIDES}
        for prefix in prefixes
    ]
    rows = [
        (pair_id, side, turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side in SIDES
        for turn_index, turn in enumerate(pair[side])
    ]
    formatted_df = format_preferences(
        make_turns_df(spark, rows[::-1]), turns_per_row=turns_per_row
    )
    actual = tokenize_preferences(formatted_df, tokenizer).orderBy("part").collect()

    for pair_id, pair in enumerate(pairs):
        parts = [row for row in actual if row.pair_id == pair_id]
        prompt = commonprefix(list(pair.values()))
        assert sum(row.n_prompt_turns for row in parts) == len(prompt)
        assert "".join(row.prompt for row in parts) == render_chatml(prompt)
        assert "".join(decode(row.prompt_ids) for row in parts) == render_chatml(prompt)
        for side in SIDES:
            completion = pair[side][len(prompt) :]
            targets = [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            assert "".join(row[side] for row in parts) == render_chatml(completion)
            assert [
                row[side][a:b] for row in parts for a, b in row[f"{side}_spans"]
            ] == targets
            ids, mask = (
                sum((row[f"{side}_{k}"] for row in parts), []) for k in ("ids", "mask")
            )
            assert decode(ids) == render_chatml(completion) and not set(ids) & set(
                tokenizer.special.values()
            )
            assert len(mask) == len(ids) and decode(compress(ids, mask)) == "".join(
                targets
            )


def test_formats_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *[(1, side, 0, "user", "same") for side in (*SIDES, "chosen")],
        (2, "chosen", 0, "assistant", long_text),
        *[(None, side, None, None, None) for side in (*SIDES, None, "other")],
        (None, "chosen", 1, "user", "b"),
        (None, "chosen", 1, "user", "a"),
    ]
    turns_df = with_clashing_columns(
        make_turns_df(spark, rows), "chosen", "part", "prompt"
    )
    actual = format_preferences(turns_df).collect()
    assert {row.pair_id: (row.prompt, row.chosen, row.rejected) for row in actual} == {
        1: (render_chatml([("user", "same")]), "", ""),
        2: ("", render_chatml([("assistant", long_text)]), ""),
        None: (
            render_chatml([("", "")]),
            render_chatml([("user", "a"), ("user", "b")]),
            "",
        ),
    }


def test_formats_paired_lists_without_shuffle(spark, tokenizer):
    question = ("user", "why?")
    long_answer = ("assistant", generate_text(1, 20_000))
    rows = [
        *[(1, [question, long_answer], [question, ("assistant", "no"), question])] * 2,
        (2, [question], None),
        (None, [None, question], [(None, None), question]),
    ]
    side_fields = ", ".join(
        f"{side} array<struct<role: string, text: string>>" for side in SIDES
    )
    pairs_df = spark.createDataFrame(rows, f"pair_id long, {side_fields}").coalesce(2)
    formatted_df = format_paired_lists(
        with_clashing_columns(pairs_df, "prompt", "n_prompt_turns")
    )
    assert (
        "Exchange" not in formatted_df._jdf.queryExecution().executedPlan().toString()
    )

    actual = tokenize_preferences(formatted_df, tokenizer).collect()
    assert [(row.pair_id, row.prompt, row.chosen, row.rejected) for row in actual] == [
        *[
            (
                1,
                render_chatml([question]),
                render_chatml([long_answer]),
                render_chatml([("assistant", "no"), question]),
            )
        ]
        * 2,
        (2, "", render_chatml([question]), ""),
        (None, render_chatml([("", ""), question]), "", ""),
    ]
    assert [actual[0].rejected[a:b] for a, b in actual[0].rejected_spans] == [
        "no<|im_end|>"
    ]
    assert format_paired_lists(pairs_df.limit(0)).collect() == []


def test_handles_empty_input(spark, tokenizer):
    assert (
        tokenize_preferences(
            format_preferences(make_turns_df(spark, [])), tokenizer
        ).collect()
        == []
    )
