"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form that side's completion, in which only the assistant's text contributes to the loss.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.llm.arrays import lengths_to_offsets
from balancete.llm.bpe import Tokenizer
from balancete.llm.tasks import Columns, add_columns

TURNS_PER_ROW = 1024
SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """Turn delimiters (ChatML by default) and the role that the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text`` as one row per pair.

    The result has ``pair_id``, ``part``, ``n_prompt_turns``, ``prompt``, ``chosen`` and
    ``rejected``; the prompt plus a completion is that side's full conversation. ``chosen_spans``
    and ``rejected_spans`` hold the code point offsets of the trained role's texts, including their
    end-of-turn markers.

    Both sides must use the same turn numbering, starting at 0 or 1. A pair with turn numbers of
    ``turns_per_row`` or higher is split across rows, to be concatenated in ``part`` order, so no
    task has to hold an unbounded conversation in memory. Nothing is truncated.

    Input rows are deduplicated. Turns with the same number are ordered by role and text, and null
    turn numbers sort first. A null role or text is treated as empty, and null pair ids form one
    pair. Rows with any other side are ignored. Identical sides produce empty completions, and a
    missing side produces an empty prompt.
    """
    # Wrapping the id in a struct makes the later join null-safe without reshuffling the turns.
    pair_key = F.struct("pair_id").alias("pair")
    part = F.greatest(F.floor(F.col("turn") / turns_per_row), F.lit(0)).alias("part")
    turn = F.struct("turn", *_fill_null_turn_fields(F.col("role"), F.col("text")))
    side_aggs = [
        F.sort_array(F.collect_set(F.when(F.col("side") == s, turn))).alias(s)
        for s in SIDES
    ]
    turns = turns.filter(F.col("side").isin(*SIDES))
    parts = turns.groupBy(pair_key, part).agg(*side_aggs)
    multipart_pairs = (
        turns.filter(F.col("turn") >= turns_per_row).select(pair_key).distinct()
    )
    return _render_pairs(
        _add_shared_turn_count(parts, multipart_pairs), template
    ).select(
        "pair.pair_id",
        "part",
        "n_prompt_turns",
        "prompt",
        *SIDES,
        *(f"{s}_spans" for s in SIDES),
    )


def format_paired_lists(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render rows whose ``chosen`` and ``rejected`` are lists of ``role`` and ``text``.

    Requires no shuffle. The lists are replaced by the completions, and the prompt, its turn count
    and the spans are added as in `format_preferences`, overwriting any columns with those names.
    All rows are preserved, including duplicates, and nothing is truncated. A null list, turn, role
    or text is treated as empty.
    """

    def fill_nulls(turn: Column) -> Column:
        return F.struct(*_fill_null_turn_fields(turn.role, turn.text))

    side_cols = {
        side: F.coalesce(F.transform(side, fill_nulls), F.array()) for side in SIDES
    }
    with_prompt_length = pairs.withColumns(side_cols).withColumn(
        "n_prompt_turns", _common_prefix_length()
    )
    return _render_pairs(with_prompt_length, template)


def tokenize_preferences(pairs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``prompt_ids``, and each side's ``_ids`` and loss ``_mask``, to formatted pairs.

    Texts are split at span boundaries and each segment is encoded separately, so no token crosses
    a boundary. Special tokens inside a turn are encoded as plain text. An empty text has no ids.
    """

    def encode(_: pa.Array, prompt: pa.Array, *sides: pa.Array) -> Columns:
        columns = [tokenizer.encode(prompt, match_special=False)]
        for segments in sides:
            ids = tokenizer.encode(segments.flatten(), match_special=False)
            n_segments = pc.list_value_length(segments).to_numpy()
            segment_idx = np.arange(len(ids)) - np.repeat(
                lengths_to_offsets(n_segments)[:-1], n_segments
            )
            mask = np.repeat(segment_idx % 2 == 1, pc.list_value_length(ids))
            offsets = ids.offsets.take(lengths_to_offsets(n_segments))
            columns += [
                pa.ListArray.from_arrays(offsets, values)
                for values in (ids.values, mask)
            ]
        return columns

    sides_schema = ", ".join(
        f"{side}_ids array<int>, {side}_mask array<boolean>" for side in SIDES
    )
    n_bytes = sum(F.octet_length(name) for name in ("prompt", *SIDES))
    inputs = [n_bytes, "prompt", *map(_split_at_spans, SIDES)]
    return add_columns(pairs, inputs, encode, f"prompt_ids array<int>, {sides_schema}")


def _fill_null_turn_fields(role: Column, text: Column) -> list[Column]:
    return [
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ]


def _common_prefix_length() -> Column:
    matches = F.zip_with(
        *SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _add_shared_turn_count(parts: DataFrame, multipart_pairs: DataFrame) -> DataFrame:
    """Add the number of turns in each part that belong to its pair's longest common prefix.

    Only ``multipart_pairs`` have earlier parts to check. If there are none, Spark prunes that
    branch of the plan, and the shuffled turns are read once.
    """
    parts = parts.withColumn("n_same", _common_prefix_length())

    # Run the window over each part's match flag only, to avoid shuffling the turns again.
    sides_match = (F.col("n_same") == F.greatest(*map(F.size, SIDES))).alias("agrees")
    flags = parts.select("pair", "part", sides_match).join(
        multipart_pairs, "pair", "left_semi"
    )
    preceding_parts = (
        Window.partitionBy("pair")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flags = flags.select(
        "pair", "part", F.bool_and("agrees").over(preceding_parts).alias("in_prefix")
    )
    flagged_parts = parts.join(flags.filter("NOT in_prefix"), ["pair", "part"], "left")
    return flagged_parts.withColumn(
        "n_prompt_turns", F.expr("if(in_prefix IS NULL, n_same, 0)")
    )


def _render_pairs(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render the first ``n_prompt_turns`` as the prompt and the rest as each side's completion."""
    n_prompt_turns = F.col("n_prompt_turns")
    completions = {
        side: F.slice(side, n_prompt_turns + 1, F.size(side)) for side in SIDES
    }
    return pairs.withColumns(
        {"prompt": _render_turns(F.slice("chosen", 1, n_prompt_turns), template)}
        | {side: _render_turns(turns, template) for side, turns in completions.items()}
        | {
            f"{side}_spans": _spans(turns, template)
            for side, turns in completions.items()
        }
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.before_role), turn.role, F.lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.end_of_turn + template.between_turns)
    rendered = F.transform(
        turns, lambda turn: F.concat(_render_header(turn, template), turn.text, suffix)
    )
    return F.array_join(rendered, "")


def _spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(_render_header(turn, template))
        end = start + F.length(turn.text) + len(template.end_of_turn)
        extended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, extended).otherwise(
            acc.spans
        )
        return F.struct(
            (end + len(template.between_turns)).alias("length"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>").alias("spans")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("length"), empty_spans), add_turn
    ).spans


def _split_at_spans(side: str) -> Column:
    """Split a completion into segments that alternate between outside and inside its spans."""
    boundaries = F.flatten(
        F.transform(f"{side}_spans", lambda span: F.array(span.start, span.end))
    )
    starts = F.array_prepend(boundaries, 0)
    ends = F.array_append(boundaries, F.length(side))
    return F.zip_with(
        starts, ends, lambda start, end: F.substring(side, start + 1, end - start)
    )
