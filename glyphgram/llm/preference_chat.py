"""Preference pairs rendered as a shared prompt and two masked completions.

Both conversations of a pair start alike: the longest run of equal leading
turns is rendered once as the prompt, and what follows becomes the chosen and
the rejected completion.  A completion is a list of text parts, each marked
``trained`` or not: only what the assistant says, with its end mark, is.

All work is done by Spark's own array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"


def assemble_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (``role``, ``text``) in order.

    Repeated rows count once.  Rows without a turn number come first; rows of
    equal number stand in the order of role and text.
    """
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of leading turns that two conversations share."""
    first_difference = F.array_position(
        F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), F.lit(False)
    )
    shorter = F.least(F.size(chosen), F.size(rejected))
    return F.when(first_difference == 0, shorter).otherwise(F.least(first_difference - 1, shorter)).cast("int")


def _plain(text: Column) -> Column:
    """Text in which turn marks are split by a space, so that no turn can forge another."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(TURN_END))


def _completion(turns: Column) -> Column:
    """Parts of the turns: heads and other speakers are not trained on."""

    def parts(turn: Column) -> Column:
        return F.array(
            F.struct(_head(turn).alias("text"), F.lit(False).alias("trained")),
            F.struct(
                _body(turn).alias("text"),
                F.coalesce(turn["role"] == ASSISTANT, F.lit(False)).alias("trained"),
            ),
            F.struct(F.lit("\n").alias("text"), F.lit(False).alias("trained")),
        )

    return F.flatten(F.transform(turns, parts))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render ``chosen`` and ``rejected`` (arrays of ``role``, ``text``) of every pair.

    Adds ``prompt_turns``, ``prompt``, ``chosen_parts``, ``rejected_parts``, and
    ``usable``: whether both completions hold trained text and differ in it.
    Null conversations count as empty; other columns are kept.
    """
    kind = "array<struct<role:string,text:string>>"
    chosen, rejected = (
        F.coalesce(F.col(side).cast(kind), F.array().cast(kind)) for side in ("chosen", "rejected")
    )
    counted = pairs.withColumns({"chosen": chosen, "rejected": rejected}).withColumn(
        "prompt_turns", common_turns(F.col("chosen"), F.col("rejected"))
    )

    def rest(side: str) -> Column:
        return _completion(F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1))))

    def trained(side: str) -> Column:
        return F.transform(F.filter(side, lambda part: part["trained"]), lambda part: part["text"])

    opening = F.slice("chosen", F.lit(1), F.col("prompt_turns"))
    rendered = counted.withColumns(
        {
            "prompt": F.array_join(F.transform(opening, lambda t: F.concat(_head(t), _body(t), F.lit("\n"))), ""),
            "chosen_parts": rest("chosen"),
            "rejected_parts": rest("rejected"),
        }
    )
    return rendered.withColumn(
        "usable",
        (F.size(trained("chosen_parts")) > 0)
        & (F.size(trained("rejected_parts")) > 0)
        & (trained("chosen_parts") != trained("rejected_parts")),
    ).drop("chosen", "rejected")
