r"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt.
What follows becomes two completions, each with a mask: the spans of characters
that the model wrote and is trained on (the assistant's text and its end mark).

Markers that stand in a role or text are escaped by a backslash (`<\|user|\>`), so no
text can pass for a turn; taking one backslash from each brings the text back.

Defined results: turns are equal if role and text are, nulls being equal to each
other; a null role is rendered as an empty one and null text as empty text; a
conversation that goes on for no turn after the prompt has an empty completion;
a null conversation counts as one without turns; equal pairs stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns that both conversations begin with."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(F.slice(chosen, 1, shorter), F.slice(rejected, 1, shorter), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")


def _escaped(text: Column) -> Column:
    """Put a backslash into every opening or closing marker, and one more into those that have some."""
    opened = F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")
    return F.regexp_replace(opened, r"\|(\\*)>", r"|\\$1>")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _escaped(turn["role"]), F.lit(MIDDLE))


def _body(turn: Column) -> Column:
    return F.concat(_escaped(turn["text"]), F.lit(CLOSE))


def rendered(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def learned_spans(turns: Column) -> Column:
    """(`start`, `end`) in characters of what the model wrote, within the rendered turns."""
    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_header(turn))
        end = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        learned = F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False))
        return F.struct(end.alias("at"), F.when(learned, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda done: done["spans"])


def preference_examples(pairs: DataFrame) -> DataFrame:
    """`pair_id`, prompt, and text and mask of both completions.

    `pairs` has `pair_id` and the arrays `chosen` and `rejected` of turns
    (`role`, `text`).
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    both = pairs.select("pair_id", *[F.coalesce(c, none).alias(c) for c in ("chosen", "rejected")])
    both = both.withColumn("shared", common_turns(F.col("chosen"), F.col("rejected")))
    rest = {c: F.slice(c, F.col("shared") + 1, F.size(c)) for c in ("chosen", "rejected")}
    both = both.select("pair_id", "shared", F.slice("chosen", 1, F.col("shared")).alias("prompt"), *[t.alias(c) for c, t in rest.items()])
    return both.select(
        "pair_id",
        F.col("shared").alias("prompt_turns"),
        rendered(F.col("prompt")).alias("prompt"),
        rendered(F.col("chosen")).alias("chosen"),
        learned_spans(F.col("chosen")).alias("chosen_mask"),
        rendered(F.col("rejected")).alias("rejected"),
        learned_spans(F.col("rejected")).alias("rejected_mask"),
    )


def gathered_turns(conversations: DataFrame) -> DataFrame:
    """(`conv_id`, `turns`): each conversation as one array, in order of `turn`, repeated rows once."""
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns"))
