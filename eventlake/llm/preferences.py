"""Turn chosen and rejected conversations into a shared prompt and two masked completions.

Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import let, running_totals
from eventlake.llm.frames import with_struct_fields
from eventlake.operators.joins import join_lookup
from eventlake.session import materialize

TURNS_PER_PART = 1024
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, line break, text, ``closing`` and another line break."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        """The part of a turn that is never trained on."""
        return F.concat(F.lit(self.opening), self._defused(turn["role"]), F.lit("\n"))

    def render(self, turn: Column) -> Column:
        """The text of a turn."""
        return F.concat(
            self.header(turn), self._defused(turn["text"]), F.lit(f"{self.closing}\n")
        )

    def _defused(self, text: Column) -> Column:
        """Put a space into the template's markers, so that a text cannot forge a turn."""
        for marker in filter(None, (self.opening, self.closing)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by ``conv_id``.

    The prompt is the longest run of leading turns in which both agree, in number, role and text.
    The result has ``conv_id``, ``part``, ``prompt`` and ``prompt_turns``, and for each side, such
    as ``chosen``: the rest of its turns as text, their count ``chosen_turns``, and ``chosen_mask``,
    the half-open ranges of code points to train on: the trained roles' texts and closing markers.

    A pair is one row, with ``part`` 0, as long as its turn numbers stay below ``turns_per_part``.
    A longer one goes on in further parts, whose texts join up in order, so no task holds it whole.

    If the sides are equal, both completions are empty. If a side is missing, so are the prompt and
    its completion. A null text is empty, a null role is ``unknown``, a null turn number is 0, and
    null ids form one conversation. Repeated rows count once, and different turns of one number are
    ordered by role and text. Other columns are ignored.
    """
    turns = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"))
    turns = turns.withColumn("part", F.expr(f"message.turn div {turns_per_part:d}"))
    parts = _group_turns_by_part(turns)
    shared = _shared_prefix_length(F.col("fork"))

    # Only a conversation of several parts can have forked in an earlier row.
    lengthy = materialize(
        turns.filter("part != 0").select("pair").distinct(), "lengthy"
    )
    if not lengthy.isEmpty():
        forked = _group_turns_by_part(
            join_lookup(turns, lengthy, ["pair"], "left_semi")
        ).filter("fork > 0")
        forks = materialize(
            forked.groupBy("pair").agg(F.min("part").alias("forked_in")), "forks"
        )
        parts = join_lookup(parts, forks, ["pair"], "left")
        shared = F.when(F.col("part") > F.col("forked_in"), 0).otherwise(shared)
    parts = parts.withColumn("shared", shared)
    return parts.select(
        "pair.conv_id", "part", *_render_pair(F.col("shared"), template)
    )


def format_message_lists(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    text_field: str = "content",
) -> DataFrame:
    """``format_preferences``, without a shuffle, for rows that each hold a whole pair.

    ``chosen`` and ``rejected`` are arrays of structs with ``role`` and ``text_field``. They are
    replaced by the completions, and the prompt, counts and masks are added. Every row stays, also a
    repeated one, with its other columns. A null array has no turns. A null role is ``unknown``, a
    null text is empty, and a null message is both.
    """

    def turns_of(side: str) -> Column:
        messages = F.coalesce(side, F.array())
        return F.transform(
            messages, lambda turn, i: _build_message(i, turn["role"], turn[text_field])
        )

    result = let(
        _shared_prefix_length(_divergence_position()),
        lambda shared: F.struct(*_render_pair(shared, template)),
    )
    return with_struct_fields(
        pairs.withColumns({side: turns_of(side) for side in SIDES}), result
    )


def _render_pair(shared: Column, template: ChatTemplate) -> list[Column]:
    """The prompt of ``shared`` turns and both completions, from the two sides' arrays of turns."""

    def text_of(messages: Column) -> Column:
        return F.array_join(
            F.transform(messages, lambda turn: template.render(turn)), ""
        )

    columns = [
        text_of(F.slice("chosen", 1, shared)).alias("prompt"),
        shared.alias("prompt_turns"),
    ]
    for side in SIDES:
        rest = F.slice(side, shared + 1, F.size(side))
        columns += [
            text_of(rest).alias(side),
            F.size(rest).alias(f"{side}_turns"),
            let(rest, lambda messages: _mask(messages, template)).alias(f"{side}_mask"),
        ]
    return columns


def _build_message(turn: Column, role: Column, text: Column) -> Column:
    return F.struct(
        F.zeroifnull(turn.cast("bigint")).alias("turn"),
        F.coalesce(role.cast("string"), F.lit("unknown")).alias("role"),
        F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))).alias("text"),
    )


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    message = _build_message(F.col("turn"), F.col("role"), F.col("text"))
    # Inside a struct, a null id joins with itself.
    pair = F.struct("conv_id").alias("pair")
    return conversations.select(
        pair, F.lit(side).alias("side"), message.alias("message")
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """Both sides' turns of each part, and their ``fork``."""
    gathered = [
        F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("message")))
        ).alias(side)
        for side in SIDES
    ]
    return (
        turns.groupBy("pair", "part")
        .agg(*gathered)
        .withColumn("fork", _divergence_position())
    )


def _divergence_position() -> Column:
    """The place from 1 of the first turn in which the sides differ, or 0."""
    return F.array_position(
        F.zip_with(*SIDES, lambda one, other: ~one.eqNullSafe(other)), True
    )


def _shared_prefix_length(fork: Column) -> Column:
    return F.when(fork > 0, fork - 1).otherwise(F.size("chosen")).cast("int")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    def trained_ranges(offsets: Column) -> Column:
        def trained_range(turn: Column, i: Column) -> Column:
            start = offsets[i] + F.length(template.header(turn))
            end = offsets[i + 1] - 1
            is_trained = turn["role"].isin(*template.trained_roles)
            return F.when(is_trained, F.struct(start.alias("start"), end.alias("end")))

        return F.array_compact(F.transform(messages, trained_range))

    lengths = F.transform(messages, lambda turn: F.length(template.render(turn)))
    return let(running_totals(lengths), trained_ranges)
