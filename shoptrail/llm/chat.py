"""Format conversations as training text with a loss mask, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.columns import exclusive_scan, text_or_empty
from shoptrail.operators.ordering import scan_in_order
from shoptrail.operators.skew import find_hot_keys


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters: ``message_start role role_end text [turn_break text ...] message_end``.

    Consecutive turns with the same role share a message. Roles and texts are escaped by doubling
    backslashes and inserting one after the first character of each delimiter and ``reserved`` string.
    This prevents delimiter injection and lets the turns be parsed back losslessly.
    """

    message_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_break: str = "<|im_next|>"
    message_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        forbidden_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no opening character inside"
            )
        if any(
            longer.startswith(shorter)
            for longer, shorter in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (
            self.message_start,
            self.role_end,
            self.turn_break,
            self.message_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string in it."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its ``(role, text)`` turns."""

        def parse_message(fields: Column) -> Column:
            role = self.unescape(
                F.substr(fields[0], F.lit(len(self.message_start) + 1))
            ).alias("role")
            texts = F.split(fields[1], re.escape(self.turn_break))
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        messages = F.array_remove(F.split(formatted, re.escape(self.message_end)), "")
        split_messages = F.transform(
            messages, lambda message: F.split(message, re.escape(self.role_end))
        )
        return F.flatten(F.transform(split_messages, parse_message))

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without separators."""
        span_texts = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescape(F.array_join(span_texts, ""))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part_no, n_messages, text, loss_spans)``.

    ``loss_spans`` holds one ``(start, end)`` code point range per turn whose role is in ``loss_roles``.
    Conversations are split into well-formed examples of up to ``turns_per_part`` turns, numbered from 0,
    which bounds how many turns a task collects at once without dropping any.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken
    by role and text. Duplicate rows count as separate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    hot_keys = find_hot_keys(normalized, ["conv_id"])
    numbered = scan_in_order(
        normalized, hot_keys, ["turn", "role", "text"], totals={"position": F.lit(1)}
    )
    part_no = F.floor((F.col("position") - 1) / turns_per_part).alias("part_no")
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "role", "text")))
    parts = numbered.groupBy("conv_id", part_no).agg(
        _merge_consecutive_turns(sorted_turns).alias("messages")
    )
    with_fragments = parts.withColumn(
        "fragments", _build_fragments(F.col("messages"), template, loss_roles)
    )
    return with_fragments.select(
        "conv_id",
        "part_no",
        F.size("messages").alias("n_messages"),
        F.array_join("fragments.text", "").alias("text"),
        _loss_spans(F.col("fragments")).alias("loss_spans"),
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` messages."""

    def add_turn(messages: Column, turn: Column) -> Column:
        def append_message(preceding: Column, texts: Column) -> Column:
            return F.concat(
                preceding,
                F.array(F.struct(turn.role.alias("role"), texts.alias("texts"))),
            )

        last = F.try_element_at(messages, F.lit(-1))
        merged = append_message(
            F.slice(messages, 1, F.size(messages) - 1),
            F.concat(last.texts, F.array(turn.text)),
        )
        return F.when(last.role == turn.role, merged).otherwise(
            append_message(messages, F.array(turn.text))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _build_fragments(
    messages: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Build the ``(text, in_loss)`` fragments that make up the formatted text."""

    def make_fragment(text: Column, in_loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss).alias("in_loss"))

    def render_message(message: Column) -> Column:
        def render_turn(text: Column, index: Column) -> Column:
            delimiter = F.when(
                index + 1 < F.size(message.texts), template.turn_break
            ).otherwise(template.message_end)
            return F.array(
                make_fragment(
                    template.escape(text), message.role.isin(list(loss_roles))
                ),
                make_fragment(delimiter),
            )

        header = F.concat(
            F.lit(template.message_start),
            template.escape(message.role),
            F.lit(template.role_end),
        )
        return F.concat(
            F.array(make_fragment(header)),
            F.flatten(F.transform(message.texts, render_turn)),
        )

    return F.flatten(F.transform(messages, render_message))


def _loss_spans(fragments: Column) -> Column:
    def to_span(fragment: Column, start: Column) -> Column:
        return F.when(
            fragment.in_loss,
            F.struct(
                start.alias("start"), (start + F.length(fragment.text)).alias("end")
            ),
        )

    offsets = exclusive_scan(
        F.transform(fragments, lambda fragment: F.length(fragment.text))
    )
    return F.array_compact(F.zip_with(fragments, offsets, to_span))
