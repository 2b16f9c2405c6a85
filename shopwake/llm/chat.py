"""Format conversations for training and parse them back, using only native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from shopwake.llm.frames import broadcast_if_small
from shopwake.operators.joins import join_null_safe
from shopwake.operators.timeline import Timeline, sum_before
from shopwake.workspace import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``start``, the role, ``body``, the turn texts separated by ``joint``, then ``end``.

    Within a role or text, these and the ``reserved`` control tokens are escaped with a backslash after their first
    character, as in ``<\\/s>``. Already escaped tokens get an extra backslash, so escaping is reversible and leaves all
    other text unchanged.
    """

    start: str = "<s>"
    body: str = "<|text|>"
    joint: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        tokens = self._controls
        leading_chars = {"\\", *(token[:1] for token in tokens)}
        has_prefix_conflict = any(
            token.startswith(other)
            for token in tokens
            for other in set(tokens) - {token}
        )
        can_overlap = any(
            len(token) < 2 or token[0] == "\\" or leading_chars & set(token[1:])
            for token in tokens
        )
        if has_prefix_conflict or can_overlap or len(set(tokens)) < len(tokens):
            raise ValueError(
                "Control strings must differ, and their first characters occur nowhere else in them."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.joint, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opening(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._opening(r"\\++") + r"\\", "$1")

    def _opening(self, escape_pattern: str) -> str:
        """Build a regex for a control token's first character, with a lookahead for ``escape_pattern`` and the rest."""
        patterns = (
            f"{re.escape(token[0])}(?={escape_pattern}{re.escape(token[1:])})"
            for token in self._controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format ``turns (conv_id, turn, role, text)`` as ``conv_id, part, is_whole, formatted, loss_spans``.

    Adjacent turns with the same role are merged into one message. ``loss_spans`` holds the zero-based ``start`` and the
    ``length``, in code points, of each text from the trained role. Each row holds at most ``turns_per_part`` turns, so
    a very long conversation need not fit in one task: it is split into parts numbered from 0, with ``is_whole`` false.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turn = struct(
        turn_number.alias("number"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    split_turns = _split_into_parts(
        turns.select("conv_id", turn.alias("turn")), turns_per_part
    )
    parts = split_turns.groupBy("conv_id", "part", "is_whole").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    parts = parts.withColumn(
        "pieces", _pieces(_merge_adjacent_turns(col("turns")), template)
    )
    formatted = array_join("pieces.text", "").alias("formatted")
    return parts.select(
        "conv_id",
        "part",
        "is_whole",
        formatted,
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = template.unescape(substring_index(message, template.body, 1))
        content = substring_index(
            substring_index(message, template.body, -1), template.end, 1
        )
        return transform(
            split(content, re.escape(template.joint)),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    return flatten(
        transform(
            array_remove(split(formatted, re.escape(template.start)), ""), parse_message
        )
    )


def extract_loss_text(
    formatted: Column | str,
    loss_spans: Column | str,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""
    span_texts = transform(
        loss_spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return array_join(transform(span_texts, template.unescape), "")


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``is_whole`` columns. Turns in oversized conversations are ranked across multiple tasks."""
    oversized_convs = broadcast_if_small(
        turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    unsplit_turns, turns_to_split = (
        join_null_safe(turns, oversized_convs, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    unsplit_turns = unsplit_turns.withColumns(
        {"part": lit(0).cast("long"), "is_whole": lit(True)}
    )
    if oversized_convs.isEmpty():
        return unsplit_turns

    # The first id is only a tiebreaker, so the sort can spread duplicate rows across partitions.
    sorted_turns = turns_to_split.withColumn(
        "place", monotonically_increasing_id()
    ).orderBy("conv_id", "turn", "place")
    indexed_turns = materialize(
        sorted_turns.withColumn("place", monotonically_increasing_id())
    )
    ranked_turns = Timeline.fit(indexed_turns, ["conv_id"], ["place"]).scan(
        indexed_turns, rank=sum_before(lit(1))
    )
    part = floor(zeroifnull("rank") / turns_per_part).alias("part")
    return unsplit_turns.unionByName(
        ranked_turns.select("conv_id", "turn", part, lit(False).alias("is_whole"))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a ``role`` and the ``texts`` of that role's consecutive turns."""

    def build_message(role: Column, texts: Column) -> Column:
        return array(struct(role.alias("role"), texts.alias("texts")))

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        text = array(turn["text"])
        earlier_messages = F.slice(messages, 1, size(messages) - 1)
        merged = concat(
            earlier_messages,
            build_message(turn["role"], concat(last_message["texts"], text)),
        )
        return when(last_message["role"] == turn["role"], merged).otherwise(
            concat(messages, build_message(turn["role"], text))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _pieces(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as text segments, each with a ``trained`` flag marking whether it contributes to the loss."""

    def build_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_message(message: Column) -> Column:
        header = concat(
            lit(template.start), template.escape(message["role"]), lit(template.body)
        )
        turn_segments = transform(
            message["texts"],
            lambda text, index: array(
                build_segment(when(index == 0, header).otherwise(template.joint)),
                build_segment(
                    template.escape(text), message["role"] == template.trained_role
                ),
            ),
        )
        return array_append(flatten(turn_segments), build_segment(lit(template.end)))

    return flatten(transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = struct(acc["position"].alias("start"), length.alias("length"))
        spans = when(segment["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (acc["position"] + length).alias("position"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        segments,
        struct(lit(0).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
