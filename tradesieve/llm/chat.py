"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

The chat template is ``<s>[SYS]...[/SYS][INST]...[/INST][REPLY]...</s>``, and any other role is written as
``[ROLE]name[TEXT]...[/ROLE]``. Consecutive turns with the same role are merged into one message, separated
by ``[TURN]``.

A control string inside a text is escaped with a backslash after its first character, and one that already
has backslashes there gets one more. This prevents marker injection and keeps the escaping reversible.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve.functions.measures import make_struct
from tradesieve.llm.corpus import text_or_empty

BEGIN, NEXT_TURN = "<s>", "[TURN]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
TRAINED_ROLE = "assistant"

_CLOSING_MARKERS = [*(closing for _, closing in ROLE_MARKERS.values()), OTHER_END]
_OPENING_MARKERS = [*(opening for opening, _ in ROLE_MARKERS.values()), OTHER_TEXT]
CONTROL_STRINGS = [BEGIN, NEXT_TURN, OTHER_ROLE, *_OPENING_MARKERS, *_CLOSING_MARKERS]

# Spark copies an aggregate's accumulator at every step, so long conversations are folded in chunks.
_TURNS_PER_FOLD = 256

# Matches the first character of a control string, allowing backslashes between it and the rest.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
    for marker in CONTROL_STRINGS
)


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _replace_at_controls(text: Column, suffix_pattern: str, replacement: str) -> Column:
    may_contain_marker = text.contains("<") | text.contains("[")
    return F.when(
        may_contain_marker,
        F.regexp_replace(
            text, f"({_CONTROL_START_PATTERN}){suffix_pattern}", replacement
        ),
    ).otherwise(text)


def escape(text: Column) -> Column:
    return _replace_at_controls(text, "", r"$1\\")


def unescape(text: Column) -> Column:
    return _replace_at_controls(text, r"\\", "$1")


def _message_start_indices(turns: Column) -> Column:
    """Return the index of each message's first turn in the sorted ``turns``."""

    def append_if_new_role(acc: Column, index: Column) -> Column:
        same_role = F.get(turns, index).role == F.get(turns, index - 1).role
        return F.when(same_role, acc).otherwise(F.array_append(acc, index))

    def find_starts_in_chunk(chunk_start: Column) -> Column:
        indices = F.sequence(
            chunk_start, F.least(chunk_start + _TURNS_PER_FOLD, F.size(turns)) - 1
        )
        return F.aggregate(indices, F.array().cast("array<int>"), append_if_new_role)

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(turns) - 1, F.lit(_TURNS_PER_FOLD)),
            find_starts_in_chunk,
        )
    )


def _merge_turns(turns: Column, start_indices: Column) -> Column:
    """Split ``turns`` at ``start_indices`` and merge each run into one ``(role, texts)`` message."""

    def build_message(start: Column, index: Column) -> Column:
        message_turns = F.slice(
            turns,
            start + 1,
            F.coalesce(F.get(start_indices, index + 1), F.size(turns)) - start,
        )
        return make_struct(role=F.get(turns, start).role, texts=message_turns["text"])

    return F.transform(start_indices, build_message)


def _message_segments(message: Column) -> Column:
    """Return the markers and escaped texts of a ``message``, each flagged with whether it counts toward the loss."""
    role = message.role

    def get_marker(position: int, default: Column) -> Column:
        return F.coalesce(
            *(
                F.when(role == name, markers[position])
                for name, markers in ROLE_MARKERS.items()
            ),
            default,
        )

    opening_marker = get_marker(
        0, F.concat(F.lit(OTHER_ROLE), escape(role), F.lit(OTHER_TEXT))
    )
    closing_marker = get_marker(1, F.lit(OTHER_END))

    def format_turn(text: Column, index: Column) -> Column:
        return F.array(
            make_struct(
                text=F.when(index == 0, opening_marker).otherwise(NEXT_TURN),
                trained=F.lit(False),
            ),
            make_struct(text=escape(text), trained=role == TRAINED_ROLE),
        )

    return F.array_append(
        F.flatten(F.transform(message.texts, format_turn)),
        make_struct(text=closing_marker, trained=F.lit(False)),
    )


def _prefix_sums(sizes: Column) -> Column:
    """Compute prefix sums with an O(n log n) Hillis-Steele scan; appending to an array would take O(n^2)."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(sizes)))), sizes, scan_step
    )


def _loss_spans(segments: Column) -> Column:
    def build_span(segment: Column, end: Column) -> Column:
        return F.when(
            segment.trained,
            make_struct(start=end - F.octet_length(segment.text), end=end),
        )

    end_offsets = _prefix_sums(
        F.transform(segments, lambda segment: F.octet_length(segment.text))
    )
    return F.array_compact(F.zip_with(segments, end_offsets, build_span))


def format_conversations(
    turns: DataFrame, turns_per_row: int | None = None
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, loss_spans)`` in one shuffle.

    ``loss_spans`` holds the ``[start, end)`` UTF-8 byte offsets of each assistant text in ``formatted``.
    By default a conversation must fit in a single row (part 0). For longer conversations, ``turns_per_row``
    splits them by turn number into parts that are formatted by separate tasks; no turns are dropped.

    Turns are ordered by turn number, nulls last, with ties broken by role and text. Duplicate rows are
    kept. A null text or role is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input gives an empty result.
    """
    turn_number = F.col("turn")
    part = (
        F.floor(turn_number / turns_per_row) if turns_per_row else F.lit(0).cast("long")
    )
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turn = make_struct(
        unnumbered=turn_number.isNull(),
        number=turn_number,
        role=role,
        text=text_or_empty(),
    )
    bos_segment = make_struct(text=F.lit(BEGIN), trained=F.lit(False))
    return (
        turns.select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("heads", _message_start_indices(F.col("turns")))
        .withColumn("messages", _merge_turns(F.col("turns"), F.col("heads")))
        .withColumn(
            "pieces",
            F.array_prepend(
                F.flatten(F.transform("messages", _message_segments)), bos_segment
            ),
        )
        .select(
            "conv_id",
            "part",
            F.concat_ws("", "pieces.text").alias("formatted"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def _parse_message_turns(message: Column) -> Column:
    """Parse one formatted ``message``, without its closing marker, into ``(role, text)`` turns."""
    custom_role = unescape(
        F.substr(F.substring_index(message, OTHER_TEXT, 1), F.lit(len(OTHER_ROLE) + 1))
    )
    role = F.coalesce(
        *(
            F.when(message.startswith(markers[0]), name)
            for name, markers in ROLE_MARKERS.items()
        ),
        custom_role,
    )
    texts = F.split(
        F.split(message, _regex_alternation(_OPENING_MARKERS), 2)[1],
        re.escape(NEXT_TURN),
    )
    return F.transform(texts, lambda text: make_struct(role=role, text=unescape(text)))


def parse_turns(formatted: Column) -> Column:
    """Parse a ``formatted`` conversation back into its ``(role, text)`` turns using only the markers."""
    messages = F.split(
        F.substr(formatted, F.lit(len(BEGIN) + 1)), _regex_alternation(_CLOSING_MARKERS)
    )
    return F.flatten(F.transform(F.array_remove(messages, ""), _parse_message_turns))


def extract_training_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""

    def extract_spans(data: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: F.substring(data, span.start + 1, span.end - span.start),
        )

    # Wrap the bytes in a single-element array so that the cast runs once instead of once per span.
    spans = F.flatten(
        F.transform(F.array(formatted.cast("binary")), extract_spans)
    ).cast("array<string>")
    return F.concat_ws("", F.transform(spans, unescape))
