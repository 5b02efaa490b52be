"""Render conversations as training text and parse them back, using only Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[SEP]Anyone there?[/INST][REPLY]Yes.</s>

Consecutive turns with the same role share a block, separated by `[SEP]`. Roles not defined in the template are
written as `[ROLE]name[/ROLE]text[END]`. Control strings in the text are escaped with a backslash after their first
character (`<\\/s>`), or one more if already escaped. This prevents turn injection and keeps escaping reversible.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR = "<s>", "[SEP]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
NAME_OPEN = "[ROLE]"
NAME_CLOSE = "[/ROLE]"
NAMED_END = "[END]"
LOSS_ROLE = "assistant"

_OPENERS = {role: markers[0] for role, markers in ROLE_MARKERS.items()}
_CLOSERS = {role: markers[1] for role, markers in ROLE_MARKERS.items()}
CONTROL_STRINGS = (
    START,
    SEPARATOR,
    *_OPENERS.values(),
    *_CLOSERS.values(),
    NAME_OPEN,
    NAME_CLOSE,
    NAMED_END,
)


def _regex_alternation(strings: list[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


# Matches the first character of a control string, with a lookahead for zero or more backslashes and the remainder.
_CONTROL_START = "|".join(
    rf"{re.escape(first)}(?=\\*+{_regex_alternation([text[1:] for text in CONTROL_STRINGS if text[0] == first])})"
    for first in sorted({text[0] for text in CONTROL_STRINGS})
)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"({_CONTROL_START})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_CONTROL_START})\\", "$1")


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair)), key
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block_starts(turns: Column) -> Column:
    """Return the start index of each block of consecutive turns with the same role.

    The accumulator holds only indices to avoid copying text at each step.
    """

    def merge(starts: Column, index: Column) -> Column:
        is_same_role = turns[index]["role"] == turns[F.element_at(starts, -1)]["role"]
        return F.when(is_same_role, starts).otherwise(F.array_append(starts, index))

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1), F.array(F.lit(0)), merge
    )


def _group_turns(turns: Column, starts: Column) -> Column:
    """Split `turns` at the `starts` indices, returning a (`role`, `texts`) struct per block."""

    def build_block(start: Column, index: Column) -> Column:
        length = F.coalesce(F.get(starts, index + 1), F.size(turns)) - start
        return F.struct(
            turns[start]["role"].alias("role"),
            F.slice(turns, start + 1, length)["text"].alias("texts"),
        )

    return F.transform(starts, build_block)


def _render(block: Column) -> Column:
    role = block["role"]
    opener = F.coalesce(
        _map_lookup(role, _OPENERS),
        F.concat(F.lit(NAME_OPEN), escape(role), F.lit(NAME_CLOSE)),
    )
    closer = F.coalesce(_map_lookup(role, _CLOSERS), F.lit(NAMED_END))

    def render_turn(text: Column, index: Column) -> Column:
        marker = F.when(index == 0, opener).otherwise(SEPARATOR)
        return F.array(
            _segment(marker, F.lit(False)), _segment(escape(text), role == LOSS_ROLE)
        )

    return F.concat(
        F.flatten(F.transform(block["texts"], render_turn)),
        F.array(_segment(closer, F.lit(False))),
    )


def format_conversations(
    turns_df: DataFrame, turns_per_record: int = 4096
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows as one record per `conv_id` and `part`.

    Each record contains the `formatted` text and its `segments`, each with a `text` and a `loss` flag. The flags form
    the loss mask, which is true for assistant text only and never for markers. A part spans `turns_per_record` turn
    numbers, so a typical conversation fits in part 0, while a very long one is distributed across tasks.

    Rows are ordered by turn, role and text; rows with a null turn sort last in part 0. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and
    other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    part = F.coalesce(F.floor(F.col("turn") / turns_per_record), F.lit(0)).alias("part")
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", role, text
    )
    grouped_df = turns_df.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    turns, starts = F.col("turns"), F.col("starts")
    blocks_df = grouped_df.withColumn("starts", _block_starts(turns)).withColumn(
        "blocks", _group_turns(turns, starts)
    )
    segments = F.concat(
        F.array(_segment(F.lit(START), F.lit(False))),
        F.flatten(F.transform("blocks", _render)),
    )
    return blocks_df.select("conv_id", "part", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments.text"), "")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""
    pattern = f"^(?:{_regex_alternation(list(_OPENERS.values()))}|{re.escape(NAME_OPEN)}((?s:.*?)){re.escape(NAME_CLOSE)})"
    role_by_marker = {marker: role for role, marker in _OPENERS.items()}

    def parse_block(block: Column) -> Column:
        marker = F.regexp_extract(block, pattern, 0)
        name = F.regexp_extract(block, pattern, 1)
        role = F.coalesce(_map_lookup(marker, role_by_marker), unescape(name))
        texts = F.split(F.substr(block, F.length(marker) + 1), re.escape(SEPARATOR))
        return F.zip_with(
            F.array_repeat(role, F.size(texts)),
            texts,
            lambda turn_role, text: F.struct(
                turn_role.alias("role"), unescape(text).alias("text")
            ),
        )

    blocks = F.split(
        F.substr(formatted, F.lit(len(START) + 1)),
        _regex_alternation([*_CLOSERS.values(), NAMED_END]),
    )
    return F.flatten(
        F.transform(F.filter(blocks, lambda block: block != ""), parse_block)
    )


def extract_loss_text(segments: Column) -> Column:
    """Unescape and concatenate the text of all segments whose `loss` flag is set."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )
