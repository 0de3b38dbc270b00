"""Format conversations as training text with a loss mask, using only Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[MORE]Anyone there?[/INST][REPLY]Yes.</s>

Consecutive turns with the same role are merged into one block, delimited by a separator.
Control tokens inside a turn's text are escaped with a backslash after their first character.
Already escaped forms get an extra backslash, so escaping is reversible. Other text is unchanged.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from adclick.llm.documents import sanitize_text
from adclick.operators.ordering import with_exclusive_prefix_sum
from adclick.sources.scratch import materialize

_BRACKETED = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings, each a name in angle or square brackets.

    `marks` opens and closes the blocks of each role. Any other role is spelled out between the
    first two of `other_marks`, and its block is closed by the third.
    """

    begin: str = "<s>"
    separator: str = "[MORE]"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    other_marks: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_role: str = "assistant"

    def __post_init__(self):
        tokens = self._controls()
        if len(set(tokens)) < len(tokens) or not all(map(_BRACKETED.fullmatch, tokens)):
            raise ValueError(
                "control strings must be distinct names in angle or square brackets"
            )

    def format(
        self, turns: DataFrame, max_chars: int = 2**22, max_turns: int = 1024
    ) -> DataFrame:
        """Format (conv_id, turn, role, text) rows as (conv_id, segment, text, loss_spans) rows.

        `loss_spans` holds the zero-based start and length, in code points, of each `learned_role`
        text. Turns are sorted by turn (nulls last), role and text, and duplicates are kept. A null
        role or text is treated as empty, and rows with a null conv_id form one conversation.
        Oversized conversations are split into segments, numbered from 0, of at most `max_turns`
        turns and, excluding the last turn, `max_chars` characters. Turns are never split. Other
        columns are ignored, and empty input gives empty output.
        """
        turn = struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        df = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))
        grouped = _assign_segments(df, max_chars, max_turns).groupBy(
            "conversation", "segment"
        )
        blocks = grouped.agg(_merged(sort_array(collect_list("turn"))).alias("blocks"))
        pieces = flatten(transform("blocks", self._pieces))
        return blocks.withColumn("pieces", pieces).select(
            "conversation.conv_id",
            "segment",
            concat(lit(self.begin), array_join("pieces.text", "")).alias("text"),
            _loss_spans(col("pieces"), len(self.begin)).alias("loss_spans"),
        )

    def parse(self, text: Column) -> Column:
        """Parse formatted text back into an array of unescaped (role, text) turns."""
        role_start, role_end, block_end = map(re.escape, self.other_marks)
        prefixes = _alternation_pattern(prefix for prefix, _ in self.marks.values())
        suffixes = _alternation_pattern(suffix for _, suffix in self.marks.values())

        def parse_block(block: Column) -> Column:
            role = self.unescape(
                regexp_extract(block, f"(?s)^{role_start}(.*?){role_end}", 1)
            )
            for name, (prefix, _) in self.marks.items():
                role = when(block.startswith(prefix), name).otherwise(role)
            body = regexp_replace(
                block, f"(?s)^(?:{role_start}.*?{role_end}|{prefixes})", ""
            )
            return transform(
                split(body, re.escape(self.separator)),
                lambda content: struct(
                    role.alias("role"), self.unescape(content).alias("text")
                ),
            )

        blocks = split(
            substr(text, lit(len(self.begin) + 1)), f"{block_end}|{suffixes}"
        )
        return flatten(transform(array_remove(blocks, ""), parse_block))

    def learned_texts(self, text: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each loss span."""
        return transform(
            loss_spans,
            lambda span: self.unescape(text.substr(span["start"] + 1, span["length"])),
        )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        return regexp_replace(text, rf"([<\[]){self._rest_of_control()}", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to recover the original text."""
        return regexp_replace(text, rf"([<\[])\\{self._rest_of_control()}", "$1")

    def _controls(self) -> list[str]:
        role_tokens = [token for pair in self.marks.values() for token in pair]
        return [self.begin, self.separator, *role_tokens, *self.other_marks]

    def _rest_of_control(self) -> str:
        return rf"(?=\\*(?:{_alternation_pattern(token[1:] for token in self._controls())}))"

    def _pieces(self, block: Column) -> Column:
        """Render a block as a (text, learned) array of delimiters, separators and escaped texts."""
        role_start, role_end, suffix = map(lit, self.other_marks)
        prefix = concat(role_start, self.escape(block["role"]), role_end)
        for role, delimiters in self.marks.items():
            prefix = when(block["role"] == role, delimiters[0]).otherwise(prefix)
            suffix = when(block["role"] == role, delimiters[1]).otherwise(suffix)

        def to_piece(text: Column, is_target: Column | bool = False) -> Column:
            return struct(text.alias("text"), lit(is_target).alias("learned"))

        def render_turn(text: Column, index: Column) -> Column:
            delimiter = when(index == 0, prefix).otherwise(self.separator)
            is_target = block["role"] == self.learned_role
            return array(to_piece(delimiter), to_piece(self.escape(text), is_target))

        return array_append(
            flatten(transform(block["texts"], render_turn)), to_piece(suffix)
        )


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings)) or "(?!)"


def _assign_segments(df: DataFrame, max_chars: int, max_turns: int) -> DataFrame:
    """Add a `segment` column. Only oversized conversations go through the distributed sort."""
    n_chars = F.length("turn.role").cast("long") + F.length("turn.text")
    weighted_df = df.withColumn("weight", greatest(n_chars * max_turns, lit(max_chars)))
    capacity = max_chars * max_turns
    sizes = weighted_df.groupBy("conversation").agg(F.sum("weight").alias("total"))
    oversized = materialize(sizes.filter(col("total") > capacity), "long-conversations")
    single_segment_df = df.withColumn("segment", lit(0).cast("long"))
    if oversized.isEmpty():
        return single_segment_df
    to_split = materialize(
        weighted_df.join(oversized, "conversation", "left_semi"), "long-turns"
    )
    offsets = with_exclusive_prefix_sum(
        to_split, "conversation", ["turn"], "weight", "before"
    )
    segmented_df = offsets.selectExpr(*df.columns, f"before DIV {capacity} AS segment")
    return single_segment_df.join(oversized, "conversation", "left_anti").unionByName(
        segmented_df
    )


def _merged(turns: Column) -> Column:
    """Merge sorted turns into an array of (role, texts), one per consecutive run of a role."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        new_block = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged_blocks = array_append(F.slice(blocks, 1, size(blocks) - 1), extended)
        is_same_role = last_block["role"] == turn["role"]
        return when(is_same_role, merged_blocks).otherwise(
            array_append(blocks, new_block)
        )

    empty_blocks = array().cast("ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>")
    return aggregate(turns, empty_blocks, merge_turn)


def _loss_spans(pieces: Column, start_offset: int) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["start"]
        spans = acc["spans"]
        length = F.length(piece["text"])
        extended = array_append(
            spans, struct(start.alias("start"), length.alias("length"))
        )
        spans = when(piece["learned"], extended).otherwise(spans)
        return struct((start + length).alias("start"), spans.alias("spans"))

    empty_spans = array().cast("ARRAY<STRUCT<start: INT, length: INT>>")
    initial_state = struct(lit(start_offset).alias("start"), empty_spans.alias("spans"))
    return aggregate(pieces, initial_state, accumulate_spans)["spans"]
