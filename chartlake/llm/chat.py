"""Render conversations as training text that can be parsed back into the original turns.

Each turn is rendered unescaped, parsed and compared with its source. A mismatch means its content
conflicts with the template, so progressively stronger escaping is tried until the round trip
succeeds. The whole conversation is then validated the same way. Only Spark SQL expressions are used.

    conversation = turn*
    turn         = turn_start content role_end content turn_end
    content      = any text without a control string

A control string is escaped by a backslash after its first character, so that a tokenizer does not
read it as a special token: `</s>` becomes `<\\/s>`, and `<\\/s>` in turn becomes `<\\\\/s>`.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.documents import sanitize_text


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other `reserved` strings that must not appear unescaped in content."""

    turn_start: str
    role_end: str
    turn_end: str
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        for index, control in enumerate(controls):
            others = controls[:index] + controls[index + 1 :]
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash"
                )
            if first_chars & set(control[1:]) or control.startswith(others):
                raise ValueError(f"{control!r} can overlap another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def render(self, role: Column, text: Column) -> Column:
        start, separator, end = map(F.lit, self.controls[:3])
        return F.concat(start, role, separator, text, end)

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of unescaped `role` and `text`, with null for malformed segments."""
        segments = F.split(formatted, f"(?={re.escape(self.turn_start)})")
        return F.transform(F.array_remove(segments, ""), self._parse_turn)

    def escape_controls(self, content: Column) -> Column:
        return F.regexp_replace(content, f"({self._openers(followed_by='')})", r"$1\\")

    def escape_controls_and_escapes(self, content: Column) -> Column:
        return F.regexp_replace(
            content, f"({self._openers(followed_by=r'\\*+')})", r"$1\\"
        )

    def unescape(self, content: Column) -> Column:
        return F.regexp_replace(
            content, rf"({self._openers(followed_by=r'\\++')})\\", "$1"
        )

    def _openers(self, followed_by: str) -> str:
        """Build a regex for a control string's first character, with `followed_by` before the rest."""
        return "|".join(
            f"{re.escape(control[0])}(?={followed_by}{re.escape(control[1:])})"
            for control in self.controls
        )

    def _parse_turn(self, segment: Column) -> Column:
        start, separator, end, *_ = patterns = [
            re.escape(control) for control in self.controls
        ]
        turn_pattern = rf"(?s)\A{start}(?>(.*?){separator})(.*){end}\z"
        role, text = (
            self.unescape(F.regexp_extract(segment, turn_pattern, group))
            for group in (1, 2)
        )
        has_three_controls = F.regexp_count(segment, F.lit("|".join(patterns))) == 3
        return F.when(
            has_three_controls & segment.rlike(turn_pattern), _turn_struct(role, text)
        )


BRACKET_TEMPLATE = ChatTemplate(
    "[ROLE]", "[/ROLE]", "</s>", reserved=("<s>", "[INST]", "[/INST]")
)
HEADER_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=("<|endoftext|>",)
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    trained_role: str = "assistant",
    train_on_turn_end: bool = False,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text, ignoring other columns.

    Returns `conv_id`, `part`, the `formatted` text, the number of `escaped_turns`, and `loss_spans`.
    The spans locate the texts of `trained_role`, as `start` and `end` in code points and as
    `byte_start` and `byte_end` in UTF-8 bytes. Offsets are zero-based and end-exclusive.

    Each output row holds a single string, which must fit in a task's memory. For conversations of
    unbounded length, set `turns_per_part`: part n is then a separate row starting at turn number
    n * `turns_per_part`. Otherwise there is only part 0. Concatenating the parts in order gives
    the full text.

    A null role or text is treated as empty, and long values are never truncated. Null turn numbers
    sort last (in a null part when splitting), ties are ordered by role and text, and duplicate rows
    are all rendered. Rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    source = turns.select(
        "conv_id",
        part.alias("part"),
        "turn",
        *(sanitize_text(c).alias(c) for c in ("role", "text")),
    )
    rendered_turns = _render_turns(
        _escape_turns(source, template), template, train_on_turn_end
    )
    span = F.when(F.col("role") == trained_role, F.col("span")).alias("span")
    entry = F.struct(
        "place",
        "rendered",
        _turn_struct(F.col("role"), F.col("text")).alias("source"),
        span,
    )
    conversations = (
        rendered_turns.groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("turns"),
            F.count_if("escaped").alias("escaped_turns"),
        )
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )
    round_trip_ok = template.parse(F.col("formatted")) == F.col("turns.source")
    round_trip_error = F.raise_error(
        F.format_string("conversation %s does not parse back", "conv_id")
    )
    return conversations.select(
        "conv_id",
        "part",
        F.when(round_trip_ok, F.col("formatted"))
        .otherwise(round_trip_error)
        .alias("formatted"),
        "escaped_turns",
        F.array_compact("turns.span").alias("loss_spans"),
    )


def parse_conversations(
    conversations: DataFrame, template: ChatTemplate = BRACKET_TEMPLATE
) -> DataFrame:
    """Add the `turns` parsed from `formatted` and the unescaped `loss_text` covered by `loss_spans`."""

    def extract_loss_text(utf8: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                utf8, span.byte_start + 1, span.byte_end - span.byte_start
            )
            return template.unescape(span_bytes.cast("string"))

        return F.array_join(F.transform("loss_spans", extract_span), "")

    # Bind the text to a lambda variable so it is cast to binary once rather than once per span.
    loss_text = F.transform(
        F.array(F.col("formatted").cast("binary")), extract_loss_text
    )[0]
    return conversations.withColumns(
        {"turns": template.parse(F.col("formatted")), "loss_text": loss_text}
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _escape_turns(source: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add `content`: the role and text with the least escaping that passes the round-trip check."""
    role, text = F.col("role"), F.col("text")
    attempts = [
        F.when(
            template.parse(template.render(escape(role), escape(text)))
            == F.array(_turn_struct(role, text)),
            _turn_struct(escape(role), escape(text)),
        )
        for escape in (
            lambda content: content,
            template.escape_controls,
            template.escape_controls_and_escapes,
        )
    ]
    with_content = source.withColumn("content", F.coalesce(*attempts))
    return with_content.withColumn(
        "escaped", F.col("content") != _turn_struct(role, text)
    )


def _render_turns(
    turns: DataFrame, template: ChatTemplate, include_turn_end: bool
) -> DataFrame:
    """Add each turn's `rendered` string, its position (`place`), and its text's `span` in the part."""
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bounds = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        turn_end = F.sum(length_fn("rendered")).over(cumulative_window)
        text_end = turn_end - length_fn(F.lit(template.turn_end))
        bounds.append((text_end - length_fn("content.text")).alias(f"{prefix}start"))
        bounds.append(
            (turn_end if include_turn_end else text_end).alias(f"{prefix}end")
        )
    rendered = template.render(F.col("content.role"), F.col("content.text"))
    return turns.withColumn("rendered", rendered).withColumns(
        {"place": F.row_number().over(cumulative_window), "span": F.struct(*bounds)}
    )
