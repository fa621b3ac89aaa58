"""Format multimodal conversations as training examples using Spark expressions.

A turn's content is a list of parts (text, image, audio or document), processed in order. Text is
escaped. Every other part is replaced by a numbered placeholder, and its URI and expanded token
count are recorded. Turns are wrapped in the template's markers, and a loss mask covers the
assistant's content.

Escaping inserts a backslash after the first character of a control string, and an extra one into
anything that already looks escaped. This prevents text from injecting a turn and guarantees that
unescaping restores the original.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    format_string,
    inline,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from labloom.llm.expressions import column, let, or_empty

PART = """struct<type: string, text: string, uri: string,
                 width: int, height: int, seconds: double, pages: int>"""
# Unrecognised part types fall back to "file".
ATTACHMENT_KINDS = ("image", "audio", "document", "file")
_ATTACHMENTS = (
    "array<struct<number: bigint, type: string, uri: string, tokens: bigint>>"
)
_TEXT_TOKEN = r"[\p{L}\p{M}\p{N}]+|\S"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that format a turn as ``turn_open``, role, ``role_close``, content, ``turn_close``."""

    turn_open: str = "[INST]"
    role_close: str = "[/INST]"
    turn_close: str = "</s>"
    beginning: str = "<s>"

    def __post_init__(self) -> None:
        controls = self.controls
        reserved_chars = {"\\", *(control[:1] for control in controls)}
        has_prefix_conflict = any(a.startswith(b) for a, b in permutations(controls, 2))
        if has_prefix_conflict or any(
            len(c) < 2 or c[0] == "\\" or reserved_chars & set(c[1:]) for c in controls
        ):
            raise ValueError(
                "Control strings must not overlap each other or hold a backslash"
            )

    @property
    def controls(self) -> list[str]:
        markers = [self.beginning, self.turn_open, self.role_close, self.turn_close]
        return [*markers, *(f"<|{kind}:" for kind in ATTACHMENT_KINDS)]

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\++") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into each turn's ``role`` and ``text``, keeping placeholders."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                substring_index(turn, self.role_close, side) for side in (1, -1)
            )
            role = substring_index(header, self.turn_open, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_close)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each loss mask span."""

        def extract_spans(data: Column) -> Column:
            span_bytes = transform(
                spans, lambda span: substring(data, span["start"] + 1, span["length"])
            )
            return transform(
                span_bytes, lambda part: self.unescape(part.cast("string"))
            )

        return let(formatted.cast("binary"), extract_spans)

    def _openings(self, backslashes: str) -> str:
        """Build a regex matching a control string's first character if ``backslashes`` follow."""
        alternatives = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self.controls
        )
        return f"({'|'.join(alternatives)})"


@dataclass(frozen=True)
class TokenCosts:
    """Token costs per attachment type. Attachments of unknown size default to ``unmeasured``."""

    patch_pixels: int = 28
    per_second: float = 25
    per_page: int = 256
    unmeasured: int = 256

    def of(self, part: Column) -> Column:
        def get_valid_size(name: str) -> Column:
            return when(
                (part[name] > 0) & (part[name] < 2**31), part[name].cast("double")
            )

        patch_cols, patch_rows = (
            ceil(get_valid_size(dim) / self.patch_pixels) for dim in ("width", "height")
        )
        token_count = (
            when(part["type"] == "image", patch_cols * patch_rows)
            .when(
                part["type"] == "audio",
                ceil(get_valid_size("seconds") * self.per_second),
            )
            .when(
                part["type"] == "document",
                ceil(get_valid_size("pages") * self.per_page),
            )
        )
        return coalesce(token_count, lit(self.unmeasured))


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of ``PART``."""
    null_fields = (
        lit(None).alias(name) for name in ("uri", "width", "height", "seconds", "pages")
    )
    return array(
        struct(lit("text").alias("type"), text.alias("text"), *null_fields).cast(PART)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    segment_turns: int | None = 4096,
    trained_role: str = "assistant",
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
) -> DataFrame:
    """Build one training example per conversation from rows whose ``parts`` are ``PART`` arrays.

    The output columns are ``conv_id``, ``segment``, ``n_turns``, ``formatted``, ``loss_spans``
    (zero-based ``start`` and ``length``, in UTF-8 bytes), ``attachments`` and ``expanded_tokens``
    (the total token count of attachments, markers, words and symbols).

    A new example starts every ``segment_turns`` turn numbers, which bounds the data a task collects
    regardless of conversation length; ``None`` disables segmentation. Requires one shuffle.

    Turns are ordered by number (nulls last), then by role and content, and are not deduplicated.
    Null ids are grouped into one conversation. A null role, text or content is treated as empty,
    null parts are skipped, and parts without a type are treated as text. Other columns are ignored.
    """
    segment = floor(column(turn) / segment_turns) if segment_turns else lit(0)
    normalised_df = turns.select(
        column(key).alias("conv_id"),
        coalesce(segment, lit(0)).cast("long").alias("segment"),
        column(turn).alias("turn"),
        or_empty(column(role)).alias("role"),
        coalesce(array_compact(column(parts)), array()).alias("parts"),
    )
    example_window = Window.partitionBy("conv_id", "segment")
    turn_window = example_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    attachment_count = size(F.filter("parts", _is_attachment))
    numbered_df = normalised_df.withColumns(
        {
            "place": row_number().over(turn_window),
            "earlier": _sum_before(attachment_count, turn_window),
        }
    )
    role_name = template.escape(col("role"))
    rendered_df = numbered_df.select(
        *("conv_id", "segment", "place", "role"),
        concat(lit(template.turn_open), role_name, lit(template.role_close)).alias(
            "header"
        ),
        inline(array(_render_turn(col("parts"), col("earlier"), template, costs))),
    )
    turn_text = concat("header", "content", lit(template.turn_close))
    turn_offset = _sum_before(octet_length(turn_text), example_window.orderBy("place"))
    start = len(template.beginning.encode()) + turn_offset + octet_length("header")
    span = _struct(start=start.cast("int"), length=octet_length("content"))
    spans_df = rendered_df.withColumn("span", when(col("role") == trained_role, span))
    texts = sort_array(collect_list(struct("place", turn_text.alias("text"))))["text"]
    overhead_tokens = 3 + regexp_count("role", lit(_TEXT_TOKEN))
    return spans_df.groupBy("conv_id", "segment").agg(
        count("*").alias("n_turns"),
        concat(lit(template.beginning), array_join(texts, "")).alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
        sort_array(flatten(collect_list("attachments"))).alias("attachments"),
        (1 + F.sum(col("tokens") + overhead_tokens)).alias("expanded_tokens"),
    )


def _is_attachment(part: Column) -> Column:
    return coalesce(part["type"] != "text", lit(False))


def _sum_before(value: Column, window: Window) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def _render_turn(
    parts: Column, attachment_offset: Column, template: ChatTemplate, costs: TokenCosts
) -> Column:
    """Aggregate a turn's parts into a struct of ``content``, ``attachments`` and ``tokens``.

    Attachment numbers start at ``attachment_offset + 1``. Text is buffered until the next
    attachment or the end of the turn, so control strings split across adjacent text parts are
    also escaped.
    """

    def buffer_text(state: Column, part: Column) -> Column:
        return state.withField(
            "waiting", concat(state["waiting"], or_empty(part["text"]))
        )

    def flush_text(state: Column) -> dict[str, Column]:
        return {
            "content": concat(state["content"], template.escape(state["waiting"])),
            "attachments": state["attachments"],
            "tokens": state["tokens"]
            + regexp_count(state["waiting"], lit(_TEXT_TOKEN)),
        }

    def append_attachment(state: Column, part: Column) -> Column:
        kind = when(part["type"].isin(*ATTACHMENT_KINDS), part["type"]).otherwise(
            "file"
        )
        number = attachment_offset + size(state["attachments"]) + 1
        flushed = flush_text(state)
        attachment = array(struct(number, kind, part["uri"], costs.of(part))).cast(
            _ATTACHMENTS
        )
        return _struct(
            content=concat(
                flushed["content"], format_string("<|%s:%d|>", kind, number)
            ),
            attachments=concat(flushed["attachments"], attachment),
            tokens=flushed["tokens"] + costs.of(part),
            waiting=lit(""),
        )

    def merge_part(state: Column, part: Column) -> Column:
        attachment_case = when(_is_attachment(part), append_attachment(state, part))
        return attachment_case.otherwise(buffer_text(state, part))

    initial_state = _struct(
        content=lit(""),
        attachments=array().cast(_ATTACHMENTS),
        tokens=lit(0).cast("long"),
        waiting=lit(""),
    )
    return aggregate(
        parts, initial_state, merge_part, lambda state: _struct(**flush_text(state))
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
