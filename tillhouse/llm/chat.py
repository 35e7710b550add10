"""Apply a chat template to multimodal conversations for training, using only built-in functions.

A conversation is rendered as ``<s>``, then ``<|start|>role<|message|>content<|end|>`` for each
turn, then ``</s>``. The content parts of a turn are separated by newlines. Text is rendered inline.
An image, audio or document part is replaced by a placeholder and listed with its URI and the number
of tokens that the model expands it to.

Input is escaped to prevent special-token injection. The first character of a control string in a
role or text is replaced by a numeric entity, as is the ``&`` of anything that resembles such an
entity. All other text is unchanged.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import evaluate_once, null_to_empty

BEGIN, FINISH = "<s>", "</s>"
START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"
# Every special token and placeholder starts with one of these. The last two are control strings in
# widely used tokenizers, which would interpret them regardless of the template.
CONTROL_STRINGS = ("<|", BEGIN, FINISH, "[INST]", "[/INST]")

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}

# The entity prefix is escaped first and unescaped last.
_STRINGS_TO_ESCAPE = ("&#", *CONTROL_STRINGS)
_ENTITIES = {control[0]: f"&#{ord(control[0])};" for control in _STRINGS_TO_ESCAPE}
_PAGE_CHARS = 256


def make_content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Computes the rendered ``content`` and expanded ``tokens`` count for each part type.

    An attachment of unknown size counts as one tile, second or page. A part of an unknown type
    becomes a generic one-token placeholder, and a part with a null type is treated as text.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, content_part: Column) -> Column:
        """Dispatch on the part's type."""
        part_type = F.coalesce(content_part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.text(content_part))
            .when(part_type == "image", self.image(content_part))
            .when(part_type == "audio", self.audio(content_part))
            .when(part_type == "document", self.document(content_part))
            .otherwise(_make_placeholder("attachment", F.lit(1)))
        )

    def text(self, content_part: Column) -> Column:
        """Render the escaped text. ``tokens`` is null because text is not an attachment."""
        content = escape(null_to_empty(content_part["text"]))
        return F.struct(
            content.alias("content"), F.lit(None).cast("long").alias("tokens")
        )

    def image(self, content_part: Column) -> Column:
        """Render an image placeholder, counting tokens per square tile."""
        tiles_x = _count_units(content_part["width"] / self.tile_pixels)
        tiles_y = _count_units(content_part["height"] / self.tile_pixels)
        return _make_placeholder("image", tiles_x * tiles_y * self.tokens_per_tile)

    def audio(self, content_part: Column) -> Column:
        """Render an audio placeholder, counting tokens per second with the duration rounded up."""
        return _make_placeholder(
            "audio", _count_units(content_part["seconds"]) * self.tokens_per_second
        )

    def document(self, content_part: Column) -> Column:
        """Render a document placeholder, counting tokens per page."""
        return _make_placeholder(
            "document", _count_units(content_part["pages"]) * self.tokens_per_page
        )


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_example: int | None = None,
) -> DataFrame:
    """Render conversations as training examples.

    Returns ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens`` for each
    ``conv_id``.

    ``turns_df`` must have ``conv_id``, ``turn`` and ``role``. ``parts`` is an array of
    ``make_content_part`` structs and defaults to a single part from the ``text`` column. Loss spans
    cover the text parts of ``trained_roles``, excluding special tokens and placeholders. Offsets
    are in code points, zero-based and end-exclusive.

    A null role or text is treated as empty, and a turn without parts gets one empty text part. Null
    turn numbers sort last, ties are broken by role and content, and duplicate rows are kept. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.

    Nothing is truncated, so a conversation must fit in one row. If it might not, set
    ``turns_per_example`` to split it into examples spanning that many turn numbers, which are
    processed independently. ``segment`` numbers the examples and is null for null turn numbers.
    """
    fallback_parts = F.array(make_content_part("text"))
    parts = (
        F.array(make_content_part("text", text=F.col("text")))
        if parts is None
        else parts
    )
    segment = (
        F.floor(F.col("turn") / turns_per_example) if turns_per_example else F.lit(0)
    )
    normalized_df = turns_df.select(
        F.struct("conv_id", segment.cast("long").alias("segment")).alias("example"),
        "turn",
        null_to_empty("role").alias("role"),
        F.when(F.array_size(parts) > 0, parts).otherwise(fallback_parts).alias("parts"),
    )
    turn_window = Window.partitionBy("example").orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    numbered_df = normalized_df.withColumns(
        {"turn": F.row_number().over(turn_window) - 1, "size": F.size("parts")}
    )
    exploded_df = numbered_df.select("*", F.posexplode("parts").alias("at", "part"))

    header = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    rendered_df = exploded_df.withColumn(
        "visited", visitor.visit(F.col("part"))
    ).select(
        "example",
        "turn",
        "at",
        "part.type",
        "part.uri",
        "visited.*",
        F.col("role").isin(*trained_roles).alias("trained"),
        F.when(F.col("at") == 0, header).otherwise("\n").alias("before"),
        F.when(F.col("at") == F.col("size") - 1, END).otherwise("").alias("after"),
    )
    offset_window = Window.partitionBy("example").orderBy("turn", "at")
    rendered_part = F.concat("before", "content", "after")
    end = (
        len(BEGIN)
        + F.sum(F.length(rendered_part)).over(offset_window)
        - F.length("after")
    )
    offsets_df = rendered_df.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("content")
    )

    def collect_ordered(value: Column, condition: Column) -> Column:
        entry = F.when(condition, F.struct("turn", "at", value.alias("value")))
        return F.sort_array(F.collect_list(entry))["value"]

    is_attachment = F.col("tokens").isNotNull()
    attachment = F.struct("turn", "type", "uri", "start", "end", "tokens")
    body = F.array_join(collect_ordered(rendered_part, F.lit(True)), "")
    examples_df = offsets_df.groupBy("example").agg(
        F.concat(F.lit(BEGIN), body, F.lit(FINISH)).alias("formatted"),
        collect_ordered(
            F.struct("start", "end"), F.col("trained") & ~is_attachment
        ).alias("loss_spans"),
        collect_ordered(attachment, is_attachment).alias("attachments"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
    )
    return examples_df.select("example.*", *examples_df.columns[1:])


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""
    turn_pattern = f"(?s){re.escape(START)}(.*?){re.escape(END)}"
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 1),
        lambda turn_text: F.struct(
            unescape(F.substring_index(turn_text, MESSAGE, 1)).alias("role"),
            unescape(F.substring_index(turn_text, MESSAGE, -1)).alias("text"),
        ),
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span.

    Locating a code point requires scanning from the start of the string, so the text is first split
    into fixed-size pages. Otherwise a long conversation would be rescanned for every span.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first = F.floor(span.start / _PAGE_CHARS)
        last = F.floor(span.end / _PAGE_CHARS)
        span_pages = F.slice(
            pages, (first + 1).cast("int"), (last - first + 1).cast("int")
        )
        start = span.start % _PAGE_CHARS + 1
        length = span.end - span.start
        return unescape(F.substring(F.array_join(span_pages, ""), start, length))

    pages = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return evaluate_once(
        pages,
        lambda page_array: F.transform(
            spans, lambda span: extract_span(page_array, span)
        ),
    )


def escape(text: Column) -> Column:
    """Escape all control strings in the text using numeric entities."""
    for char, entity in _ENTITIES.items():
        suffixes = "|".join(
            re.escape(control[1:])
            for control in _STRINGS_TO_ESCAPE
            if control[0] == char
        )
        text = F.regexp_replace(text, f"{re.escape(char)}(?={suffixes})", entity)
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(_ENTITIES[char]), F.lit(char)),
        reversed(_ENTITIES),
        text,
    )


def _make_placeholder(name: str, token_count: Column) -> Column:
    return F.struct(
        F.lit(f"<|{name}|>").alias("content"), token_count.cast("long").alias("tokens")
    )


def _count_units(amount: Column) -> Column:
    return F.greatest(F.ceil(amount), F.lit(1))
