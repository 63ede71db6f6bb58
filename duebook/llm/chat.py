"""Format conversations of typed content parts as training text with a loss mask.

A turn is rendered as ``<turn><role>ROLE</role>\\nCONTENT</turn>\\n``. The content is its parts
joined by newlines: text parts appear inline, and attachments become placeholders such as
``<image:2>``, numbered per conversation. Tag-like sequences in a text or role are escaped with a
backslash after the ``<``, so a message cannot inject a turn and the original round-trips exactly.

Only column expressions are used, with a single shuffle to group turns by conversation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from duebook.llm.columns import (
    extract_span_texts,
    expand_struct,
    let,
    empty_if_null,
    prefix_scan,
    total,
)

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double,"
    " pages: int>"
)

_OPEN = "<turn><role>"
_AFTER_ROLE = "</role>\n"
_CLOSE = "</turn>\n"
_TAG_LOOKAHEAD = r"(?=\\*+/?(?:turn>|role>|(?:image|audio|document|attachment):))"
_TURN_PATTERN = f"(?s){_OPEN}(.*?){_AFTER_ROLE}(.*?){_CLOSE}"


def escape(text: Column) -> Column:
    """Escape tags with a backslash. Already escaped tags get another, so this is reversible."""
    return regexp_replace(text, f"<{_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text message."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def _make_segment(
    kind: str,
    text: Column | str = "",
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """Build an output segment. Only attachments have ``tokens``; their text is filled in later."""
    return struct(
        lit(kind).alias("kind"),
        lit(text).alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("long").alias("tokens"),
    )


def _ceil_units(amount: Column, unit_size: int = 1) -> Column:
    """Return ``ceil(amount / unit_size)``, or 1 if the amount is null or out of range."""
    return when(amount.between(1, 2**24), ceil(amount / unit_size)).otherwise(lit(1))


@dataclass(frozen=True)
class PartVisitor:
    """Converts a content part to a segment, with one method per part type.

    The fields configure how many tokens the model's encoders expand a placeholder into. Override a
    ``visit_`` method for a model that counts tokens differently.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_segment("text", escape(empty_if_null(part["text"])))

    def visit_image(self, part: Column) -> Column:
        tiles = _ceil_units(part["width"], self.tile_pixels) * _ceil_units(
            part["height"], self.tile_pixels
        )
        return _make_segment(
            "image", uri=part["uri"], tokens=tiles * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        tokens = _ceil_units(part["seconds"]) * self.tokens_per_second
        return _make_segment("audio", uri=part["uri"], tokens=tokens)

    def visit_document(self, part: Column) -> Column:
        tokens = _ceil_units(part["pages"]) * self.tokens_per_page
        return _make_segment("document", uri=part["uri"], tokens=tokens)

    def visit_unknown(self, part: Column) -> Column:
        return _make_segment("attachment", uri=part["uri"], tokens=lit(0))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build one training example per conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of :data:`PART_SCHEMA`;
    other columns are ignored. The result has ``conv_id`` and:

    - ``text``, the formatted conversation;
    - ``loss_spans``, the ``start`` and exclusive ``end`` in code points of every text part of the
      ``trained_roles``, excluding markers and placeholders;
    - ``attachments``, in order, each with its ``number``, ``kind``, ``uri``, expanded ``tokens``
      and the ``start`` of its placeholder, plus their token total in ``attachment_tokens``.

    Turns are ordered by ``turn`` with nulls last, then by role and content. Duplicates are kept.
    A null role, text or parts array is treated as empty, a null part type defaults to text, and an
    unknown type becomes an ``attachment`` with zero tokens. Rows with a null ``conv_id`` form one
    conversation. Each example is a single value, so a conversation must fit in a task's memory.
    """
    turn = struct(
        col("turn").isNull().alias("unplaced"),
        "turn",
        empty_if_null("role").alias("role"),
        coalesce("parts", array()).alias("parts"),
    )
    turns = sort_array(collect_list(turn)).alias("turns")
    conversations = messages.groupBy("conv_id").agg(turns)
    segments = transform("turns", lambda t: _turn_segments(t, visitor, trained_roles))
    example = let(let(flatten(segments), _with_placeholders), _assemble_example)
    return conversations.select("conv_id", expand_struct(example)).withColumn(
        "attachment_tokens", total(col("attachments.tokens"))
    )


def _turn_segments(
    turn: Column, visitor: PartVisitor, trained_roles: Sequence[str]
) -> Column:
    """Return the turn's markers and parts in order, flagged ``trained`` if in the loss mask."""
    header = concat(lit(_OPEN), escape(turn["role"]), lit(_AFTER_ROLE))
    lines = transform(
        transform(turn["parts"], visitor.visit),
        lambda part, i: when(i == 0, array(part)).otherwise(
            array(_make_segment("marker", "\n"), part)
        ),
    )
    segments = concat(
        array(_make_segment("marker", header)),
        flatten(lines),
        array(_make_segment("marker", _CLOSE)),
    )
    is_trained_role = turn["role"].isin(*trained_roles)
    return transform(
        segments,
        lambda s: s.withField("trained", is_trained_role & (s["kind"] == "text")),
    )


def _with_placeholders(segments: Column) -> Column:
    def add_placeholder(segment: Column, number: Column) -> Column:
        placeholder = format_string("<%s:%d>", segment["kind"], number)
        text = when(segment["tokens"].isNull(), segment["text"]).otherwise(placeholder)
        return segment.withField("text", text).withField("number", number)

    attachment_numbers = prefix_scan(
        transform(segments, lambda s: s["tokens"].isNotNull().cast("int"))
    )
    return zip_with(segments, attachment_numbers, add_placeholder)


def _assemble_example(segments: Column) -> Column:
    def add_offsets(segment: Column, end: Column) -> Column:
        return segment.withField("start", end - length(segment["text"])).withField(
            "end", end
        )

    def select_fields(structs: Column, *fields: str) -> Column:
        return transform(
            structs, lambda s: struct(*(s[name].alias(name) for name in fields))
        )

    def build_example(segments_with_offsets: Column) -> Column:
        trained_segments = F.filter(segments_with_offsets, lambda s: s["trained"])
        attachments = F.filter(segments_with_offsets, lambda s: s["tokens"].isNotNull())
        return struct(
            array_join(segments_with_offsets["text"], "").alias("text"),
            select_fields(trained_segments, "start", "end").alias("loss_spans"),
            select_fields(
                attachments, "number", "kind", "uri", "tokens", "start"
            ).alias("attachments"),
        )

    ends = prefix_scan(transform(segments, lambda s: length(s["text"])))
    return let(zip_with(segments, ends, add_offsets), build_example)


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""
    roles, bodies = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        bodies,
        lambda role, body: struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask."""
    return array_join(transform(extract_span_texts(text, loss_spans), unescape), "")
