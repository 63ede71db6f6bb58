"""Render HTML templates from column values."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace

# HTML special characters. The ampersand must come first to avoid double-escaping the others.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def escape_html(value: Column) -> Column:
    """Convert a value to an HTML-escaped string; null becomes an empty string."""
    text = coalesce(value.cast("string"), lit(""))
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each ``{name}`` in ``template`` with its value, without escaping.

    The template is parsed once, before any row is read, so braces and percent signs in values
    are never treated as placeholders. Other braces, such as those in CSS, are preserved.
    """
    tokens = _PLACEHOLDER.split(template)
    unknown = sorted(set(tokens[1::2]) - set(values))
    if unknown:
        raise ValueError(
            f"unknown placeholders {unknown}; the template may use {sorted(values)}"
        )
    return concat(
        *(values[token] if i % 2 else lit(token) for i, token in enumerate(tokens))
    )
