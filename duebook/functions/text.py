"""Normalize codes, numbers and names for matching."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    translate,
    upper,
)

# No code point at or above this one decomposes into an ASCII letter or digit.
_END_OF_ACCENTED_LATIN = 0x2200


def match_key(text: Column | str) -> Column:
    """Normalize a code or number to a join key that ignores case and trailing spaces."""
    return upper(rtrim(text))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def link_key(text: Column | str) -> Column:
    """Like :func:`match_key`, but return null for blank text so that blanks never match."""
    return null_if_empty(match_key(text))


def phone_key(phone: Column | str) -> Column:
    """Return a phone number's ASCII digits, or null if it has none."""
    return null_if_empty(regexp_replace(phone, "[^0-9]+", ""))


@cache
def _accent_table() -> tuple[str, str]:
    """Return accented lowercase letters and their ASCII equivalents as parallel strings."""
    # The stroke of đ is not a combining mark, so decomposition alone would not remove it.
    ascii_map = {"đ": "d"}
    for letter in map(chr, range(0x80, _END_OF_ACCENTED_LATIN)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base.isascii() and base.islower():
            ascii_map[letter] = base
    return "".join(ascii_map), "".join(ascii_map.values())


def name_key(name: Column | str) -> Column:
    """Normalize a name to ``a-z`` and ``0-9``, ignoring case, accents, spacing and punctuation."""
    return regexp_replace(translate(lower(name), *_accent_table()), "[^a-z0-9]+", "")
