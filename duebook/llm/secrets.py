"""Secret detection for known credential patterns and high-entropy strings.

A candidate is a run of characters from one class, such as hexadecimal digits. It is reported if the
Shannon entropy of any sliding window reaches the class's threshold and the candidate does not match
the allow list. Each step changes only two character counts, so the entropy is updated
incrementally.

All logic uses per-row column expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from duebook.llm.columns import (
    between,
    extract_span_texts,
    let,
    merge_spans,
    empty_if_null,
    prefix_scan,
    with_struct_fields,
)

ENTROPY = "entropy"
# Fixed-point scale for entropy sums, which avoids floating-point drift on long candidates.
_UNITS_PER_BIT = 2**30


@dataclass(frozen=True)
class Pattern:
    """A ``regex`` match is reported if it also matches ``condition``, and consumed either way."""

    kind: str
    regex: str
    condition: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet, its sliding window size and an entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_bits: float


_VALUE = "[A-Za-z0-9+/_.=-]"
# The lookahead is only an optimization: it rejects most positions before any keyword is tried.
_KEYWORD = (
    "(?=[pPsStTaA][aAeEoOpP][sScCkKiI])(?i:(password|passwd|secret|token|api_?key))"
)
PATTERNS = (
    Pattern(
        "assign",
        rf"""{_KEYWORD}["']?\x20*[:=]\x20*["']?({_VALUE}+)""",
        rf"""^[^:=]*[:=]\x20*["']?{_VALUE}{{6}}""",
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 24, 3.1),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)

# High-entropy false positives: identifiers and paths made of words, plain numbers, UUIDs,
# sequential characters and placeholder values.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![^/_-])|[0-9]{1,4}+(?![^/_-])|[/_-]v?)++$",
    r"^[0-9/_+-]++$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|changeme",
)


@dataclass(frozen=True)
class Scanner:
    """Secret detection rules. The allow list suppresses entropy findings, never pattern matches."""

    patterns: tuple[Pattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: Column) -> Column:
        """Return each finding's ``kind``, ``start`` and exclusive ``end``, in 0-based code points.

        Findings are sorted by start, then by pattern order, with ``entropy`` last. Findings of
        different kinds may overlap. Null text has no findings.
        """
        text = empty_if_null(text)
        span_arrays = [self._matched(text, rank) for rank in range(len(self.patterns))]
        if self.classes:
            # Most texts have no long run, so prefilter with a single regex pass for all classes.
            entropy_spans = concat(
                *(self._random(text, char_class) for char_class in self.classes)
            )
            span_arrays.append(
                when(
                    text.rlike(_build_run_regex(*self.classes)), entropy_spans
                ).otherwise(array())
            )
        kinds = lit([*(pattern.kind for pattern in self.patterns), ENTROPY])

        def deduplicate_and_label(findings: Column) -> Column:
            distinct_findings = F.filter(
                findings, lambda span, i: ~span.eqNullSafe(get(findings, i - 1))
            )
            return transform(
                distinct_findings,
                lambda span: struct(
                    kinds[span["rank"]].alias("kind"),
                    span["start"].alias("start"),
                    span["end"].alias("end"),
                ),
            )

        return let(sort_array(concat(*span_arrays)), deduplicate_and_label)

    def _matched(self, text: Column, rank: int) -> Column:
        pattern = self.patterns[rank]
        return _find_match_spans(
            text, pattern.regex, rank, lambda match: match.rlike(pattern.condition)
        )

    def _random(self, text: Column, char_class: CharacterClass) -> Column:
        allow_regex = "|".join(f"(?:{regex})" for regex in self.allow_list) or "(?!)"

        def is_secret(candidate: Column) -> Column:
            return ~candidate.rlike(allow_regex) & (
                max_window_entropy(candidate, char_class) >= char_class.min_bits
            )

        return _find_match_spans(
            text, _build_run_regex(char_class), len(self.patterns), is_secret
        )


def scan_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Add ``secret_spans`` by applying :meth:`Scanner.spans` to each row's full ``text``.

    Duplicate rows get the same result, and empty input returns no rows. Runtime grows with the
    text length, and as O(n log n) in the number of findings.
    """
    return with_struct_fields(
        docs, struct(scanner.spans(col("text")).alias("secret_spans"))
    )


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each finding in ``text`` with ``marker``, merging overlapping or adjacent findings.

    No rows are dropped. Null text, text without findings and all other columns are unchanged.
    """
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        retained_parts = extract_span_texts(text, between(spans, length(text)))
        return when(size(spans) == 0, text).otherwise(
            array_join(retained_parts, marker)
        )

    redacted_df = with_struct_fields(
        docs, struct(let(merge_spans(scanner.spans(text)), redact_spans).alias("text"))
    )
    return redacted_df.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of ``candidate``, in bits per character.

    The candidate must be at least one window long. A window's entropy is ``log2(w) - weight / w``,
    where ``weight`` is the sum of ``n * log2(n)`` over its character counts. Incrementing a count
    from ``n`` adds ``weight_deltas[n]`` to the weight.
    """
    weights = [
        round(n * math.log2(n or 1) * _UNITS_PER_BIT)
        for n in range(char_class.window + 1)
    ]
    weight_deltas = array(
        *(lit(high - low).cast("long") for low, high in zip(weights, weights[1:]))
    )

    def make_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        removed_weight = when(leaving < 0, 0).otherwise(
            weight_deltas[counts[leaving] - 1]
        )
        weight = state["weight"] + weight_deltas[counts[entering]] - removed_weight
        updated_counts = transform(
            counts,
            lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"),
        )
        # Until the first window is full, nothing leaves and there is no earlier window to compare.
        min_weight = when(leaving < 0, weight).otherwise(least(state["least"], weight))
        return when(entering == leaving, state).otherwise(
            make_state(updated_counts, weight, min_weight)
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("entering"),
                coalesce(get(symbols, i - char_class.window), lit(-1)).alias("leaving"),
            ),
        )

    symbols = transform(
        split(candidate, ""), lambda c: position(c, lit(char_class.alphabet)) - 1
    )
    zero = lit(0).cast("long")
    initial_state = make_state(
        array_repeat(lit(0), len(char_class.alphabet)), zero, zero
    )
    min_weight = aggregate(let(symbols, build_steps), initial_state, slide_window)[
        "least"
    ]
    return math.log2(char_class.window) - min_weight / (
        char_class.window * _UNITS_PER_BIT
    )


def _build_run_regex(*classes: CharacterClass) -> str:
    """Build a regex for runs of the classes' characters at least as long as the smallest window."""
    characters = "".join(
        sorted(
            {character for char_class in classes for character in char_class.alphabet}
        )
    )
    return f"[{re.escape(characters)}]{{{min(char_class.window for char_class in classes)},}}"


def _find_match_spans(
    text: Column, regex: str, rank: int, predicate: Callable[[Column], Column]
) -> Column:
    """Locate matches that satisfy ``predicate``, using a prefix sum of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )

        def make_span(match: Column, end: Column) -> Column:
            start = (end - length(match)).alias("start")
            rank_col = lit(rank).alias("rank")
            return when(predicate(match), struct(start, rank_col, end.alias("end")))

        spans = F.filter(
            zip_with(matches, ends, make_span), lambda span: span.isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), locate_matches)
