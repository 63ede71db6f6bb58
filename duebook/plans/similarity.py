"""Fuzzy matching of strings within an edit distance of 1, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)


def _build_deletion_signatures(df: DataFrame, output_col: str) -> DataFrame:
    # Position 0 keeps the original string.
    deletion_variant = expr("IF(at = 0, text, overlay(text, '', at, 1))")
    return (
        df.toDF("text")
        .distinct()
        .withColumn("at", explode(sequence(lit(0), length("text"))))
        .select(
            col("text").alias(output_col), xxhash64(deletion_variant).alias("signature")
        )
    )


def match_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all ``left_text`` and ``right_text`` pairs with an ``edit_distance`` of 0 or 1.

    Both inputs have a single string column. Matching strings become equal after deleting at most
    one character from each, so the hashed deletion variants serve as the join key. Inputs are
    deduplicated first, which bounds the strings per variant by the number of possible
    single-character insertions.
    """
    return (
        _build_deletion_signatures(left, "left_text")
        .join(
            _build_deletion_signatures(right, "right_text").hint("merge"), "signature"
        )
        .select(
            "left_text",
            "right_text",
            levenshtein("left_text", "right_text", 1).alias("edit_distance"),
        )
        .where("edit_distance >= 0")
        .distinct()
    )
