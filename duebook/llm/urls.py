"""URL filtering: apply explicit rules first and fall back to a classifier for unmatched URLs.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalizes to unseen hosts. Features and scores are computed in the JVM during the scan. The model
is a single fixed-size vector, and scoring needs no shuffle, so it is unaffected by host skew.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from duebook.llm.columns import nest_input, empty_if_null, unnest_input

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs on a lowercase ``host`` or its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def train_url_model(
    labelled_urls: DataFrame, num_features: int = 2**16, reg_param: float = 1e-4
) -> LogisticRegressionModel:
    """Train the classifier on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Rows with a null in either column are dropped, and duplicate rows each count as an example.
    Single-class input gives a model that always predicts that class; empty input gives one that
    allows every URL.
    """
    examples = labelled_urls.where("url IS NOT NULL AND blocked IS NOT NULL").select(
        "url", "blocked"
    )
    if examples.isEmpty():
        examples = labelled_urls.sparkSession.sql("SELECT '' AS url, false AS blocked")
    estimator = LogisticRegression(
        maxIter=30, regParam=reg_param, standardization=False, tol=1e-4
    )
    return estimator.fit(
        _with_features(
            _parse_urls(examples, label=col("blocked").cast("double")), num_features
        )
    )


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    rules: Sequence[Rule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for every row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    The longest matching rule takes precedence, with ties broken by list order. ``rules`` compile
    to a single expression, so they are intended for at most a few hundred exceptions. If none
    matches, ``rule`` is null and the URL is blocked when ``block_score >= block_threshold``.
    Duplicate rows are kept and get the same verdict. Empty input returns no rows.
    """
    scored = model.transform(_with_features(_parse_urls(pages), model.numFeatures))
    rule_decisions = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    score = vector_to_array(col("probability"))[1]
    model_decision = array(
        lit(None), when(score >= block_threshold, BLOCK).otherwise(ALLOW)
    )
    decision = coalesce(*rule_decisions, model_decision)
    classified = scored.withColumns(
        {"rule": decision[0], "verdict": decision[1], "block_score": score}
    )
    return unnest_input(classified, "host", "path", "rule", "verdict", "block_score")


def _parse_urls(df: DataFrame, **extra_columns: Column) -> DataFrame:
    host, path = (
        regexp_extract(empty_if_null("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return nest_input(df, host=lowercase_host, path=path, **extra_columns)


def _char_ngrams(field: str, size: int) -> Column:
    """Extract overlapping character n-grams with boundary markers, prefixed by the field name."""
    padded = concat(lit("^"), lower(field), lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(f"{field}:"), ngram))


def _with_features(parsed_urls: DataFrame, num_features: int) -> DataFrame:
    ngrams = concat(
        *(
            _char_ngrams(field, size)
            for field in ("host", "path")
            for size in GRAM_SIZES
        )
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="hashed", numFeatures=num_features, binary=True
    )
    hashed = hashing_tf.transform(parsed_urls.withColumn("grams", ngrams))
    return Normalizer(inputCol="hashed", outputCol="features").transform(hashed)
