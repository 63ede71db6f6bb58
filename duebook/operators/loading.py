"""Validate input lines for a full load or an append to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    when,
)

from duebook.functions.text import match_key
from duebook.ledger import Ledger
from duebook.operators.identifiers import with_new_ids
from duebook.operators.quality import (
    PARENT,
    UNIQUE,
    find_duplicate_lines,
    first_broken,
    build_line_rules,
    with_defaults,
)
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.schema import ENTITIES, Entity

LOADED = "LOADED"
INVALID = "INVALID"
ORPHAN = "ORPHAN"
DUPLICATE = "DUPLICATE"
APPENDED = "APPENDED"
MATCHED = "MATCHED"
NUMBER_IN_USE = "NUMBER_IN_USE"


def validate_load(lines: Ledger) -> Ledger:
    """Apply defaults and assign each line an ``outcome`` and, if rejected, a ``broken_rule``.

    The outcome is the first that applies: ``INVALID`` if the line fails a row-level rule,
    ``ORPHAN`` if its parent was not loaded, ``DUPLICATE`` if an earlier valid, non-orphan line has
    the same id or business key, and otherwise ``LOADED``. The loaded lines satisfy all constraints.

    Only the validation results of rejected lines are shuffled and materialized, not the full rows.
    """
    lines_with_defaults = with_defaults(lines)
    validated: dict[Entity, DataFrame] = {}
    for entity in ENTITIES:
        df = lines_with_defaults.rows(entity)
        rejections = materialize(
            _find_rejected_lines(df, entity, validated.get(entity.parent))
        )
        validated[entity] = df.join(rejections, "line_id", "left").fillna(
            LOADED, "outcome"
        )
    return Ledger(validated.__getitem__)


def _find_rejected_lines(
    lines: DataFrame, entity: Entity, parents: DataFrame | None
) -> DataFrame:
    rule = first_broken(build_line_rules(entity))
    if parents is not None:
        parent_keys = [entity.parent.id, "side"]
        loaded_parents = parents.where(col("outcome") == LOADED).selectExpr(
            *parent_keys, "true AS has_parent"
        )
        lines = lines.join(loaded_parents, parent_keys, "left")
        rule = coalesce(
            rule, when(isnull("has_parent"), f"{PARENT}:{entity.parent.id}")
        )
    validated = lines.withColumn("broken_rule", rule)

    outcome = when(col("broken_rule").startswith(PARENT), ORPHAN).otherwise(INVALID)
    violations = validated.select(
        "line_id", outcome.alias("outcome"), "broken_rule"
    ).dropna()
    duplicate_key = when(bool_or(col("column_name") == entity.id), entity.id).otherwise(
        entity.key
    )
    duplicates = (
        find_duplicate_lines(validated.where("broken_rule IS NULL"), entity)
        .where("line_id > first_line_id")
        .groupBy("line_id")
        .agg(concat(lit(f"{UNIQUE}:"), duplicate_key).alias("broken_rule"))
    )
    return violations.unionByName(duplicates.withColumn("outcome", lit(DUPLICATE)))


def validate_append(lines: Ledger, ledger: Ledger) -> Ledger:
    """Validate lines for an append, adding ``outcome``, ``ledger_id`` and ``ledger_parent_id``.

    Lines rejected by :func:`validate_load` keep that outcome. Otherwise, a partner whose code
    already exists is ``MATCHED`` to the lowest id with that code, an invoice or payment whose
    number already exists is ``NUMBER_IN_USE``, and a payment of such an invoice is an ``ORPHAN``.
    The rest are ``APPENDED`` with new ids, in input order.
    """
    validated = validate_load(lines)
    results: dict[Entity, DataFrame] = {}
    for entity in ENTITIES:
        df = materialize(
            _compare_with_ledger(
                validated.rows(entity), entity, ledger, results.get(entity.parent)
            )
        )
        is_new = col("outcome") == APPENDED
        existing_ids = ledger.rows(entity).withColumnRenamed(entity.id, "ledger_id")
        new_rows = with_new_ids(
            df.where(is_new).drop("ledger_id"), existing_ids, "ledger_id", ["line_id"]
        )
        results[entity] = materialize(new_rows).unionByName(df.where(~is_new))
    return Ledger(results.__getitem__)


def _compare_with_ledger(
    lines: DataFrame, entity: Entity, ledger: Ledger, parents: DataFrame | None
) -> DataFrame:
    business_key = match_key(entity.key).alias("key")
    join_keys = ["key", "side"]
    keyed = lines.select("*", business_key)
    existing_ids = (
        ledger.rows(entity)
        .select("side", business_key, entity.id)
        .join(keyed.select(*join_keys).distinct(), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.min(entity.id).alias("stored_id"))
    )
    joined = lookup_join(keyed, existing_ids, join_keys)
    outcome = when(col("outcome") != LOADED, col("outcome")).when(
        isnotnull("stored_id"), MATCHED if parents is None else NUMBER_IN_USE
    )
    if parents is None:
        joined = joined.withColumn("parent_id", lit(None).cast("bigint"))
    else:
        parent_keys = [entity.parent.id, "side"]
        parent_ids = parents.dropna(subset="ledger_id").selectExpr(
            *parent_keys, "ledger_id AS parent_id"
        )
        joined = joined.join(parent_ids, parent_keys, "left")
        outcome = outcome.when(isnull("parent_id"), ORPHAN)
    return joined.withColumn("outcome", outcome.otherwise(APPENDED)).select(
        *lines.columns,
        when(col("outcome") == MATCHED, col("stored_id")).alias("ledger_id"),
        when(col("outcome") == APPENDED, col("parent_id")).alias("ledger_parent_id"),
    )
