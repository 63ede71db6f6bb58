"""Data quality checks that report every line violating a ledger rule.

Parquet does not enforce constraints, so the rules in :mod:`duebook.schema` are applied here. The
checks take *lines*: a :class:`Ledger` whose rows also have a ``line_id``, such as an incoming load.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, count, expr, lit, when

from duebook.functions.dates import timestamp_ntz_lit
from duebook.functions.text import match_key
from duebook.ledger import Ledger
from duebook.plans.frames import union_by_name
from duebook.plans.joins import lookup_join
from duebook.schema import (
    AP,
    AR,
    ENTITIES,
    ROLES,
    SIDES,
    AUDIT_TIMESTAMP_FIELDS,
    Entity,
    Field,
    load_feed,
)

REQUIRED = "REQUIRED"
WIDTH = "WIDTH"
RANGE = "RANGE"
ALLOWED_VALUE = "ALLOWED_VALUE"
DATE_ORDER = "DATE_ORDER"
ROW_RULES = (REQUIRED, WIDTH, RANGE, ALLOWED_VALUE, DATE_ORDER)
UNIQUE = "UNIQUE"
PARENT = "PARENT"

_SIDE_FIELD = Field("side", allowed=SIDES)


class Rule(NamedTuple):
    """A column rule. It is violated when the SQL predicate ``broken`` is true; null passes."""

    name: str
    field: Field
    broken: str


def _sql_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def _violation_conditions(field: Field) -> Iterator[tuple[str, str]]:
    if field.required:
        yield REQUIRED, f"{field.name} IS NULL"
    if field.width:
        yield WIDTH, f"length({field.name}) > {field.width}"
    if field.range:
        yield RANGE, f"NOT ({field.name} {field.range})"
    if field.allowed:
        yield ALLOWED_VALUE, f"{field.name} NOT IN {_sql_list(field.allowed)}"
    if field.not_before:
        yield DATE_ORDER, f"{field.name} < {field.not_before}"


def build_field_rules(
    fields: Iterable[Field], rule_names: Iterable[str] = ROW_RULES
) -> list[Rule]:
    """Build the row-level rules for ``fields``, limited to ``rule_names``."""
    return [
        (
            Rule(name, field, condition)
            if field.sides == SIDES
            else Rule(name, field, f"side IN {_sql_list(field.sides)} AND {condition}")
        )
        for field in fields
        for name, condition in _violation_conditions(field)
        if name in rule_names
    ]


def build_line_rules(
    entity: Entity, rule_names: Iterable[str] = ROW_RULES
) -> list[Rule]:
    """Build input line rules with :func:`build_field_rules`, including a check on ``side``."""
    return build_field_rules((_SIDE_FIELD, *entity.fields), rule_names)


def first_broken(rules: Iterable[Rule]) -> Column:
    """Return the first rule that a row violates, as ``RULE:column``, or null if all pass."""
    cases = " ".join(
        f"WHEN {rule.broken} THEN '{rule.name}:{rule.field.name}'" for rule in rules
    )
    return expr(f"CASE {cases} END")


def with_defaults(lines: Ledger) -> Ledger:
    """Fill columns omitted from the input with the ledger's defaults.

    A column is omitted if it is missing from the DataFrame, or if it is null and listed in the
    line's ``omitted_columns``. Any other null is explicit and is preserved.
    """

    def fill_default(field: Field, input_columns: list[str]) -> Column:
        value = default = lit(field.default).cast(field.type)
        if field.name in input_columns:
            value = col(field.name)
            if "omitted_columns" in input_columns:
                is_omitted = array_contains("omitted_columns", field.name)
                value = coalesce(value, when(is_omitted, default))
        return (
            value
            if field.sides == SIDES
            else when(col("side").isin(*field.sides), value)
        )

    def apply_entity_defaults(entity: Entity) -> DataFrame:
        df = lines.rows(entity)
        return df.withColumns(
            {
                field.name: fill_default(field, df.columns)
                for field in entity.fields
                if field.default is not None or field.name not in df.columns
            }
        )

    return Ledger(apply_entity_defaults)


def with_audit_timestamps(df: DataFrame, now: datetime) -> DataFrame:
    """Set the created and updated timestamps of new rows to ``now``."""
    return df.withColumns(
        {field.name: timestamp_ntz_lit(now) for field in AUDIT_TIMESTAMP_FIELDS}
    )


def _with_source_table(entity: Entity, violations: DataFrame) -> DataFrame:
    return violations.selectExpr(f"'{load_feed(entity).name}' AS source_table", "*")


def _evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    violation_structs = ", ".join(f"""IF({rule.broken},
               named_struct('column_name', '{rule.field.name}', 'rule_name', '{rule.name}',
                            'found_value', CAST({rule.field.name} AS string),
                            'max_length', CAST({rule.field.width or "NULL"} AS bigint)),
               NULL)""" for rule in rules)
    return (
        df.where(" OR ".join(f"({rule.broken})" for rule in rules))
        .selectExpr("line_id", "side", f"inline(array({violation_structs}))")
        .where("rule_name IS NOT NULL")
    )


def find_rule_violations(lines: Ledger, *rule_names: str) -> DataFrame:
    """Return one row per line, column and violated rule in ``rule_names``.

    Uses one scan and no shuffle. Null comparisons pass, so only ``REQUIRED`` flags missing values.
    """
    rules = {entity: build_line_rules(entity, rule_names) for entity in ENTITIES}
    return union_by_name(
        _with_source_table(entity, _evaluate_rules(lines.rows(entity), rules[entity]))
        for entity in ENTITIES
        if rules[entity]
    )


def find_duplicate_lines(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per line and unique column whose value is duplicated within the same side."""
    values = df.select(
        "line_id",
        "side",
        col(entity.id).cast("string"),
        match_key(entity.key).alias(entity.key),
    ).unpivot(["line_id", "side"], [entity.id, entity.key], "column_name", "value")
    values = values.where("value IS NOT NULL")
    key_columns = ["value", "column_name", "side"]
    duplicates = (
        values.groupBy(*key_columns)
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
        .where("line_count > 1")
    )
    return lookup_join(values, duplicates, key_columns, "inner")


def find_unique_violations(lines: Ledger) -> DataFrame:
    """Run :func:`find_duplicate_lines` on each table. Includes deleted lines; ignores nulls."""
    return union_by_name(
        _with_source_table(entity, find_duplicate_lines(lines.rows(entity), entity))
        for entity in ENTITIES
    )


def _find_orphans(lines: Ledger, entity: Entity) -> DataFrame:
    foreign_key = entity.parent.id
    return (
        lines.rows(entity)
        .where(f"{foreign_key} IS NOT NULL")
        .join(lines.rows(entity.parent), [foreign_key, "side"], "left_anti")
        .selectExpr(
            "line_id",
            "side",
            f"'{foreign_key}' AS column_name",
            f"{foreign_key} AS missing_id",
        )
    )


def find_foreign_key_violations(lines: Ledger) -> DataFrame:
    """Find orphaned invoices and payments. Invalid parents still match, so errors don't cascade."""
    return union_by_name(
        _with_source_table(entity, _find_orphans(lines, entity))
        for entity in ENTITIES
        if entity.parent
    )


def find_ledger_violations(ledger: Ledger) -> DataFrame:
    """Return all rule violations in a stored ledger by table and row id, or no rows if valid."""
    lines = Ledger(
        lambda entity: ledger.rows(entity).withColumn("line_id", col(entity.id))
    )

    def find_entity_violations(entity: Entity) -> DataFrame:
        df = lines.rows(entity)
        violations = [
            _evaluate_rules(
                df, build_field_rules(entity.fields + AUDIT_TIMESTAMP_FIELDS)
            ),
            find_duplicate_lines(df, entity).withColumn("rule_name", lit(UNIQUE)),
        ]
        if entity.parent:
            violations.append(
                _find_orphans(lines, entity).withColumn("rule_name", lit(PARENT))
            )
        return union_by_name(violations).withColumn("entity", lit(entity.name))

    role_expr = f"IF(side = '{AR}', '{ROLES[AR]}', '{ROLES[AP]}')"
    return union_by_name(map(find_entity_violations, ENTITIES)).selectExpr(
        f"concat(lower(side), '_', replace(entity, 'partner', {role_expr})) AS table_name",
        "line_id AS row_id",
        f"replace(column_name, 'partner', {role_expr}) AS column_name",
        "rule_name",
    )
