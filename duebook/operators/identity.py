"""Entity resolution for accounts that cannot be matched by code alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    when,
)

from duebook.functions.money import sum_if
from duebook.functions.text import link_key, name_key, phone_key
from duebook.ledger import Ledger
from duebook.operators.balances import open_balances
from duebook.plans.components import find_linked_groups
from duebook.plans.frames import conform_to_schema, union_by_name
from duebook.plans.joins import lookup_join, tiled_join
from duebook.plans.scratch import materialize
from duebook.plans.similarity import match_within_one_edit
from duebook.schema import ACCOUNT_KEY, AP, AR, MONEY_TOTAL, ROLES

# Shorter names produce too many false matches.
MIN_NAME_LENGTH = 8

_IDENTIFIERS = ["tax_code", "email", "phone"]
# Offset supplier ids so that node ids are unique across sides and customers sort first.
_NODE_ID_EXPR = f"partner_id + IF(side = '{AP}', {2**64}BD, 0)"

# Dummy values entered in required fields: tax codes or phones with no digits, one repeated digit
# or sequential digits, and emails that are malformed or use a name such as NONE or NOREPLY.
_PLACEHOLDER_NUMBER_PATTERN = r"^(\D*|\W*(\d)(?:\W*\2)*+\W*|0?123456789?0?)$"
_PLACEHOLDERS = {
    "tax_code": _PLACEHOLDER_NUMBER_PATTERN,
    "phone": _PLACEHOLDER_NUMBER_PATTERN,
    "email": r"^(?!.+@.)|^(N/?A|NO|NONE|NULL|UNKNOWN|TEST|NO[-_.]?(E?MAIL|REPLY))@",
}


def null_if_placeholder(kind: str, key: Column) -> Column:
    """Return the normalized tax code, email or phone ``key``, or null if it is a placeholder."""
    return when(~key.rlike(_PLACEHOLDERS[kind]), key)


def _normalize_accounts(ledger: Ledger) -> DataFrame:
    """Return non-deleted accounts with a graph ``node`` id and normalized name and identifiers."""
    name = name_key("company_name")
    return ledger.live.partners.select(
        *ACCOUNT_KEY,
        expr(_NODE_ID_EXPR).alias("node"),
        when(length(name) >= MIN_NAME_LENGTH, name).alias("name"),
        link_key("tax_code").alias("tax_code"),
        link_key("email").alias("email"),
        phone_key("phone").alias("phone"),
    )


def _unpivot_identifiers(
    accounts: DataFrame, kinds: list[str], *columns: str
) -> DataFrame:
    """Unpivot to one ``kind`` and ``value`` row per account and non-null identifier."""
    return accounts.unpivot(["node", *columns], kinds, "kind", "value").where(
        "value IS NOT NULL"
    )


def similar_names(ledger: Ledger) -> DataFrame:
    """Return customer-supplier pairs whose normalized names are within an edit distance of one.

    ``tax_match`` indicates whether netting would treat the pair as one company.
    """
    accounts = materialize(
        _normalize_accounts(ledger).select(*ACCOUNT_KEY, "name", "tax_code")
    )
    customers, suppliers = (
        accounts.where((col("side") == side) & isnotnull("name")).selectExpr(
            f"name AS {alias}",
            f"partner_id AS {ROLES[side]}_id",
            f"tax_code AS {ROLES[side]}_tax",
        )
        for side, alias in ((AR, "left_text"), (AP, "right_text"))
    )
    name_matches = materialize(
        match_within_one_edit(
            customers.select("left_text"), suppliers.select("right_text")
        )
    )
    same_tax = col("customer_tax") == col("supplier_tax")
    tax_match = when(same_tax, "SAME").when(~same_tax, "DIFFERENT").otherwise("UNKNOWN")
    pairs = tiled_join(
        customers.join(name_matches, "left_text"), suppliers, "right_text"
    )
    return conform_to_schema(
        pairs.withColumn("tax_match", tax_match),
        "customer_id bigint, supplier_id bigint, edit_distance bigint, tax_match string",
    )


def related_groups(ledger: Ledger) -> DataFrame:
    """Group the accounts linked by a tax code, email or phone, and total each group's exposure.

    Groups are connected components and can span both sides. Each is identified by its lowest
    customer id, or its lowest supplier id if it has no customer.
    """
    identifiers = _unpivot_identifiers(_normalize_accounts(ledger), _IDENTIFIERS)
    accounts = materialize(
        open_balances(ledger)
        .withColumn("node", expr(_NODE_ID_EXPR))
        .join(find_linked_groups(identifiers, ["value", "kind"]), "node", "left")
        .select(*ACCOUNT_KEY, "open_amount", coalesce("root", "node").alias("root"))
    )
    min_customer_id = F.min(when(col("side") == AR, col("partner_id")))
    groups = accounts.groupBy("root").agg(
        when(min_customer_id.isNull(), AP).otherwise(AR).alias("group_side"),
        coalesce(min_customer_id, F.min("partner_id")).alias("group_id"),
        count("*").alias("group_size"),
        sum_if(col("side") == AR, "open_amount").alias("group_open_ar"),
        sum_if(col("side") == AP, "open_amount").alias("group_open_ap"),
    )
    return conform_to_schema(
        lookup_join(accounts, groups, ["root"], "inner"),
        "side string, partner_id bigint, group_side string, group_id bigint, group_size bigint, "
        f"group_open_ar {MONEY_TOTAL}, group_open_ap {MONEY_TOTAL}",
    )


def find_duplicate_accounts(ledger: Ledger) -> DataFrame:
    """Find duplicate accounts within each side and label each cluster with a ``company`` id.

    Merges are hard to undo, so placeholders are ignored and one shared value is not enough:
    unrelated firms may share a bookkeeper's phone. Two accounts match if they have nearly the same
    name and also share a tax code, email or phone, or if they share a tax code and also an email or
    phone. Matching is transitive.
    """
    cleaned_identifiers = {
        kind: null_if_placeholder(kind, col(kind)) for kind in _IDENTIFIERS
    }
    accounts = materialize(_normalize_accounts(ledger).withColumns(cleaned_identifiers))
    blocking_keys = ["value", "kind", "side"]
    identifiers = _unpivot_identifiers(accounts, _IDENTIFIERS, "side", "name").dropna(
        subset="name"
    )
    shared_keys = identifiers.groupBy(*blocking_keys).count().where("count > 1")
    candidates = materialize(
        lookup_join(identifiers, shared_keys, blocking_keys, "left_semi")
    )
    # Map each name to itself and lower-sorting names one edit away, so near matches share a key.
    name_variants = (
        match_within_one_edit(candidates.select("name"), candidates.select("name"))
        .where("right_text <= left_text")
        .selectExpr("left_text AS name", "right_text AS anchor")
    )
    by_name = lookup_join(candidates, name_variants, ["name"], "inner").drop("name")
    # Normalized names have no punctuation, so a "#"-prefixed tax code cannot collide with a name.
    by_tax = accounts.withColumn("anchor", concat(lit("#"), "tax_code")).dropna(
        subset="anchor"
    )
    match_keys = union_by_name(
        [by_name, _unpivot_identifiers(by_tax, ["email", "phone"], "side", "anchor")]
    )
    groups = find_linked_groups(materialize(match_keys), ["anchor", *blocking_keys])
    members = union_by_name(
        [groups, groups.selectExpr("root AS node", "root").distinct()]
    )
    return accounts.join(members, "node").select(
        *ACCOUNT_KEY, col("root").alias("company")
    )
