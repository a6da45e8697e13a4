"""Phone matching between debtor contacts and the service lines of their linked customers.

A debtor is linked to customers through ``cod_luna``; a customer's service lines carry phones. A
contact matches a state group when its debtor's link and its normalized phone equal a
(link, service phone) pair of a service whose state is in the group.

The three state groups of the status rules are matched in one pass: service lines of any rule state
are joined to accounts, customers and debtor links once, and a boolean per rule is aggregated per
(link, phone). This replaces three separate six-table joins by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.config import EXCLUDED_DEBTORS, STATUS_RULES, StatusRule
from moraflow.functions import key_text, normalize_phone
from moraflow.operators.filters import debtor_exclusion_filter, only_phone_contacts


def rule_flag(rule: StatusRule) -> str:
    return f"in_{rule.new_status}"


def _all_states(rules: Sequence[StatusRule]) -> list[int]:
    return sorted({s for rule in rules for s in rule.states})


def qualified_service_lines(debtors: DataFrame, customers: DataFrame, systems: DataFrame,
                            accounts: DataFrame, services: DataFrame, states_table: DataFrame,
                            rules: Sequence[StatusRule] = STATUS_RULES,
                            excluded: Iterable[int] = EXCLUDED_DEBTORS) -> DataFrame:
    """Service lines that can supply a phone to some rule, with the debtor link they reach.

    A line qualifies when its phone is not null, its state is a rule state present in the state
    table, its account exists, and its customer has a system present in the system table and a link
    shared by at least one non-excluded debtor. Text keys are compared without trailing spaces.
    Returns ``cod_sistema, cod_cliente, cod_cuenta (trimmed), cod_servicio, cod_estado, cod_luna,
    telefono (trimmed)``; repeats and several customers of one link are kept.
    """
    rule_states = _all_states(rules)
    # At most len(rule_states) rows survive the filter, so broadcasting them is bounded.
    known_states = F.broadcast(
        states_table.filter(F.col("cod_estado").isin(*rule_states)).select("cod_estado").distinct())
    # cod_sistema is a smallint: the distinct systems are bounded by 65,536 rows.
    known_systems = F.broadcast(systems.select("cod_sistema").distinct())
    links = (debtor_exclusion_filter(debtors, excluded)
             .filter(F.col("cod_luna").isNotNull()).select("cod_luna").distinct())
    linked_customers = (customers.filter(F.col("cod_luna").isNotNull())
                        .join(known_systems, "cod_sistema", "left_semi")
                        .join(links, "cod_luna", "left_semi")
                        .select("cod_sistema", "cod_cliente", "cod_luna").distinct())
    lines = (services
             .filter(F.col("telefono").isNotNull() & F.col("cod_estado").isin(*rule_states))
             .join(known_states, "cod_estado", "left_semi")
             .select("cod_sistema", "cod_cliente", key_text("cod_cuenta").alias("cod_cuenta"),
                     "cod_servicio", "cod_estado", key_text("telefono").alias("telefono")))
    # accounts meet their linked customers first (dimension-sized), so the service lines are
    # shuffled once, by account, instead of once by account and again by customer
    return lines.join(linked_accounts(accounts, linked_customers, "cod_cuenta"),
                      ["cod_sistema", "cod_cliente", "cod_cuenta"], "inner")


def linked_accounts(accounts: DataFrame, linked_customers: DataFrame, name: str) -> DataFrame:
    """Distinct account keys (text without trailing spaces, as column ``name``) of linked customers,
    with the customer's link: ``cod_sistema, cod_cliente, <name>, cod_luna``."""
    keys = accounts.select("cod_sistema", "cod_cliente", key_text("cod_cuenta").alias(name)).distinct()
    return keys.join(linked_customers, ["cod_sistema", "cod_cliente"], "inner")


def state_group_flags(state: Column, rules: Sequence[StatusRule] = STATUS_RULES) -> list[Column]:
    return [state.isin(*rule.states).alias(rule_flag(rule)) for rule in rules]


def phone_pair_flags(qualified: DataFrame, rules: Sequence[StatusRule] = STATUS_RULES) -> DataFrame:
    """One row per distinct (cod_luna, telefono) with one boolean per rule: whether some qualified
    line of that pair has a state in the rule's group. Aggregated map-side before the shuffle."""
    flagged = qualified.select("cod_luna", "telefono",
                               *state_group_flags(F.col("cod_estado"), rules))
    return flagged.groupBy("cod_luna", "telefono").agg(
        *[F.bool_or(rule_flag(r)).alias(rule_flag(r)) for r in rules])


def debtor_service_phones(qualified: DataFrame, states: Iterable[int]) -> DataFrame:
    """Distinct (cod_luna, telefono) pairs of qualified lines whose state is in ``states``."""
    return (qualified.filter(F.col("cod_estado").isin(*states))
            .select("cod_luna", "telefono").distinct())


def distinct_phone_keys(qualified: DataFrame, rules: Sequence[StatusRule] = STATUS_RULES) -> DataFrame:
    """Per rule (its new status) and distinct pair, the number of distinct service keys behind it."""
    rule_status = F.filter(
        F.array(*[F.when(F.col("cod_estado").isin(*r.states), F.lit(r.new_status)) for r in rules]),
        lambda x: x.isNotNull())
    per_rule = qualified.select(F.explode(rule_status).alias("rule_status"), "cod_luna", "telefono",
                                "cod_sistema", "cod_cliente", "cod_cuenta", "cod_servicio")
    return (per_rule.distinct()
            .groupBy("rule_status", "cod_luna", "telefono")
            .agg(F.count(F.lit(1)).alias("services"))
            .select(F.col("rule_status").cast("int"), "cod_luna", "telefono", "services"))


def debtor_links(debtors: DataFrame) -> DataFrame:
    """``moroso, cod_luna, debtor_found`` for joining contacts to their debtor."""
    return debtors.select("moroso", "cod_luna", F.lit(True).alias("debtor_found"))


def contact_debtor_join(contacts: DataFrame, debtors: DataFrame) -> DataFrame:
    """Every contact (one row per distinct detalle_id) with its debtor's link and normalized phone.

    The join runs before de-duplication: exact copies share ``moroso``, so de-duplicating on
    (moroso, detalle_id) reuses the join's partitioning on ``moroso`` instead of a new shuffle.
    """
    joined = contacts.join(debtor_links(debtors), "moroso", "left")
    return (joined.dropDuplicates(["moroso", "detalle_id"])
            .select("detalle_id", "moroso",
                    F.coalesce("debtor_found", F.lit(False)).alias("debtor_found"),
                    "cod_luna", "tipo_detalle", "tipo_estado",
                    normalize_phone("descripcion").alias("telef")))


def phone_contacts(contacts: DataFrame, debtors: DataFrame) -> DataFrame:
    """Phone contacts (one row per distinct detalle_id) with link and normalized phone; contacts
    of unknown debtors get a null link. Carries ``moroso`` and ``tipo_estado``."""
    return contact_debtor_join(only_phone_contacts(contacts), debtors)


def contact_pass_flags(linked_phones: DataFrame, pair_flags: DataFrame,
                       rules: Sequence[StatusRule] = STATUS_RULES) -> DataFrame:
    """Attach one boolean per rule to each phone contact: whether its (link, phone) is a pair of the
    rule's group. Null links or phones match nothing. Contacts are kept (left join)."""
    pairs = pair_flags.withColumnRenamed("telefono", "telef")
    joined = linked_phones.join(pairs, ["cod_luna", "telef"], "left")
    return joined.select(*linked_phones.columns,
                         *[F.coalesce(rule_flag(r), F.lit(False)).alias(rule_flag(r)) for r in rules])


def contact_phone_match(linked_phones: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phone contacts of a known, linked debtor whose (link, phone) is one of ``pairs``."""
    keys = pairs.select("cod_luna", F.col("telefono").alias("telef"))
    return (linked_phones.filter(F.col("cod_luna").isNotNull())
            .join(keys, ["cod_luna", "telef"], "left_semi")
            .select("detalle_id", "moroso", "cod_luna", "telef"))


def unlisted_service_phones(pairs: DataFrame, contacts: DataFrame, debtors: DataFrame,
                            excluded: Iterable[int] = EXCLUDED_DEBTORS) -> DataFrame:
    """The (cod_luna, telefono) ``pairs`` that no phone contact of the link's debtors holds, with the number
    of debtors that could get the phone. Contacts of excluded debtors count as holding a phone; empty
    phones are left out."""
    held = (only_phone_contacts(contacts)
            .select("moroso", normalize_phone("descripcion").alias("telefono"))
            .join(debtors.filter(F.col("cod_luna").isNotNull()).select("moroso", "cod_luna"), "moroso"))
    per_link = (debtor_exclusion_filter(debtors, excluded).groupBy("cod_luna")
                .agg(F.countDistinct("moroso").alias("debtors")))
    return (pairs.filter(F.col("telefono") != "").join(held, ["cod_luna", "telefono"], "left_anti")
            .join(per_link, "cod_luna").select("cod_luna", "telefono", "debtors"))
