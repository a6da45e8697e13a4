"""Ordered contact-status rules.

Each rule sets a new status on the phone contacts whose (link, phone) matches its state group,
unless the running status is protected. Rules run in order and each guard tests the status left by
the previous rule, so a status 2 turned into 7 by the first rule can then become 8 or 6. A null
status never changes.

All three rules are one projection over one join: the per-pair rule flags are computed once
(``matching.phone_pair_flags``) and the rules become a chained ``CASE`` over the running status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.config import STATUS_RULES, StatusRule
from moraflow.functions import normalize_phone
from moraflow.operators.copies import collapse_copies, expand_copies
from moraflow.operators.filters import is_phone_contact, only_phone_contacts
from moraflow.operators.matching import contact_pass_flags, rule_flag

CONTACT_COLUMNS = ("detalle_id", "moroso", "descripcion", "tipo_detalle", "tipo_estado",
                   "fecha_registro")


def cascade_status(status: Column, flags: Sequence[Column],
                   rules: Sequence[StatusRule] = STATUS_RULES) -> Column:
    """The status after the rules, in order, given one match flag per rule."""
    running = status
    for rule, flag in zip(rules, flags, strict=True):
        overwrite = flag & running.isNotNull() & ~running.isin(*rule.protected)
        running = F.when(overwrite, F.lit(rule.new_status)).otherwise(running)
    return running


def restamp_contacts(contacts: DataFrame, debtors: DataFrame, pair_flags: DataFrame,
                     rules: Sequence[StatusRule] = STATUS_RULES) -> DataFrame:
    """Run the ordered rules over every contact.

    Returns one row per distinct ``detalle_id`` with the contact columns as read, ``copies`` (how
    many identical rows it stands for), ``cod_luna`` and ``telef`` (phone contacts only),
    ``status_before``, ``status_after`` and one ``matched_<status>`` flag per rule (status ignored;
    false for non-phone contacts).

    Only phone contacts go through the debtor and pair joins; the others are de-duplicated and
    passed through, so they are never shuffled by the join keys.
    """
    contact_cols = list(contacts.columns)
    phones = (only_phone_contacts(contacts)
              .join(debtors.select("moroso", "cod_luna"), "moroso", "left"))
    # exact copies share moroso: collapsing on (moroso, detalle_id) reuses the join's partitioning
    phones = collapse_copies(phones, ["moroso", "detalle_id"])
    phones = phones.withColumn("telef", normalize_phone("descripcion"))
    flagged = contact_pass_flags(phones, pair_flags, rules)
    flags = [F.col(rule_flag(r)) for r in rules]
    phone_rows = flagged.select(
        *contact_cols, "copies", "cod_luna", "telef",
        F.col("tipo_estado").alias("status_before"),
        cascade_status(F.col("tipo_estado"), flags, rules).alias("status_after"),
        *[F.col(rule_flag(r)).alias(r.flag) for r in rules])
    others = collapse_copies(contacts.filter(~is_phone_contact()), ["detalle_id"], all_columns=False)
    other_rows = others.select(
        *contact_cols, "copies", F.lit(None).cast("bigint").alias("cod_luna"),
        F.lit(None).cast(phones.schema["telef"].dataType).alias("telef"),
        F.col("tipo_estado").alias("status_before"), F.col("tipo_estado").alias("status_after"),
        *[F.lit(False).alias(r.flag) for r in rules])
    return phone_rows.unionByName(other_rows)


def restamped_snapshot(restamped: DataFrame, columns: Sequence[str] = CONTACT_COLUMNS) -> DataFrame:
    """The contact table after the rules: every row as read, repeats kept, new status in place."""
    return expand_copies(restamped.withColumn("tipo_estado", F.col("status_after")), columns)
