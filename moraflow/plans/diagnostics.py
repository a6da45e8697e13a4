"""Diagnostic queries for collections staff and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moraflow.operators import diagnostics, groups
from moraflow.plans.contacts import pair_flags, restamped
from moraflow.sources.tables import Tables


def orphan_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose debtor does not exist."""
    t = Tables(spark, root)
    return diagnostics.orphan_contacts(t.detalle_moroso, t.moroso)


def services_missing_references(spark: SparkSession, root: str) -> DataFrame:
    """Service lines that can never supply a phone because a reference is missing."""
    t = Tables(spark, root)
    return diagnostics.services_missing_references(t.master_servicio, t.master_cliente, t.core_sistema,
                                                   t.master_cuenta, t.core_estado_servicio)


def shared_link_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Debtors, customers and service lines per debtor link."""
    t = Tables(spark, root)
    return diagnostics.shared_link_fanout(t.moroso, t.master_cliente, t.master_cuenta, t.master_servicio)


def duplicate_contact_phones(spark: SparkSession, root: str) -> DataFrame:
    """Debtors with the same normalized phone on several contact rows."""
    return diagnostics.duplicate_contact_phones(Tables(spark, root).detalle_moroso)


def phone_state_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Link phones whose services fall in more than one rule's state group."""
    return diagnostics.phone_state_conflicts(pair_flags(Tables(spark, root)))


def contact_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per debtor: contacts, phone contacts, and phone contacts matching any rule."""
    t = Tables(spark, root)
    return diagnostics.contact_match_coverage(restamped(t), t.moroso)


def approx_distinct_phones_by_system(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct service phones per source system."""
    return diagnostics.approx_distinct_phones_by_system(Tables(spark, root).master_servicio)


def approx_link_fanout_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of customers per debtor link."""
    return diagnostics.approx_link_fanout_quantiles(Tables(spark, root).master_cliente)


def debtor_groups(spark: SparkSession, root: str) -> DataFrame:
    """Debtors that a shared customer link or phone connects, over any number of steps, with their group and its size."""
    t = Tables(spark, root)
    return groups.debtor_groups(t.moroso, t.detalle_moroso)
