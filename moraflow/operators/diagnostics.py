"""Data-quality and skew diagnostics of the tables behind the phone match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.config import STATUS_RULES, StatusRule
from moraflow.functions import key_text, normalize_phone
from moraflow.operators.filters import is_phone_contact, only_phone_contacts
from moraflow.operators.matching import rule_flag

# Theta sketch size: 2^14 nominal entries. The sketch is exact below that many distinct values and
# its relative standard error above it is about 1/sqrt(2^14) = 0.8%.
THETA_LG_ENTRIES = 14
# Rank accuracy of the approximate quantiles: relative rank error at most 1/10,000.
QUANTILE_ACCURACY = 10_000
FANOUT_QUANTILES = (0.5, 0.9, 0.99, 1.0)


def orphan_contacts(contacts: DataFrame, debtors: DataFrame) -> DataFrame:
    """Distinct contacts whose debtor id matches no debtor row."""
    return (contacts.join(debtors.select("moroso"), "moroso", "left_anti")
            .dropDuplicates(["moroso", "detalle_id"])
            .select("detalle_id", "moroso", "tipo_detalle", "tipo_estado", "descripcion"))


def services_missing_references(services: DataFrame, customers: DataFrame, systems: DataFrame,
                                accounts: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct service keys with a missing customer, system, account or state reference."""
    # both code tables are keyed by a smallint: at most 65,536 rows each, so broadcasting is bounded
    known_systems = F.broadcast(systems.select("cod_sistema").distinct().withColumn("_sys", F.lit(True)))
    known_states = F.broadcast(states.select("cod_estado").distinct().withColumn("_st", F.lit(True)))
    account_keys = (accounts.select("cod_sistema", "cod_cliente", key_text("cod_cuenta").alias("cod_cuenta"))
                    .distinct().withColumn("_acc", F.lit(True)))
    customer_keys = customers.select("cod_sistema", "cod_cliente").distinct().withColumn("_cust", F.lit(True))
    rows = (services.select("cod_sistema", "cod_cliente", key_text("cod_cuenta").alias("cod_cuenta"),
                            "cod_servicio", "cod_estado")
            .join(known_states, "cod_estado", "left").join(known_systems, "cod_sistema", "left")
            .join(account_keys, ["cod_sistema", "cod_cliente", "cod_cuenta"], "left"))
    per_key = rows.groupBy("cod_sistema", "cod_cliente", "cod_cuenta", "cod_servicio").agg(
        F.bool_or(F.col("_st").isNull()).alias("no_state"),
        F.bool_or(F.col("_sys").isNull()).alias("no_system"),
        F.bool_or(F.col("_acc").isNull()).alias("no_account"))
    flagged = per_key.join(customer_keys, ["cod_sistema", "cod_cliente"], "left").select(
        "cod_sistema", "cod_cliente", "cod_cuenta", "cod_servicio",
        F.col("_cust").isNull().alias("no_customer"), "no_system", "no_account", "no_state")
    return flagged.filter(F.col("no_customer") | F.col("no_system") | F.col("no_account") | F.col("no_state"))


def shared_link_fanout(debtors: DataFrame, customers: DataFrame, accounts: DataFrame,
                       services: DataFrame) -> DataFrame:
    """Per debtor link: debtors, customers and service lines sharing it.

    Service keys are counted per customer first, so a customer holding a large share of the lines
    becomes one row before it meets the link.
    """
    links = (debtors.filter(F.col("cod_luna").isNotNull()).groupBy("cod_luna")
             .agg(F.count_distinct("moroso").alias("debtors")))
    linked = customers.filter(F.col("cod_luna").isNotNull()).select("cod_luna", "cod_sistema", "cod_cliente").distinct()
    account_keys = accounts.select("cod_sistema", "cod_cliente", key_text("cod_cuenta").alias("cod_cuenta"))
    per_customer = (services.select("cod_sistema", "cod_cliente", key_text("cod_cuenta").alias("cod_cuenta"),
                                    "cod_servicio")
                    .join(account_keys.distinct(), ["cod_sistema", "cod_cliente", "cod_cuenta"], "left_semi")
                    .distinct()  # reuses the join's partitioning by account
                    .groupBy("cod_sistema", "cod_cliente").agg(F.count(F.lit(1)).alias("n")))
    per_link = (linked.join(per_customer, ["cod_sistema", "cod_cliente"], "left")
                .groupBy("cod_luna").agg(F.count(F.lit(1)).alias("customers"),
                                         F.sum(F.coalesce("n", F.lit(0))).alias("services")))
    return (links.join(per_link, "cod_luna", "left")
            .select("cod_luna", "debtors", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("services", F.lit(0)).cast("bigint").alias("services")))


def duplicate_contact_phones(contacts: DataFrame) -> DataFrame:
    """Debtors holding the same normalized phone on two or more distinct phone contacts."""
    phones = (only_phone_contacts(contacts)
              .select("moroso", "detalle_id", "tipo_estado", normalize_phone("descripcion").alias("telef"))
              .filter(F.col("telef").isNotNull() & (F.col("telef") != ""))
              .dropDuplicates(["moroso", "detalle_id"]))
    return (phones.groupBy("moroso", "telef")
            .agg(F.count(F.lit(1)).alias("contacts"), F.count_distinct("tipo_estado").alias("statuses"))
            .filter(F.col("contacts") >= 2))


def phone_state_conflicts(pair_flags: DataFrame, rules: Sequence[StatusRule] = STATUS_RULES) -> DataFrame:
    """(link, phone) pairs that belong to two or more rules' state groups."""
    groups = sum((F.col(rule_flag(r)).cast("int") for r in rules), F.lit(0))
    return pair_flags.filter(groups >= 2).select("cod_luna", "telefono", *[rule_flag(r) for r in rules])


def contact_match_coverage(restamped: DataFrame, debtors: DataFrame,
                           rules: Sequence[StatusRule] = STATUS_RULES) -> DataFrame:
    """Per debtor row: distinct contacts, phone contacts, and phone contacts matching any rule."""
    any_match = F.greatest(*[F.col(r.flag) for r in rules]) if len(rules) > 1 else F.col(rules[0].flag)
    per_debtor = restamped.groupBy("moroso").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.sum(is_phone_contact().cast("bigint")).alias("phones"),
        F.sum((is_phone_contact() & any_match & F.col("cod_luna").isNotNull()).cast("bigint")).alias("matched"))
    return (debtors.select("moroso", "cod_luna").join(per_debtor, "moroso", "left")
            .select("moroso", "cod_luna",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("contacts", "phones", "matched")]))


def approx_distinct_phones_by_system(services: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-null phones (trailing spaces ignored) per source system, from a theta
    sketch: exact up to 2^lg_entries distinct phones, about 0.8% relative error beyond."""
    # the sketch skips empty strings, so every phone gets the same one-character prefix: distinct
    # phones stay distinct and a blank phone still counts
    phone = F.concat(F.lit("#"), key_text("telefono"))
    return (services.groupBy("cod_sistema")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(phone, lg_entries)).cast("double").alias("phones")))


def approx_link_fanout_quantiles(customers: DataFrame, quantiles: Sequence[float] = FANOUT_QUANTILES,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of distinct customers per non-null link; q = 1.0 is the exact maximum."""
    per_link = (customers.filter(F.col("cod_luna").isNotNull())
                .select("cod_luna", "cod_sistema", "cod_cliente").distinct()
                .groupBy("cod_luna").agg(F.count(F.lit(1)).alias("n")))
    inner = [q for q in quantiles if q < 1.0]
    summary = per_link.agg(F.percentile_approx("n", inner, accuracy).alias("p"),
                           F.max("n").alias("top"), F.count(F.lit(1)).alias("links"))
    rows = F.array(*[F.struct(F.lit(float(q)).alias("q"),
                              (F.col("top") if q >= 1.0 else F.col("p")[inner.index(q)]).alias("customers"))
                     for q in quantiles])
    return summary.select(F.explode(rows).alias("r"), "links").select(
        F.col("r.q").alias("q"), F.col("r.customers").cast("bigint").alias("customers"),
        F.col("links").cast("bigint"))
