"""Contact matching and status-rule queries over the tables as read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.config import EXCLUDED_DEBTORS, STATUS_RULES, StatusRule
from moraflow.functions import normalize_phone
from moraflow.operators import filters, matching
from moraflow.operators.cascade import restamp_contacts
from moraflow.sources.tables import Tables


def rule_for(states: Iterable[int], new_status: int = 0, protected: Iterable[int] = ()) -> StatusRule:
    return StatusRule(new_status=new_status, states=tuple(states), protected=tuple(protected))


def qualified_lines(t: Tables, rules: Sequence[StatusRule] = STATUS_RULES,
                    services: DataFrame | None = None) -> DataFrame:
    return matching.qualified_service_lines(
        t.moroso, t.master_cliente, t.core_sistema, t.master_cuenta,
        t.master_servicio if services is None else services, t.core_estado_servicio, rules)


def pair_flags(t: Tables, rules: Sequence[StatusRule] = STATUS_RULES,
               services: DataFrame | None = None) -> DataFrame:
    return matching.phone_pair_flags(qualified_lines(t, rules, services), rules)


def restamped(t: Tables, rules: Sequence[StatusRule] = STATUS_RULES,
              services: DataFrame | None = None, contacts: DataFrame | None = None) -> DataFrame:
    """Every distinct contact after the ordered rules over ``services`` (default: as read)."""
    return restamp_contacts(t.detalle_moroso if contacts is None else contacts, t.moroso,
                            pair_flags(t, rules, services), rules)


def phone_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct contact's description and the phone text compared with service phones."""
    contacts = Tables(spark, root).detalle_moroso.select("detalle_id", "descripcion")
    return (contacts.dropDuplicates(["detalle_id"])
            .select("detalle_id", "descripcion", normalize_phone("descripcion").alias("telef")))


def debtor_exclusion_filter(spark: SparkSession, root: str,
                            ids: Iterable[int] = EXCLUDED_DEBTORS) -> DataFrame:
    """Debtors usable as a phone source."""
    return filters.debtor_exclusion_filter(Tables(spark, root).moroso, ids)


def service_state_filter(spark: SparkSession, root: str,
                         states: Iterable[int] = STATUS_RULES[0].states) -> DataFrame:
    """Service lines with a phone and a state in ``states``."""
    return filters.service_state_filter(Tables(spark, root).master_servicio, states)


def contact_eligibility_filter(spark: SparkSession, root: str,
                               protected: Iterable[int] = STATUS_RULES[0].protected) -> DataFrame:
    """Phone contacts of a linked debtor whose status a rule with ``protected`` may overwrite."""
    t = Tables(spark, root)
    linked = matching.phone_contacts(t.detalle_moroso, t.moroso)
    return (linked.filter(F.col("cod_luna").isNotNull()
                          & filters.eligible_status("tipo_estado", tuple(protected)))
            .select("detalle_id", "moroso", "cod_luna", "tipo_estado", "telef"))


def debtor_service_phones(spark: SparkSession, root: str,
                          states: Iterable[int] = STATUS_RULES[0].states) -> DataFrame:
    """Distinct (link, phone) pairs reachable from non-excluded debtors for one state group."""
    states = tuple(states)
    return matching.debtor_service_phones(qualified_lines(Tables(spark, root), [rule_for(states)]), states)


def contact_debtor_join(spark: SparkSession, root: str) -> DataFrame:
    """Every contact with its debtor link and normalized phone; unknown debtors kept."""
    t = Tables(spark, root)
    return matching.contact_debtor_join(t.detalle_moroso, t.moroso)


def contact_phone_match(spark: SparkSession, root: str,
                        states: Iterable[int] = STATUS_RULES[0].states) -> DataFrame:
    """Phone contacts whose (link, phone) is a service pair of the state group."""
    t = Tables(spark, root)
    states = tuple(states)
    pairs = matching.debtor_service_phones(qualified_lines(t, [rule_for(states)]), states)
    return matching.contact_phone_match(matching.phone_contacts(t.detalle_moroso, t.moroso), pairs)


def distinct_phone_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per rule, the distinct staged (link, phone) keys and the service lines behind each."""
    return matching.distinct_phone_keys(qualified_lines(Tables(spark, root)))


def contact_pass_flags(spark: SparkSession, root: str) -> DataFrame:
    """Which rule groups each linked phone contact matches, status ignored."""
    t = Tables(spark, root)
    linked = matching.phone_contacts(t.detalle_moroso, t.moroso).filter(F.col("cod_luna").isNotNull())
    flagged = matching.contact_pass_flags(linked, pair_flags(t))
    return flagged.select("detalle_id", "cod_luna", "telef",
                          *[matching.rule_flag(r) for r in STATUS_RULES])


def _single_rule(spark: SparkSession, root: str, rule: StatusRule) -> DataFrame:
    return (restamped(Tables(spark, root), [rule])
            .select("detalle_id", "status_before", "status_after"))


def contact_status_pass_7(spark: SparkSession, root: str) -> DataFrame:
    """The first rule alone: suspended or cut service phones set status 7."""
    return _single_rule(spark, root, STATUS_RULES[0])


def contact_status_pass_8(spark: SparkSession, root: str) -> DataFrame:
    """The second rule alone: cancelled service phones set status 8 unless protected."""
    return _single_rule(spark, root, STATUS_RULES[1])


def contact_status_pass_6(spark: SparkSession, root: str) -> DataFrame:
    """The third rule alone: active or reactivated service phones set status 6 unless protected."""
    return _single_rule(spark, root, STATUS_RULES[2])


def contact_status_cascade(spark: SparkSession, root: str) -> DataFrame:
    """The three rules in order over the services as read, with each rule's match flag."""
    return restamped(Tables(spark, root)).select(
        "detalle_id", "status_before", "status_after", *[r.flag for r in STATUS_RULES])


def cascade_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts per (starting, final) status after the cascade; null is its own value."""
    return (restamped(Tables(spark, root)).groupBy("status_before", "status_after")
            .agg(F.count(F.lit(1)).alias("contacts")))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Contacts per status before and after the cascade."""
    both = restamped(Tables(spark, root)).select(
        F.explode(F.array(
            F.struct(F.col("status_before").alias("status"), F.lit(1).alias("b"), F.lit(0).alias("a")),
            F.struct(F.col("status_after").alias("status"), F.lit(0).alias("b"), F.lit(1).alias("a")),
        )).alias("s"))
    return both.groupBy(F.col("s.status").alias("status")).agg(
        F.sum("s.b").cast("bigint").alias("before"), F.sum("s.a").cast("bigint").alias("after"))


def excluded_debtor_spillover(spark: SparkSession, root: str,
                              ids: Iterable[int] = EXCLUDED_DEBTORS) -> DataFrame:
    """Contacts of excluded debtors that the cascade still changes through a shared link."""
    ids = tuple(ids)
    t = Tables(spark, root)
    result = restamped(t)
    return (result.filter(F.col("moroso").isin(*ids)
                          & ~F.col("status_before").eqNullSafe(F.col("status_after")))
            .select("detalle_id", "moroso", "cod_luna", "status_before", "status_after"))


def unlisted_service_phones(spark: SparkSession, root: str) -> DataFrame:
    """Phones of active or reactivated services that no contact of their debtors holds yet."""
    t = Tables(spark, root)
    active = STATUS_RULES[-1]
    pairs = matching.debtor_service_phones(qualified_lines(t, [active]), active.states)
    return matching.unlisted_service_phones(pairs, t.detalle_moroso, t.moroso)
