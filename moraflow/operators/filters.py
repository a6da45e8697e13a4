"""Row filters of the status rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.config import EXCLUDED_DEBTORS, PHONE_CONTACT_TYPE, STATUS_RULES


def debtor_exclusion_filter(debtors: DataFrame, ids: Iterable[int] = EXCLUDED_DEBTORS) -> DataFrame:
    """Debtors that may supply service phones: all rows except the excluded ids (null links kept)."""
    return debtors.filter(~F.col("moroso").isin(*ids) | F.col("moroso").isNull())


def service_state_filter(services: DataFrame,
                         states: Iterable[int] = STATUS_RULES[0].states) -> DataFrame:
    """Service lines with a phone (blank counts) and a state in ``states``; repeats kept."""
    return services.filter(F.col("telefono").isNotNull() & F.col("cod_estado").isin(*states))


def is_phone_contact(tipo_detalle: str = "tipo_detalle"):
    """True for phone contacts, false (never null) for every other or unknown type."""
    return F.coalesce(F.col(tipo_detalle) == PHONE_CONTACT_TYPE, F.lit(False))


def only_phone_contacts(contacts: DataFrame) -> DataFrame:
    """The phone contacts; a plain comparison, so that the filter reaches the scan."""
    return contacts.filter(F.col("tipo_detalle") == PHONE_CONTACT_TYPE)


def eligible_status(status: str, protected: Iterable[int]):
    """A status a rule may overwrite: not null and outside ``protected``."""
    return F.col(status).isNotNull() & ~F.col(status).isin(*protected)
