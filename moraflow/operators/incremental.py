"""One date's contact update from what the date changed.

A contact's new status follows from its own row and from the state groups that its (link, phone) pair belongs to,
and the rules change nothing when they run again with the same groups. So only two kinds of contacts need the
rules: those whose pair entered or left a group, and those whose own row is new or edited.

Whether a pair belongs to a group follows from how many service lines of it have a state of that group. These
counts are kept as a log of changes: a delta adds or takes away lines, and the sum is the present count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.config import STATUS_RULES, StatusRule
from moraflow.functions import normalize_phone
from moraflow.operators.cascade import cascade_status
from moraflow.operators.filters import is_phone_contact
from moraflow.operators.replay import KEY

PAIR = ["cod_luna", "telefono"]


def _in_groups(state: Column, valid_states: Sequence[Sequence[int]]) -> list[Column]:
    return [F.coalesce(state.isin(*states), F.lit(False)).cast("long") if states else F.lit(0).cast("long") for states in valid_states]


def _counts(valid: Sequence) -> list[str]:
    return [f"c{j}" for j in range(len(valid))]


def _summed(df: DataFrame, counts: Sequence[str]) -> DataFrame:
    return df.groupBy(*PAIR).agg(*[F.sum(c).alias(c) for c in counts])


def line_counts(lines: DataFrame, valid_states: Sequence[Sequence[int]]) -> DataFrame:
    """Per (link, phone) pair, how many service lines each rule's state group holds (``c0, c1, ...``); pairs in no
    group are left out. ``lines`` are ``replay.phone_lines`` with their state ``s0``."""
    counts = _counts(valid_states)
    each = lines.select(*PAIR, *[(F.col("m") * g).alias(c) for c, g in zip(counts, _in_groups(F.col("s0"), valid_states), strict=True)])
    return _summed(each, counts).filter(F.greatest(*counts) > 0)


def count_changes(lines: DataFrame, earlier: DataFrame, delta: DataFrame, valid_states: Sequence[Sequence[int]]) -> DataFrame:
    """What a delta adds to ``line_counts``. ``delta`` has one new ``state`` per trimmed service key; ``earlier`` has those of
    the dates before (with ``run_date``), the latest of which is a line's state until now."""
    keys = list(KEY)
    last = (earlier.join(delta.select(*keys), keys, "left_semi").groupBy(*keys)
            .agg(F.max_by(F.struct("state"), "run_date").alias("last")))
    touched = lines.join(delta, keys).join(last, keys, "left")
    before = F.when(F.col("last").isNull(), F.col("s0")).otherwise(F.col("last.state"))
    counts = _counts(valid_states)
    moves = touched.select(*PAIR, *[(F.col("m") * (new - old)).alias(c) for c, new, old in zip(
        counts, _in_groups(F.col("state"), valid_states), _in_groups(before, valid_states), strict=True)])
    return _summed(moves, counts).filter(F.greatest(*[F.abs(c) for c in counts]) > 0)


def regrouped_pairs(earlier: DataFrame, changes: DataFrame, rules: Sequence[StatusRule] = STATUS_RULES) -> DataFrame:
    """The pairs that enter or leave a state group when ``changes`` are added to the ``earlier`` counts."""
    counts = _counts(rules)
    before = _summed(earlier.join(changes.select(*PAIR), PAIR, "left_semi"), counts)
    both = changes.join(before.select(*PAIR, *[F.col(c).alias(f"was_{c}") for c in counts]), PAIR, "left")
    was = [F.coalesce(f"was_{c}", F.lit(0)) for c in counts]
    return both.filter(F.greatest(*[(w > 0) != (w + F.col(c) > 0) for w, c in zip(was, counts, strict=True)])).select(*PAIR)


def contact_phone() -> Column:
    """The phone that a contact is matched by; null for other contacts."""
    return F.when(is_phone_contact(), normalize_phone("descripcion"))


def arriving_contacts(contacts: DataFrame, debtors: DataFrame) -> DataFrame:
    """New or edited contacts, one row each, with the pair they are matched by; contacts that are no phones, and
    contacts of unknown or unlinked debtors, have no complete pair."""
    linked = contacts.join(debtors.select("moroso", "cod_luna"), "moroso", "left").dropDuplicates(["moroso", "detalle_id"])
    return linked.select("detalle_id", "moroso", "cod_luna", contact_phone().alias("telefono"),
                         F.col("tipo_estado").alias("status"))


def affected_contacts(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """The present rows of contacts that have, or once had, one of ``pairs``. ``known`` holds every row that
    ``restamp`` returned, with its ``run_date``."""
    ids = known.join(pairs, PAIR, "left_semi").select("detalle_id").distinct()
    latest = F.max_by(F.struct("moroso", *PAIR, F.col("status_after").alias("status")), "run_date")
    return known.join(ids, "detalle_id", "left_semi").groupBy("detalle_id").agg(latest.alias("c")).select("detalle_id", "c.*")


def restamp(contacts: DataFrame, counts: DataFrame, rules: Sequence[StatusRule] = STATUS_RULES) -> DataFrame:
    """Run the ordered rules over ``contacts`` with the state groups that the ``counts`` of all dates so far give."""
    names = _counts(rules)
    present = _summed(counts.join(contacts.select(*PAIR), PAIR, "left_semi"), names)
    flags = [F.coalesce(F.col(c) > 0, F.lit(False)) for c in names]
    return (contacts.join(present, PAIR, "left")
            .select("detalle_id", "moroso", *PAIR, F.col("status").alias("status_before"),
                    cascade_status(F.col("status"), flags, rules).alias("status_after")))
