"""Connected debtors against a search that merges sets one by one."""

import collections
import random

from moraflow.functions import normalize_phone
from moraflow.operators.groups import connected_groups
from moraflow.plans import diagnostics
from moraflow.sources.tables import Tables


def merged(rows):
    """The smallest member of each member's group."""
    group, holder = {}, {}
    for member, thing in rows:
        own = group.setdefault(member, {member})
        other = group[holder.setdefault(thing, member)]
        if own is not other:
            own |= other
            for m in other:
                group[m] = own
    return {m: min(g) for m, g in group.items()}


def test_groups_over_many_steps(spark):
    draw = random.Random(4)
    rows = [(i, f"t{i // 2}") for i in range(200)] + [(i + 1, f"t{i // 2}") for i in range(1, 120, 2)]  # a long chain and pairs
    rows += [(draw.randrange(1000, 1100), f"r{draw.randrange(70)}") for _ in range(100)] + [(2000 + i, "all") for i in range(300)]
    found = connected_groups(spark.createDataFrame(rows, "member long, thing string")).collect()
    assert dict(map(tuple, found)) == merged(rows) and len(found) == len({m for m, _ in rows})


def test_debtor_groups(spark, sf001, odd):
    for root in (sf001, odd):
        t = Tables(spark, root)
        debtors = {r.moroso: r.cod_luna for r in t.moroso.collect()}
        phones = t.detalle_moroso.filter("tipo_detalle = 1").select("moroso", normalize_phone("descripcion").alias("telef")).collect()
        rows = [(m, ("link", link)) for m, link in debtors.items() if link is not None]
        rows += [(r.moroso, ("phone", r.telef)) for r in phones if r.telef and r.moroso in debtors]
        groups = {m: m for m in debtors} | merged(rows)
        sizes = collections.Counter(groups.values())
        found = diagnostics.debtor_groups(spark, root).collect()
        assert {tuple(r) for r in found} == {(m, g, sizes[g]) for m, g in groups.items()} and len(found) == len(debtors)
        assert max(sizes.values()) > 2
