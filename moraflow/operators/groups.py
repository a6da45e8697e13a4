"""Groups of debtors that are connected through what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.functions import normalize_phone
from moraflow.operators.filters import only_phone_contacts
from moraflow.session import run_dir


def _stored(df: DataFrame) -> DataFrame:
    """Each round reads the written labels of the one before, so the plan does not grow and a lost executor costs one round at most."""
    path = run_dir(df.sparkSession, "connected_groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(shared: DataFrame) -> DataFrame:
    """``member, label`` from rows of ``member, thing``: members of one thing are connected, and so on over any number of steps; the
    label is the smallest member of the group.

    In each round every member takes the smallest label among all that share a thing with it, and then its label's own label, which
    shortens long chains. What very many members share costs one row per member, never a pair.
    """
    labels = _stored(shared.select("member", F.col("member").alias("label")).distinct())
    while True:
        held = shared.join(labels, "member")
        lowest = held.groupBy("thing").agg(F.min("label").alias("lowest"))
        around = shared.join(lowest, "thing").groupBy("member").agg(F.min("lowest").alias("near"))
        further = labels.select(F.col("member").alias("near"), F.col("label").alias("far"))
        moved = _stored(labels.join(around, "member").join(further, "near").select("member", "label", F.least("near", "far").alias("new")))
        labels = moved.select("member", F.col("new").alias("label"))
        if not moved.filter("new < label").limit(1).count():
            return labels


def debtor_groups(debtors: DataFrame, contacts: DataFrame) -> DataFrame:
    """``moroso, group_id, debtors``: debtors with the same customer link or the same phone (normalized; an empty one connects nobody)
    are one group, named after its smallest debtor."""
    known = debtors.select("moroso", "cod_luna").distinct()
    links = known.filter(F.col("cod_luna").isNotNull()).select(F.col("moroso").alias("member"), F.concat(F.lit("link "), F.col("cod_luna").cast("string")).alias("thing"))
    phones = (only_phone_contacts(contacts).join(known.select("moroso").distinct(), "moroso", "left_semi")
              .select(F.col("moroso").alias("member"), normalize_phone("descripcion").alias("phone")).filter(F.col("phone") != "")
              .select("member", F.concat(F.lit("phone "), "phone").alias("thing")))
    labels = connected_groups(_stored(links.unionByName(phones).distinct()))
    grouped = known.select("moroso").distinct().join(labels, F.col("moroso") == F.col("member"), "left").select(
        "moroso", F.coalesce("label", "moroso").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("debtors")), "group_id").select("moroso", "group_id", "debtors")
