"""Laws of the updates, accuracy of the estimates, and the shape of the physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from moraflow.functions import key_text
from moraflow.operators import diagnostics, updates, validation
from moraflow.plans import contacts, daily, services
from moraflow.sources.delta import parse_delta_lines
from moraflow.sources.tables import Tables
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cascade_plan_has_no_cartesian_product_or_python(spark, sf001):
    df = contacts.contact_status_cascade(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = contacts.service_state_filter(spark, sf001).select("telefono")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(telefono), In(cod_estado" in text
    assert "ReadSchema: struct<cod_estado:smallint,telefono:string>" in text


def test_merge_keeps_rows_and_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    source = validation.accepted(parse_delta_lines(t.servicio_delta_lines.filter(F.col("run_date") == "2025-06-02")))
    once = updates.service_state_merge(t.master_servicio, source).drop("matched")
    twice = updates.service_state_merge(once, source).drop("matched")
    assert once.count() == t.master_servicio.count()
    assert rows_of_spark(once) == rows_of_spark(twice)
    unchanged = [c for c in once.columns if c != "cod_estado"]
    assert rows_of_spark(once.select(*unchanged)) == rows_of_spark(t.master_servicio.select(*unchanged))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = rows_of_spark(contacts.contact_status_cascade(spark, sf001))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows_of_spark(contacts.contact_status_cascade(spark, sf001)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_daily_contact_update_is_idempotent_on_its_output(spark, sf001, scratch):
    t = Tables(spark, sf001)
    day = services.parsed_delta(t).agg(F.max("run_date")).first()[0]
    first = daily.contact_update_for(t, day, t.master_servicio, t.detalle_moroso, scratch + "/one")
    assert first.applied
    merged = spark.read.parquet(first.outputs["master_servicio"])
    restamped = spark.read.parquet(first.outputs["detalle_moroso"])
    assert restamped.count() == t.detalle_moroso.count()
    again = daily.contact_update_for(t, day, merged, restamped, scratch + "/two")
    audit = spark.read.parquet(again.outputs["contact_audit"])
    assert audit.filter(~F.col("status_before").eqNullSafe(F.col("status_after"))).count() == 0


def test_failed_date_returns_nothing(spark, sf001, scratch):
    t = Tables(spark, sf001)
    verdicts = validation.delta_date_verdicts(parse_delta_lines(t.servicio_delta_lines))
    failed = verdicts.filter(F.col("verdict") == "failed").select("run_date").first()
    assert failed is not None
    assert daily.daily_service_update(spark, sf001, failed["run_date"], out=scratch).count() == 0
    assert daily.daily_load(spark, sf001, failed["run_date"], out=scratch + "/load").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_phone_estimates(spark, scale):
    root = os.path.join(data_dir(), scale)
    svc = Tables(spark, root).master_servicio
    exact = {r[0]: r[1] for r in svc.filter(F.col("telefono").isNotNull())
             .groupBy("cod_sistema").agg(F.count_distinct(key_text("telefono"))).collect()}
    for r in diagnostics.approx_distinct_phones_by_system(svc).collect():
        true = exact.get(r["cod_sistema"], 0)
        if true <= 1000:
            assert r["phones"] == true
        else:
            assert abs(r["phones"] - true) <= 0.05 * true


def test_link_fanout_quantiles(spark, sf001):
    customers = Tables(spark, sf001).master_cliente
    n = sorted(r[1] for r in customers.filter(F.col("cod_luna").isNotNull())
               .select("cod_luna", "cod_sistema", "cod_cliente").distinct()
               .groupBy("cod_luna").count().collect())
    got = {r["q"]: r for r in diagnostics.approx_link_fanout_quantiles(customers).collect()}
    assert got[1.0]["customers"] == n[-1]
    for q, r in got.items():
        assert r["links"] == len(n)
        lo, hi = n.index(r["customers"]), len(n) - n[::-1].index(r["customers"])
        target = q * len(n)
        assert lo - 0.01 * len(n) <= target <= hi + 0.01 * len(n)


def test_expand_copies_splits_heavy_rows(spark):
    from moraflow.operators.copies import collapse_copies, expand_copies

    rows = [(1, "a")] * 25 + [(2, "b")] * 3 + [(3, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    collapsed = collapse_copies(df, ["k"])
    assert sorted((r["k"], r["copies"]) for r in collapsed.collect()) == [(1, 25), (2, 3), (3, 1)]
    expanded = expand_copies(collapsed, ["k", "v"], chunk=4)
    assert sorted(map(tuple, expanded.collect()), key=repr) == sorted(rows, key=repr)


def test_contact_type_filter_reaches_the_scan(spark, tiny):
    from moraflow.operators.filters import only_phone_contacts

    contacts = only_phone_contacts(spark.read.parquet(f"{tiny}/detalle_moroso.parquet"))
    plan = contacts._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(tipo_detalle,1)" in plan
