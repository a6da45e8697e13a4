"""Loading date by date from stored counts gives the status changes of the full replay."""

import datetime as dt

import pytest
from moraflow.plans import daily
from moraflow.sinks.snapshots import publish_together, published_dates, published_together


def daily_contacts(spark, t, day, out):
    outcome = daily.contact_update_for(t, day, t.master_servicio, t.detalle_moroso, out)
    pair = published_together(spark, out, day)
    assert pair == {name: outcome.outputs[name] for name in ("master_servicio", "detalle_moroso")}
    return outcome.outputs


def test_published_together_keeps_the_old_pair_until_the_new_one(spark, scratch):
    day = dt.date(2025, 6, 2)
    assert published_dates(spark, scratch) == []
    for version in ("old", "new"):
        publish_together(spark, scratch, day, {"a": f"{scratch}/a-{version}", "b": f"{scratch}/b-{version}"})
        assert published_together(spark, scratch, day) == {"a": f"{scratch}/a-{version}", "b": f"{scratch}/b-{version}"}
    assert published_dates(spark, scratch) == ["2025-06-02"]
