"""Phone group changes and evidence against the snapshots of every date; ordered and filled text files as read back."""

import datetime as dt
import glob
import io
import zipfile
from moraflow.plans import exports
from moraflow.sources.tables import Tables


def test_archive_files_form_one_sorted_list(spark, tiny, scratch):
    columns = ("activity_date", "client_id", "recorded_at", "line")
    activity = [(*r[:3], r[3] or "") for r in Tables(spark, tiny).export_activity.select(*columns).collect()]
    activity.sort(key=lambda r: (*r[:3], r[3].encode()))
    for run in (1, 2):  # the second run's files replace those of the first
        rows = exports.ordered_activity_archive(spark, tiny, scratch)
        assert sorted(map(tuple, rows.select("position", *columns).collect())) == [(i, *r) for i, r in enumerate(activity, 1)]
        versions = sorted(glob.glob(f"{scratch}/version=*"))
        assert len(versions) == run
        parts = sorted(glob.glob(f"{versions[-1]}/part-*"))
        assert b"".join(open(p, "rb").read() for p in parts) == b"".join(r[3].encode() + b"\r\n" for r in activity)
