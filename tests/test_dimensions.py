"""Type-2 history: versions, keys, re-merges and the incremental merge agreeing with the full history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telcolake.operators.scd2 import scd2_history, scd2_initial, scd2_merge
from telcolake.sources.schemas import FEEDS

D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 11), dt.date(2026, 3, 21)


def snap(spark, rows):
    return spark.createDataFrame(rows, FEEDS["user_snapshots"])


def user(d, sk, msisdn, city="Cairo"):
    return (d, sk, msisdn, "Prepaid", "F", "18-29", city, "2025-01-01", "Active")


def test_changed_key_is_closed_and_new_key_numbered_after_it(spark):
    rows = [user(D1, 1, "A"), user(D1, 2, "B"), user(D2, 1, "A"), user(D2, 2, "B", "Giza"), user(D2, 3, "C")]
    hist = {(r.msisdn, r.effective_from): r for r in scd2_history(snap(spark, rows)).collect()}
    assert hist[("B", D1)].version_sk == 2 and hist[("B", D1)].effective_to == D2 and not hist[("B", D1)].is_current
    assert hist[("B", D2)].version_sk == 3 and hist[("B", D2)].is_current
    assert hist[("C", D2)].version_sk == 4
    assert len(hist) == 4


def test_absent_key_keeps_its_version_and_history_survives(spark):
    rows = [user(D1, 1, "A"), user(D1, 2, "B"), user(D2, 2, "B", "Giza"), user(D3, 1, "A")]
    hist = scd2_history(snap(spark, rows)).collect()
    a = [r for r in hist if r.msisdn == "A"]
    assert len(a) == 1 and a[0].is_current
    assert sorted(r.effective_from for r in hist if r.msisdn == "B") == [D1, D2]


def test_null_differs_from_empty_text(spark):
    rows = [(D1, 1, "A", "Prepaid", None, "x", "c", "d", "s"), (D2, 1, "A", "Prepaid", "", "x", "c", "d", "s")]
    assert scd2_history(snap(spark, rows)).count() == 2


def test_incremental_merge_equals_full_history_and_is_idempotent(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/user_snapshots.parquet")
    dates = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    dim = scd2_initial(snaps.where(F.col("snapshot_date") == dates[0]).distinct(), dates[0])
    for d in dates[1:]:
        dim = scd2_merge(dim, snaps.where(F.col("snapshot_date") == d).distinct(), d).cache()
    full = scd2_history(snaps)
    assert dim.exceptAll(full).count() == 0 and full.exceptAll(dim).count() == 0
    again = scd2_merge(dim, snaps.where(F.col("snapshot_date") == dates[-1]).distinct(), dates[-1])
    assert again.exceptAll(dim).count() == 0 and dim.exceptAll(again).count() == 0
