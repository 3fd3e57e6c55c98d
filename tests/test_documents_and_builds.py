"""Retrieval documents with their evidence, and the jobs that write tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from telcolake.operators.scd2 import CELL_SITE_SPEC, USER_SPEC
from telcolake.plans import build, corpus, dims, gold, metrics, publish
from telcolake.sources import sinks
from telcolake.sources.tables import read_feed


def test_documents_cite_their_events(spark, sf0001):
    audit = {r.doc_type: r for r in corpus.evidence_audit(spark, sf0001).collect()}
    assert set(audit) == {"customer_daily", "customer_30d", "domain_daily", "incident"}
    for r in audit.values():
        assert r.documents_with_evidence == r.documents_with_valid_references >= 0.95 * r.documents, r


def test_many_sids_of_a_day_are_split(spark):
    day = dt.date(2026, 3, 1)
    rows = [("a", f"s{i}", day) for i in range(95)] + [("a", "s1", day), ("a", None, day), ("b", "x", None)]
    parts = corpus.evidence_parts(spark.createDataFrame(rows, "customer_id string, sid string, day date"), 10).collect()
    lists = {r.part: r.evidence_sids for r in parts if r.customer_id == "a"}
    assert set(lists) == set(range(10)) and max(map(len, lists.values())) < 30
    assert sorted(s for part in lists.values() for s in part) == sorted(f"s{i}" for i in range(95))
    assert [r.evidence_sids for r in parts if r.customer_id == "b"] == [["x"]]


def test_incidents_cite_all_their_events(spark):
    day = dt.date(2026, 3, 1)
    rows = spark.createDataFrame([(f"s{i}", day) for i in range(95)] + [("s1", day), (None, day), ("x", None)], "sid string, day date")
    found = spark.createDataFrame([(day, 97), (dt.date(2026, 3, 2), 0)], "day date, volume int")
    cited = {r.day: r.evidence_sids for r in corpus.cite(found, rows, ["day"]).collect()}
    assert cited == {day: sorted(f"s{i}" for i in range(95)), dt.date(2026, 3, 2): []}
    parts = corpus.cite(found, rows, ["day"], 10).where("volume > 0").collect()
    assert {r.part for r in parts} == set(range(10)) and sorted(s for r in parts for s in r.evidence_sids) == cited[day]


def test_domain_documents_add_up(spark, sf0001):
    for r in corpus.doc_domain_daily(spark, sf0001).collect():
        assert r.text and r.events == sum(s.events for s in r.segments) and r.customers == sum(s.customers for s in r.segments)


def test_gold_tables_are_written_by_day(spark, sf0001, tmp_path):
    built = {r.table_name: r for r in build.build_gold(spark, sf0001, str(tmp_path)).collect()}
    assert built["daily_revenue"].partitioned_by == "date" and built["dim_device"].partitioned_by is None
    written = sinks.read_current(spark, f"{tmp_path}/daily_revenue")
    revenue = gold.daily_revenue(spark, sf0001)
    assert written.select(*revenue.columns).exceptAll(revenue).count() == 0
    assert written.count() == revenue.count() == built["daily_revenue"].row_count
    assert build.copy_table(spark, f"{tmp_path}/daily_revenue", f"{tmp_path}/copy") == written.count()


def test_marts_are_published_by_region_and_day(spark, sf0001, tmp_path, monkeypatch):
    root, some = str(tmp_path), {name: metrics.MARTS[name] for name in ("customer_360", "fraud_monitoring")}
    monkeypatch.setattr(build, "MARTS", some)
    report = build.build_gold_marts(spark, sf0001, root).collect()
    for name, mart in some.items():
        made, kept = mart(spark, sf0001), sinks.read_by_value(spark, f"{root}/{name}", build.STORED_BY[name])
        assert kept.columns == made.columns and kept.count() == sum(r.row_count for r in report if r.mart == name)
        assert made.exceptAll(kept).count() == 0


def test_null_and_empty_values_have_their_own_folders(spark, tmp_path):
    rows = [(None, 1), ("", 2), ("a/b=c", 3), ("x" * 300, 4), ("__HIVE_DEFAULT_PARTITION__", 5), ("", 6)]
    table = spark.createDataFrame(rows, "region string, n int")
    root = str(tmp_path)
    sinks.publish_version(spark, root, sinks.write_version_by_value(table, root, "region"))
    assert sorted(sinks.read_by_value(spark, root, "region").collect(), key=lambda r: r.n) == sorted(table.collect(), key=lambda r: r.n)
    for value in {r[0] for r in rows}:
        found = sinks.read_by_value(spark, root, "region", value)
        assert sorted(r.n for r in found.collect()) == [n for v, n in rows if v == value]
        assert "PartitionFilters: []" not in found._jdf.queryExecution().toString()


def test_a_failed_build_leaves_the_old_marts(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path)
    small = {"daily_revenue": gold.daily_revenue, "payment_analytics": gold.payment_analytics}
    monkeypatch.setattr(build, "MARTS", small)
    build.build_gold_marts(spark, sf0001, root)
    before = sinks.read_current(spark, f"{root}/daily_revenue").inputFiles()
    monkeypatch.setattr(build, "MARTS", small | {"roaming_analytics": lambda s, b: gold.roaming_analytics(s, b).withColumn("x", F.raise_error(F.lit("stop")))})
    with pytest.raises(Exception, match="stop"):
        build.build_gold_marts(spark, sf0001, root)
    assert sinks.read_current(spark, f"{root}/daily_revenue").inputFiles() == before


def test_all_dimensions_load_with_history(spark, sf0001, tmp_path):
    root, day = str(tmp_path), dt.date(2026, 4, 1)
    log = build.load_dimensions(spark, sf0001, root, day).collect()
    by = {(r.entity, r.load_no): r for r in log}
    assert {e for e, _ in by} == {"dim_user", "dim_device", "dim_cell_site"} and all(r.row_count == r.new_keys + r.changed_keys > 0 for r in log)
    assert by["dim_device", 1].new_keys == dims.conform_devices(spark, sf0001).count() == by["dim_device", 1].total_rows
    assert by["dim_user", max(n for e, n in by if e == "dim_user")].total_rows == dims.dim_user_scd2(spark, sf0001).count()
    sites = read_feed(spark, sf0001, "cell_sites")
    first = sites.orderBy("cell_id").limit(1)
    moved = first.withColumn("city", F.lit("Elsewhere")).union(first.withColumn("cell_id", F.lit("NEW")))
    for _ in range(2):  # the second load brings nothing new
        build.load_snapshot(moved, day, root, "dim_cell_site", CELL_SITE_SPEC)
    again = [r for r in build.load_log(spark, root).collect() if r.entity == "dim_cell_site"]
    assert sorted((r.load_no, r.new_keys, r.changed_keys) for r in again) == [(1, sites.count(), 0), (2, 1, 1)]
    assert sinks.read_current(spark, f"{root}/dim_cell_site").where("is_current").count() == sites.count() + 1


def test_user_loads_are_logged_and_repeatable(spark, sf0001, tmp_path):
    root = str(tmp_path)
    log = build.load_users(spark, sf0001, root).orderBy("snapshot_date").collect()
    assert [r.action for r in log] == ["initial_load"] + ["incremental_load"] * (len(log) - 1)
    columns = ["version_sk", "msisdn", "effective_from", "effective_to", "row_hash"]
    before = sinks.read_current(spark, f"{root}/dim_user").select(*columns)
    made = dims.dim_user_scd2(spark, sf0001).select(*columns)
    assert before.exceptAll(made).count() == made.exceptAll(before).count() == 0
    last = read_feed(spark, sf0001, "user_snapshots").where(F.col("snapshot_date") == F.lit(log[-1].snapshot_date))
    again = build.load_snapshot(last, log[-1].snapshot_date, root, "dim_user", USER_SPEC).select(*columns)
    assert again.exceptAll(before).count() == before.exceptAll(again).count() == 0


def test_compacted_files_have_the_size_asked_for(spark, sf001, tmp_path):
    calls = read_feed(spark, sf001, "call_records")
    size = sinks.folder_bytes(spark, f"{sf001}/call_records.parquet") / calls.count()
    busy = calls.withColumn("landed_at", F.expr("CASE WHEN crc32(sid) % 2 = 0 THEN TIMESTAMP_NTZ '2026-03-05 01:00:00' ELSE landed_at END"))
    sinks.compact(busy, str(tmp_path / "out"), size, target_bytes=100_000)
    files = sorted(f.stat().st_size for f in (tmp_path / "out/year=2026/month=3/day=5").glob("*.parquet"))
    assert len(files) > 1 and files[-1] < 2 * files[0]
    assert publish.compact_landing(spark, sf001).drop("year", "month", "day").exceptAll(calls).count() == 0


def test_metrics_by_calendar_attribute(spark, sf0001):
    revenue = gold.daily_revenue(spark, sf0001)
    got = metrics.metric_frame(revenue, "daily_revenue", ["revenue"], ["day_name"]).collect()
    want: dict = {}
    for r in revenue.collect():
        name = r.date and r.date.strftime("%A")
        want[name] = want.get(name, 0) + r.total_revenue
    assert {r.day_name: round(r.revenue, 2) for r in got} == {k: round(v, 2) for k, v in want.items()}


def test_corpus_validates_the_timeline_once(spark, sf0001, monkeypatch):
    made, rows = [], corpus.conform.customer_timeline_rows
    monkeypatch.setattr(corpus.conform, "customer_timeline_rows", lambda *a: made.append(a) or rows(*a))
    corpus.doc_corpus(spark, sf0001)
    assert len(made) == 1
