"""Small hand-made inputs for jobs that files out of order, missing times or odd numbers could mislead."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from telcolake.plans import metrics, publish
from telcolake.sources import sinks
from telcolake.sources.tables import read_feed


def test_a_file_that_lands_later_is_read(spark, sf0001, tmp_path):
    calls = spark.read.parquet(f"{sf0001}/call_records.parquet").limit(10)
    calls.write.parquet(f"{tmp_path}/call_records.parquet")
    assert read_feed(spark, str(tmp_path), "call_records").count() == 10
    calls.write.mode("append").parquet(f"{tmp_path}/call_records.parquet")
    assert read_feed(spark, str(tmp_path), "call_records").count() == 20


def test_recharging_customers_of_the_unknown_day_count(spark, sf0001):
    recharges = metrics.silver.valid(spark, sf0001, "silver_recharges").withColumn("timestamp", F.lit("garbage"))
    want = {r[0]: r[1] for r in recharges.groupBy("payment_method").agg(F.count_distinct("phone_number")).collect()}
    assert {r.payment_method: r.unique_customers_by_recharge for r in metrics.recharge_metrics_frame(recharges).collect()} == want


def test_served_sql_cannot_write(spark, sf0001, tmp_path):
    target = tmp_path / "written"
    for query in (f"WITH x AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM x", "DROP TABLE x"):
        with pytest.raises(ValueError):
            publish.gold_sql(spark, sf0001, query)
    for query in ("SELECT java_method('java.io.File', 'createTempFile', 'a', 'b')", "SELECT `Reflect`('java.lang.System', 'getenv')",
                  f"SELECT count(*) FROM parquet.`{sf0001}/devices.parquet`",
                  f"SELECT 1 FROM dim_device WHERE EXISTS (SELECT * FROM parquet.`{sf0001}/devices.parquet`)"):
        with pytest.raises(ValueError, match="only Gold tables"):
            publish.gold_sql(spark, sf0001, query)
    assert not target.exists()
    assert publish.gold_sql(spark, sf0001, "WITH x AS (SELECT 1 AS a) SELECT a, a FROM x;").collect() == [(1, 1)]


def test_exported_numbers_have_no_exponent(spark):
    values = [12345678.9, 1e7, 0.00001, 100.0, 2.5, None]
    frame = spark.createDataFrame([(v,) for v in values], "v double").select(sinks.plain_number(F.col("v")).alias("t"))
    assert [r.t for r in frame.collect()] == ["12345678.9", "10000000.0", "0.00001", "100.0", "2.5", None]


def test_replaced_table_always_has_a_current_version(spark, tmp_path):
    root = str(tmp_path / "mart")
    for n in (3, 5):
        sinks.replace_table(spark.range(n), root)
        assert sinks.read_current(spark, root).count() == n
