"""Plan shape: Silver needs no shuffle, scans read only needed columns, no Python in the SQL jobs."""

from __future__ import annotations

from telcolake.plans import gold, silver


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_validation_is_shuffle_free(spark, sf001):
    for name in silver.SPECS:
        text = plan_text(silver.validated(spark, sf001, name))
        assert "Exchange" not in text, name
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_mart_scans_are_pruned(spark, sf001):
    df = gold.payment_analytics(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "invoice_number" not in text and "payment_type" not in text


def test_marts_shuffle_once_on_their_grain(spark, sf001):
    text = plan_text(gold.daily_revenue(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1
