"""Support results per agent and per department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.functions.core import event_day
from telcolake.operators.payload import distinct_payload
from telcolake.plans.silver import split_support_frame
from telcolake.sources.tables import read_feed

#: Measures whose mean is taken over the resolutions that have them.
TIMES = {"avg_wait_seconds": "wait_time_seconds", "avg_resolution_seconds": "resolution_time_seconds", "satisfaction_avg": "satisfaction_score"}
FLAGS = {"fcr_rate": "first_call_resolution", "escalation_rate": "escalated"}


def agent_days(support: DataFrame) -> DataFrame:
    """Sums and counts of each agent's accepted resolutions per day; repeats and redeliveries count once."""
    rows = split_support_frame(support).where("support_kind = 'resolution' and not is_rejected")
    once = distinct_payload(rows, "agent_id", event_day().alias("day"), *TIMES.values(), *FLAGS.values())
    return once.groupBy("agent_id", "day").agg(
        F.count(F.lit(1)).alias("resolutions"), *(F.sum(c).alias(f"{c}_sum") for c in TIMES.values()),
        *(F.count(c).alias(f"{c}_n") for c in TIMES.values()), *(F.count_if(c).alias(c) for c in FLAGS.values()))


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


def agent_performance_daily(spark: SparkSession, base: str) -> DataFrame:
    """Resolutions, times and satisfaction per support agent and day."""
    return agent_days(read_feed(spark, base, "support_events")).select(
        "agent_id", "day", "resolutions", *(_mean(F.col(f"{c}_sum"), F.col(f"{c}_n")).alias(name) for name, c in TIMES.items()),
        F.col("satisfaction_score_n").alias("satisfaction_count"))


def agent_records(snapshots: DataFrame) -> DataFrame:
    """Master data of each agent with the days from ``valid_from`` (included) to ``valid_to`` (excluded) on which it holds.

    A record holds until the agent's next one, however many snapshots leave the agent out.
    """
    last = snapshots.groupBy("agent_id", "snapshot_date").agg(F.max_by(F.struct("department", "city"), "record_sk").alias("r"))
    until = F.lead("snapshot_date").over(Window.partitionBy("agent_id").orderBy("snapshot_date"))
    return last.select("agent_id", F.col("snapshot_date").alias("valid_from"), until.alias("valid_to"), "r.*")


def department_support_daily(spark: SparkSession, base: str) -> DataFrame:
    """Support results per department and city, by each agent's master record of that day."""
    days = agent_days(read_feed(spark, base, "support_events")).alias("d")
    records = agent_records(read_feed(spark, base, "agent_snapshots")).alias("r")
    holds = (F.col("d.agent_id") == F.col("r.agent_id")) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    placed = days.join(records, holds, "left").select("d.*", "department", "city")
    return placed.groupBy("day", "department", "city").agg(
        F.sum("resolutions").alias("resolutions"), F.count_distinct("agent_id").alias("agents"),
        *(_mean(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(name) for name, c in TIMES.items()),
        *((F.sum(c) / F.sum("resolutions")).alias(name) for name, c in FLAGS.items()))
