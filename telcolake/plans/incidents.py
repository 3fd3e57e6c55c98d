"""Incident detection: fraud clusters, billing failures, support spikes, outages, security.

Each detector is a grouped aggregate with a threshold, evaluated on
de-duplicated rows with a parseable time.  Rolling baselines run over one row
per day, so their windows stay small whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.functions.core import customer_id, event_time, status_is
from telcolake.operators.payload import distinct_payload
from telcolake.operators.spine import stack
from telcolake.plans import silver
from telcolake.sources.tables import read_feed

FRAUD_MARKERS = ("BOTNET_ACTIVITY", "WANGIRI_FRAUD")


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date(event_time())).where(F.col("day").isNotNull())


def incident_fraud(spark: SparkSession, base: str) -> DataFrame:
    """Fraud-marker clusters per marker and day across calls and sessions, with evidence sids."""
    rows = stack([
        distinct_payload(
            _dated(read_feed(spark, base, f)).where(F.col("fraud_indicator").isin(*FRAUD_MARKERS)), "fraud_indicator", "day", "customer", "risk_score", "sid",
        )
        for f in ("call_records", "data_sessions")
    ])
    agg = rows.groupBy("fraud_indicator", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("customer").alias("customers"),
        F.max("risk_score").alias("max_risk_score"),
        F.array_sort(F.collect_set("sid")).alias("evidence_sids"),
    )
    return agg.withColumn("severity", F.when(F.col("max_risk_score") >= 90, "critical").otherwise("high"))


def billing_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Payment and recharge attempts by day and method, each with its sid and whether it failed."""
    return stack([
        distinct_payload(
            _dated(read_feed(spark, base, feed)), F.lit(domain).alias("domain"), "payment_method", "day", "sid",
            status_is("status", "failed").alias("_f"))
        for feed, domain in (("payment_events", "payment"), ("recharge_events", "recharge"))
    ])


def incident_billing(spark: SparkSession, base: str, threshold: float = 0.30) -> DataFrame:
    """Days on which a payment or recharge method fails more than ``threshold`` of the time."""
    agg = billing_attempts(spark, base).groupBy("domain", "payment_method", "day").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("_f")).alias("failures")
    ).withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    return agg.where(F.col("failure_rate") > threshold)


def new_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Day and sid of every new support ticket."""
    created = _dated(read_feed(spark, base, "support_events")).where(F.col("event_type") == "ticket_created")
    return distinct_payload(created, "day", "sid")


def daily_ticket_volume(spark: SparkSession, base: str) -> DataFrame:
    """New tickets per day for every day from the first to the last, empty days as 0."""
    vol = new_tickets(spark, base).groupBy("day").agg(F.count(F.lit(1)).alias("volume"))
    span = vol.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(vol, "day", "left").select("day", F.coalesce("volume", F.lit(0)).cast("long").alias("volume"))


def incident_support_spike(spark: SparkSession, base: str) -> DataFrame:
    """Days whose new-ticket volume exceeds twice the mean of the seven days before."""
    vol = daily_ticket_volume(spark, base)
    # One row per calendar day: the whole series is small enough for one ordered window.
    w = Window.orderBy("day").rowsBetween(-7, -1)
    out = vol.withColumn("baseline", F.coalesce(F.sum("volume").over(w), F.lit(0)) / 7.0)
    return out.where((F.col("volume") > 2 * F.col("baseline")) & (F.col("baseline") > 0))


def cell_samples(spark: SparkSession, base: str) -> DataFrame:
    """Valid network measurements with their day."""
    return silver.valid(spark, base, "silver_network_metrics").withColumn("day", F.to_date(event_time()))


def incident_outage(spark: SparkSession, base: str) -> DataFrame:
    """Cell-days with handover failures above 10% or low voice quality in over half the samples."""
    m = cell_samples(spark, base)
    hs = F.col("handover_success")
    agg = m.groupBy("cell_site_id", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(~hs).alias("_hf"), F.count(hs).alias("_hn"),
        F.count_if(F.col("mos_score") < 2.0).alias("_lm"), F.count("mos_score").alias("_mn"),
    )
    out = agg.select(
        "cell_site_id", "day", "samples",
        F.when(F.col("_hn") > 0, F.col("_hf") / F.col("_hn")).alias("handover_failure_rate"),
        F.when(F.col("_mn") > 0, F.col("_lm") / F.col("_mn")).alias("low_mos_share"),
    )
    return out.where((F.col("handover_failure_rate") > 0.10) | (F.col("low_mos_share") > 0.5))


def incident_security(spark: SparkSession, base: str) -> DataFrame:
    """Customers with more than five security events in a day, or any SIM swap or porting request.

    Events come from the account-security feed and from the CRM feed, which
    records SIM swaps that were carried out.
    """
    feed, crm = read_feed(spark, base, "security_events"), read_feed(spark, base, "crm_events").where("event_type = 'sim_swap'")
    null = F.lit(None).cast("string")
    kinds = [(feed, F.col("security_type"), F.col("severity"), F.col("risk_score")), (crm, F.lit("sim_swap_request"), null, null.cast("long"))]
    rows = stack([
        distinct_payload(_dated(table), customer_id("phone_number").alias("customer_id"), "day", "sid", kind.alias("kind"),
                         severity.alias("level"), score.alias("risk_score"))
        for table, kind, severity, score in kinds
    ])
    swap, porting = F.col("kind").eqNullSafe("sim_swap_request"), F.col("kind").eqNullSafe("number_porting_request")
    days = rows.where("customer_id is not null").groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("events"), F.max(swap).alias("has_sim_swap"), F.max(porting).alias("has_porting_request"),
        F.max("risk_score").alias("max_risk_score"), F.array_sort(F.collect_set("sid")).alias("evidence_sids"),
        F.max(F.col("level").eqNullSafe("high")).alias("_high"),
    )
    urgent = F.col("has_sim_swap") | F.col("has_porting_request")
    return days.where((F.col("events") > 5) | urgent).withColumn("severity", F.when(urgent | F.col("_high"), "high").otherwise("medium")).drop("_high")
