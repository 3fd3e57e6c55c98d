"""Business metrics, serving queries and relationships over the Gold marts.

Each named metric is an aggregate ``Column`` over one mart; ``metric_query``
groups any mart by any of its columns within a date range.  Serving queries
(period questions, trends, rankings, tokenised views, cross-mart relations)
compose the marts declaratively; a ranking uses a distributed top-k
(``orderBy().limit(k)``) and numbers only the k surviving rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.functions.core import cents, event_day, money_sum, phone_token
from telcolake.operators.scd2 import scd2_versions
from telcolake.operators.spine import stack
from telcolake.plans import dims, gold, silver
from telcolake.sources.tables import read_feed


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, F.nullif(den, F.lit(0)))


@dataclass(frozen=True)
class Metric:
    mart: str
    expression: Callable[[], Column]
    description: str


# Named metrics of the semantic layer: mart, aggregate and meaning.
METRICS: dict[str, Metric] = {
    "total_revenue": Metric("customer_360", lambda: money_sum("total_revenue"), "Lifetime revenue of customers"),
    "revenue": Metric("daily_revenue", lambda: money_sum("total_revenue"), "Payments, recharges and roaming"),
    "call_revenue": Metric("daily_revenue", lambda: money_sum("total_call_charges"), "Billed call charges"),
    "sms_revenue": Metric("daily_revenue", lambda: money_sum("total_sms_charges"), "Billed SMS charges"),
    "roaming_revenue": Metric("daily_revenue", lambda: money_sum("total_roaming_charges"), "Roaming charges"),
    "recharge_revenue": Metric("daily_revenue", lambda: money_sum("total_recharge_amount"), "Recharge amounts"),
    "active_customers": Metric("customer_usage_daily", lambda: F.count_distinct("phone_number"),
                               "Distinct active phones"),
    "arpu": Metric("customer_360", lambda: _ratio(money_sum("total_revenue"), F.count_distinct("phone_number")),
                   "Average revenue per customer"),
    "churn_rate": Metric("customer_360", lambda: F.avg("churn_score"), "Mean churn score"),
    "total_calls": Metric("customer_360", lambda: F.sum("total_calls"), "Calls placed"),
    "total_sms": Metric("customer_360", lambda: F.sum("total_sms"), "SMS sent"),
    "total_data_usage": Metric("customer_360", lambda: money_sum("total_data_usage_mb"), "Megabytes used"),
    "avg_call_duration": Metric("customer_360", lambda: F.avg("avg_call_duration"),
                                "Mean of customers' mean call duration"),
    "daily_calls_count": Metric("customer_usage_daily", lambda: F.sum("total_calls"), "Calls per day"),
    "daily_data_usage": Metric("customer_usage_daily", lambda: money_sum("total_data_usage_mb"), "MB per day"),
    "payment_success_rate": Metric(
        "payment_analytics",
        lambda: _ratio(F.sum("successful_transactions") * 100.0, F.sum("transaction_count")),
        "Share of successful payments, percent",
    ),
    "total_payment_amount": Metric("payment_analytics", lambda: money_sum("total_amount"), "Amount paid"),
    "avg_transaction_amount": Metric("payment_analytics", lambda: F.avg("avg_transaction_amount"),
                                     "Mean of daily mean payment"),
    "recharge_count": Metric("recharge_analytics", lambda: F.sum("transaction_count"), "Recharges"),
    "total_recharge_amount": Metric("recharge_analytics", lambda: money_sum("total_amount"), "Amount recharged"),
    "avg_recharge_amount": Metric("recharge_analytics", lambda: F.avg("avg_transaction_amount"),
                                  "Mean of daily mean recharge"),
    "roaming_events": Metric("roaming_analytics", lambda: F.sum("roaming_events"), "Roaming events"),
    "total_roaming_charges": Metric("roaming_analytics", lambda: money_sum("total_roaming_charges"),
                                    "Roaming charges"),
    "roaming_customers": Metric("roaming_analytics", lambda: F.sum("unique_customers"),
                                "Sum of daily distinct roaming customers"),
    "network_health_score": Metric("network_performance", lambda: F.avg("network_health_score"),
                                   "Mean health score"),
    "avg_throughput": Metric("network_performance", lambda: F.avg("avg_throughput_mbps"), "Mean throughput"),
    "avg_latency": Metric("network_performance", lambda: F.avg("avg_latency_ms"), "Mean latency"),
    "tickets_created": Metric("support_analytics", lambda: F.sum("tickets_created"), "Support rows"),
    "tickets_resolved": Metric("support_analytics", lambda: F.sum("tickets_resolved"), "Resolutions"),
    "avg_resolution_time": Metric("support_analytics", lambda: F.avg("avg_resolution_time_seconds"),
                                  "Mean of daily mean resolution time"),
    "avg_satisfaction_score": Metric("support_analytics", lambda: F.avg("avg_satisfaction_score"),
                                     "Mean of daily mean satisfaction"),
    "escalation_rate": Metric("support_analytics", lambda: F.avg("escalation_rate"), "Mean daily escalation rate"),
    "fraud_events": Metric("fraud_monitoring", lambda: F.sum("fraud_events"), "Fraud events"),
    "suspicious_calls": Metric("fraud_monitoring", lambda: F.sum("suspicious_calls"), "Rejected calls"),
    "avg_risk_score": Metric("fraud_monitoring", lambda: F.avg("avg_risk_score"), "Mean of daily risk means"),
    "customer_lifetime_value": Metric("customer_360", lambda: F.avg("customer_lifetime_value"), "Mean CLV"),
}

# The day column each mart is dated by.
MART_DAY = {
    "customer_360": "last_activity_date",
    "daily_revenue": "date",
    "customer_usage_daily": "date",
    "payment_analytics": "payment_date",
    "recharge_analytics": "recharge_date",
    "roaming_analytics": "roaming_date",
    "network_performance": "performance_date",
    "support_analytics": "support_date",
    "fraud_monitoring": "fraud_date",
}

MARTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "customer_360": gold.customer_360,
    "customer_usage_daily": gold.customer_usage_daily,
    "daily_revenue": gold.daily_revenue,
    "payment_analytics": gold.payment_analytics,
    "recharge_analytics": gold.recharge_analytics,
    "roaming_analytics": gold.roaming_analytics,
    "network_performance": gold.network_performance,
    "support_analytics": gold.support_analytics,
    "fraud_monitoring": gold.fraud_monitoring,
}


# Attributes of the calendar that any mart with a day can be grouped by.
CALENDAR: dict[str, Callable[[Column], Column]] = {
    "year": F.year,
    "quarter": F.quarter,
    "month": lambda day: F.trunc(day, "month"),
    "month_name": lambda day: F.date_format(day, "MMMM"),
    "week_of_year": F.weekofyear,
    "day_of_week": F.dayofweek,
    "day_name": lambda day: F.date_format(day, "EEEE"),
    "is_weekend": lambda day: F.dayofweek(day).isin(1, 7),
}


def metric_frame(mart: DataFrame, mart_name: str, metrics: list[str], by: list[str] | None = None,
                 start: str | None = None, end: str | None = None) -> DataFrame:
    """Named metrics of one mart, grouped by ``by``, within [start, end] on the mart's day.

    ``by`` names columns of the mart or, where it has none of that name, attributes of its day.
    """
    for m in metrics:
        if METRICS[m].mart != mart_name:
            raise ValueError(f"metric {m} is defined on {METRICS[m].mart}, not {mart_name}")
    day = F.to_date(F.col(MART_DAY[mart_name]))
    if start is not None:
        mart = mart.where(day >= F.lit(start).cast("date"))
    if end is not None:
        mart = mart.where(day <= F.lit(end).cast("date"))
    aggs = [METRICS[m].expression().alias(m) for m in metrics]
    return mart.groupBy(*[c if c in mart.columns else CALENDAR[c](day).alias(c) for c in by or []]).agg(*aggs)


def metric_query(spark: SparkSession, base: str, mart: str = "payment_analytics",
                 metrics: tuple[str, ...] = ("payment_success_rate", "total_payment_amount"),
                 by: tuple[str, ...] = ("payment_method",), start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Answer a named-metric request: metrics of one mart by dimensions within a date range."""
    return metric_frame(MARTS[mart](spark, base), mart, list(metrics), list(by), start, end)


def metrics_customer(spark: SparkSession, base: str) -> DataFrame:
    """Customer metrics per region from the lifetime profile."""
    m = ["total_revenue", "arpu", "churn_rate", "total_calls", "total_sms", "total_data_usage",
         "avg_call_duration", "customer_lifetime_value"]
    return metric_frame(gold.customer_360(spark, base), "customer_360", m, ["region"])


def metrics_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue metrics by service per calendar month."""
    m = ["revenue", "call_revenue", "sms_revenue", "roaming_revenue", "recharge_revenue"]
    return metric_frame(gold.daily_revenue(spark, base), "daily_revenue", m, ["month"])


def metrics_usage(spark: SparkSession, base: str) -> DataFrame:
    """Daily active customers, calls and data usage."""
    m = ["active_customers", "daily_calls_count", "daily_data_usage"]
    return metric_frame(gold.customer_usage_daily(spark, base), "customer_usage_daily", m, ["date"])


def metrics_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payment success rate, paid amount and mean transaction per method."""
    m = ["payment_success_rate", "total_payment_amount", "avg_transaction_amount"]
    return metric_frame(gold.payment_analytics(spark, base), "payment_analytics", m, ["payment_method"])


def recharge_customers_daily(recharges: DataFrame) -> DataFrame:
    """Distinct recharging phones per day and method (a documented recharge-mart column)."""
    return recharges.withColumn("recharge_date", event_day()).groupBy("recharge_date", "payment_method").agg(
        F.count_distinct("phone_number").alias("unique_customers")
    )


def metrics_recharges(spark: SparkSession, base: str) -> DataFrame:
    """Recharge count, amount, mean recharge and customers reached per method."""
    rech = silver.valid(spark, base, "silver_recharges")
    return recharge_metrics_frame(rech)


def recharge_metrics_frame(recharges: DataFrame) -> DataFrame:
    """Recharge metrics per method; the day without a readable time counts as a day of its own."""
    mart = gold.recharge_analytics_frame(recharges)
    reached = recharge_customers_daily(recharges).select(
        F.col("recharge_date").alias("_day"), F.col("payment_method").alias("_method"), "unique_customers"
    )
    same = F.col("recharge_date").eqNullSafe(F.col("_day")) & F.col("payment_method").eqNullSafe(F.col("_method"))
    return mart.join(reached, same, "left").groupBy("payment_method").agg(
        F.sum("transaction_count").alias("recharge_count"),
        money_sum("total_amount").alias("total_recharge_amount"),
        F.avg("avg_transaction_amount").alias("avg_recharge_amount"),
        F.sum("unique_customers").alias("unique_customers_by_recharge"),
    )


def metrics_roaming(spark: SparkSession, base: str) -> DataFrame:
    """Roaming events, charges and summed daily customers per country."""
    m = ["roaming_events", "total_roaming_charges", "roaming_customers"]
    return metric_frame(gold.roaming_analytics(spark, base), "roaming_analytics", m, ["roaming_country"])


def metrics_network(spark: SparkSession, base: str) -> DataFrame:
    """Network health, throughput and latency per region."""
    m = ["network_health_score", "avg_throughput", "avg_latency"]
    return metric_frame(gold.network_performance(spark, base), "network_performance", m, ["region"])


def metrics_support(spark: SparkSession, base: str) -> DataFrame:
    """Ticket volumes, resolution time, satisfaction and escalation per month."""
    sa = gold.support_analytics(spark, base).withColumn("month", F.trunc("support_date", "month"))
    m = ["tickets_created", "tickets_resolved", "avg_resolution_time", "avg_satisfaction_score", "escalation_rate"]
    return metric_frame(sa, "support_analytics", m, ["month"])


def metrics_fraud(spark: SparkSession, base: str) -> DataFrame:
    """Fraud events, suspicious calls and mean risk per day."""
    m = ["fraud_events", "suspicious_calls", "avg_risk_score"]
    return metric_frame(gold.fraud_monitoring(spark, base), "fraud_monitoring", m, ["fraud_date"])


# --------------------------------------------------------------------------- period questions

def period_metrics_frame(revenue: DataFrame, c360: DataFrame, fraud: DataFrame, payments: DataFrame,
                         as_of: str) -> DataFrame:
    """Standard period answers in one row, from one global aggregate over stacked inputs."""
    today = F.lit(as_of).cast("date")
    lm_start = F.add_months(F.trunc(today, "month"), -1)
    lm_end = F.date_sub(F.trunc(today, "month"), 1)
    week_start = F.date_sub(F.next_day(today, "Mon"), 7)

    def in_last_month(c: Column) -> Column:
        return c.between(lm_start, lm_end)

    def in_week(c: Column) -> Column:
        return c.between(week_start, today)

    parts = [
        revenue.select(
            F.when(F.col("date") == today, cents("total_revenue")).alias("_rt"),
            F.when(in_last_month(F.col("date")), cents("total_revenue")).alias("_rlm"),
            F.when(in_last_month(F.col("date")), cents("total_roaming_charges")).alias("_rom"),
        ),
        c360.select(
            F.when(in_last_month(F.to_date("last_activity_date")), cents("total_revenue")).alias("_arev"),
            F.when(in_last_month(F.to_date("last_activity_date")), F.col("phone_number")).alias("_aph"),
        ),
        fraud.select(F.when(in_week(F.col("fraud_date")), F.col("fraud_events")).alias("_fe")),
        payments.select(
            F.when(in_week(F.col("payment_date")), F.col("successful_transactions")).alias("_ok"),
            F.when(in_week(F.col("payment_date")), F.col("transaction_count")).alias("_n"),
        ),
    ]
    zero = F.lit(0).cast("decimal(28,2)")
    return stack(parts).agg(
        today.alias("as_of"),
        F.coalesce(F.sum("_rt"), zero).cast("double").alias("revenue_today"),
        F.coalesce(F.sum("_rlm"), zero).cast("double").alias("revenue_last_month"),
        _ratio(F.sum("_arev").cast("double"), F.count_distinct("_aph")).alias("arpu_last_month"),
        F.coalesce(F.sum("_rom"), zero).cast("double").alias("roaming_revenue_last_month"),
        F.coalesce(F.sum("_fe"), F.lit(0)).cast("long").alias("fraud_events_this_week"),
        _ratio(F.sum("_ok") * 100.0, F.sum("_n")).alias("payment_success_rate_this_week"),
    )


def period_metrics(spark: SparkSession, base: str, as_of: str = "2026-03-31") -> DataFrame:
    """Revenue today and last month, ARPU and roaming last month, fraud and payment success this week."""
    return period_metrics_frame(gold.daily_revenue(spark, base), gold.customer_360(spark, base),
                                gold.fraud_monitoring(spark, base), gold.payment_analytics(spark, base), as_of)


def monthly_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, payments and roaming charges."""
    dr = gold.daily_revenue(spark, base)
    return dr.groupBy(F.trunc("date", "month").alias("month")).agg(
        *[money_sum(c).alias(c) for c in ("total_revenue", "total_payment_amount", "total_roaming_charges")]
    )


SERVICES = [
    ("payments", "total_payment_amount"),
    ("recharges", "total_recharge_amount"),
    ("roaming", "total_roaming_charges"),
    ("sms", "total_sms_charges"),
    ("calls", "total_call_charges"),
]


def revenue_by_service(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per service over the whole period: exactly one row per service."""
    dr = gold.daily_revenue(spark, base)
    totals = dr.agg(*[F.coalesce(money_sum(c), F.lit(0.0)).alias(s) for s, c in SERVICES])
    return totals.unpivot([], [s for s, _ in SERVICES], "service", "revenue")


def health_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Regions ranked by average network health score, highest first."""
    per = gold.network_performance(spark, base).groupBy("region").agg(
        F.avg("network_health_score").alias("average_network_health_score")
    )
    # One row per region: a small, bounded set to number.
    w = Window.orderBy(F.desc("average_network_health_score"), F.asc_nulls_last("region"))
    return per.select(F.row_number().over(w).cast("int").alias("rank"), "region", "average_network_health_score")


def _top(df: DataFrame, value: Column, name: Column, k: int, extra: list[Column]) -> DataFrame:
    order = [value.desc_nulls_last(), name.asc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *extra)


def top_customers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue and the k with the highest roaming charges."""
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ("total_revenue", "total_roaming_charges")])
    values = gold.customer_360(spark, base).select("phone_number", "customer_segment", F.inline(measures))
    best = Window.partitionBy("measure").orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("phone_number"))
    # Spark keeps the best k of each partition before it shuffles, as only ranks up to k are asked for.
    return values.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "measure", "rank", "phone_number", "customer_segment", "value")


def top_roaming(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Top roaming destination countries and top home regions by roaming charges."""
    countries = gold.roaming_analytics(spark, base).groupBy(F.col("roaming_country").alias("name")).agg(
        money_sum("total_roaming_charges").alias("total_roaming_charges"),
        F.sum("roaming_events").cast("long").alias("roaming_events"),
    )
    regions = gold.customer_360(spark, base).groupBy(F.col("region").alias("name")).agg(
        money_sum("total_roaming_charges").alias("total_roaming_charges"),
        F.sum("total_roaming_events").cast("long").alias("roaming_events"),
    )
    out = []
    for kind, df in (("country", countries), ("region", regions)):
        t = _top(df, F.col("total_roaming_charges"), F.col("name"), k,
                 [F.col("name"), F.col("total_roaming_charges"), F.col("roaming_events")])
        out.append(t.select(F.lit(kind).alias("kind"), "rank", "name", "total_roaming_charges", "roaming_events"))
    return out[0].unionByName(out[1])


def pii_safe_customer_360(spark: SparkSession, base: str) -> DataFrame:
    """Customer profile served with salted phone tokens instead of phone numbers."""
    c = gold.customer_360(spark, base)
    return c.select(phone_token("phone_number").alias("phone_token"), *(name for name in c.columns if name != "phone_number"))


def pii_safe_fraud_monitoring(spark: SparkSession, base: str) -> DataFrame:
    """Fraud mart with tokenised customers and without the risk scores."""
    f = gold.fraud_monitoring(spark, base)
    return f.select("fraud_date", phone_token("customer_id").alias("customer_token"), "suspicious_calls",
                    "suspicious_sessions", "fraud_events")


def customer_usage_relationship(spark: SparkSession, base: str) -> DataFrame:
    """Each customer profile with its daily usage; profiles without any appear once."""
    profile = gold.customer_360(spark, base).select("phone_number", "plan_type", "city", "region", "behavior_profile", "customer_segment")
    usage = gold.customer_usage_daily(spark, base).drop("customer_sk")
    measures = [c for c in usage.columns if c not in ("phone_number", "date")]
    return profile.join(usage, "phone_number", "left").select("phone_number", "date", *profile.columns[1:], *measures)


def revenue_by_customer_type(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per customer type and age group, as the user dimension had them on that day.

    Revenue is added up per phone and day first, so each phone meets its few
    versions once a day, however many payments it made.
    """
    sources = {"silver_payments": "amount", "silver_recharges": "recharge_amount", "silver_roaming": "roaming_charges"}
    rows = stack([silver.valid(spark, base, t).select("phone_number", event_day().alias("date"), cents(c).alias("amount")) for t, c in sources.items()])
    paid = rows.groupBy("phone_number", "date").agg(F.sum("amount").alias("amount"))
    versions = scd2_versions(read_feed(spark, base, "user_snapshots")).select("msisdn", "customer_type", "age_group", "effective_from", "effective_to")
    then = (F.col("phone_number") == F.col("msisdn")) & (F.col("date") >= F.col("effective_from")) & (F.col("date") < F.col("effective_to"))
    return paid.join(versions, then, "left").groupBy("date", "customer_type", "age_group").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total_revenue"), F.count("phone_number").alias("customers"))


def customer_fraud_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each customer profile with its fraud activity (aggregated before the join)."""
    fraud = gold.fraud_monitoring(spark, base).groupBy(F.col("customer_id").alias("phone_number")).agg(
        F.count(F.lit(1)).alias("_days"), F.sum("fraud_events").alias("_ev"), F.max("max_risk_score").alias("_mx")
    )
    c = gold.customer_360(spark, base).select("phone_number", "customer_segment", "total_revenue")
    j = c.join(fraud, "phone_number", "left")
    return j.select(
        "phone_number", "customer_segment", "total_revenue",
        F.coalesce("_days", F.lit(0)).cast("long").alias("fraud_days"),
        F.coalesce("_ev", F.lit(0)).cast("long").alias("fraud_events"),
        F.coalesce("_mx", F.lit(0)).cast("long").alias("max_risk_score"),
    )


def city_customers_network(spark: SparkSession, base: str) -> DataFrame:
    """Customers and network quality per city, each side aggregated before they meet."""
    c = gold.customer_360(spark, base).select("city", F.lit(1).alias("_c"), cents("total_revenue").alias("_r"))
    n = gold.network_performance(spark, base).select("city", "cell_site_id", "network_health_score")
    agg = stack([c, n]).where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count("_c").alias("customers"),
        F.coalesce(F.sum("_r"), F.lit(0).cast("decimal(28,2)")).cast("double").alias("total_revenue"),
        F.count_distinct("cell_site_id").alias("cell_sites"),
        F.avg("network_health_score").alias("avg_network_health_score"),
    )
    return agg


def approx_active_customers_daily(spark: SparkSession, base: str, rsd: float = 0.003) -> DataFrame:
    """Distinct active customers per day estimated with HyperLogLog++ (bounded error).

    The sketch has 2^18 registers (about 200 KB per day group), so small days
    are counted by linear counting with almost no register collisions, and
    large days stay well inside a 5% error.
    """
    u = gold.customer_usage_daily(spark, base)
    return u.groupBy("date").agg(F.approx_count_distinct("phone_number", rsd).cast("double").alias(
        "estimated_customers"))


def revenue_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue summed per weekday (Sunday = 1) and weekend flag; revenue without a day forms the NULL group."""
    number = F.dayofweek("date")
    days = gold.daily_revenue(spark, base).select(
        number.alias("day_of_week"), F.date_format("date", "EEEE").alias("day_name"),
        number.isin(1, 7).cast("int").alias("is_weekend"), "total_revenue",
    )
    return days.groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        money_sum("total_revenue").alias("total_revenue"),
        F.avg("total_revenue").alias("avg_daily_revenue"),
    )


def recharge_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct recharging customers per day and payment method."""
    return recharge_customers_daily(silver.valid(spark, base, "silver_recharges"))


#: Declared relationships: name, kind, and the table and key of both sides.
RELATIONSHIPS = [
    ("customer_to_fraud", "one_to_many", "customer_360", "phone_number", "fraud_monitoring", "customer_id"),
    ("city_to_customer", "one_to_many", "customer_360", "city", "network_performance", "city"),
    ("date_to_daily_revenue", "one_to_one", "dim_date", "date", "daily_revenue", "date"),
    ("date_to_payments", "one_to_many", "dim_date", "date", "payment_analytics", "payment_date"),
    ("date_to_recharges", "one_to_many", "dim_date", "date", "recharge_analytics", "recharge_date"),
    ("date_to_roaming", "one_to_many", "dim_date", "date", "roaming_analytics", "roaming_date"),
    ("date_to_support", "one_to_one", "dim_date", "date", "support_analytics", "support_date"),
    ("date_to_network", "one_to_many", "dim_date", "date", "network_performance", "performance_date"),
    ("date_to_usage", "one_to_many", "dim_date", "date", "customer_usage_daily", "date"),
    ("date_to_fraud", "one_to_many", "dim_date", "date", "fraud_monitoring", "fraud_date"),
]


def relationship_frame(left: DataFrame, left_key: str, right: DataFrame, right_key: str, declared: str) -> DataFrame:
    """How the rows of two tables meet over their keys, from row counts per key, so that no pair is built."""
    sides = [t.groupBy(F.col(k).alias("key")).agg(F.count(F.lit(1)).alias(n)) for t, k, n in ((left, left_key, "l"), (right, right_key, "r"))]
    most = {n: F.coalesce(F.max(F.when(F.col("key").isNotNull(), F.col(n))), F.lit(0)) for n in "lr"}

    def rows(value: Column, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0)).cast("long")

    return sides[0].join(sides[1], "key", "full").agg(
        rows(F.col("l")).alias("left_rows"), rows(F.col("r")).alias("right_rows"),
        rows(F.col("l"), F.col("r").isNull()).alias("left_unmatched"), rows(F.col("r"), F.col("l").isNull()).alias("right_unmatched"),
        rows(F.col("l") * F.col("r")).alias("joined_rows"),
        ((most["l"] <= 1) & ((most["r"] <= 1) | F.lit(declared != "one_to_one"))).alias("holds"),
    )


def relationship_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether each declared relationship between Gold tables holds, and how many rows a join over it gives."""
    tables = {name: mart(spark, base) for name, mart in MARTS.items()} | {"dim_date": dims.dim_date_frame(spark)}
    return stack([
        relationship_frame(tables[left], left_key, tables[right], right_key, declared).select(
            F.lit(name).alias("relationship"), F.lit(declared).alias("declared_type"), "*")
        for name, declared, left, left_key, right, right_key in RELATIONSHIPS
    ])
