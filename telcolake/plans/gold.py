"""Gold marts: daily and lifetime aggregates over valid Silver rows.

Every day key is the calendar date of the payload time parsed as
``yyyy-MM-dd HH:mm:ss``; an unparseable time gives the NULL day, which keeps
its totals as a group of its own.  Money is summed as exact two-place decimals
and returned as double.  Multi-source marts stack narrow projections of their
sources and aggregate once (see ``operators.spine``), so each mart costs one
shuffle on its grain, with partial aggregation before the exchange.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.functions.core import cents, date_key, event_day, event_time, money_sum, money_total
from telcolake.operators.spine import stack
from telcolake.plans import dims, silver



def zero_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def _rate(num: Column, den: Column) -> Column:
    """100 * num / den rounded half-up to two places in exact arithmetic; NULL on 0."""
    q = (num.cast("decimal(20,0)") * F.lit(100)) / F.nullif(den, F.lit(0)).cast("decimal(20,0)")
    return F.round(q, 2).cast("double")


# --------------------------------------------------------------------------- daily_revenue

def daily_revenue_frame(payments: DataFrame, recharges: DataFrame, roaming: DataFrame, sms: DataFrame,
                        calls: DataFrame) -> DataFrame:
    """Revenue per day by service; the total is payments + recharges + roaming."""
    parts = [
        payments.select(event_day().alias("date"), cents("amount").alias("pay")),
        recharges.select(event_day().alias("date"), cents("recharge_amount").alias("rch")),
        roaming.select(event_day().alias("date"), cents("roaming_charges").alias("rom")),
        sms.select(event_day().alias("date"), cents("amount").alias("sms")),
        calls.select(event_day().alias("date"), cents("amount").alias("call")),
    ]
    agg = stack(parts).groupBy("date").agg(
        *[F.coalesce(F.sum(c), zero_money()).alias(c) for c in ("pay", "rch", "rom", "sms", "call")]
    )
    return agg.select(
        date_key(F.col("date")).alias("date_sk"),
        "date",
        (F.col("pay") + F.col("rch") + F.col("rom")).cast("double").alias("total_revenue"),
        F.col("pay").cast("double").alias("total_payment_amount"),
        F.col("rch").cast("double").alias("total_recharge_amount"),
        F.col("rom").cast("double").alias("total_roaming_charges"),
        F.col("sms").cast("double").alias("total_sms_charges"),
        F.col("call").cast("double").alias("total_call_charges"),
    )


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per day by service over valid payments, recharges, roaming, SMS and calls."""
    v = partial(silver.valid, spark, base)
    return daily_revenue_frame(v("silver_payments"), v("silver_recharges"), v("silver_roaming"),
                               v("silver_sms"), v("silver_calls"))


def daily_revenue_extended(spark: SparkSession, base: str) -> DataFrame:
    """Daily successful and failed payments and distinct active billed customers."""
    v = partial(silver.valid, spark, base)
    pay = v("silver_payments")
    parts = [
        pay.select(event_day().alias("date"), F.col("phone_number").alias("phone"),
                   (F.col("status") == "success").cast("int").alias("ok"),
                   (F.col("status") == "failed").cast("int").alias("ko")),
        v("silver_recharges").select(event_day().alias("date"), F.col("phone_number").alias("phone")),
        v("silver_roaming").select(event_day().alias("date"), F.col("phone_number").alias("phone")),
        v("silver_sms").select(event_day().alias("date"), F.col("from_phone_number").alias("phone")),
        v("silver_calls").select(event_day().alias("date"), F.col("from_phone_number").alias("phone")),
    ]
    return stack(parts).groupBy("date").agg(
        F.coalesce(F.sum("ok"), F.lit(0)).cast("long").alias("successful_payments"),
        F.coalesce(F.sum("ko"), F.lit(0)).cast("long").alias("failed_payments"),
        F.count_distinct("phone").alias("active_customers"),
    )


# --------------------------------------------------------------------------- payment / recharge

def _outcome_mart(df: DataFrame, day_name: str, amount: str, statuses: list[str]) -> DataFrame:
    ok = F.col("status") == "success"
    counts = [F.count(F.lit(1)).alias("transaction_count")]
    counts += [F.count_if(F.col("status") == s).alias(f"{'successful' if s == 'success' else s}_transactions")
               for s in statuses]
    agg = df.withColumn(day_name, event_day()).groupBy(day_name, "payment_method").agg(
        *counts,
        F.sum(F.when(ok, cents(amount))).alias("_sum"),
        F.count(F.when(ok, F.col(amount))).alias("_n"),
        F.avg(F.when(ok, F.col(amount))).alias("avg_transaction_amount"),
    )
    status_cols = [f"{'successful' if s == 'success' else s}_transactions" for s in statuses]
    return agg.select(
        day_name,
        date_key(F.col(day_name)).alias("date_sk"),
        "payment_method",
        "transaction_count",
        *status_cols,
        F.col("_sum").cast("double").alias("total_amount"),
        "avg_transaction_amount",
        _rate(F.col("successful_transactions"), F.col("transaction_count")).alias("success_rate"),
    )


def payment_analytics_frame(payments: DataFrame) -> DataFrame:
    return _outcome_mart(payments, "payment_date", "payment_amount", ["success", "failed"])


def payment_analytics(spark: SparkSession, base: str) -> DataFrame:
    """Payments per day and method: volume, outcomes, successful amounts, success rate."""
    return payment_analytics_frame(silver.valid(spark, base, "silver_payments"))


def recharge_analytics_frame(recharges: DataFrame) -> DataFrame:
    return _outcome_mart(recharges, "recharge_date", "recharge_amount",
                         ["success", "failed", "processing", "pending"])


def recharge_analytics(spark: SparkSession, base: str) -> DataFrame:
    """Recharges per day and method: volume, outcomes, successful amounts, success rate."""
    return recharge_analytics_frame(silver.valid(spark, base, "silver_recharges"))


# --------------------------------------------------------------------------- roaming

def roaming_analytics_frame(roaming: DataFrame) -> DataFrame:
    keys = ["roaming_date", "roaming_country", "roaming_operator", "roaming_type"]
    agg = roaming.withColumn("roaming_date", event_day()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("roaming_events"),
        F.count_distinct("phone_number").alias("unique_customers"),
        F.sum("duration_seconds").alias("total_duration_seconds"),
        money_sum("data_used_mb").alias("total_data_used_mb"),
        money_sum("roaming_charges").alias("total_roaming_charges"),
    )
    return agg.select(
        "roaming_date", date_key(F.col("roaming_date")).alias("date_sk"), *keys[1:],
        "roaming_events", "unique_customers", "total_duration_seconds", "total_data_used_mb",
        "total_roaming_charges",
    )


def roaming_analytics(spark: SparkSession, base: str) -> DataFrame:
    """Roaming per day, country, operator and type: events, customers, time, data, charges."""
    return roaming_analytics_frame(silver.valid(spark, base, "silver_roaming"))


# --------------------------------------------------------------------------- network

NETWORK_KEYS = ["performance_date", "cell_site_id", "city", "region", "network_type"]


def network_performance_frame(metrics: DataFrame, qos: DataFrame) -> DataFrame:
    """Cell load and QoS per day and cell in one row, with the health score.

    Both sides are stacked and grouped once, which matches keys null-safely
    and avoids a full outer join between two separately shuffled aggregates.
    """
    keys = [event_day().alias("performance_date"), "cell_site_id", "city", "region", "network_type"]
    m = metrics.select(*keys, F.lit(1).alias("_m"), "active_subscribers", "cpu_utilization_pct",
                       "memory_utilization_pct", "total_throughput_mbps")
    q = qos.select(*keys, F.lit(1).alias("_q"), "mos_score_avg", "jitter_ms_avg", "packet_loss_pct_avg",
                   "latency_ms_avg", "throughput_mbps_avg")
    agg = stack([m, q]).groupBy(*NETWORK_KEYS).agg(
        F.count("_m").alias("_nm"),
        F.avg("active_subscribers").alias("avg_active_subscribers"),
        F.avg("cpu_utilization_pct").alias("avg_cpu_utilization_pct"),
        F.avg("memory_utilization_pct").alias("avg_memory_utilization_pct"),
        F.avg("mos_score_avg").alias("avg_mos_score"),
        F.avg("jitter_ms_avg").alias("avg_jitter_ms"),
        F.avg("packet_loss_pct_avg").alias("avg_packet_loss_pct"),
        F.avg("latency_ms_avg").alias("avg_latency_ms"),
        F.avg("total_throughput_mbps").alias("_tm"),
        F.avg("throughput_mbps_avg").alias("_tq"),
    )
    return agg.select(
        *NETWORK_KEYS,
        "avg_active_subscribers", "avg_cpu_utilization_pct", "avg_memory_utilization_pct",
        "avg_mos_score", "avg_jitter_ms", "avg_packet_loss_pct", "avg_latency_ms",
        F.when(F.col("_nm") > 0, F.col("_tm")).otherwise(F.col("_tq")).alias("avg_throughput_mbps"),
        network_health_score().alias("network_health_score"),
    )


def network_health_score() -> Column:
    """MOS / 5 * 100 - packet loss - 0.1 * CPU, each NULL taken as 0; not clamped."""
    return (
        F.coalesce(F.col("avg_mos_score"), F.lit(0.0)) / 5 * 100
        - F.coalesce(F.col("avg_packet_loss_pct"), F.lit(0.0))
        - F.lit(0.1) * F.coalesce(F.col("avg_cpu_utilization_pct"), F.lit(0.0))
    )


def network_performance(spark: SparkSession, base: str) -> DataFrame:
    """Cell performance per day from load samples and QoS reports, with a health score."""
    return network_performance_frame(silver.valid(spark, base, "silver_network_metrics"),
                                     silver.valid(spark, base, "silver_network_qos_reports"))


# --------------------------------------------------------------------------- support

def support_analytics_frame(support: DataFrame) -> DataFrame:
    res = F.col("event_type") == "ticket_resolved"
    n_res = F.count_if(res)

    def rate(flag: str) -> Column:
        return F.when(n_res > 0, F.count_if(res & F.col(flag)) * 100.0 / n_res)

    agg = support.withColumn("support_date", event_day()).groupBy("support_date").agg(
        F.count(F.lit(1)).alias("tickets_created"),
        n_res.alias("tickets_resolved"),
        F.count_if(F.col("event_type") == "complaint_filed").alias("complaints_received"),
        F.avg(F.when(res, F.col("resolution_time_seconds"))).alias("avg_resolution_time_seconds"),
        F.avg(F.when(res, F.col("wait_time_seconds"))).alias("avg_wait_time_seconds"),
        F.avg(F.when(res, F.col("satisfaction_score"))).alias("avg_satisfaction_score"),
        rate("escalated").alias("escalation_rate"),
        rate("call_back_requested").alias("callback_request_rate"),
        rate("first_call_resolution").alias("first_call_resolution_rate"),
    )
    return agg.select("support_date", date_key(F.col("support_date")).alias("date_sk"),
                      *[c for c in agg.columns if c != "support_date"])


def support_analytics(spark: SparkSession, base: str) -> DataFrame:
    """Daily support volume, resolutions, complaints, handling times and rates."""
    return support_analytics_frame(silver.valid_support(spark, base))


# --------------------------------------------------------------------------- fraud

def fraud_monitoring_frame(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Customer-days with suspicious calls or sessions; inputs hold valid and rejected rows."""
    c = calls.select(event_day().alias("fraud_date"), F.col("from_phone_number").alias("customer_id"),
                     F.col("is_rejected").cast("int").alias("_sc"))
    s = sessions.select(
        event_day().alias("fraud_date"), F.col("phone_number").alias("customer_id"),
        (F.col("is_rejected") | F.col("fraud_indicator").isNotNull()).cast("int").alias("_ss"),
        "risk_score",
    )
    agg = stack([c, s]).groupBy("fraud_date", "customer_id").agg(
        F.coalesce(F.sum("_sc"), F.lit(0)).cast("long").alias("suspicious_calls"),
        F.coalesce(F.sum("_ss"), F.lit(0)).cast("long").alias("suspicious_sessions"),
        F.coalesce(F.avg("risk_score"), F.lit(0.0)).alias("avg_risk_score"),
        F.coalesce(F.max("risk_score"), F.lit(0)).cast("long").alias("max_risk_score"),
    )
    out = agg.withColumn("fraud_events", F.col("suspicious_calls") + F.col("suspicious_sessions"))
    return out.where((F.col("fraud_events") > 0) | (F.col("max_risk_score") > 0)).select(
        "fraud_date", "customer_id", "suspicious_calls", "suspicious_sessions", "avg_risk_score",
        "max_risk_score", "fraud_events",
    )


def fraud_monitoring(spark: SparkSession, base: str) -> DataFrame:
    """Customer-days flagged by rejected calls, rejected or marked sessions, or risk."""
    return fraud_monitoring_frame(silver.silver_calls(spark, base), silver.silver_data_usage(spark, base))


# --------------------------------------------------------------------------- customer usage

def usage_totals(calls, sms, data, payments, recharges, roaming) -> DataFrame:
    """Totals of each phone's valid rows per day over six feeds, data sessions included."""
    parts = [
        calls.select(F.col("from_phone_number").alias("phone_number"), event_day().alias("date"),
                     F.lit(1).alias("_call"), "call_duration_seconds"),
        sms.select(F.col("from_phone_number").alias("phone_number"), event_day().alias("date"),
                   F.lit(1).alias("_sms")),
        data.select("phone_number", event_day().alias("date"), cents("data_used_mb").alias("_mb"),
                    F.lit(1).alias("_ses"), "session_duration_seconds"),
        payments.select("phone_number", event_day().alias("date"), cents("amount").alias("_pay")),
        recharges.select("phone_number", event_day().alias("date"), cents("recharge_amount").alias("_rch")),
        roaming.select("phone_number", event_day().alias("date"), cents("data_used_mb").alias("_rmb"),
                       F.lit(1).alias("_rom")),
    ]
    return stack(parts).groupBy("phone_number", "date").agg(
        F.count("_ses").alias("session_count"),
        F.coalesce(F.avg("session_duration_seconds"), F.lit(0.0)).alias("avg_session_duration_seconds"),
        F.count("_call").alias("total_calls"),
        F.coalesce(F.sum("call_duration_seconds"), F.lit(0)).cast("long").alias("total_call_duration"),
        F.coalesce(F.avg("call_duration_seconds"), F.lit(0.0)).alias("avg_call_duration"),
        F.coalesce(F.sum("_mb"), zero_money()).cast("double").alias("total_data_usage_mb"),
        F.count("_sms").alias("total_sms"),
        F.coalesce(F.sum("_pay"), zero_money()).cast("double").alias("total_payment_amount"),
        F.coalesce(F.sum("_rch"), zero_money()).cast("double").alias("total_recharge_amount"),
        F.coalesce(F.sum("_rmb"), zero_money()).cast("double").alias("total_roaming_data_usage_mb"),
        F.count("_rom").alias("total_roaming_sessions"),
    )


def customer_usage_daily_frame(calls, sms, data, payments, recharges, roaming, current_users) -> DataFrame:
    agg = usage_totals(calls, sms, data, payments, recharges, roaming)
    users = current_users.select(F.col("msisdn").alias("phone_number"), F.col("user_sk").alias("customer_sk"))
    return agg.join(users, "phone_number", "left").select(
        "customer_sk", "phone_number", "date", "total_calls", "total_call_duration", "avg_call_duration",
        "total_data_usage_mb", "total_sms", "total_payment_amount", "total_recharge_amount",
        "total_roaming_data_usage_mb", "total_roaming_sessions",
    )


def customer_usage_daily(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's calls, data, SMS, payments, recharges and roaming per active day."""
    v = partial(silver.valid, spark, base)
    return customer_usage_daily_frame(
        v("silver_calls"), v("silver_sms"), v("silver_data_usage"), v("silver_payments"),
        v("silver_recharges"), v("silver_roaming"), dims.current_users(spark, base),
    )


def customer_usage_extended(spark: SparkSession, base: str) -> DataFrame:
    """Number and mean duration of each phone's data sessions per active day."""
    v = partial(silver.valid, spark, base)
    feeds = ("silver_calls", "silver_sms", "silver_data_usage", "silver_payments", "silver_recharges", "silver_roaming")
    return usage_totals(*map(v, feeds)).select("phone_number", "date", "session_count", "avg_session_duration_seconds")


# --------------------------------------------------------------------------- customer 360

def customer_segment(plan: Column) -> Column:
    """premium and enterprise are High Value, business Mid Value, the rest Standard."""
    return (
        F.when(plan.isin("premium", "enterprise"), "High Value")
        .when(plan == "business", "Mid Value")
        .otherwise("Standard")
    )


def customer_lifetime_value(revenue: Column, calls: Column, sms: Column) -> Column:
    return F.round(revenue * (F.lit(1.0) + F.lit(0.1) * F.log(F.lit(1.0) + calls + sms)), 2)


def churn_score(calls, sms, mb, complaints, tickets, payments, recharges) -> Column:
    """Clamped churn score, computed in exact decimals so that half-cent ties round up."""

    def dec(x: str) -> Column:
        return F.lit(Decimal(x))

    raw = (dec("50") - dec("0.5") * (calls + sms) - dec("0.01") * mb.cast("decimal(20,2)")
           + dec("10") * complaints + dec("3") * tickets - dec("2") * payments - dec("2") * recharges)
    return F.round(F.least(F.greatest(raw, dec("0")), dec("100")), 2).cast("double")


def latest_registrations(registrations: DataFrame) -> DataFrame:
    """The latest valid registration of every phone (greatest parsed time, then sid)."""
    attrs = ["plan_type", "city", "region", "behavior_profile", "registration_date"]
    one = registrations.groupBy("phone_number").agg(
        F.max_by(F.struct(*attrs), F.struct(event_time().alias("t"), F.col("sid"))).alias("r")
    )
    return one.select("phone_number", *[F.col(f"r.{a}").alias(a) for a in attrs])


def customer_360_frame(registrations, current_users, calls, sms, data, roaming, payments, recharges,
                       tickets) -> DataFrame:
    base = latest_registrations(registrations)
    t = event_time().alias("_t")
    parts = [
        calls.select(F.col("from_phone_number").alias("phone_number"), t, F.lit(1).alias("_call"),
                     "call_duration_seconds"),
        sms.select(F.col("from_phone_number").alias("phone_number"), t, F.lit(1).alias("_sms")),
        data.select("phone_number", t, cents("data_used_mb").alias("_mb"), "session_duration_seconds"),
        roaming.select("phone_number", t, F.lit(1).alias("_rom"), cents("roaming_charges").alias("_rc")),
        payments.select("phone_number", t, F.lit(1).alias("_pay"), cents("payment_amount").alias("_pa")),
        recharges.select("phone_number", t, F.lit(1).alias("_rch"), cents("recharge_amount").alias("_ra")),
        tickets.select(
            "phone_number", t, F.lit(1).alias("_tck"),
            (F.col("reason").contains("complaint") | (F.col("priority") == "high")).cast("int").alias("_cmp"),
        ),
    ]
    agg = stack(parts).groupBy("phone_number").agg(
        F.count("_call").alias("total_calls"),
        F.count("_sms").alias("total_sms"),
        F.sum("_mb").alias("_mb"),
        F.count("_rom").alias("total_roaming_events"),
        F.sum("_rc").alias("_rc"),
        F.count("_pay").alias("total_payments"),
        F.count("_rch").alias("total_recharges"),
        F.sum("_pa").alias("_pa"),
        F.sum("_ra").alias("_ra"),
        F.avg("call_duration_seconds").alias("_acd"),
        F.avg("session_duration_seconds").alias("_asd"),
        F.count("_tck").alias("total_tickets"),
        F.coalesce(F.sum("_cmp"), F.lit(0)).cast("long").alias("total_complaints"),
        F.max("_t").alias("_last"),
    )
    users = current_users.select(F.col("msisdn").alias("phone_number"), F.col("user_sk").alias("customer_sk"),
                                 "gender")
    j = base.join(agg, "phone_number", "left").join(users, "phone_number", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    def zm(c: str) -> Column:
        return F.coalesce(F.col(c), zero_money())

    out = j.select(
        "customer_sk", "gender", "phone_number", "plan_type", "city", "region", "behavior_profile",
        "registration_date", customer_segment(F.col("plan_type")).alias("customer_segment"),
        z("total_calls").alias("total_calls"),
        z("total_sms").alias("total_sms"),
        zm("_mb").cast("double").alias("total_data_usage_mb"),
        z("total_roaming_events").alias("total_roaming_events"),
        zm("_rc").cast("double").alias("total_roaming_charges"),
        z("total_payments").alias("total_payments"),
        z("total_recharges").alias("total_recharges"),
        (zm("_pa") + zm("_ra") + zm("_rc")).cast("double").alias("total_revenue"),
        F.coalesce(F.col("_acd"), F.lit(0.0)).alias("avg_call_duration"),
        F.coalesce(F.col("_asd"), F.lit(0.0)).alias("avg_session_duration"),
        z("total_tickets").alias("total_tickets"),
        z("total_complaints").alias("total_complaints"),
        F.coalesce(F.col("_last"), F.lit("1970-01-01 00:00:00").cast("timestamp")).alias("last_activity_date"),
    )
    return out.withColumn(
        "customer_lifetime_value",
        customer_lifetime_value(F.col("total_revenue"), F.col("total_calls"), F.col("total_sms")),
    ).withColumn(
        "churn_score",
        churn_score(F.col("total_calls"), F.col("total_sms"), F.col("total_data_usage_mb"),
                    F.col("total_complaints"), F.col("total_tickets"), F.col("total_payments"),
                    F.col("total_recharges")),
    )


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """One lifetime profile per registered customer, with segment, lifetime value and churn score."""
    v = partial(silver.valid, spark, base)
    return customer_360_frame(
        v("silver_crm_registrations"), dims.current_users(spark, base), v("silver_calls"), v("silver_sms"),
        v("silver_data_usage"), v("silver_roaming"), v("silver_payments"), v("silver_recharges"),
        v("silver_support_tickets"),
    )
