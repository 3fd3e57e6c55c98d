"""Conformed data: canonical customers, quality flags, the customer timeline and enrichment.

Phones are normalised to one canonical id (see ``functions.core``) so every
domain joins on the same customer.  Nothing here rejects rows: quality is
annotated, and the timeline keeps every valid event.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.functions.core import (
    customer_id,
    event_day,
    event_time,
    is_valid_phone,
    normalise_phone,
    risk_band,
    status_is,
)
from telcolake.functions.tariffs import (
    CALL_RATE_PER_MINUTE,
    DATA_RATE_PER_MB,
    dec,
    roaming_mb_rate,
    roaming_minute_rate,
    seasonal_factor_exact,
)
from telcolake.operators.numbering import number_within
from telcolake.operators.payload import payload_digest
from telcolake.operators.scd2 import AGENT_SPEC, OPEN_END, scd2_versions
from telcolake.operators.spine import stack
from telcolake.plans import dims, gold, silver
from telcolake.sources.schemas import FEED_FOLDER
from telcolake.sources.tables import read_feed


# --------------------------------------------------------------------------- canonical customers

def canonical_customer_frame(calls: DataFrame, sms: DataFrame) -> DataFrame:
    raw = stack([
        df.select(F.col(f"{side}.phone_number").alias("raw_phone"))
        for df in (calls, sms) for side in ("from", "to")
    ])
    counted = raw.groupBy("raw_phone").agg(F.count(F.lit(1)).alias("occurrences"))
    norm = normalise_phone(F.col("raw_phone"))
    return counted.select(
        "raw_phone",
        customer_id(F.col("raw_phone")).alias("customer_id"),
        is_valid_phone(norm).alias("dq_is_valid_customer"),
        "occurrences",
    )


def canonical_customer(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw party phone with its canonical customer id and validity."""
    return canonical_customer_frame(read_feed(spark, base, "call_records"), read_feed(spark, base, "sms_records"))


# --------------------------------------------------------------------------- quality annotation

CALL_CHECKS = [
    ("MISSING_SID", lambda: F.col("sid").isNotNull()),
    ("INVALID_TIMESTAMP", lambda: event_time().isNotNull()),
    ("INVALID_CALLER", lambda: is_valid_phone(normalise_phone(F.col("from.phone_number")))),
    ("MISSING_CALLEE", lambda: F.col("to.phone_number").isNotNull()),
    ("INVALID_DURATION", lambda: F.col("call_duration_seconds").isNotNull() & (F.col("call_duration_seconds") >= 0)),
    ("INVALID_AMOUNT", lambda: F.col("billing_info.amount").isNotNull() & (F.col("billing_info.amount") >= 0)),
    ("INVALID_CELL", lambda: F.col("from.cell_site").isNotNull() & (F.col("from.cell_site") != "INVALID_CELL")),
    ("INVALID_IMEI", lambda: F.coalesce(F.col("from.imei").rlike(r"^[0-9]{15}$"), F.lit(False))),
]


def quality_annotate_frame(calls: DataFrame) -> DataFrame:
    passed = [F.coalesce(check(), F.lit(False)) for _, check in CALL_CHECKS]
    codes = F.array_compact(F.array(*[F.when(~p, F.lit(code)) for (code, _), p in zip(CALL_CHECKS, passed)]))
    score = sum(p.cast("int") for p in passed) / F.lit(float(len(CALL_CHECKS)))
    d = F.col("call_duration_seconds")
    return calls.select(
        "sid", "source_file",
        passed[1].alias("dq_is_valid_timestamp"),
        codes.alias("dq_issue_codes"),
        score.alias("dq_quality_score"),
        F.when(d.isNull() | (d < 0), F.lit(0).cast("long")).otherwise(d).alias("clean_duration_seconds"),
    )


def quality_annotate(spark: SparkSession, base: str) -> DataFrame:
    """Every call annotated with quality flags, issue codes and a score instead of rejected."""
    return quality_annotate_frame(read_feed(spark, base, "call_records"))


# --------------------------------------------------------------------------- customer timeline

DOMAIN_ORDER = ["usage", "finance", "support", "roaming"]


def timeline_rows(calls, sms, data, payments, recharges, roaming, support) -> DataFrame:
    """Valid events of every customer domain on one layout, canonical customer id only."""

    def rows(df: DataFrame, phone: str, domain: str, amount: Column | None) -> DataFrame:
        return df.select(
            customer_id(F.col(phone)).alias("customer_id"),
            event_time().alias("event_time"),
            F.lit(domain).alias("domain"),
            "event_type", "sid",
            (amount if amount is not None else F.lit(None)).cast("double").alias("amount"),
        )

    parts = [
        rows(calls, "from_phone_number", "usage", F.col("amount")),
        rows(sms, "from_phone_number", "usage", F.col("amount")),
        rows(data, "phone_number", "usage", F.col("amount")),
        rows(payments, "phone_number", "finance", F.col("payment_amount")),
        rows(recharges, "phone_number", "finance", F.col("recharge_amount")),
        rows(roaming, "phone_number", "roaming", F.col("roaming_charges")),
        rows(support, "phone_number", "support", None),
    ]
    return stack(parts).where(F.col("customer_id").isNotNull())


def customer_timeline_rows(spark: SparkSession, base: str) -> DataFrame:
    v = partial(silver.valid, spark, base)
    return timeline_rows(v("silver_calls"), v("silver_sms"), v("silver_data_usage"), v("silver_payments"),
                         v("silver_recharges"), v("silver_roaming"), silver.valid_support(spark, base))


def customer_timeline_frame(rows: DataFrame) -> DataFrame:
    """Number each customer's events by time (NULL last), domain, type and sid (NULL last).

    A busy customer is numbered hour by hour, and undated events by domain,
    type and the start of their sid, so no single task sorts a whole customer's
    history.
    """
    hour = F.coalesce(F.date_trunc("hour", F.col("event_time")), F.lit("9999-12-31 23:00:00").cast("timestamp"))
    undated = F.col("event_time").isNull()
    parts = (F.col("domain"), F.col("event_type"), F.coalesce(F.substring("sid", 1, 2), F.lit("\U0010ffff")))
    slices = F.struct(hour, *[F.when(undated, F.coalesce(p, F.lit(""))).otherwise("").alias(f"p{i}") for i, p in enumerate(parts)])
    order = [F.col("event_time").asc_nulls_last(), F.col("domain"), F.col("event_type"), F.col("sid").asc_nulls_last()]
    numbered = number_within(rows, ["customer_id"], slices, order, "seq")
    return numbered.select("customer_id", "seq", "event_time", "domain", "event_type", "sid", "amount")


def customer_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Every valid event of each customer on one ordered timeline."""
    return customer_timeline_frame(customer_timeline_rows(spark, base))


def customer_daily_metrics_frame(rows: DataFrame) -> DataFrame:
    dom = F.col("domain")

    def amount(d: str) -> Column:
        return F.coalesce(F.sum(F.when(dom == d, F.col("amount").cast("decimal(18,2)"))),
                          F.lit(0).cast("decimal(28,2)")).cast("double")

    return rows.groupBy("customer_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(dom == "usage").alias("usage_events"),
        F.count_if(dom == "finance").alias("finance_events"),
        F.count_if(dom == "support").alias("support_events"),
        F.count_if(dom == "roaming").alias("roaming_events"),
        amount("usage").alias("usage_amount"),
        amount("finance").alias("finance_amount"),
        amount("roaming").alias("roaming_amount"),
    )


def customer_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's events and amounts per day and domain."""
    return customer_daily_metrics_frame(customer_timeline_rows(spark, base))


def segment_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Events, active customers and amounts per behaviour profile, region and day."""
    daily = customer_daily_metrics(spark, base)
    prof = gold.latest_registrations(silver.valid(spark, base, "silver_crm_registrations")).select(
        F.col("phone_number").alias("customer_id"), "behavior_profile", "region")
    j = daily.join(prof, "customer_id", "left")
    return j.groupBy("behavior_profile", "region", "day").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("events").alias("events"),
        F.sum(F.col("finance_amount").cast("decimal(18,2)")).cast("double").alias("finance_amount"),
        F.sum(F.col("usage_amount").cast("decimal(18,2)")).cast("double").alias("usage_amount"),
    )


# --------------------------------------------------------------------------- charge audit

def charge_audit_frame(calls: DataFrame, data: DataFrame, roaming: DataFrame) -> DataFrame:
    """Recompute billed charges from the tariff and time-of-use factor; report the gap.

    Amounts are computed in exact decimals (durations are converted to minutes
    last), so a half-cent result rounds up as the tariff says.
    """
    t = event_time()
    f = seasonal_factor_exact(t)

    def secs(c: str) -> Column:
        return F.col(c).cast("decimal(20,0)")

    def mb() -> Column:
        return F.col("data_used_mb").cast("decimal(20,2)")

    def out(domain: str, billed: str, factor: Column, expected: Column) -> list[Column]:
        exp = F.round(expected.cast("decimal(38,12)"), 2)
        return [F.lit(domain).alias("domain"), "sid", "phone_number", t.alias("event_time"),
                F.col(billed).alias("billed_amount"), factor.cast("double").alias("factor"),
                exp.cast("double").alias("expected_amount"),
                (F.col(billed).cast("decimal(20,2)") - exp).cast("double").alias("gap")]

    call_rows = calls.where(F.col("status").isin("completed", "in-progress")).select(
        *out("call", "amount", f, secs("call_duration_seconds") * dec(CALL_RATE_PER_MINUTE) * f / 60))
    data_rows = data.select(*out("data", "amount", f, mb() * dec(DATA_RATE_PER_MB) * f))
    country = F.col("roaming_country")
    rf = F.when(roaming_minute_rate(country).isNotNull(), f)
    roam_expected = (secs("duration_seconds") * roaming_minute_rate(country) * rf
                     + mb() * roaming_mb_rate(country) * rf * 60) / 60
    roam_rows = roaming.where(F.col("roaming_type").isin("voice", "data", "all")).select(
        *out("roaming", "roaming_charges", rf, roam_expected))
    return call_rows.unionByName(data_rows).unionByName(roam_rows)


def charge_audit(spark: SparkSession, base: str) -> DataFrame:
    """Billed call, data and roaming charges against the tariff, with the gap."""
    v = partial(silver.valid, spark, base)
    return charge_audit_frame(v("silver_calls"), v("silver_data_usage"), v("silver_roaming"))


# --------------------------------------------------------------------------- bands

def risk_and_service_bands_frame(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    def tag(df: DataFrame, domain: str, prefix: str, kind: str) -> DataFrame:
        cat = F.lower(F.concat(F.lit(prefix), F.coalesce(F.col(kind), F.lit("unknown"))))
        return df.select(F.lit(domain).alias("domain"), "sid", "source_file", cat.alias("service_category"),
                         "risk_score", risk_band(F.col("risk_score")).alias("risk_band"), "fraud_indicator")

    return tag(calls, "call", "voice_", "call_type").unionByName(tag(sessions, "data", "data_", "data_type"))


def risk_and_service_bands(spark: SparkSession, base: str) -> DataFrame:
    """Each call and data session tagged with its service category and risk band."""
    return risk_and_service_bands_frame(read_feed(spark, base, "call_records"), read_feed(spark, base, "data_sessions"))


# --------------------------------------------------------------------------- documented dimensions

def dim_customer_frame(current: DataFrame, calls: DataFrame, sessions: DataFrame, as_of: str) -> DataFrame:
    cust = current.withColumn("customer_id", customer_id(F.col("msisdn"))).where(F.col("customer_id").isNotNull())
    attrs = ["customer_type", "city", "status", "activation_date", "effective_from", "effective_to"]
    one = cust.groupBy("customer_id").agg(F.max_by(F.struct(*attrs), F.col("version_sk")).alias("v"))
    risk = stack([
        calls.select(customer_id(F.col("from.phone_number")).alias("customer_id"), "risk_score"),
        sessions.select(customer_id(F.col("phone_number")).alias("customer_id"), "risk_score"),
    ]).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("risk_score").alias("max_risk_score"))
    act = F.coalesce(F.try_to_date(F.col("v.activation_date"), "yyyy-MM-dd"),
                     F.try_to_date(F.col("v.activation_date"), "dd/MM/yyyy"))
    cid = F.col("customer_id")
    return one.join(risk, "customer_id", "left").select(
        "customer_id",
        F.concat(F.substring(cid, 1, 3), F.lit("*****"), F.substring(cid, -3, 3)).alias("masked_phone"),
        F.col("v.customer_type").alias("customer_type"),
        F.col("v.city").alias("city"),
        F.col("v.status").alias("status"),
        F.datediff(F.lit(as_of).cast("date"), act).cast("int").alias("tenure_days"),
        "max_risk_score",
        risk_band(F.col("max_risk_score")).alias("risk_band"),
        F.coalesce(F.col("v.status") == "Active", F.lit(False)).alias("is_active"),
        F.col("v.effective_from").alias("effective_from"),
        F.col("v.effective_to").alias("effective_to"),
    )


def dim_customer(spark: SparkSession, base: str, as_of: str = "2026-03-31") -> DataFrame:
    """Customer dimension: masked phone, profile, tenure, risk band, active flag, validity."""
    current = dims.dim_user_scd2(spark, base).where(F.col("is_current"))
    return dim_customer_frame(current, read_feed(spark, base, "call_records"),
                              read_feed(spark, base, "data_sessions"), as_of)


def agent_activity(support: DataFrame) -> DataFrame:
    """First and last resolution day, first landing day and number of resolutions per agent, redeliveries once."""
    res = support.where((F.col("event_type") == "ticket_resolved") & F.col("agent_id").isNotNull())
    once = res.select("agent_id", event_day().alias("day"), "landed_at", *payload_digest(res)).groupBy(
        "agent_id", "day", "_low", "_high").agg(F.min("landed_at").alias("landed_at"))
    return once.groupBy("agent_id").agg(
        F.min("day").alias("first_resolution_date"),
        F.max("day").alias("last_resolution_date"),
        F.count(F.lit(1)).alias("resolutions"),
        F.min(F.to_date("landed_at")).alias("first_seen"),
    )


def dim_agent(spark: SparkSession, base: str) -> DataFrame:
    """Support agents with the history of their master data, and what they have resolved.

    A version opens where an agent's name, department, city or status changes;
    a snapshot that leaves an agent out changes nothing.  An agent without
    master data has one open version from the day it was first seen.
    """
    snapshots = read_feed(spark, base, "agent_snapshots")
    last = snapshots.groupBy("snapshot_date", "agent_id").agg(F.max_by(F.struct("record_sk", *AGENT_SPEC.tracked), "record_sk").alias("r"))
    versions = scd2_versions(last.select("snapshot_date", "agent_id", "r.*"), AGENT_SPEC).select(
        "agent_id", *AGENT_SPEC.tracked, "effective_from", "effective_to", "is_current")
    known = versions.join(agent_activity(read_feed(spark, base, "support_events")), "agent_id", "full")
    start = F.coalesce("effective_from", "first_seen")
    return known.select(
        F.md5(F.concat_ws("|", "agent_id", start.cast("string"))).alias("agent_sk"), "agent_id", *AGENT_SPEC.tracked,
        "first_resolution_date", "last_resolution_date", F.coalesce("resolutions", F.lit(0)).alias("resolutions"), start.alias("effective_from"),
        F.coalesce("effective_to", F.lit(OPEN_END).cast("date")).alias("effective_to"), F.coalesce("is_current", F.lit(True)).alias("is_current"),
    )


# Public holidays with a fixed date in Egypt, whose dialling code the phones carry; movable ones are passed as full dates.
FIXED_HOLIDAYS = ("01-07", "01-25", "04-25", "05-01", "06-30", "07-23", "10-06")


def calendar_attributes(spark: SparkSession, base: str, as_of: str = "2026-03-31",
                        holidays: tuple[str, ...] = FIXED_HOLIDAYS) -> DataFrame:
    """Calendar and clock: one row per day (``kind`` date) and per minute of the day (``kind`` time).

    Days cover every year with a parseable call day and carry week, month name
    and flags; ``holidays`` are MM-dd for each year or yyyy-MM-dd for one.
    Minutes carry an HH:MM key and the part of day.
    """
    days = read_feed(spark, base, "call_records").agg(F.min(event_day()).alias("lo"), F.max(event_day()).alias("hi"))
    ends = F.trunc("lo", "year"), F.date_sub(F.add_months(F.trunc("hi", "year"), 12), 1)
    cal = days.select(F.explode(F.sequence(*ends)).alias("full_date"))
    today = F.lit(as_of).cast("date")
    dates = cal.select(
        F.lit("date").alias("kind"),
        F.md5(F.date_format("full_date", "yyyy-MM-dd")).alias("date_sk"),
        "full_date",
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        (F.date_format("full_date", "MM-dd").isin(*holidays) | F.date_format("full_date", "yyyy-MM-dd").isin(*holidays))
        .alias("is_holiday"),
        (F.trunc("full_date", "month") == F.trunc(today, "month")).alias("is_current_month"),
    )
    return stack([dates, clock_attributes(spark).withColumn("kind", F.lit("time"))])


def clock_attributes(spark: SparkSession) -> DataFrame:
    """Minutes of the day with an HH:MM key and part of day."""
    t = dims.dim_time_frame(spark)
    h = F.col("hour").cast("int")
    return t.select(
        "time_key",
        F.format_string("%02d:%02d", h, F.col("minute").cast("int")).alias("hhmm"),
        F.when(h < 6, "night").when(h < 12, "morning").when(h < 17, "afternoon").when(h < 21, "evening")
        .otherwise("night").alias("part_of_day"),
    )


def conformed_dims(spark: SparkSession, base: str) -> DataFrame:
    """Customer, geography, channel, status and payment-method lookups derived from the events.

    One row per (lookup, key): occurrences, first sighting and the landing
    batch (folder date and hour) of the first sighting.
    """
    batch = F.regexp_extract("source_file", r"/([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/", 1)
    crm = read_feed(spark, base, "crm_events")
    pay = read_feed(spark, base, "payment_events")
    rch = read_feed(spark, base, "recharge_events")
    sup = read_feed(spark, base, "support_events")

    def look(df: DataFrame, lookup: str, key: Column, detail: Column | None = None) -> DataFrame:
        return df.select(F.lit(lookup).alias("lookup"), key.alias("key"),
                         (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
                         "landed_at", batch.alias("batch"))

    parts = [
        look(df, "customer", customer_id(F.col("phone_number"))) for df in (crm, pay, rch, sup)
    ] + [
        look(crm, "geography", F.initcap(F.trim("city")), F.col("region")),
        look(crm, "channel", F.lower(F.trim("channel"))),
        look(sup, "channel", F.lower(F.trim("channel"))),
        look(pay, "status", F.lower(F.trim("status")), F.lit("payment")),
        look(rch, "status", F.lower(F.trim("status")), F.lit("recharge")),
        look(pay, "payment_method", F.trim("payment_method")),
        look(rch, "payment_method", F.trim("payment_method")),
    ]
    rows = stack(parts).where(F.col("key").isNotNull() & (F.col("key") != ""))
    return rows.groupBy("lookup", "key").agg(
        F.min_by("detail", F.struct("landed_at", "batch")).alias("detail"),
        F.count(F.lit(1)).alias("occurrences"),
        F.min("landed_at").alias("first_seen"),
        F.min_by("batch", F.struct("landed_at", "batch")).alias("first_batch"),
    )


# --------------------------------------------------------------------------- conformed events

def conform_events(spark: SparkSession, base: str) -> DataFrame:
    """Every domain on standard conformed columns with parsed UTC times and lineage."""
    batch = F.regexp_extract("source_file", r"/([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/", 1)

    def conf(feed: str, domain: str, phone: Column | None, amount: Column | None) -> DataFrame:
        df = read_feed(spark, base, feed)
        t = event_time()
        return df.select(
            F.lit(domain).alias("domain"),
            F.col("sid").alias("event_sid"),
            (customer_id(phone) if phone is not None else F.lit(None).cast("string")).alias("customer_id"),
            (phone if phone is not None else F.lit(None).cast("string")).alias("raw_phone"),
            *[(F.col(f"{side}.phone_number") if side in df.columns else F.lit(None).cast("string")).alias(name)
              for side, name in (("from", "caller_phone"), ("to", "receiver_phone"))],
            "event_type",
            F.to_utc_timestamp(t, "UTC").alias("event_timestamp"),
            F.to_date(t).alias("event_date"),
            F.hour(t).alias("event_hour"),
            F.lit(FEED_FOLDER[feed]).alias("source_system"),
            "source_file", "landed_at", batch.alias("batch_id"),
            (amount if amount is not None else F.lit(None)).cast("double").alias("amount"),
            (F.col("status") if "status" in df.columns else F.lit(None).cast("string")).alias("status"),
            (status_is("status", "success") if domain in ("payment", "recharge") else F.lit(None).cast("boolean"))
            .alias("is_successful"),
            (status_is("status", "failed") if domain in ("payment", "recharge") else F.lit(None).cast("boolean"))
            .alias("is_failed"),
        )

    parts = [
        conf("call_records", "call", F.col("from.phone_number"), F.col("billing_info.amount")),
        conf("sms_records", "sms", F.col("from.phone_number"), F.col("billing_info.amount")),
        conf("data_sessions", "data", F.col("phone_number"), F.col("billing_info.amount")),
        conf("payment_events", "payment", F.col("phone_number"), F.col("payment_amount")),
        conf("recharge_events", "recharge", F.col("phone_number"), F.col("recharge_amount")),
        conf("roaming_events", "roaming", F.col("phone_number"), F.col("roaming_charges")),
        conf("crm_events", "crm", F.col("phone_number"), None),
        conf("network_events", "network", None, None),
        conf("support_events", "support", F.col("phone_number"), None),
    ]
    return stack(parts)
