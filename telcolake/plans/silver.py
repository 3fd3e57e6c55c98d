"""Bronze to Silver: validate each landing feed into its Silver tables.

Every feed is prepared once (nested records lifted to columns, TACs derived,
landing date and hour taken from the path) and every row is judged by the
rules of the Silver table it belongs to.  Mixed feeds (CRM, network) route rows
by ``event_type``; rows of a type that no table takes are kept for quarantine
with the reason ``unknown event_type`` instead of being lost.

The whole stage is a chain of projections and filters: no shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.operators.validate import RuleSet, reason_column, reason_sql, rule_messages, rule_messages_sql
from telcolake.sources.tables import read_feed

UNKNOWN_TYPE = "unknown event_type"
TRAILER = ["source_file", "landed_at", "event_date", "event_hour", "rejection_reason", "is_rejected"]


@dataclass(frozen=True)
class SilverSpec:
    name: str
    feed: str
    event_type: str | None  # None: every row of the feed
    columns: tuple[str, ...]  # payload columns after preparation, in output order
    rules: RuleSet


_CALL_PARTIES = (
    "from_phone_number", "from_cell_site", "from_imei", "to_phone_number", "to_cell_site", "to_imei",
)
_HEAD = ("event_type", "sid", "timestamp", "customer", "phone_number")

SPECS: dict[str, SilverSpec] = {
    s.name: s
    for s in [
        SilverSpec(
            "silver_calls", "call_records", None,
            _HEAD + _CALL_PARTIES + (
                "call_duration_seconds", "status", "call_type", "behavior_profile", "seasonal_multiplier",
                "amount", "currency", "mos_score", "jitter_ms", "packet_loss_percent", "codec",
                "fraud_indicator", "risk_score", "from_tac", "to_tac",
            ),
            RuleSet(
                required=("event_type", "sid", "timestamp", "status", "from_phone_number", "to_phone_number",
                          "call_duration_seconds", "amount", "currency", "call_type"),
                numeric=("call_duration_seconds", "amount"),
                positive=("amount",),
                ranges=(("call_duration_seconds", "0", "3600"),),
            ),
        ),
        SilverSpec(
            "silver_sms", "sms_records", None,
            _HEAD + _CALL_PARTIES + (
                "body", "status", "registration_date", "seasonal_multiplier", "amount", "currency",
                "network_metrics", "from_tac", "to_tac",
            ),
            RuleSet(
                required=("event_type", "sid", "timestamp", "status", "from_phone_number", "to_phone_number",
                          "amount", "currency"),
                numeric=("amount",),
                positive=("amount",),
            ),
        ),
        SilverSpec(
            "silver_data_usage", "data_sessions", None,
            _HEAD + (
                "data_used_mb", "data_type", "network_type", "status", "behavior_profile",
                "session_duration_seconds", "session_start", "session_end", "seasonal_multiplier",
                "amount", "currency", "network_metrics", "fraud_indicator", "risk_score",
            ),
            RuleSet(
                required=("event_type", "sid", "customer", "phone_number", "data_used_mb", "status",
                          "timestamp", "amount", "currency"),
                numeric=("data_used_mb", "amount"),
                positive=("data_used_mb",),
                ranges=(("data_used_mb", "0", "100000"),),
            ),
        ),
        SilverSpec(
            "silver_payments", "payment_events", None,
            _HEAD + (
                "payment_type", "payment_amount", "payment_method", "status", "transaction_id",
                "invoice_number", "seasonal_multiplier", "amount", "currency",
            ),
            RuleSet(
                required=("event_type", "sid", "customer", "payment_amount", "payment_method", "status",
                          "timestamp", "phone_number", "transaction_id", "amount", "currency"),
                numeric=("payment_amount", "amount"),
                positive=("payment_amount",),
            ),
        ),
        SilverSpec(
            "silver_recharges", "recharge_events", None,
            _HEAD + (
                "recharge_amount", "balance_before", "balance_after", "payment_method", "status",
                "transaction_id", "seasonal_multiplier", "amount", "currency", "_requires_followup",
            ),
            RuleSet(
                required=("event_type", "sid", "customer", "recharge_amount", "balance_before", "balance_after",
                          "payment_method", "status", "timestamp", "phone_number", "transaction_id", "amount",
                          "currency"),
                numeric=("recharge_amount", "amount", "balance_before", "balance_after"),
                positive=("recharge_amount",),
            ),
        ),
        SilverSpec(
            "silver_roaming", "roaming_events", None,
            _HEAD + (
                "roaming_country", "roaming_operator", "roaming_type", "duration_seconds", "data_used_mb",
                "roaming_charges", "status", "local_time", "seasonal_multiplier", "amount", "currency",
            ),
            RuleSet(
                required=("event_type", "sid", "customer", "phone_number", "roaming_country", "roaming_operator",
                          "roaming_type", "status", "timestamp", "amount", "currency"),
                numeric=("duration_seconds", "data_used_mb", "roaming_charges", "amount"),
                positive=("duration_seconds", "roaming_charges"),
                ranges=(("data_used_mb", "0", "100000"),),
            ),
        ),
        SilverSpec(
            "silver_crm_registrations", "crm_events", "customer_registration",
            _HEAD + (
                "plan_type", "behavior_profile", "city", "region", "registration_date", "status", "channel",
                "seasonal_multiplier",
            ),
            RuleSet(
                required=("sid", "customer", "phone_number", "plan_type", "behavior_profile", "city", "region",
                          "registration_date", "timestamp", "status", "channel", "seasonal_multiplier"),
                numeric=("seasonal_multiplier",),
                positive=("seasonal_multiplier",),
                ranges=(("seasonal_multiplier", "0.0", "2.0"),),
            ),
        ),
        SilverSpec(
            "silver_crm_profile_updates", "crm_events", "customer_profile_update",
            _HEAD + ("updated_fields", "seasonal_multiplier"),
            RuleSet(
                required=("sid", "customer", "phone_number", "updated_fields", "timestamp", "seasonal_multiplier"),
                numeric=("seasonal_multiplier",),
                positive=("seasonal_multiplier",),
                ranges=(("seasonal_multiplier", "0.0", "2.0"),),
            ),
        ),
        SilverSpec(
            "silver_network_metrics", "network_events", "network_metric",
            (
                "event_type", "sid", "timestamp", "cell_site_id", "city", "region", "network_type",
                "signal_strength_dbm", "latency_ms", "packet_loss_percent", "cell_congestion",
                "handover_success", "mos_score", "jitter_ms", "throughput_mbps", "active_subscribers",
                "total_throughput_mbps", "cpu_utilization_pct", "memory_utilization_pct",
            ),
            RuleSet(
                required=("sid", "cell_site_id", "city", "region", "network_type", "timestamp", "metrics",
                          "active_subscribers", "total_throughput_mbps", "cpu_utilization_pct",
                          "memory_utilization_pct"),
                numeric=("active_subscribers", "total_throughput_mbps", "cpu_utilization_pct",
                         "memory_utilization_pct"),
                positive=("active_subscribers", "total_throughput_mbps"),
                ranges=(("cpu_utilization_pct", "0", "100"), ("memory_utilization_pct", "0", "100")),
            ),
        ),
        SilverSpec(
            "silver_network_qos_reports", "network_events", "qos_report",
            (
                "event_type", "sid", "timestamp", "cell_site_id", "city", "region", "network_type",
                "mos_score_avg", "jitter_ms_avg", "packet_loss_pct_avg", "latency_ms_avg",
                "throughput_mbps_avg", "rtt_ms_avg", "sample_size",
            ),
            RuleSet(
                required=("sid", "cell_site_id", "city", "region", "network_type", "timestamp", "mos_score_avg",
                          "jitter_ms_avg", "packet_loss_pct_avg", "latency_ms_avg", "throughput_mbps_avg",
                          "sample_size"),
                numeric=("mos_score_avg", "jitter_ms_avg", "packet_loss_pct_avg", "latency_ms_avg",
                         "throughput_mbps_avg", "sample_size"),
                positive=("latency_ms_avg", "throughput_mbps_avg", "sample_size"),
                ranges=(("mos_score_avg", "1.0", "5.0"), ("packet_loss_pct_avg", "0", "100")),
            ),
        ),
        SilverSpec(
            "silver_support_tickets", "support_events", None,
            _HEAD + (
                "channel", "reason", "priority", "status", "ticket_id", "complaint_category", "severity",
                "description", "agent_id", "resolution_time_seconds", "wait_time_seconds",
                "satisfaction_score", "first_call_resolution", "escalated", "call_back_requested",
            ),
            RuleSet(
                required=("event_type", "sid", "customer", "phone_number", "channel", "reason", "priority",
                          "status", "timestamp", "ticket_id"),
            ),
        ),
    ]
}

# Name under which rows of a mixed feed with an unrouted type are counted and quarantined.
UNKNOWN_TABLE = {"crm_events": "unknown_crm", "network_events": "unknown_network"}


def specs_of_feed(feed: str) -> list[SilverSpec]:
    return [s for s in SPECS.values() if s.feed == feed]


_PARSED_SCHEMAS: dict[str, object] = {}


def _feed_fields(raw: DataFrame, feed: str):
    """Top-level fields of a feed (parsed once per process)."""
    if feed not in _PARSED_SCHEMAS:
        _PARSED_SCHEMAS[feed] = raw.schema
    return _PARSED_SCHEMAS[feed].fields


# Nested records lifted to top-level columns, per feed: (struct, prefix or None).
FLATTEN = {
    "call_records": [("from", "from"), ("to", "to"), ("billing_info", None), ("qos_metrics", None)],
    "sms_records": [("from", "from"), ("to", "to"), ("billing_info", None)],
    "data_sessions": [("billing_info", None)],
    "payment_events": [("billing_info", None)],
    "recharge_events": [("billing_info", None)],
    "roaming_events": [("billing_info", None)],
    "network_events": [("metrics", None)],
}

_PROVENANCE = r"'/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/'"


def prepared_exprs(raw: DataFrame, feed: str) -> dict[str, str]:
    """SQL of every prepared column: nested fields lifted in place, TACs, landing date and hour.

    The input row itself stays available as the struct ``_raw`` for the
    quarantine; Catalyst prunes it wherever it is not selected.
    """
    lift = dict(FLATTEN.get(feed, []))
    exprs: dict[str, str] = {}
    for f in _feed_fields(raw, feed):
        if f.name in lift and hasattr(f.dataType, "fields"):
            for sub in f.dataType.fields:
                alias = f"{lift[f.name]}_{sub.name}" if lift[f.name] else sub.name
                exprs[alias] = f"`{f.name}`.`{sub.name}`"
        elif f.name not in ("source_file", "landed_at"):
            exprs[f.name] = f"`{f.name}`"
    if feed in ("call_records", "sms_records"):
        exprs["from_tac"] = "substring(`from`.imei, 1, 8)"
        exprs["to_tac"] = "substring(`to`.imei, 1, 8)"
    exprs["source_file"] = "source_file"
    exprs["landed_at"] = "landed_at"
    exprs["event_date"] = f"regexp_extract(source_file, {_PROVENANCE}, 1)"
    exprs["event_hour"] = f"regexp_extract(source_file, {_PROVENANCE}, 2)"
    return exprs


def route_sql(feed: str) -> str:
    """Silver table of each row of a feed, as SQL."""
    specs = specs_of_feed(feed)
    if len(specs) == 1 and specs[0].event_type is None:
        return f"'{specs[0].name}'"
    arms = " ".join(f"WHEN event_type = '{s.event_type}' THEN '{s.name}'" for s in specs)
    return f"CASE {arms} ELSE '{UNKNOWN_TABLE[feed]}' END"


def reason_of_feed_sql(exprs: dict[str, str], feed: str) -> str:
    specs = specs_of_feed(feed)
    if len(specs) == 1 and specs[0].event_type is None:
        return reason_sql(rule_messages_sql(exprs, specs[0].rules))
    arms = " ".join(
        f"WHEN event_type = '{s.event_type}' THEN {reason_sql(rule_messages_sql(exprs, s.rules))}" for s in specs
    )
    return f"CASE {arms} ELSE '{UNKNOWN_TYPE}' END"


def judged_sql(raw: DataFrame, feed: str, source: str, keep_raw: bool) -> str:
    """SQL that prepares and judges every row of ``source`` (a view of the feed)."""
    exprs = prepared_exprs(raw, feed)
    cols = [sql if sql in (f"`{name}`", name) else f"{sql} AS `{name}`" for name, sql in exprs.items()]
    cols.append(f"{route_sql(feed)} AS silver_table")
    cols.append(f"{reason_of_feed_sql(exprs, feed)} AS rejection_reason")
    if keep_raw:
        cols.append("struct(" + ", ".join(f"`{f.name}`" for f in _feed_fields(raw, feed)) + ") AS _raw")
    inner = "SELECT " + ",\n  ".join(cols) + f"\nFROM {source}"
    return f"SELECT *, rejection_reason IS NOT NULL AS is_rejected FROM ({inner})"


def _run_over(raw: DataFrame, statement: Callable[[str], str]) -> DataFrame:
    """Run SQL over ``raw`` through a short-lived temp view; analysis is eager, so the view can go at once."""
    view = f"telcolake_src_{uuid.uuid4().hex}"
    raw.createOrReplaceTempView(view)
    try:
        return raw.sparkSession.sql(statement(view))
    finally:
        raw.sparkSession.catalog.dropTempView(view)


def judge_feed(raw: DataFrame, feed: str, keep_raw: bool = True) -> DataFrame:
    """Prepare a feed and judge every row by the rules of its Silver table.

    Adds ``silver_table``, ``rejection_reason`` and ``is_rejected``.  One scan,
    one projection, whatever the number of tables the feed splits into; the
    projection is a single SQL statement, so building it costs a few calls.
    """
    return _run_over(raw, partial(judged_sql, raw, feed, keep_raw=keep_raw))


def _table_sql(raw: DataFrame, spec: SilverSpec, view: str) -> str:
    cols = ", ".join(f"`{c}`" for c in (*spec.columns, *TRAILER))
    where = f" WHERE silver_table = '{spec.name}'" if spec.event_type is not None else ""
    return f"SELECT {cols} FROM ({judged_sql(raw, spec.feed, view, False)}){where}"


def silver_table(raw: DataFrame, spec: SilverSpec) -> DataFrame:
    """Validated rows of one Silver table, valid and rejected, in table layout."""
    return _run_over(raw, partial(_table_sql, raw, spec))


def unknown_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Rows of a mixed feed whose type no Silver table takes."""
    return judge_feed(raw, feed).where(F.col("silver_table") == F.lit(UNKNOWN_TABLE[feed]))


def validated(spark: SparkSession, base: str, name: str) -> DataFrame:
    spec = SPECS[name]
    return silver_table(read_feed(spark, base, spec.feed), spec)


def valid(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Valid rows of a Silver table (``is_rejected`` false), repeats kept."""
    return validated(spark, base, name).where(~F.col("is_rejected"))


# Support feed judged per kind: each type of event on its own columns.
SUPPORT_KINDS = {
    "ticket_created": ("ticket", SPECS["silver_support_tickets"].rules),
    "complaint_filed": (
        "complaint",
        RuleSet(required=("event_type", "sid", "customer", "phone_number", "timestamp", "complaint_category",
                          "severity")),
    ),
    "ticket_resolved": (
        "resolution",
        RuleSet(
            required=("event_type", "sid", "customer", "phone_number", "timestamp", "agent_id"),
            numeric=("resolution_time_seconds", "wait_time_seconds"),
            ranges=(("satisfaction_score", "1", "5"),),
        ),
    ),
}


def split_support_frame(support: DataFrame) -> DataFrame:
    """Tag each support row with its kind and judge it on that kind's own rules."""
    kind = None
    reason = None
    for etype, (k, rules) in SUPPORT_KINDS.items():
        cond = F.col("event_type") == F.lit(etype)
        r = reason_column(rule_messages(support.columns, rules))
        kind = F.when(cond, F.lit(k)) if kind is None else kind.when(cond, F.lit(k))
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    return (
        support.withColumn("support_kind", kind.otherwise(F.lit("unknown")))
        .withColumn("rejection_reason", reason.otherwise(F.lit(UNKNOWN_TYPE)))
        .withColumn("is_rejected", F.col("rejection_reason").isNotNull())
    )


def split_support(spark: SparkSession, base: str) -> DataFrame:
    """Support feed split into tickets, complaints and resolutions, each judged on its own columns."""
    return split_support_frame(read_feed(spark, base, "support_events"))


def valid_support(spark: SparkSession, base: str) -> DataFrame:
    return split_support(spark, base).where(~F.col("is_rejected"))


def silver_calls(spark: SparkSession, base: str) -> DataFrame:
    """Raw call records validated into the Silver calls layout."""
    return validated(spark, base, "silver_calls")


def silver_sms(spark: SparkSession, base: str) -> DataFrame:
    """Raw SMS records validated into the Silver SMS layout."""
    return validated(spark, base, "silver_sms")


def silver_data_usage(spark: SparkSession, base: str) -> DataFrame:
    """Raw data sessions validated into the Silver data-usage layout."""
    return validated(spark, base, "silver_data_usage")


def silver_payments(spark: SparkSession, base: str) -> DataFrame:
    """Raw payment events validated into the Silver payments layout."""
    return validated(spark, base, "silver_payments")


def silver_recharges(spark: SparkSession, base: str) -> DataFrame:
    """Raw recharge events validated into the Silver recharges layout."""
    return validated(spark, base, "silver_recharges")


def silver_roaming(spark: SparkSession, base: str) -> DataFrame:
    """Raw roaming events validated into the Silver roaming layout."""
    return validated(spark, base, "silver_roaming")


def silver_crm_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Customer registrations routed out of the CRM feed and validated."""
    return validated(spark, base, "silver_crm_registrations")


def silver_crm_profile_updates(spark: SparkSession, base: str) -> DataFrame:
    """Profile updates routed out of the CRM feed and validated."""
    return validated(spark, base, "silver_crm_profile_updates")


def silver_network_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Cell load samples routed out of the network feed and validated."""
    return validated(spark, base, "silver_network_metrics")


def silver_network_qos_reports(spark: SparkSession, base: str) -> DataFrame:
    """QoS reports routed out of the network feed and validated."""
    return validated(spark, base, "silver_network_qos_reports")


def silver_support_tickets(spark: SparkSession, base: str) -> DataFrame:
    """The whole support feed validated by the ticket rules."""
    return validated(spark, base, "silver_support_tickets")
