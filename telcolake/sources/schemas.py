"""Fixed schemas of the landing feeds and snapshots.

Every feed is read with an explicit schema so that a batch never changes shape
because of what happens to be in it, and so that no inference pass is needed.
"""

PARTY = "STRUCT<phone_number: STRING, cell_site: STRING, imei: STRING>"
BILLING = "STRUCT<amount: DOUBLE, currency: STRING>"
QOS = "STRUCT<mos_score: DOUBLE, jitter_ms: DOUBLE, packet_loss_percent: DOUBLE, codec: STRING>"
RADIO = (
    "STRUCT<signal_strength_dbm: BIGINT, latency_ms: BIGINT, packet_loss_percent: DOUBLE, "
    "cell_congestion: STRING, handover_success: BOOLEAN, mos_score: DOUBLE, jitter_ms: DOUBLE, "
    "throughput_mbps: DOUBLE>"
)
LANDING = "source_file STRING, landed_at TIMESTAMP_NTZ"
HEAD = "event_type STRING, sid STRING, timestamp STRING, customer STRING, phone_number STRING"

FEEDS = {
    "call_records": (
        f"{HEAD}, from {PARTY}, to {PARTY}, call_duration_seconds BIGINT, status STRING, "
        f"call_type STRING, behavior_profile STRING, seasonal_multiplier DOUBLE, "
        f"billing_info {BILLING}, qos_metrics {QOS}, fraud_indicator STRING, risk_score BIGINT, {LANDING}"
    ),
    "sms_records": (
        f"{HEAD}, from {PARTY}, to {PARTY}, body STRING, status STRING, registration_date STRING, "
        f"seasonal_multiplier DOUBLE, billing_info {BILLING}, network_metrics {RADIO}, {LANDING}"
    ),
    "data_sessions": (
        f"{HEAD}, data_used_mb DOUBLE, data_type STRING, network_type STRING, status STRING, "
        f"behavior_profile STRING, session_duration_seconds BIGINT, session_start STRING, "
        f"session_end STRING, seasonal_multiplier DOUBLE, billing_info {BILLING}, "
        f"network_metrics {RADIO}, fraud_indicator STRING, risk_score BIGINT, {LANDING}"
    ),
    "payment_events": (
        f"{HEAD}, payment_type STRING, payment_amount DOUBLE, payment_method STRING, status STRING, "
        f"transaction_id STRING, invoice_number STRING, seasonal_multiplier DOUBLE, "
        f"billing_info {BILLING}, {LANDING}"
    ),
    "recharge_events": (
        f"{HEAD}, recharge_amount DOUBLE, balance_before DOUBLE, balance_after DOUBLE, "
        f"payment_method STRING, status STRING, transaction_id STRING, seasonal_multiplier DOUBLE, "
        f"billing_info {BILLING}, _requires_followup BOOLEAN, {LANDING}"
    ),
    "roaming_events": (
        f"{HEAD}, roaming_country STRING, roaming_operator STRING, roaming_type STRING, "
        f"duration_seconds BIGINT, data_used_mb DOUBLE, roaming_charges DOUBLE, status STRING, "
        f"local_time STRING, seasonal_multiplier DOUBLE, billing_info {BILLING}, {LANDING}"
    ),
    "crm_events": (
        f"{HEAD}, plan_type STRING, behavior_profile STRING, city STRING, region STRING, "
        f"registration_date STRING, status STRING, channel STRING, seasonal_multiplier DOUBLE, "
        f"updated_fields ARRAY<STRING>, {LANDING}"
    ),
    "network_events": (
        "event_type STRING, sid STRING, timestamp STRING, cell_site_id STRING, city STRING, "
        f"region STRING, network_type STRING, metrics {RADIO}, active_subscribers BIGINT, "
        "total_throughput_mbps DOUBLE, cpu_utilization_pct DOUBLE, memory_utilization_pct DOUBLE, "
        "mos_score_avg DOUBLE, jitter_ms_avg DOUBLE, packet_loss_pct_avg DOUBLE, latency_ms_avg BIGINT, "
        f"throughput_mbps_avg DOUBLE, rtt_ms_avg BIGINT, sample_size BIGINT, {LANDING}"
    ),
    "support_events": (
        f"{HEAD}, channel STRING, reason STRING, priority STRING, status STRING, ticket_id STRING, "
        "complaint_category STRING, severity STRING, description STRING, agent_id STRING, "
        "resolution_time_seconds BIGINT, wait_time_seconds BIGINT, satisfaction_score BIGINT, "
        "first_call_resolution BOOLEAN, escalated BOOLEAN, call_back_requested BOOLEAN, "
        f"{LANDING}"
    ),
    "user_snapshots": (
        "snapshot_date DATE, user_sk BIGINT, msisdn STRING, customer_type STRING, gender STRING, "
        "age_group STRING, city STRING, activation_date STRING, status STRING"
    ),
    "security_events": (
        f"{HEAD}, security_type STRING, severity STRING, ip_address STRING, user_agent STRING, action_taken STRING, "
        f"risk_score BIGINT, {LANDING}"
    ),
    "agent_snapshots": (
        "record_sk BIGINT, snapshot_date DATE, agent_id STRING, name STRING, department STRING, city STRING, status STRING"
    ),
    "cell_sites": "cell_id STRING, city STRING, site_name STRING, latitude DOUBLE, longitude DOUBLE",
    "devices": (
        "device_sk BIGINT, imei STRING, tac STRING, brand STRING, model STRING, os STRING, "
        "is_smartphone BOOLEAN"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

# Landing folder of each feed, as the Bronze layout names it.
FEED_FOLDER = {
    "call_records": "calls",
    "sms_records": "sms",
    "data_sessions": "data_usage",
    "payment_events": "Payments",
    "recharge_events": "Recharge",
    "roaming_events": "Roaming",
    "crm_events": "CRM",
    "network_events": "Network",
    "support_events": "Support",
}

CUSTOMER_FEEDS = [
    "call_records", "sms_records", "data_sessions", "payment_events",
    "recharge_events", "roaming_events", "crm_events", "support_events",
]

EVENT_FEEDS = list(FEED_FOLDER)
