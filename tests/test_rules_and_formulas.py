"""Hand-computed cases for validation rules and business formulas, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from telcolake.plans import dims, gold, silver
from telcolake.sources.schemas import FEEDS

LANDED = dt.datetime(2026, 3, 1, 0, 0, 0)


def call_row(sid="CA1", duration=60, amount=1.0, ts="2026-03-01 10:00:00", status="completed",
             source="bronze/calls/2026-03-01/10/a.json"):
    party = ("01000000001", "CELL-1", "123456789012345")
    return ("call", sid, ts, "01000000001", "01000000001", party, ("01000000002", "CELL-2", "223456789012345"),
            duration, status, "local", "light_user", 1.0, (amount, "EGP"), (4.0, 1.0, 0.1, "AMR"), None, None,
            source, LANDED)


def calls(spark, rows):
    return spark.createDataFrame(rows, FEEDS["call_records"])


def test_call_duration_bounds(spark):
    df = calls(spark, [call_row("a", 0), call_row("b", 3600), call_row("c", 3601)])
    out = {r.sid: r for r in silver.silver_table(df, silver.SPECS["silver_calls"]).collect()}
    assert not out["a"].is_rejected and not out["b"].is_rejected
    assert out["c"].rejection_reason == "call_duration_seconds must be between 0 and 3600, "


def test_null_duration_and_zero_amount_give_three_messages_in_order(spark):
    df = calls(spark, [call_row("a", None, 0.0)])
    r = silver.silver_table(df, silver.SPECS["silver_calls"]).first()
    assert r.rejection_reason == (
        "call_duration_seconds come with null value, call_duration_seconds must be numeric, "
        "amount must be positive, "
    )
    assert r.is_rejected


def test_landing_date_and_hour_from_path(spark):
    df = calls(spark, [call_row("a"), call_row("b", source="bronze/calls/reprocess/manual_1.json")])
    out = {r.sid: (r.event_date, r.event_hour) for r in silver.silver_table(
        df, silver.SPECS["silver_calls"]).collect()}
    assert out == {"a": ("2026-03-01", "10"), "b": ("", "")}


def test_data_roaming_with_zero_duration_is_rejected(spark):
    row = ("roaming", "RO1", "2026-03-01 10:00:00", "01000000001", "01000000001", "USA", "Op", "data", 0, 12.5, 3.0,
           "completed", None, 1.0, (3.0, "EGP"), "bronze/Roaming/2026-03-01/10/a.json", LANDED)
    df = spark.createDataFrame([row], FEEDS["roaming_events"])
    r = silver.silver_table(df, silver.SPECS["silver_roaming"]).first()
    assert r.rejection_reason == "duration_seconds must be positive, "


def test_unknown_crm_types_are_kept_for_quarantine(spark):
    base = ("sid", "2026-03-01 10:00:00", "01000000001", "01000000001", "Prepaid", "light_user", "Cairo",
            "Cairo", "2026-01-01", "active", "web", 1.0, None, "bronze/CRM/2026-03-01/10/a.json", LANDED)
    rows = [("customer_registration",) + base, ("sim_swap",) + base, ("Customer_Registration",) + base]
    df = spark.createDataFrame(rows, FEEDS["crm_events"])
    judged = {r.event_type: (r.silver_table, r.rejection_reason) for r in silver.judge_feed(df, "crm_events").collect()}
    assert judged["customer_registration"] == ("silver_crm_registrations", None)
    assert judged["sim_swap"] == ("unknown_crm", "unknown event_type")
    assert judged["Customer_Registration"] == ("unknown_crm", "unknown event_type")


def test_support_split_accepts_ticket_and_resolution(spark):
    common = ("2026-03-01 10:00:00", "01000000001", "01000000001")
    ticket = ("ticket_created", "T1", *common, "phone", "billing", "low", "open", "TCK1", None, None, None, None,
              None, None, None, None, None, None, "bronze/Support/2026-03-01/10/a.json", LANDED)
    res = ("ticket_resolved", "R1", *common, None, None, None, None, None, None, None, None, "AGT-0001", 100, 20, 4,
           True, False, False, "bronze/Support/2026-03-01/10/a.json", LANDED)
    df = spark.createDataFrame([ticket, res], FEEDS["support_events"])
    split = {r.sid: r.is_rejected for r in silver.split_support_frame(df).collect()}
    assert split == {"T1": False, "R1": False}
    tickets = {r.sid: r.is_rejected for r in silver.silver_table(df, silver.SPECS["silver_support_tickets"]).collect()}
    assert tickets == {"T1": False, "R1": True}


def test_lifetime_value_and_churn_score(spark):
    df = spark.createDataFrame([(170.0, 3, 2, 100.0, 1, 2, 1, 1), (0.0, 0, 0, 0.0, 0, 0, 0, 0)],
                               "rev double, calls long, sms long, mb double, cmp long, tck long, pay long, rch long")
    out = df.select(
        gold.customer_lifetime_value(F.col("rev"), F.col("calls"), F.col("sms")).alias("clv"),
        gold.churn_score(F.col("calls"), F.col("sms"), F.col("mb"), F.col("cmp"), F.col("tck"), F.col("pay"),
                         F.col("rch")).alias("churn"),
    ).collect()
    assert out[0].clv == 200.46 and out[0].churn == 58.5
    assert out[1].churn == 50.0


def test_daily_revenue_counts_failed_payments_and_leaves_out_usage(spark):
    def feed(name, rows):
        return spark.createDataFrame(rows, FEEDS[name])

    ts = "2026-03-02 09:00:00"
    src = "bronze/x/2026-03-02/09/a.json"
    pay = feed("payment_events", [("payment", "P1", ts, "0100", "0100", "bill", 100.0, "Credit Card", "failed", "T1",
                                   "I1", 1.0, (100.0, "EGP"), src, LANDED)])
    rch = feed("recharge_events", [("recharge", "R1", ts, "0100", "0100", 50.0, 1.0, 51.0, "Cash", "success", "T2",
                                    1.0, (50.0, "EGP"), None, src, LANDED)])
    rom = feed("roaming_events", [("roaming", "RO1", ts, "0100", "0100", "USA", "Op", "voice", 60, 0.0, 20.0,
                                   "completed", None, 1.0, (20.0, "EGP"), src, LANDED)])
    sms = feed("sms_records", [("sms", "S1", ts, "0100", "0100", ("0100", "C", "1"), ("0200", "C", "2"), "hi",
                                "sent", None, 1.0, (1.0, "EGP"), None, src, LANDED)])
    cl = calls(spark, [call_row("C1", 60, 3.0, ts)])
    v = [silver.silver_table(d, silver.SPECS[n]).where("NOT is_rejected") for d, n in
         [(pay, "silver_payments"), (rch, "silver_recharges"), (rom, "silver_roaming"), (sms, "silver_sms"),
          (cl, "silver_calls")]]
    r = gold.daily_revenue_frame(*v).first()
    assert (r.total_revenue, r.total_sms_charges, r.total_call_charges) == (170.0, 1.0, 3.0)


def test_payment_outcomes_and_rate(spark):
    rows = [("payment", f"P{i}", "2026-03-02 09:00:00", "0100", "0100", "bill", amt, "Cash", st, f"T{i}", "I", 1.0,
             (1.0, "EGP"), "bronze/Payments/2026-03-02/09/a.json", LANDED)
            for i, (amt, st) in enumerate([(10.0, "success"), (20.0, "success"), (99.0, "failed")])]
    df = silver.silver_table(spark.createDataFrame(rows, FEEDS["payment_events"]), silver.SPECS["silver_payments"])
    r = gold.payment_analytics_frame(df).first()
    assert (r.total_amount, r.avg_transaction_amount, r.success_rate) == (30.0, 15.0, 66.67)


def test_health_score(spark):
    df = spark.createDataFrame([(4.0, 1.0, 50.0), (None, None, 50.0)],
                               "avg_mos_score double, avg_packet_loss_pct double, avg_cpu_utilization_pct double")
    got = [round(r[0], 9) for r in df.select(gold.network_health_score()).collect()]
    assert got == [74.0, -5.0]


def test_calendar_and_clock(spark):
    cal = dims.dim_date_frame(spark)
    assert cal.count() == 365
    jan4 = cal.where("date = '2026-01-04'").first()
    assert jan4.day_of_week == 1 and jan4.is_weekend == 1 and jan4.month == "01" and jan4.day == "04"
    t = dims.dim_time_frame(spark).where("time_key = 725").first()
    assert (t.hour, t.minute, t.am_pm, t.time_value) == ("12", "5", "PM", "12:5")
