-- uses: silver_crm_registrations silver_calls silver_sms silver_data_usage silver_roaming silver_payments silver_recharges silver_support_tickets dim_user_scd2
-- One lifetime profile per registered phone: latest registration, current user, totals, CLV and churn score.
WITH reg AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_number ORDER BY
             try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, sid DESC NULLS LAST) AS rn
    FROM silver_crm_registrations WHERE NOT is_rejected) WHERE rn = 1
), t AS (
  SELECT from_phone_number AS p, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ts, 'call' AS k,
         CAST(call_duration_seconds AS DOUBLE) AS x, NULL::DECIMAL(18,2) AS m, NULL::VARCHAR AS reason,
         NULL::VARCHAR AS priority FROM silver_calls WHERE NOT is_rejected
  UNION ALL SELECT from_phone_number, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), 'sms', NULL, NULL, NULL, NULL
    FROM silver_sms WHERE NOT is_rejected
  UNION ALL SELECT phone_number, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), 'data',
         CAST(session_duration_seconds AS DOUBLE), CAST(data_used_mb AS DECIMAL(18,2)), NULL, NULL
    FROM silver_data_usage WHERE NOT is_rejected
  UNION ALL SELECT phone_number, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), 'roam', NULL,
         CAST(roaming_charges AS DECIMAL(18,2)), NULL, NULL FROM silver_roaming WHERE NOT is_rejected
  UNION ALL SELECT phone_number, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), 'pay', NULL,
         CAST(payment_amount AS DECIMAL(18,2)), NULL, NULL FROM silver_payments WHERE NOT is_rejected
  UNION ALL SELECT phone_number, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), 'rch', NULL,
         CAST(recharge_amount AS DECIMAL(18,2)), NULL, NULL FROM silver_recharges WHERE NOT is_rejected
  UNION ALL SELECT phone_number, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), 'tck', NULL, NULL, reason, priority
    FROM silver_support_tickets WHERE NOT is_rejected
), agg AS (
  SELECT p, count(*) FILTER (WHERE k = 'call') AS calls, count(*) FILTER (WHERE k = 'sms') AS sms,
         coalesce(sum(m) FILTER (WHERE k = 'data'), 0) AS mb, count(*) FILTER (WHERE k = 'roam') AS roams,
         coalesce(sum(m) FILTER (WHERE k = 'roam'), 0) AS rc, count(*) FILTER (WHERE k = 'pay') AS pays,
         count(*) FILTER (WHERE k = 'rch') AS rchs,
         coalesce(sum(m) FILTER (WHERE k = 'pay'), 0) + coalesce(sum(m) FILTER (WHERE k = 'rch'), 0)
           + coalesce(sum(m) FILTER (WHERE k = 'roam'), 0) AS rev,
         coalesce(avg(x) FILTER (WHERE k = 'call'), 0) AS acd, coalesce(avg(x) FILTER (WHERE k = 'data'), 0) AS asd,
         count(*) FILTER (WHERE k = 'tck') AS tickets,
         count(*) FILTER (WHERE k = 'tck' AND (reason LIKE '%complaint%' OR priority = 'high')) AS complaints,
         max(ts) AS last_ts
  FROM t GROUP BY p
), base AS (
  SELECT u.user_sk AS customer_sk, u.gender, r.phone_number, r.plan_type, r.city, r.region, r.behavior_profile,
         r.registration_date,
         CASE WHEN r.plan_type IN ('premium', 'enterprise') THEN 'High Value' WHEN r.plan_type = 'business'
              THEN 'Mid Value' ELSE 'Standard' END AS customer_segment,
         coalesce(a.calls, 0) AS total_calls, coalesce(a.sms, 0) AS total_sms,
         CAST(coalesce(a.mb, 0) AS DOUBLE) AS total_data_usage_mb, coalesce(a.roams, 0) AS total_roaming_events,
         CAST(coalesce(a.rc, 0) AS DOUBLE) AS total_roaming_charges, coalesce(a.pays, 0) AS total_payments,
         coalesce(a.rchs, 0) AS total_recharges, CAST(coalesce(a.rev, 0) AS DOUBLE) AS total_revenue,
         coalesce(a.acd, 0.0) AS avg_call_duration, coalesce(a.asd, 0.0) AS avg_session_duration,
         coalesce(a.tickets, 0) AS total_tickets, coalesce(a.complaints, 0) AS total_complaints,
         coalesce(a.last_ts, TIMESTAMP '1970-01-01 00:00:00') AS last_activity_date
  FROM reg r LEFT JOIN agg a ON a.p = r.phone_number
  LEFT JOIN (SELECT msisdn, user_sk, gender FROM dim_user_scd2 WHERE is_current) u ON u.msisdn = r.phone_number
)
SELECT *, round(total_revenue * (1 + 0.1 * ln(1 + total_calls + total_sms)), 2) AS customer_lifetime_value,
       round(least(greatest(50 - 0.5 * (total_calls + total_sms) - 0.01 * CAST(total_data_usage_mb AS DECIMAL(20,2))
                            + 10 * total_complaints + 3 * total_tickets - 2 * total_payments - 2 * total_recharges,
                            0), 100), 2) AS churn_score
FROM base
