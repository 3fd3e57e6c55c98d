-- uses: daily_revenue
-- Revenue per service over the whole period, exactly five rows.
WITH t AS (
  SELECT coalesce(sum(CAST(total_payment_amount AS DECIMAL(18,2))), 0) AS payments,
         coalesce(sum(CAST(total_recharge_amount AS DECIMAL(18,2))), 0) AS recharges,
         coalesce(sum(CAST(total_roaming_charges AS DECIMAL(18,2))), 0) AS roaming,
         coalesce(sum(CAST(total_sms_charges AS DECIMAL(18,2))), 0) AS sms,
         coalesce(sum(CAST(total_call_charges AS DECIMAL(18,2))), 0) AS calls
  FROM daily_revenue
)
SELECT 'payments' AS service, CAST(payments AS DOUBLE) AS revenue FROM t
UNION ALL SELECT 'recharges', CAST(recharges AS DOUBLE) FROM t
UNION ALL SELECT 'roaming', CAST(roaming AS DOUBLE) FROM t
UNION ALL SELECT 'sms', CAST(sms AS DOUBLE) FROM t
UNION ALL SELECT 'calls', CAST(calls AS DOUBLE) FROM t
