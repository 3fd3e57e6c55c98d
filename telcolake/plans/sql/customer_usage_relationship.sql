-- uses: customer_360 customer_usage_daily
-- Each customer profile with its daily usage; profiles without any appear once.
SELECT c.phone_number, u."date", c.plan_type, c.city, c.region, c.behavior_profile, c.customer_segment, u.total_calls, u.total_call_duration,
       u.avg_call_duration, u.total_data_usage_mb, u.total_sms, u.total_payment_amount, u.total_recharge_amount, u.total_roaming_data_usage_mb,
       u.total_roaming_sessions
FROM customer_360 c LEFT JOIN customer_usage_daily u ON u.phone_number = c.phone_number
