-- uses: dim_user_scd2
-- Gold user dimension: every version with a hashed key.
SELECT DISTINCT md5(CAST(version_sk AS VARCHAR) || msisdn) AS user_sk, version_sk AS user_id, msisdn AS phone_number,
       customer_type AS plan_type, gender, age_group, city, activation_date, status, effective_from, effective_to,
       is_current
FROM dim_user_scd2
