-- Every distinct raw party phone of calls and SMS with its canonical id and validity.
WITH raw AS (
  SELECT "from".phone_number AS raw_phone FROM call_records UNION ALL SELECT "to".phone_number FROM call_records
  UNION ALL SELECT "from".phone_number FROM sms_records UNION ALL SELECT "to".phone_number FROM sms_records
), n AS (
  SELECT raw_phone, count(*) AS occurrences,
         CASE WHEN starts_with(trim(raw_phone), '+20') THEN '0' || substring(trim(raw_phone), 4)
              ELSE trim(raw_phone) END AS norm
  FROM raw GROUP BY raw_phone
)
SELECT raw_phone,
       CASE WHEN regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000' THEN norm END AS customer_id,
       coalesce(regexp_full_match(norm, '01[0-9]{9}') AND norm <> '01000000000', false) AS dq_is_valid_customer,
       occurrences
FROM n
