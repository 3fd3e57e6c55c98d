-- Every call with its quality flags, issue codes and score.
WITH c AS (
  SELECT sid, source_file, call_duration_seconds,
         sid IS NOT NULL AS c1,
         try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL AS c2,
         coalesce(regexp_full_match(CASE WHEN starts_with(trim("from".phone_number), '+20')
                                         THEN '0' || substring(trim("from".phone_number), 4)
                                         ELSE trim("from".phone_number) END, '01[0-9]{9}')
                  AND CASE WHEN starts_with(trim("from".phone_number), '+20')
                           THEN '0' || substring(trim("from".phone_number), 4)
                           ELSE trim("from".phone_number) END <> '01000000000', false) AS c3,
         "to".phone_number IS NOT NULL AS c4,
         coalesce(call_duration_seconds >= 0, false) AS c5,
         coalesce(billing_info.amount >= 0, false) AS c6,
         coalesce("from".cell_site <> 'INVALID_CELL', false) AS c7,
         coalesce(regexp_full_match("from".imei, '[0-9]{15}'), false) AS c8
  FROM call_records
)
SELECT sid, source_file, c2 AS dq_is_valid_timestamp,
       list_filter([CASE WHEN NOT c1 THEN 'MISSING_SID' END, CASE WHEN NOT c2 THEN 'INVALID_TIMESTAMP' END,
                    CASE WHEN NOT c3 THEN 'INVALID_CALLER' END, CASE WHEN NOT c4 THEN 'MISSING_CALLEE' END,
                    CASE WHEN NOT c5 THEN 'INVALID_DURATION' END, CASE WHEN NOT c6 THEN 'INVALID_AMOUNT' END,
                    CASE WHEN NOT c7 THEN 'INVALID_CELL' END, CASE WHEN NOT c8 THEN 'INVALID_IMEI' END],
                   lambda x: x IS NOT NULL) AS dq_issue_codes,
       (c1::INT + c2::INT + c3::INT + c4::INT + c5::INT + c6::INT + c7::INT + c8::INT) / 8.0 AS dq_quality_score,
       CASE WHEN call_duration_seconds IS NULL OR call_duration_seconds < 0 THEN 0 ELSE call_duration_seconds END
         AS clean_duration_seconds
FROM c
