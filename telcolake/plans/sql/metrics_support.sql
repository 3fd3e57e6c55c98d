-- uses: support_analytics
-- Support metrics per month.
SELECT date_trunc('month', support_date)::DATE AS month, sum(tickets_created) AS tickets_created,
       sum(tickets_resolved) AS tickets_resolved, avg(avg_resolution_time_seconds) AS avg_resolution_time,
       avg(avg_satisfaction_score) AS avg_satisfaction_score, avg(escalation_rate) AS escalation_rate
FROM support_analytics GROUP BY 1
