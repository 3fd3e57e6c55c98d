-- uses: daily_revenue
-- Daily revenue summed per weekday (Sunday = 1) and weekend flag.
SELECT dayofweek("date") + 1 AS day_of_week, strftime("date", '%A') AS day_name,
       CASE WHEN "date" IS NULL THEN NULL WHEN dayofweek("date") IN (0, 6) THEN 1 ELSE 0 END AS is_weekend, count(*) AS days,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue, avg(total_revenue) AS avg_daily_revenue
FROM daily_revenue GROUP BY 1, 2, 3
