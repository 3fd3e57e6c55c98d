-- uses: customer_360
-- Ten customers by revenue and ten by roaming charges.
SELECT 'total_revenue' AS measure, CAST(rank AS INT) AS rank, phone_number, customer_segment, value FROM (
  SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, phone_number NULLS LAST) AS rank, phone_number,
         customer_segment, total_revenue AS value FROM customer_360) WHERE rank <= 10
UNION ALL
SELECT 'total_roaming_charges', CAST(rank AS INT), phone_number, customer_segment, value FROM (
  SELECT row_number() OVER (ORDER BY total_roaming_charges DESC NULLS LAST, phone_number NULLS LAST) AS rank,
         phone_number, customer_segment, total_roaming_charges AS value FROM customer_360) WHERE rank <= 10
