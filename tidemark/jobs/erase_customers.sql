-- Rows of the partner removed from each layer per date, and the totals of the customer-days that remain.
WITH removed AS (
  SELECT business_date, count(*) FILTER (WHERE l = 1) AS raw_removed, count(*) FILTER (WHERE l = 2) AS refined_removed,
         count(*) FILTER (WHERE l = 3) AS customer_daily_removed
  FROM (SELECT business_date, customer_id, 1 AS l FROM order_events UNION ALL SELECT business_date, customer_id, 2 FROM refined_events
        UNION ALL SELECT business_date, customer_id, 3 FROM customer_daily)
  WHERE customer_id = 7700000001 GROUP BY business_date
), remaining AS (
  SELECT business_date, count(DISTINCT customer_id) AS total_customers, sum(total_orders) AS total_orders, sum(total_amount) AS total_amount
  FROM customer_daily WHERE customer_id <> 7700000001 GROUP BY business_date
)
SELECT r.*, coalesce(total_customers, 0) AS total_customers, coalesce(total_orders, 0) AS total_orders, coalesce(total_amount, 0) AS total_amount
FROM removed r LEFT JOIN remaining USING (business_date)
