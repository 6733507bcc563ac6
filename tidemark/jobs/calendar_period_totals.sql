-- Totals by final status per calendar week and month.
WITH states AS (
  SELECT * FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), placed AS (
  SELECT 'week' AS period, CAST(date_trunc('week', business_date) AS DATE) AS start_date, * FROM states
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', business_date) AS DATE), * FROM states
)
SELECT period, start_date,
       CAST(count(DISTINCT business_date) AS INTEGER) AS active_days,
       count(DISTINCT customer_id) AS total_customers,
       count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE status = 'paid') AS paid_orders,
       count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0) AS DECIMAL(18,2)) AS pending_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(18,2)) AS paid_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'canceled'), 0) AS DECIMAL(18,2)) AS canceled_amount
FROM placed GROUP BY period, start_date
