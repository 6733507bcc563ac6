-- Per customer-day, orders and paid amount over the seven calendar days ending that day.
WITH states AS (
  SELECT * FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), customer_days AS (
  SELECT business_date, customer_id, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'paid') AS paid_orders,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
         CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
         CAST(sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS paid_amount,
         CAST(sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS canceled_amount
  FROM states GROUP BY business_date, customer_id
), days AS (
  SELECT business_date, sum(total_orders) AS total_orders, sum(canceled_orders) AS canceled_orders,
         CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_amount,
         CAST(sum(canceled_amount) AS DECIMAL(14,2)) AS canceled_amount
  FROM customer_days GROUP BY business_date
)
SELECT customer_id, business_date,
       CAST(sum(total_orders) OVER w AS INTEGER) AS orders_7d,
       CAST(sum(paid_amount) OVER w AS DECIMAL(16,2)) AS paid_amount_7d
FROM customer_days
WINDOW w AS (PARTITION BY customer_id ORDER BY business_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
