-- Seven-day moving averages of daily order counts and amounts over every calendar day.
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
), calendar AS (
  SELECT CAST(d AS DATE) AS business_date
  FROM (SELECT min(business_date) AS lo, max(business_date) AS hi FROM days), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), series AS (
  SELECT c.business_date, coalesce(d.total_orders, 0) AS total_orders, coalesce(d.total_amount, 0) AS total_amount
  FROM calendar c LEFT JOIN days d USING (business_date)
)
SELECT business_date, CAST(total_orders AS INTEGER) AS total_orders, CAST(total_amount AS DECIMAL(14,2)) AS total_amount,
       CAST(sum(total_orders) OVER w AS DOUBLE) / 7 AS orders_7d_avg,
       CAST(sum(total_amount) OVER w AS DOUBLE) / 7 AS amount_7d_avg
FROM series
WINDOW w AS (ORDER BY business_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
