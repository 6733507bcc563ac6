-- Day totals of the window 2025-11-23 .. 2025-11-30 from the stored refined layer (without the run stamp).
WITH states AS (
  SELECT * FROM refined_events
  WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), customer_days AS (
  SELECT business_date, customer_id, count(DISTINCT order_id) AS total_orders,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders,
         count(*) FILTER (WHERE status = 'paid') AS paid_orders,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
         CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
         CAST(sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS pending_amount,
         CAST(sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS paid_amount,
         CAST(sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS canceled_amount,
         max(ingested_at) AS last_ingested_at
  FROM states GROUP BY business_date, customer_id
)
SELECT business_date,
       CAST(count(DISTINCT customer_id) AS INTEGER) AS total_customers,
       CAST(sum(total_orders) AS INTEGER) AS total_orders,
       CAST(sum(pending_orders) AS INTEGER) AS pending_orders,
       CAST(sum(paid_orders) AS INTEGER) AS paid_orders,
       CAST(sum(canceled_orders) AS INTEGER) AS canceled_orders,
       CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_amount,
       CAST(sum(pending_amount) AS DECIMAL(14,2)) AS pending_amount,
       CAST(sum(paid_amount) AS DECIMAL(14,2)) AS paid_amount,
       CAST(sum(canceled_amount) AS DECIMAL(14,2)) AS canceled_amount,
       max(last_ingested_at) AS last_ingested_at
FROM customer_days GROUP BY business_date
