-- Customer-day totals of the window 2025-11-23 .. 2025-11-30 from the stored refined layer (without the run stamp).
WITH states AS (
  SELECT * FROM refined_events
  WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
)
SELECT business_date, customer_id,
       CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
       CAST(count(*) FILTER (WHERE status = 'pending') AS INTEGER) AS pending_orders,
       CAST(count(*) FILTER (WHERE status = 'paid') AS INTEGER) AS paid_orders,
       CAST(count(*) FILTER (WHERE status = 'canceled') AS INTEGER) AS canceled_orders,
       CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
       CAST(sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS pending_amount,
       CAST(sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS paid_amount,
       CAST(sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS canceled_amount,
       max(ingested_at) AS last_ingested_at
FROM states GROUP BY business_date, customer_id
