-- Customer-days of the window whose totals changed because of events arriving after 2025-11-30 00:00:00.
WITH valid AS (
  SELECT * FROM order_events
  WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
    AND status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
), before_states AS (
  SELECT * FROM valid WHERE ingested_at <= TIMESTAMP '2025-11-30 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at DESC, event_id DESC) = 1
), after_states AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at DESC, event_id DESC) = 1
), b AS (SELECT business_date, customer_id,
         CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
         CAST(count(*) FILTER (WHERE status = 'pending') AS INTEGER) AS pending_orders,
         CAST(count(*) FILTER (WHERE status = 'paid') AS INTEGER) AS paid_orders,
         CAST(count(*) FILTER (WHERE status = 'canceled') AS INTEGER) AS canceled_orders,
         CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
         CAST(sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS pending_amount,
         CAST(sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS paid_amount,
         CAST(sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS canceled_amount,
         max(ingested_at) AS last_ingested_at FROM before_states GROUP BY business_date, customer_id),
a AS (SELECT business_date, customer_id,
         CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
         CAST(count(*) FILTER (WHERE status = 'pending') AS INTEGER) AS pending_orders,
         CAST(count(*) FILTER (WHERE status = 'paid') AS INTEGER) AS paid_orders,
         CAST(count(*) FILTER (WHERE status = 'canceled') AS INTEGER) AS canceled_orders,
         CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
         CAST(sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS pending_amount,
         CAST(sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS paid_amount,
         CAST(sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS DECIMAL(14,2)) AS canceled_amount,
         max(ingested_at) AS last_ingested_at FROM after_states GROUP BY business_date, customer_id)
SELECT coalesce(b.business_date, a.business_date) AS business_date, coalesce(b.customer_id, a.customer_id) AS customer_id,
       CAST(coalesce(b.total_orders, 0) AS INTEGER) AS orders_before, CAST(coalesce(a.total_orders, 0) AS INTEGER) AS orders_after,
       CAST(coalesce(b.total_amount, 0) AS DECIMAL(14,2)) AS amount_before, CAST(coalesce(a.total_amount, 0) AS DECIMAL(14,2)) AS amount_after
FROM b FULL OUTER JOIN a ON b.business_date = a.business_date AND b.customer_id = a.customer_id
WHERE coalesce(b.total_orders, 0) <> coalesce(a.total_orders, 0)
   OR coalesce(b.paid_orders, 0) <> coalesce(a.paid_orders, 0)
   OR coalesce(b.canceled_orders, 0) <> coalesce(a.canceled_orders, 0)
   OR coalesce(b.total_amount, 0) <> coalesce(a.total_amount, 0)
