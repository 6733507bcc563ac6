-- Day totals with statuses in standard spelling beside those without, for dates with recovered events.
WITH trimmed AS (
  SELECT *, translate(regexp_replace(status, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain FROM order_events
), spelled AS (
  SELECT * EXCLUDE (status, plain), status AS original, CASE WHEN plain = 'cancelled' THEN 'canceled' ELSE plain END AS status FROM trimmed
), recovered AS (
  SELECT business_date, count(DISTINCT event_id) AS recovered_events FROM spelled
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL AND original <> status GROUP BY business_date
), now AS (
WITH states AS (
  SELECT * FROM spelled
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), customer_days AS (
  SELECT business_date, customer_id, count(DISTINCT order_id) AS total_orders,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders,
         count(*) FILTER (WHERE status = 'paid') AS paid_orders,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
         sum(amount) AS total_amount,
         sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS pending_amount,
         sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS paid_amount,
         sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS canceled_amount,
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
), before AS (
WITH states AS (
  SELECT * FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), customer_days AS (
  SELECT business_date, customer_id, count(DISTINCT order_id) AS total_orders,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders,
         count(*) FILTER (WHERE status = 'paid') AS paid_orders,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
         sum(amount) AS total_amount,
         sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS pending_amount,
         sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS paid_amount,
         sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS canceled_amount,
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
)
SELECT r.business_date, recovered_events, n.total_orders, n.total_amount,
       n.total_orders - coalesce(b.total_orders, 0) AS orders_change,
       n.pending_amount - coalesce(b.pending_amount, 0) AS pending_amount_change,
       n.paid_amount - coalesce(b.paid_amount, 0) AS paid_amount_change,
       n.canceled_amount - coalesce(b.canceled_amount, 0) AS canceled_amount_change
FROM recovered r JOIN now n USING (business_date) LEFT JOIN before b ON b.business_date = r.business_date
