-- Every key on which a stored layer departs from a rebuild from the raw log, with the unequal columns.
WITH refined AS (
  SELECT * FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, status, amount, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), states AS (
  SELECT * FROM refined
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at DESC, event_id DESC) = 1
), days AS (
  SELECT business_date, customer_id, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders,
         count(*) FILTER (WHERE status = 'paid') AS paid_orders,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
         sum(amount) AS total_amount,
         sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS pending_amount,
         sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS paid_amount,
         sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS canceled_amount,
         max(ingested_at) AS last_ingested_at
  FROM states GROUP BY business_date, customer_id
), totals AS (
  SELECT business_date, count(*) AS total_customers, sum(total_orders) AS total_orders, sum(pending_orders) AS pending_orders,
         sum(paid_orders) AS paid_orders, sum(canceled_orders) AS canceled_orders, sum(total_amount) AS total_amount,
         sum(pending_amount) AS pending_amount, sum(paid_amount) AS paid_amount, sum(canceled_amount) AS canceled_amount,
         max(last_ingested_at) AS last_ingested_at
  FROM days GROUP BY business_date
)
SELECT * FROM (
SELECT 'refined' AS layer, coalesce(s.business_date, r.business_date) AS business_date, coalesce(s.id, r.id) AS id,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN r.business_date IS NULL THEN 'unexpected' WHEN s.n > 1 THEN 'repeated' ELSE 'changed' END AS difference,
       CASE WHEN s.n = 1 AND r.business_date IS NOT NULL THEN list_filter([
           CASE WHEN s.amount IS DISTINCT FROM r.amount THEN 'amount' END,
           CASE WHEN s.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END,
           CASE WHEN s.ingested_at IS DISTINCT FROM r.ingested_at THEN 'ingested_at' END,
           CASE WHEN s.order_id IS DISTINCT FROM r.order_id THEN 'order_id' END,
           CASE WHEN s.processing_ts IS NULL THEN 'processing_ts' END,
           CASE WHEN s.source_file IS DISTINCT FROM r.source_file THEN 'source_file' END,
           CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END], lambda c: c IS NOT NULL) ELSE [] END AS changed_columns
FROM (SELECT business_date, event_id AS id, count(*) AS n, any_value(amount) AS amount, any_value(customer_id) AS customer_id, any_value(ingested_at) AS ingested_at, any_value(order_id) AS order_id, any_value(processing_ts) AS processing_ts, any_value(source_file) AS source_file, any_value(status) AS status FROM refined_events GROUP BY business_date, event_id) s
FULL JOIN (SELECT *, event_id AS id FROM refined) r ON s.business_date = r.business_date AND s.id IS NOT DISTINCT FROM r.id
UNION ALL
SELECT 'customer_daily' AS layer, coalesce(s.business_date, r.business_date) AS business_date, coalesce(s.id, r.id) AS id,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN r.business_date IS NULL THEN 'unexpected' WHEN s.n > 1 THEN 'repeated' ELSE 'changed' END AS difference,
       CASE WHEN s.n = 1 AND r.business_date IS NOT NULL THEN list_filter([
           CASE WHEN s.canceled_amount IS DISTINCT FROM r.canceled_amount THEN 'canceled_amount' END,
           CASE WHEN s.canceled_orders IS DISTINCT FROM r.canceled_orders THEN 'canceled_orders' END,
           CASE WHEN s.last_ingested_at IS DISTINCT FROM r.last_ingested_at THEN 'last_ingested_at' END,
           CASE WHEN s.paid_amount IS DISTINCT FROM r.paid_amount THEN 'paid_amount' END,
           CASE WHEN s.paid_orders IS DISTINCT FROM r.paid_orders THEN 'paid_orders' END,
           CASE WHEN s.pending_amount IS DISTINCT FROM r.pending_amount THEN 'pending_amount' END,
           CASE WHEN s.pending_orders IS DISTINCT FROM r.pending_orders THEN 'pending_orders' END,
           CASE WHEN s.processing_ts IS NULL THEN 'processing_ts' END,
           CASE WHEN s.total_amount IS DISTINCT FROM r.total_amount THEN 'total_amount' END,
           CASE WHEN s.total_orders IS DISTINCT FROM r.total_orders THEN 'total_orders' END], lambda c: c IS NOT NULL) ELSE [] END AS changed_columns
FROM (SELECT business_date, customer_id AS id, count(*) AS n, any_value(canceled_amount) AS canceled_amount, any_value(canceled_orders) AS canceled_orders, any_value(last_ingested_at) AS last_ingested_at, any_value(paid_amount) AS paid_amount, any_value(paid_orders) AS paid_orders, any_value(pending_amount) AS pending_amount, any_value(pending_orders) AS pending_orders, any_value(processing_ts) AS processing_ts, any_value(total_amount) AS total_amount, any_value(total_orders) AS total_orders FROM customer_daily GROUP BY business_date, customer_id) s
FULL JOIN (SELECT *, customer_id AS id FROM days) r ON s.business_date = r.business_date AND s.id IS NOT DISTINCT FROM r.id
UNION ALL
SELECT 'summary' AS layer, coalesce(s.business_date, r.business_date) AS business_date, coalesce(s.id, r.id) AS id,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN r.business_date IS NULL THEN 'unexpected' WHEN s.n > 1 THEN 'repeated' ELSE 'changed' END AS difference,
       CASE WHEN s.n = 1 AND r.business_date IS NOT NULL THEN list_filter([
           CASE WHEN s.canceled_amount IS DISTINCT FROM r.canceled_amount THEN 'canceled_amount' END,
           CASE WHEN s.canceled_orders IS DISTINCT FROM r.canceled_orders THEN 'canceled_orders' END,
           CASE WHEN s.last_ingested_at IS DISTINCT FROM r.last_ingested_at THEN 'last_ingested_at' END,
           CASE WHEN s.paid_amount IS DISTINCT FROM r.paid_amount THEN 'paid_amount' END,
           CASE WHEN s.paid_orders IS DISTINCT FROM r.paid_orders THEN 'paid_orders' END,
           CASE WHEN s.pending_amount IS DISTINCT FROM r.pending_amount THEN 'pending_amount' END,
           CASE WHEN s.pending_orders IS DISTINCT FROM r.pending_orders THEN 'pending_orders' END,
           CASE WHEN s.processing_ts IS NULL THEN 'processing_ts' END,
           CASE WHEN s.total_amount IS DISTINCT FROM r.total_amount THEN 'total_amount' END,
           CASE WHEN s.total_customers IS DISTINCT FROM r.total_customers THEN 'total_customers' END,
           CASE WHEN s.total_orders IS DISTINCT FROM r.total_orders THEN 'total_orders' END], lambda c: c IS NOT NULL) ELSE [] END AS changed_columns
FROM (SELECT business_date, CAST(NULL AS BIGINT) AS id, count(*) AS n, any_value(canceled_amount) AS canceled_amount, any_value(canceled_orders) AS canceled_orders, any_value(last_ingested_at) AS last_ingested_at, any_value(paid_amount) AS paid_amount, any_value(paid_orders) AS paid_orders, any_value(pending_amount) AS pending_amount, any_value(pending_orders) AS pending_orders, any_value(processing_ts) AS processing_ts, any_value(total_amount) AS total_amount, any_value(total_customers) AS total_customers, any_value(total_orders) AS total_orders FROM daily_summary GROUP BY business_date) s
FULL JOIN (SELECT *, CAST(NULL AS BIGINT) AS id FROM totals) r ON s.business_date = r.business_date AND s.id IS NOT DISTINCT FROM r.id
) WHERE difference <> 'changed' OR len(changed_columns) > 0
