-- Counts, repeats and differences of the stored layers per date of the window and in all; missing stamps in all.
WITH states AS (
  SELECT * FROM refined_events
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at DESC, event_id DESC) = 1
), customers AS (
  SELECT business_date, customer_id, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders, count(*) FILTER (WHERE status = 'paid') AS paid_orders,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_orders, sum(amount) AS total_amount,
         sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS pending_amount,
         sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS paid_amount,
         sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS canceled_amount, max(ingested_at) AS last_ingested_at
  FROM states GROUP BY business_date, customer_id
), days AS (
  SELECT business_date, count(DISTINCT customer_id) AS total_customers, sum(total_orders) AS total_orders, sum(pending_orders) AS pending_orders, sum(paid_orders) AS paid_orders, sum(canceled_orders) AS canceled_orders, sum(total_amount) AS total_amount, sum(pending_amount) AS pending_amount, sum(paid_amount) AS paid_amount, sum(canceled_amount) AS canceled_amount,
         max(last_ingested_at) AS last_ingested_at
  FROM customer_daily GROUP BY business_date
), customer_differences AS (
  SELECT DISTINCT coalesce(s.business_date, r.business_date) AS business_date, coalesce(s.customer_id, r.customer_id) AS customer_id
  FROM customer_daily s FULL JOIN customers r ON s.business_date = r.business_date AND s.customer_id = r.customer_id WHERE s.business_date IS NULL OR r.business_date IS NULL OR s.total_orders IS DISTINCT FROM r.total_orders OR s.pending_orders IS DISTINCT FROM r.pending_orders OR s.paid_orders IS DISTINCT FROM r.paid_orders OR s.canceled_orders IS DISTINCT FROM r.canceled_orders OR s.total_amount IS DISTINCT FROM r.total_amount OR s.pending_amount IS DISTINCT FROM r.pending_amount OR s.paid_amount IS DISTINCT FROM r.paid_amount OR s.canceled_amount IS DISTINCT FROM r.canceled_amount OR s.last_ingested_at IS DISTINCT FROM r.last_ingested_at
), day_differences AS (
  SELECT DISTINCT coalesce(s.business_date, r.business_date) AS business_date
  FROM daily_summary s FULL JOIN days r ON s.business_date = r.business_date WHERE s.business_date IS NULL OR r.business_date IS NULL OR s.total_customers IS DISTINCT FROM r.total_customers OR s.total_orders IS DISTINCT FROM r.total_orders OR s.pending_orders IS DISTINCT FROM r.pending_orders OR s.paid_orders IS DISTINCT FROM r.paid_orders OR s.canceled_orders IS DISTINCT FROM r.canceled_orders OR s.total_amount IS DISTINCT FROM r.total_amount OR s.pending_amount IS DISTINCT FROM r.pending_amount OR s.paid_amount IS DISTINCT FROM r.paid_amount OR s.canceled_amount IS DISTINCT FROM r.canceled_amount OR s.last_ingested_at IS DISTINCT FROM r.last_ingested_at
), counted AS (
  SELECT 'raw_rows' AS "check", business_date, count(*) AS value FROM order_events GROUP BY business_date
  UNION ALL SELECT 'raw_repeats', business_date, count(*) FROM (SELECT business_date, order_id, customer_id, status, amount FROM order_events GROUP BY business_date, order_id, customer_id, status, amount HAVING count(*) > 1) GROUP BY business_date
  UNION ALL SELECT 'refined_rows' AS "check", business_date, count(*) AS value FROM refined_events GROUP BY business_date
  UNION ALL SELECT 'refined_repeats', business_date, count(*) FROM (SELECT business_date, order_id, customer_id, status, amount FROM refined_events GROUP BY business_date, order_id, customer_id, status, amount HAVING count(*) > 1) GROUP BY business_date
  UNION ALL SELECT 'customer_daily_rows' AS "check", business_date, count(*) AS value FROM customer_daily GROUP BY business_date
  UNION ALL SELECT 'customer_daily_repeats', business_date, count(*) FROM (SELECT business_date, customer_id FROM customer_daily GROUP BY business_date, customer_id HAVING count(*) > 1) GROUP BY business_date
  UNION ALL SELECT 'summary_rows' AS "check", business_date, count(*) AS value FROM daily_summary GROUP BY business_date
  UNION ALL SELECT 'summary_repeats', business_date, count(*) FROM (SELECT business_date FROM daily_summary GROUP BY business_date HAVING count(*) > 1) GROUP BY business_date
  UNION ALL SELECT 'customer_daily_differences', business_date, count(*) FROM customer_differences GROUP BY business_date
  UNION ALL SELECT 'summary_differences', business_date, count(*) FROM day_differences GROUP BY business_date
), dates AS (
  SELECT CAST(unnest(generate_series(DATE '2025-11-23', DATE '2025-11-30', INTERVAL 1 DAY)) AS DATE) AS business_date
), checks AS (
  SELECT unnest(['raw_rows', 'raw_repeats', 'refined_rows', 'refined_repeats', 'customer_daily_rows', 'customer_daily_repeats', 'summary_rows', 'summary_repeats', 'customer_daily_differences', 'summary_differences']) AS "check"
), whole AS (
  SELECT "check", business_date, coalesce(value, 0) AS value FROM checks CROSS JOIN dates LEFT JOIN counted USING ("check", business_date)
)
SELECT "check", CAST(business_date AS VARCHAR) AS item, value FROM whole
UNION ALL SELECT "check", 'all', sum(value) FROM whole GROUP BY "check"
UNION ALL SELECT 'refined_null_stamps', 'all', count(*) FROM refined_events WHERE processing_ts IS NULL
UNION ALL SELECT 'customer_daily_null_stamps', 'all', count(*) FROM customer_daily WHERE processing_ts IS NULL
UNION ALL SELECT 'summary_null_stamps', 'all', count(*) FROM daily_summary WHERE processing_ts IS NULL
