-- Rows per layer in the window 2025-11-23 .. 2025-11-30; customer-day and day rows built from refined.
WITH refined AS (
  SELECT * FROM refined_events WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
), states AS (
  SELECT * FROM refined
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), customer_days AS (SELECT DISTINCT business_date, customer_id FROM states)
SELECT 'raw' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM order_events
  WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
UNION ALL SELECT 'refined', count(*) FROM refined
UNION ALL SELECT 'customer_daily', count(*) FROM customer_days
UNION ALL SELECT 'summary', count(DISTINCT business_date) FROM customer_days
