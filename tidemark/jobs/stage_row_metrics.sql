-- Rows read, selected and written by each stage of a refresh of the window 2025-11-23 .. 2025-11-30.
WITH raw AS (
  SELECT * FROM order_events WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
), dedup AS (
  SELECT * FROM raw WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, status, amount, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), states AS (
  SELECT * FROM dedup
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at DESC, event_id DESC) = 1
), customer_days AS (SELECT DISTINCT business_date, customer_id FROM states)
SELECT 'dedup' AS stage, CAST((SELECT count(*) FROM raw) AS BIGINT) AS rows_read, CAST(NULL AS BIGINT) AS rows_selected,
       CAST((SELECT count(*) FROM dedup) AS BIGINT) AS rows_written
UNION ALL SELECT 'customer_daily', (SELECT count(*) FROM dedup), (SELECT count(*) FROM states), (SELECT count(*) FROM customer_days)
UNION ALL SELECT 'summary', (SELECT count(*) FROM customer_days), NULL, (SELECT count(DISTINCT business_date) FROM customer_days)
