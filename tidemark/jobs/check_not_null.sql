-- NULL count per required column of the raw log.
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS null_count FROM order_events
  UNION ALL SELECT 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_events
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_events
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM order_events
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM order_events
  UNION ALL SELECT 'business_date', count(*) FILTER (WHERE business_date IS NULL) FROM order_events
  UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM order_events
  UNION ALL SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL) FROM order_events
)
