-- The refined table after streaming the raw log over the stored layer (without the run stamps).
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file FROM refined_events
WHERE business_date NOT IN (SELECT DISTINCT business_date FROM order_events)
UNION ALL
SELECT * FROM (
  SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, status, amount, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
)
