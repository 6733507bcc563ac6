-- Every reason each raw event breaks the layer rules, sorted; events without reasons are left out.
WITH reasons AS (
  SELECT DISTINCT event_id, list_sort(list_distinct(list_filter([
      CASE WHEN event_id IS NULL THEN 'null_event_id' END,
      CASE WHEN order_id IS NULL THEN 'null_order_id' END,
      CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
      CASE WHEN status IS NULL THEN 'null_status' END,
      CASE WHEN amount IS NULL THEN 'null_amount' END,
      CASE WHEN business_date IS NULL THEN 'null_business_date' END,
      CASE WHEN ingested_at IS NULL THEN 'null_ingested_at' END,
      CASE WHEN source_file IS NULL THEN 'null_source_file' END,
      CASE WHEN status IS NOT NULL AND status NOT IN ('pending', 'paid', 'canceled') THEN 'status_not_allowed' END,
      CASE WHEN length(status) > 20 THEN 'status_too_long' END,
      CASE WHEN length(source_file) > 50 THEN 'source_file_too_long' END
  ], lambda r: r IS NOT NULL))) AS reasons
  FROM order_events
)
SELECT event_id, reasons FROM reasons WHERE len(reasons) > 0
