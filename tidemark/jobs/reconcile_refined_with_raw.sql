-- Events where the stored refined window differs from a fresh deduplication of the raw log.
WITH recomputed AS (
  SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file
  FROM order_events
  WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
    AND status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, status, amount, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), stored AS (
  SELECT DISTINCT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file
  FROM refined_events WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
)
SELECT coalesce(s.event_id, r.event_id) AS event_id,
       coalesce(s.business_date, r.business_date) AS business_date,
       CASE WHEN s.event_id IS NULL THEN 'missing_in_stored'
            WHEN r.event_id IS NULL THEN 'missing_in_recomputed'
            ELSE 'values_differ' END AS difference
FROM stored s FULL OUTER JOIN recomputed r ON s.event_id = r.event_id
WHERE s.event_id IS NULL OR r.event_id IS NULL
   OR s.order_id IS DISTINCT FROM r.order_id OR s.customer_id IS DISTINCT FROM r.customer_id
   OR s.status IS DISTINCT FROM r.status OR s.amount IS DISTINCT FROM r.amount
   OR s.business_date IS DISTINCT FROM r.business_date OR s.ingested_at IS DISTINCT FROM r.ingested_at
   OR s.source_file IS DISTINCT FROM r.source_file
