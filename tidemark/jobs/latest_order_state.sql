-- Newest valid event per (order, customer, business date) in the window 2025-11-23 .. 2025-11-30.
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file
FROM order_events
WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
  AND status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                           ORDER BY ingested_at DESC, event_id DESC) = 1
