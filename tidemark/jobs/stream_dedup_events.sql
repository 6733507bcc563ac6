-- Newest valid event per (order, customer, status, amount, business date) over every date.
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file
FROM order_events
WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, status, amount, business_date
                           ORDER BY ingested_at DESC, event_id DESC) = 1
