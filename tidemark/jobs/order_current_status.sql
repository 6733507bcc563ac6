-- Every order's newest valid event across all its dates and customers.
SELECT order_id, event_id, customer_id, business_date, status, amount, ingested_at
FROM order_events
WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, event_id DESC) = 1
