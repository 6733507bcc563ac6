-- Adjacent status changes per business date within each order state's history.
WITH events AS (
  SELECT DISTINCT * FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
), steps AS (
  SELECT business_date, status,
         lag(status) OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at, event_id) AS previous_status
  FROM events
)
SELECT business_date, previous_status AS from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM steps WHERE previous_status IS NOT NULL AND previous_status <> status
GROUP BY ALL
