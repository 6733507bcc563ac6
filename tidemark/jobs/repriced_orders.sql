-- Order states whose amount changed under the same status, first and last amount by arrival.
WITH events AS (
  SELECT DISTINCT * FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
)
SELECT order_id, customer_id, business_date, status,
       CAST(count(DISTINCT amount) AS INTEGER) AS n_amounts,
       arg_min(amount, (ingested_at, event_id)) AS first_amount,
       arg_max(amount, (ingested_at, event_id)) AS last_amount,
       CAST(arg_max(amount, (ingested_at, event_id)) - arg_min(amount, (ingested_at, event_id)) AS DECIMAL(13,2)) AS change
FROM events GROUP BY order_id, customer_id, business_date, status
HAVING count(DISTINCT amount) > 1
