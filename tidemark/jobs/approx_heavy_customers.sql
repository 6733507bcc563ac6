-- Customers sending at least one percent of all distinct events, with their exact distinct event counts.
WITH events AS (SELECT DISTINCT event_id, customer_id FROM order_events),
per_customer AS (SELECT customer_id, count(*) AS n FROM events GROUP BY customer_id)
SELECT customer_id, CAST(n AS BIGINT) AS approx_events FROM per_customer
WHERE n >= (SELECT count(*) FROM events) * 0.01
