-- Raw grains delivered more than once in the window 2025-11-23 .. 2025-11-30.
SELECT order_id, customer_id, status, amount, business_date, CAST(count(*) AS BIGINT) AS qty,
       min(ingested_at) AS min_ingested_at, max(ingested_at) AS max_ingested_at
FROM order_events
WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
GROUP BY order_id, customer_id, status, amount, business_date
HAVING count(*) > 1
ORDER BY business_date, order_id
