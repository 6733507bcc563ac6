-- Refined grains held by more than one stored row in the window 2025-11-23 .. 2025-11-30.
SELECT order_id, customer_id, status, amount, business_date, CAST(count(*) AS BIGINT) AS qty
FROM refined_events
WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
GROUP BY order_id, customer_id, status, amount, business_date
HAVING count(*) > 1
