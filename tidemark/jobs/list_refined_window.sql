-- Stored refined rows of the window 2025-11-23 .. 2025-11-30 in review order.
SELECT * FROM refined_events
WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
ORDER BY business_date, order_id, customer_id, status, ingested_at
