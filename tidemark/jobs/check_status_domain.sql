-- Window events whose status is not exactly pending, paid or canceled (NULL included).
SELECT DISTINCT event_id, order_id, business_date, status
FROM order_events
WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
  AND (status IS NULL OR status NOT IN ('pending', 'paid', 'canceled'))
