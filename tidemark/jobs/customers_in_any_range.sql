-- Distinct customers with a valid order between any two business dates.
WITH active AS (SELECT DISTINCT business_date, customer_id FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL),
days AS (SELECT DISTINCT business_date FROM active)
SELECT s.business_date AS start_date, e.business_date AS end_date, count(DISTINCT customer_id) AS approx_customers
FROM days s JOIN days e ON s.business_date <= e.business_date
JOIN active a ON a.business_date BETWEEN s.business_date AND e.business_date
GROUP BY s.business_date, e.business_date
