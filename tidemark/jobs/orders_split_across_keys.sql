-- Orders delivered under more than one business date or customer.
SELECT order_id, CAST(count(DISTINCT business_date) AS INTEGER) AS n_dates,
       CAST(count(DISTINCT customer_id) AS INTEGER) AS n_customers,
       min(business_date) AS first_date, max(business_date) AS last_date
FROM order_events GROUP BY order_id
HAVING count(DISTINCT business_date) > 1 OR count(DISTINCT customer_id) > 1
