-- Customers scored by the share of all customers with a strictly lower value.
WITH states AS (
  SELECT * FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at DESC, event_id DESC) = 1
), customers AS (
  SELECT customer_id, max(business_date) AS last_order_date, count(*) AS total_orders,
         CAST(sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS paid_amount
  FROM states GROUP BY customer_id
)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_order_date) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY total_orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY paid_amount) - 1)) // count(*) OVER () AS INTEGER) AS amount_score
FROM customers
