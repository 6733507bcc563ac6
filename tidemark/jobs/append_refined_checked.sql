-- New refined events of the window whose event_id the stored refined layer already holds.
WITH new_rows AS (
  SELECT event_id, business_date FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
    AND business_date BETWEEN DATE '2025-12-30' - 7 AND DATE '2025-12-30'
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, status, amount, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
)
SELECT n.event_id, n.business_date, count(*) AS stored_rows
FROM new_rows n JOIN refined_events r ON r.event_id = n.event_id GROUP BY n.event_id, n.business_date
