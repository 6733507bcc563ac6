-- Orders placed within 24 hours after others of the same customer and amount.
WITH placed AS (
  SELECT order_id, customer_id, amount, ingested_at, event_id FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, event_id) = 1
), pairs AS (
  SELECT b.*, a.order_id AS earlier, a.ingested_at AS earlier_at, a.event_id AS earlier_event
  FROM placed b JOIN placed a ON a.customer_id = b.customer_id AND a.amount = b.amount
   AND (a.ingested_at, a.event_id) < (b.ingested_at, b.event_id) AND b.ingested_at <= a.ingested_at + INTERVAL 24 HOUR
)
SELECT order_id, customer_id, amount, ingested_at AS placed_at, count(*) OVER (PARTITION BY order_id) AS repeated_orders,
       earlier AS previous_order_id, CAST(floor((epoch_us(ingested_at) - epoch_us(earlier_at)) / 1000000) AS BIGINT) AS seconds_apart
FROM pairs QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY earlier_at DESC, earlier_event DESC) = 1
