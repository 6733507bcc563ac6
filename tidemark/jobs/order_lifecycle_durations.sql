-- First arrival of each status per order, and whole seconds (rounded down) from pending to paid and canceled.
WITH firsts AS (
  SELECT order_id,
         min(ingested_at) FILTER (WHERE status = 'pending') AS first_pending_at,
         min(ingested_at) FILTER (WHERE status = 'paid') AS first_paid_at,
         min(ingested_at) FILTER (WHERE status = 'canceled') AS first_canceled_at
  FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  GROUP BY order_id
)
SELECT order_id, first_pending_at, first_paid_at, first_canceled_at,
       CAST(floor((epoch_us(first_paid_at) - epoch_us(first_pending_at)) / 1000000.0) AS BIGINT) AS seconds_to_paid,
       CAST(floor((epoch_us(first_canceled_at) - epoch_us(first_pending_at)) / 1000000.0) AS BIGINT) AS seconds_to_canceled
FROM firsts
