-- Every status and amount of an order state, with when each was valid.
WITH events AS (
  SELECT DISTINCT event_id, order_id, customer_id, business_date, status, amount, ingested_at FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER w AS place,
         row_number() OVER (PARTITION BY order_id, customer_id, business_date, status, amount
                            ORDER BY ingested_at, event_id) AS own_place
  FROM events WINDOW w AS (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at, event_id)
), spans AS (
  SELECT order_id, customer_id, business_date, status, amount, min(place) AS place,
         min(ingested_at) AS valid_from, count(*) AS events
  FROM numbered GROUP BY order_id, customer_id, business_date, status, amount, place - own_place
)
SELECT order_id, customer_id, business_date, CAST(row_number() OVER w AS INTEGER) AS version, status, amount,
       valid_from, lead(valid_from) OVER w AS valid_to, events
FROM spans WINDOW w AS (PARTITION BY order_id, customer_id, business_date ORDER BY place)
