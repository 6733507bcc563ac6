-- Pairs of distinct events per order state: higher id arrived strictly earlier, or same arrival instant.
WITH events AS (
  SELECT DISTINCT event_id, order_id, customer_id, business_date, ingested_at FROM order_events
), pairs AS (
  SELECT a.order_id, a.customer_id, a.business_date,
         count(*) FILTER (WHERE a.event_id > b.event_id AND a.ingested_at < b.ingested_at) AS id_inversions,
         count(*) FILTER (WHERE a.event_id < b.event_id AND a.ingested_at = b.ingested_at) AS arrival_ties
  FROM events a JOIN events b
    ON a.order_id = b.order_id AND a.customer_id = b.customer_id AND a.business_date = b.business_date
   AND a.event_id <> b.event_id
  GROUP BY ALL
)
SELECT order_id, customer_id, business_date, CAST(id_inversions AS INTEGER) AS id_inversions,
       CAST(arrival_ties AS INTEGER) AS arrival_ties
FROM pairs WHERE id_inversions > 0 OR arrival_ties > 0
