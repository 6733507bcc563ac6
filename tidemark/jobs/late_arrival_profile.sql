-- Per business date, how many days after it its distinct events arrived.
WITH events AS (
  SELECT DISTINCT event_id, business_date, CAST(ingested_at AS DATE) - business_date AS delay FROM order_events
)
SELECT business_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS early,
       CAST(count(*) FILTER (WHERE delay = 0) AS BIGINT) AS same_day,
       CAST(count(*) FILTER (WHERE delay = 1) AS BIGINT) AS late_1,
       CAST(count(*) FILTER (WHERE delay BETWEEN 2 AND 7) AS BIGINT) AS late_2_7,
       CAST(count(*) FILTER (WHERE delay >= 8) AS BIGINT) AS late_8_plus,
       CAST(max(delay) AS INTEGER) AS max_delay
FROM events GROUP BY business_date
