-- Adjacent layer pairs in the window 2025-12-29 .. 2025-12-31, flagging an empty layer below a non-empty one.
WITH refined AS (
  SELECT * FROM refined_events WHERE business_date BETWEEN DATE '2025-12-29' AND DATE '2025-12-31'
), states AS (
  SELECT * FROM refined
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), customer_days AS (SELECT DISTINCT business_date, customer_id FROM states),
counts AS (
  SELECT (SELECT count(*) FROM order_events WHERE business_date BETWEEN DATE '2025-12-29' AND DATE '2025-12-31') AS raw,
         (SELECT count(*) FROM refined) AS refined,
         (SELECT count(*) FROM customer_days) AS customer_daily,
         (SELECT count(DISTINCT business_date) FROM customer_days) AS summary
)
SELECT upstream, downstream, CAST(up AS BIGINT) AS upstream_rows, CAST(down AS BIGINT) AS downstream_rows,
       up > 0 AND down = 0 AS failed
FROM (
  SELECT 'raw' AS upstream, 'refined' AS downstream, raw AS up, refined AS down FROM counts
  UNION ALL SELECT 'refined', 'customer_daily', refined, customer_daily FROM counts
  UNION ALL SELECT 'customer_daily', 'summary', customer_daily, summary FROM counts
)
