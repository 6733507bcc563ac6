-- Each source file's arrivals, cut where the next one comes more than ten minutes later.
WITH arrivals AS (
  SELECT DISTINCT source_file, ingested_at, event_id, order_id FROM order_events
), cut AS (
  SELECT *, CASE WHEN ingested_at > lag(ingested_at) OVER w + INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS opens
  FROM arrivals WINDOW w AS (PARTITION BY source_file ORDER BY ingested_at, event_id)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY source_file ORDER BY ingested_at, event_id ROWS UNBOUNDED PRECEDING) AS burst FROM cut
)
SELECT source_file, min(ingested_at) AS started_at, max(ingested_at) AS ended_at,
       count(DISTINCT event_id) AS events, count(DISTINCT order_id) AS orders
FROM numbered GROUP BY source_file, burst
