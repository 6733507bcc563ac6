-- Per delivering file: rows, distinct events, exact re-deliveries and survivors of deduplication.
WITH survivors AS (
  SELECT event_id, source_file FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, status, amount, business_date
                             ORDER BY ingested_at DESC, event_id DESC) = 1
), per_file AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT event_id) AS distinct_events FROM order_events GROUP BY source_file
)
SELECT p.source_file, CAST(p.rows AS BIGINT) AS rows, CAST(p.distinct_events AS BIGINT) AS distinct_events,
       CAST(p.rows - p.distinct_events AS BIGINT) AS copies,
       CAST((SELECT count(DISTINCT s.event_id) FROM survivors s WHERE s.source_file IS NOT DISTINCT FROM p.source_file) AS BIGINT) AS surviving
FROM per_file p
