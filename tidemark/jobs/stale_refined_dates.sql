-- Dates whose stored refined rows predate valid raw events that arrived later.
WITH refreshed AS (
  SELECT business_date, max(processing_ts) AS last_refreshed_at FROM refined_events GROUP BY business_date
), late AS (
  SELECT e.event_id, e.business_date, e.ingested_at, r.last_refreshed_at
  FROM order_events e LEFT JOIN refreshed r USING (business_date)
  WHERE e.status IN ('pending', 'paid', 'canceled') AND e.amount IS NOT NULL
    AND (r.last_refreshed_at IS NULL OR e.ingested_at > r.last_refreshed_at)
)
SELECT business_date, last_refreshed_at, CAST(count(DISTINCT event_id) AS BIGINT) AS late_events,
       min(ingested_at) AS first_late_arrival
FROM late GROUP BY business_date, last_refreshed_at
