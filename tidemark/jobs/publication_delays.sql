-- Per business date the wait of its events for the first valid request that covers them.
WITH resolved AS (
WITH resolved AS (
  SELECT run_id,
         CASE WHEN reference_date IS NULL THEN logical_date
              WHEN regexp_full_match(reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(reference_date AS DATE) END AS reference_date,
         CAST(coalesce(lookback_days, 7) AS INTEGER) AS lookback_days
  FROM refresh_runs
)
SELECT run_id, reference_date, lookback_days, CAST(reference_date - lookback_days AS DATE) AS start_date,
       reference_date AS end_date, reference_date IS NOT NULL AND lookback_days >= 0 AS is_valid
FROM resolved
), runs AS (
  SELECT r.*, q.requested_at FROM resolved r JOIN refresh_runs q USING (run_id) WHERE is_valid
), valid AS (
  SELECT DISTINCT event_id, business_date, ingested_at FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
), published AS (
  SELECT v.event_id, v.business_date, min(epoch_us(r.requested_at) - epoch_us(v.ingested_at)) // 1000000 AS delay
  FROM valid v LEFT JOIN runs r ON v.business_date BETWEEN r.start_date AND r.end_date AND r.requested_at >= v.ingested_at
  GROUP BY v.event_id, v.business_date
)
SELECT business_date, count(*) AS events, count(delay) AS published_events, count(*) FILTER (WHERE delay <= 86400) AS on_time_events,
       quantile_disc(delay, 0.95) AS p95_delay_seconds, max(delay) AS max_delay_seconds
FROM published GROUP BY business_date
