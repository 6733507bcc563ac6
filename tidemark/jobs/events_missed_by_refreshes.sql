-- Valid events that arrived after the last valid refresh covering their business date.
WITH resolved AS (
  SELECT run_id, requested_at,
         CASE WHEN reference_date IS NULL THEN logical_date
              WHEN regexp_full_match(reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(reference_date AS DATE) END AS reference_date,
         CAST(coalesce(lookback_days, 7) AS INTEGER) AS lookback_days
  FROM refresh_runs
), runs AS (
  SELECT *, CAST(reference_date - lookback_days AS DATE) AS start_date, reference_date AS end_date
  FROM resolved WHERE reference_date IS NOT NULL AND lookback_days >= 0
), covering AS (
  SELECT d.business_date, arg_max(r.run_id, (r.requested_at, r.run_id)) AS run_id, max(r.requested_at) AS requested_at
  FROM (SELECT DISTINCT business_date FROM order_events) d
  JOIN runs r ON d.business_date BETWEEN r.start_date AND r.end_date
  GROUP BY d.business_date
)
SELECT DISTINCT e.event_id, e.business_date, e.ingested_at, c.requested_at AS last_covering_run_at
FROM order_events e LEFT JOIN covering c USING (business_date)
WHERE e.status IN ('pending', 'paid', 'canceled') AND e.amount IS NOT NULL
  AND (c.requested_at IS NULL OR e.ingested_at > c.requested_at)
