-- Covering requests counted date by date, equal neighbours joined.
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
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(business_date) FROM order_events), (SELECT max(business_date) FROM order_events), INTERVAL 1 DAY)) AS DATE) AS day
), counted AS (
  SELECT day, (SELECT count(*) FROM resolved WHERE is_valid AND day BETWEEN start_date AND end_date) AS covering_runs,
         (SELECT count(DISTINCT event_id) FROM order_events WHERE business_date = day) AS events
  FROM days
), cut AS (
  SELECT *, CASE WHEN covering_runs = lag(covering_runs) OVER (ORDER BY day) THEN 0 ELSE 1 END AS opens FROM counted
), numbered AS (
  SELECT *, sum(opens) OVER (ORDER BY day) AS stretch FROM cut
)
SELECT min(day) AS start_date, max(day) AS end_date, any_value(covering_runs) AS covering_runs, sum(events) AS events
FROM numbered GROUP BY stretch
