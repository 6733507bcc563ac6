-- Each refresh request's effective window, defaults applied, unusable requests flagged.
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
