-- What each refresh request wrote to each layer, replaced and left empty, counted anew for every date it covers.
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
), ordered AS (
  SELECT r.*, q.requested_at, row_number() OVER (ORDER BY q.requested_at, run_id) AS run_no
  FROM resolved r JOIN refresh_runs q USING (run_id)
), covered AS (
  SELECT run_id, run_no, requested_at, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM ordered WHERE is_valid
), counted AS (
  SELECT run_id, run_no, day, count(DISTINCT (order_id, e.customer_id, status, amount)) FILTER (WHERE event_id IS NOT NULL) AS refined,
         count(DISTINCT e.customer_id) AS customers
  FROM covered LEFT JOIN order_events e
    ON e.business_date = day AND e.ingested_at <= requested_at AND status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
  GROUP BY run_id, run_no, day
), held AS (
  SELECT *, coalesce(lag(refined) OVER (PARTITION BY day ORDER BY run_no), 0) AS before FROM counted
), summed AS (
  SELECT run_id, sum(before) AS removed_rows, sum(refined) AS refined_rows, sum(customers) AS customer_daily_rows,
         count(*) FILTER (WHERE refined > 0) AS summary_rows, coalesce(list(day ORDER BY day) FILTER (WHERE refined = 0), []) AS emptied_dates
  FROM held GROUP BY run_id
)
SELECT run_id, is_valid, coalesce(removed_rows, 0) AS removed_rows, coalesce(refined_rows, 0) AS refined_rows,
       coalesce(customer_daily_rows, 0) AS customer_daily_rows, coalesce(summary_rows, 0) AS summary_rows, coalesce(emptied_dates, []) AS emptied_dates
FROM ordered LEFT JOIN summed USING (run_id)
