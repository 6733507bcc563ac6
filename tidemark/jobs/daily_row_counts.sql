-- Raw rows beside stored refined rows per date of the window 2025-11-23 .. 2025-11-30.
WITH raw AS (
  SELECT business_date, count(*) AS n FROM order_events
  WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30' GROUP BY business_date
), refined AS (
  SELECT business_date, count(*) AS n FROM refined_events
  WHERE business_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30' GROUP BY business_date
)
SELECT coalesce(raw.business_date, refined.business_date) AS business_date,
       CAST(coalesce(raw.n, 0) AS BIGINT) AS raw_rows, CAST(coalesce(refined.n, 0) AS BIGINT) AS dedup_rows
FROM raw FULL OUTER JOIN refined ON raw.business_date = refined.business_date
ORDER BY 1
