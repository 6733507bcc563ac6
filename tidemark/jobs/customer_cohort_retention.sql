-- Per week of first order, the customers active in each later week.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', business_date) AS DATE) AS week FROM order_events
  WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
), first AS (
  SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_customers FROM first GROUP BY cohort_week
), weeks AS (
  SELECT CAST(w AS DATE) AS week
  FROM (SELECT min(week) AS lo, max(week) AS hi FROM active), range(lo, hi + INTERVAL 1 DAY, INTERVAL 7 DAY) t(w)
), counts AS (
  SELECT cohort_week, week, count(*) AS n FROM active JOIN first USING (customer_id) GROUP BY cohort_week, week
)
SELECT s.cohort_week, CAST((w.week - s.cohort_week) / 7 AS INTEGER) AS weeks_since, s.cohort_customers,
       coalesce(c.n, 0) AS active_customers, coalesce(c.n, 0) / s.cohort_customers AS retention
FROM sizes s JOIN weeks w ON w.week >= s.cohort_week
LEFT JOIN counts c ON c.cohort_week = s.cohort_week AND c.week = w.week
