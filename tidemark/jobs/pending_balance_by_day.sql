-- Every order's newest state at the end of every day, counted where it is pending.
WITH valid AS (SELECT *, CAST(ingested_at AS DATE) AS arrived FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(arrived) FROM valid), (SELECT max(arrived) FROM valid), INTERVAL 1 DAY)) AS DATE) AS day
), daily AS (
  SELECT order_id, arrived, status, amount FROM valid
  QUALIFY row_number() OVER (PARTITION BY order_id, arrived ORDER BY ingested_at DESC, event_id DESC) = 1
), spans AS (
  SELECT *, lead(arrived) OVER (PARTITION BY order_id ORDER BY arrived) AS until,
         coalesce(lag(status) OVER (PARTITION BY order_id ORDER BY arrived), '') AS was FROM daily
)
SELECT day AS as_of_date,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0) AS DECIMAL(18,2)) AS pending_amount,
       count(*) FILTER (WHERE arrived = day AND status = 'pending' AND was <> 'pending') AS opened_orders,
       count(*) FILTER (WHERE arrived = day AND status <> 'pending' AND was = 'pending') AS closed_orders
FROM days LEFT JOIN spans ON arrived <= day AND (until IS NULL OR until > day) GROUP BY day
