-- Day totals rebuilt as every valid refresh request covering the date saw the log; one row for each request that changed them.
WITH resolved AS (
  SELECT run_id, requested_at,
         CASE WHEN reference_date IS NULL THEN logical_date
              WHEN regexp_full_match(reference_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(reference_date AS DATE) END AS reference_date,
         CAST(coalesce(lookback_days, 7) AS INTEGER) AS lookback_days
  FROM refresh_runs
), runs AS (
  SELECT run_id, requested_at, CAST(reference_date - lookback_days AS DATE) AS start_date, reference_date AS end_date
  FROM resolved WHERE reference_date IS NOT NULL AND lookback_days >= 0
), states AS (
  SELECT v.business_date, r.run_id, r.requested_at, v.order_id, v.customer_id, v.status, v.amount
  FROM runs r JOIN order_events v ON v.business_date BETWEEN r.start_date AND r.end_date AND v.ingested_at <= r.requested_at
  WHERE v.status IN ('pending', 'paid', 'canceled') AND v.amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.run_id, v.business_date, v.order_id, v.customer_id
                             ORDER BY v.ingested_at DESC, v.event_id DESC) = 1
), known AS (
  SELECT business_date, run_id, requested_at, count(DISTINCT customer_id) AS total_customers, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders, count(*) FILTER (WHERE status = 'paid') AS paid_orders,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_orders, sum(amount) AS total_amount,
         sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS pending_amount,
         sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS paid_amount,
         sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS canceled_amount
  FROM states GROUP BY business_date, run_id, requested_at
), compared AS (
  SELECT *, total_amount - coalesce(lag(total_amount) OVER w, 0) AS amount_change,
         total_customers <> coalesce(lag(total_customers) OVER w, 0) OR total_orders <> coalesce(lag(total_orders) OVER w, 0) OR pending_orders <> coalesce(lag(pending_orders) OVER w, 0) OR paid_orders <> coalesce(lag(paid_orders) OVER w, 0) OR canceled_orders <> coalesce(lag(canceled_orders) OVER w, 0) OR total_amount <> coalesce(lag(total_amount) OVER w, 0) OR pending_amount <> coalesce(lag(pending_amount) OVER w, 0) OR paid_amount <> coalesce(lag(paid_amount) OVER w, 0) OR canceled_amount <> coalesce(lag(canceled_amount) OVER w, 0) AS changed
  FROM known WINDOW w AS (PARTITION BY business_date ORDER BY requested_at, run_id)
)
SELECT business_date, run_id, requested_at AS published_at, row_number() OVER (PARTITION BY business_date ORDER BY requested_at, run_id) AS revision,
       total_customers, total_orders, pending_orders, paid_orders, canceled_orders, total_amount, pending_amount, paid_amount, canceled_amount, amount_change
FROM compared WHERE changed
