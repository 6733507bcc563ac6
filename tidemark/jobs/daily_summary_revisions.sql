-- Day totals rebuilt as known on every day of arrival; one row for each day that changed them.
WITH valid AS (
  SELECT *, CAST(ingested_at AS DATE) AS arrived FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
), days AS (
  SELECT DISTINCT business_date, arrived AS known_on FROM valid
), states AS (
  SELECT d.business_date, d.known_on, v.order_id, v.customer_id, v.status, v.amount
  FROM days d JOIN valid v ON v.business_date = d.business_date AND v.arrived <= d.known_on
  QUALIFY row_number() OVER (PARTITION BY d.known_on, d.business_date, v.order_id, v.customer_id
                             ORDER BY v.ingested_at DESC, v.event_id DESC) = 1
), known AS (
  SELECT business_date, known_on, count(DISTINCT customer_id) AS total_customers, count(*) AS total_orders,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders, count(*) FILTER (WHERE status = 'paid') AS paid_orders,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_orders, sum(amount) AS total_amount,
         sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS pending_amount,
         sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END) AS paid_amount,
         sum(CASE WHEN status = 'canceled' THEN amount ELSE 0 END) AS canceled_amount
  FROM states GROUP BY business_date, known_on
), compared AS (
  SELECT *, total_amount - coalesce(lag(total_amount) OVER w, 0) AS amount_change,
         total_customers <> coalesce(lag(total_customers) OVER w, 0) OR total_orders <> coalesce(lag(total_orders) OVER w, 0) OR pending_orders <> coalesce(lag(pending_orders) OVER w, 0) OR paid_orders <> coalesce(lag(paid_orders) OVER w, 0) OR canceled_orders <> coalesce(lag(canceled_orders) OVER w, 0) OR total_amount <> coalesce(lag(total_amount) OVER w, 0) OR pending_amount <> coalesce(lag(pending_amount) OVER w, 0) OR paid_amount <> coalesce(lag(paid_amount) OVER w, 0) OR canceled_amount <> coalesce(lag(canceled_amount) OVER w, 0) AS changed
  FROM known WINDOW w AS (PARTITION BY business_date ORDER BY known_on)
)
SELECT business_date, known_on, row_number() OVER (PARTITION BY business_date ORDER BY known_on) AS revision,
       total_customers, total_orders, pending_orders, paid_orders, canceled_orders, total_amount, pending_amount, paid_amount, canceled_amount, amount_change
FROM compared WHERE changed
