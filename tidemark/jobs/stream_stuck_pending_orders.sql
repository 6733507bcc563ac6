-- Pending periods of more than 24 hours; open ones last until the last valid arrival.
WITH valid AS (
  SELECT DISTINCT order_id, customer_id, business_date, event_id, ingested_at, status FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
), pending AS (
  SELECT *, coalesce(lag(status) OVER w, '') AS was FROM valid
  WINDOW w AS (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at, event_id)
), periods AS (
  SELECT p.order_id, p.customer_id, p.business_date, p.ingested_at AS pending_since,
         (SELECT min(v.ingested_at) FROM valid v
          WHERE v.order_id = p.order_id AND v.customer_id = p.customer_id AND v.business_date = p.business_date
            AND v.status <> 'pending' AND (v.ingested_at, v.event_id) > (p.ingested_at, p.event_id)) AS left_pending_at
  FROM pending p WHERE status = 'pending' AND was <> 'pending'
)
SELECT * FROM periods
WHERE coalesce(left_pending_at, (SELECT max(ingested_at) FROM valid)) > pending_since + INTERVAL 24 HOUR
