-- Order states whose status rank (pending 0, paid 1, canceled 2) fell between adjacent events.
WITH events AS (
  SELECT DISTINCT * FROM order_events WHERE status IN ('pending', 'paid', 'canceled') AND amount IS NOT NULL
), ranked AS (
  SELECT *, CASE status WHEN 'pending' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END AS rank
  FROM events
), steps AS (
  SELECT *, lag(rank) OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at, event_id) AS previous_rank,
         last_value(status) OVER (PARTITION BY order_id, customer_id, business_date ORDER BY ingested_at, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_status
  FROM ranked
)
SELECT order_id, customer_id, business_date, CAST(count(*) FILTER (WHERE rank < previous_rank) AS INTEGER) AS regressions,
       any_value(final_status) AS final_status
FROM steps GROUP BY order_id, customer_id, business_date
HAVING count(*) FILTER (WHERE rank < previous_rank) > 0
