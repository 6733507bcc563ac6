-- Event ids held by more than one raw row.
SELECT event_id, CAST(count(*) AS BIGINT) AS qty FROM order_events GROUP BY event_id HAVING count(*) > 1
