-- Every distinct raw status text with its row count and whether the refined layer accepts it.
SELECT status, CAST(count(*) AS BIGINT) AS rows,
       coalesce(status IN ('pending', 'paid', 'canceled'), false) AS is_allowed
FROM order_events GROUP BY status
