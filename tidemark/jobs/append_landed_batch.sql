-- Rows a delivered batch appends after order_events (without the load time): first deliveries, accepted, numbered.
WITH lines AS (
  SELECT * FROM landed_events QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY line_id) = 1
), trimmed AS (
  SELECT line_id, source_file, line_no,
         regexp_replace(order_id, '^ +| +$', '', 'g') AS o, regexp_replace(customer_id, '^ +| +$', '', 'g') AS c,
         regexp_replace(status, '^ +| +$', '', 'g') AS s, regexp_replace(amount, '^ +| +$', '', 'g') AS a,
         regexp_replace(business_date, '^ +| +$', '', 'g') AS d, regexp_replace(ingested_at, '^ +| +$', '', 'g') AS t
  FROM lines
), typed AS (
  SELECT line_id, source_file,
         CASE WHEN regexp_full_match(o, '[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS customer_id,
         CASE WHEN length(s) BETWEEN 1 AND 20 THEN s END AS status,
         CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(a AS DECIMAL(12,2)) END AS amount,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS business_date,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(t AS TIMESTAMP) END AS ingested_at
  FROM trimmed
), accepted AS (
  SELECT * FROM typed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND amount IS NOT NULL
    AND business_date IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT (SELECT max(event_id) FROM order_events) + row_number() OVER (ORDER BY line_id) AS event_id,
       order_id, customer_id, status, amount, business_date, ingested_at, source_file
FROM accepted
