-- Values over their declared widths: status over 20 characters, source label over 50.
SELECT DISTINCT event_id, 'status' AS column_name, CAST(length(status) AS INTEGER) AS length
FROM order_events WHERE length(status) > 20
UNION
SELECT DISTINCT event_id, 'source_file', CAST(length(source_file) AS INTEGER)
FROM order_events WHERE length(source_file) > 50
UNION
SELECT DISTINCT event_id, 'amount', CAST(NULL AS INTEGER)
FROM order_events WHERE amount IS NOT NULL AND TRY_CAST(amount AS DECIMAL(12,2)) IS NULL
