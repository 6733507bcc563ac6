-- Missing write stamps in the three stored layers.
SELECT (SELECT count(*) FROM refined_events WHERE processing_ts IS NULL) AS refined_nulls,
       (SELECT count(*) FROM customer_daily WHERE processing_ts IS NULL) AS customer_daily_nulls,
       (SELECT count(*) FROM daily_summary WHERE processing_ts IS NULL) AS summary_nulls
