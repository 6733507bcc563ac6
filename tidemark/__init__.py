"""tidemark: order-event layers on Spark.

An order-event feed delivers the full state of an order (status and amount) for a
business date, possibly again, later or out of order. tidemark turns that feed into
three reliable layers and checks them:

* ``refined``: the newest copy of every distinct order state (deduplicated events);
* ``customer_daily``: per business date and customer, orders and amounts by final status;
* ``summary``: per business date, the same totals plus distinct customers.

Subpackages:

* ``tidemark.functions``: column expressions (windows, validity, strict text parsing);
* ``tidemark.operators``: DataFrame -> DataFrame transforms (newest-row selection,
  rollups, data-quality checks, reports, order histories, trends, sketches);
* ``tidemark.sources``: typed readers for the event tables, landed text batches and JDBC;
* ``tidemark.plans``: jobs that write layers (refresh a window, loads, replays);
* ``tidemark.streaming``: Structured Streaming versions of the layer jobs;
* ``tidemark.jobs``: one callable per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
