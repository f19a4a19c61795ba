"""Spark-native stock ledger and rejection-alert engine.

Transactions add stock to an item or ship stock out of it.  Each item's rows are
judged in arrival order against the stock on hand: a shipment larger than the
stock is rejected and leaves the stock alone.  Rejections are counted per item in
tumbling or hopping event-time windows, with per-record lateness, and items with
ten or more rejections in a closed window raise a potential-fraud alert.

Layout:

* ``functions`` - column expressions (request normalisation, price rounding,
  wire keys and times, alert messages).
* ``sources`` - readers and decoders of tables, request bodies and raw logs,
  encoders and idempotent sinks.
* ``operators`` - the ledger fold, partition clocks, windows and alerts.
* ``plans`` - the end-to-end jobs and reports, each a function of
  ``(spark, tables_dir)``.
* ``streaming`` - the same jobs on Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
