"""Table readers, request and wire decoding, logs, sinks and snapshots."""
